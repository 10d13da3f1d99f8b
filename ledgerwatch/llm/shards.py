"""Sharded index search: run every query block against every shard, then merge the results.

Shard and block sizes are bounded, so task memory does not grow with the index or the number of
queries, and neither side is broadcast.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerwatch.operators.joins import get_shuffle_partitions
from ledgerwatch.sources.files import Location

_SHARD_BLOCK_KEYS = ("shard", "block")
_METADATA_FILE = "_index.json"


def hash_bucket(num_buckets: int, *keys: str) -> Column:
    """Hash the keys to a bucket in `[0, num_buckets)`, deterministically across task retries."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets)).cast("int")


def explode_buckets(num_buckets: int) -> Column:
    """Replicate each row once per bucket in `[0, num_buckets)`."""
    return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))


def search_shards(
    index: DataFrame,
    queries: DataFrame,
    search_func: Callable[[pa.Table, pa.Table], pa.Table],
    output_ddl: str,
) -> DataFrame:
    """Apply `search_func` to the index rows and queries of each `(shard, block)` that has both."""
    schema = to_arrow_schema(StructType.fromDDL(output_ddl))

    def search_group(shard, query_block):
        return (
            search_func(shard, query_block).cast(schema)
            if shard and query_block
            else schema.empty_table()
        )

    # Searching is expensive relative to the input size, so these partitions must not be coalesced.
    num_partitions = get_shuffle_partitions(index)
    index, queries = (
        df.repartition(num_partitions, *_SHARD_BLOCK_KEYS) for df in (index, queries)
    )
    return (
        index.groupBy(*_SHARD_BLOCK_KEYS)
        .cogroup(queries.groupBy(*_SHARD_BLOCK_KEYS))
        .applyInArrow(search_group, output_ddl)
    )


def top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return the top `k` of `hits(query, id, score)` per query as `(query, rank, id, score)`.

    Ties are broken by lowest id. Spark keeps only `k` per query in each task before the shuffle.
    """
    window = Window.partitionBy("query").orderBy(
        F.desc("score"), F.asc_nulls_last("id")
    )
    ranked = hits.select(
        "query", F.row_number().over(window).alias("rank"), "id", "score"
    )
    return ranked.where(F.col("rank") <= k)


def write_index(df: DataFrame, folder: str, **metadata: int) -> None:
    """Write the index table to a new folder, followed by the metadata needed to search it.

    An interrupted write leaves no metadata file, so it cannot be mistaken for a complete index.
    """
    df.write.parquet(folder)
    (Location(df.sparkSession, folder) / _METADATA_FILE).create(json.dumps(metadata))


def read_index(spark: SparkSession, folder: str) -> tuple[DataFrame, dict[str, int]]:
    """Read the index table and metadata written by `write_index`."""
    metadata = json.loads((Location(spark, folder) / _METADATA_FILE).read_text())
    return spark.read.parquet(folder), metadata
