"""Bucketed Parquet tables, which avoid a shuffle in joins and aggregations on the bucket key.

Spark tracks bucketing only in its catalog. Here, a metadata file in the directory records the key
and bucket count, and an external table is registered only while writing or opening the data. The
directory can therefore be moved, needs no persistent catalog, and is plain Parquet to other readers.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerwatch.sources.files import Location

_BUCKET_METADATA_FILE = "_buckets.json"


def write_bucketed(df: DataFrame, path: str, key: str, num_buckets: int) -> None:
    """Write a DataFrame to a new directory with one file per bucket, sorted by the bucket key."""
    table_dir = Location(df.sparkSession, path)
    writer = (
        df.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    with _temp_external_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(table_name, "parquet", path=str(table_dir))
    metadata = {"key": key, "buckets": num_buckets, "files": len(table_dir.names())}
    (table_dir / _BUCKET_METADATA_FILE).create(json.dumps(metadata))


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame | None:
    """Read `write_bucketed` output. Return None if metadata is missing or the file count changed."""
    table_dir = Location(spark, path)
    if not (table_dir / _BUCKET_METADATA_FILE).exists():
        return None
    metadata = json.loads((table_dir / _BUCKET_METADATA_FILE).read_text())
    key = schema[metadata["key"]].name
    num_buckets = int(metadata["buckets"])
    with _temp_external_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet"
            f" CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS LOCATION :folder",
            {"folder": str(table_dir)},
        )
        df = spark.table(table_name)
    return df if len(df.inputFiles()) == metadata["files"] else None


@contextmanager
def _temp_external_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit, leaving its files intact."""
    table_name = f"ledgerwatch_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
