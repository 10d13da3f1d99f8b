"""Approximate nearest neighbour search by inner product, using one HNSW graph per shard.

Vectors are hash-partitioned into shards, so clusters and duplicate vectors are spread across all
shards. The index is a plain table with one row per graph node:

    shard, node    the node's location; a shard has one graph per vector dimension
    vector         the original vector
    ids            ids of all rows in the shard with this vector, in ascending order
    neighbours     the node's neighbour slots for all of its layers, flattened into one array

Each query searches the graph of every shard. The candidates are rescored exactly, and the
per-shard results are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.shards import (
    top_k_hits,
    explode_buckets,
    hash_bucket,
    read_index,
    search_shards,
    write_index,
)
from ledgerwatch.llm.small_world import HnswGraph
from ledgerwatch.operators.joins import get_shuffle_partitions
from ledgerwatch.sources.staging import release_staged, stage, stage_with_metrics

SHARD_ROWS = 8192
BLOCK_ROWS = 16_384

_VALUES_PER_TASK = 1 << 23
_EXHAUSTIVE_BATCH_SIZE = 128
_HITS_SCHEMA = "query long, id long, score double"


@dataclass(frozen=True)
class VectorIndex:
    """A sharded HNSW index: the node table, shard count and number of links per node and layer."""

    nodes: DataFrame
    shards: int
    links: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> VectorIndex:
        """Load a saved index from a directory."""
        nodes, metadata = read_index(spark, path)
        return cls(nodes, **metadata)

    def save(self, path: str) -> None:
        """Write the index to a new directory so that later applications can search it."""
        write_index(self.nodes, path, shards=self.shards, links=self.links)

    def union(self, other: VectorIndex) -> VectorIndex:
        """Combine two indexes, so rows can be added without rebuilding existing graphs.

        Rows are not deduplicated: a row present in both indexes is returned twice.
        """
        if other.links != self.links:
            raise ValueError(
                f"graphs with {self.links} and {other.links} links cannot be combined"
            )
        new_nodes = other.nodes.withColumn("shard", F.col("shard") + self.shards)
        return VectorIndex(
            self.nodes.unionByName(new_nodes), self.shards + other.shards, self.links
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        beam: int | None = 128,
        skip_own: bool = False,
        block_rows: int = BLOCK_ROWS,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> DataFrame:
        """Return up to `k` nearest neighbours per query as `(query, rank, id, score)`.

        `score` is the double-precision inner product of the original vectors, with the shorter one
        zero-padded. Ties are broken by lowest id. Queries are validated the same way as indexed
        rows, and queries with the same id share one ranking. The result is empty if the index is
        empty or there are no queries.

        Args:
            beam: beam width per shard, raised to at least `k`. Larger values improve recall. None
                runs an exact search that scores every node.
            skip_own: exclude the row whose id matches the query's.
        """
        query_df, num_blocks = _select_valid_vectors(
            queries, id_col, vector_col, block_rows
        )
        query_df = query_df.withColumn("block", hash_bucket(num_blocks, "id", "vector"))
        hits = search_shards(
            self.nodes.withColumn("block", explode_buckets(num_blocks)),
            query_df.withColumn("shard", explode_buckets(self.shards)),
            partial(_search_shard, k=k, beam=beam, links=self.links, skip_own=skip_own),
            _HITS_SCHEMA,
        )
        return top_k_hits(hits, k)

    def recall(self, queries: DataFrame, k: int, **options) -> float:
        """Return recall@k of `search` with these options, or 1 if there are no true neighbours."""
        approx_hits = self.search(queries, k, **options).selectExpr(
            "query", "id", "1 AS found"
        )
        exact_hits = self.search(queries, k, **{**options, "beam": None})
        joined_df = exact_hits.join(approx_hits.distinct(), ["query", "id"], "left")
        return joined_df.agg(
            F.coalesce(F.avg(F.zeroifnull("found")), F.lit(1.0))
        ).first()[0]


def index_vectors(
    df: DataFrame,
    *,
    links: int = 16,
    beam: int = 64,
    shard_rows: int = SHARD_ROWS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> VectorIndex:
    """Index all valid rows in shards of about `shard_rows` (fewer for high-dimensional vectors).

    A row is invalid if its integer id is null, or its vector is null, empty, all zeros or contains
    a null or non-finite component. Rows are deduplicated, and other columns are ignored. The index
    is deterministic regardless of row order or partitioning. It is a staged table, which survives
    executor loss and lasts as long as the enclosing `staging_scope`.

    Args:
        links: neighbours per node in upper layers, at least 2. The bottom layer has twice as many.
        beam: number of candidates considered when selecting a new node's neighbours.
    """
    if links < 2:
        raise ValueError(f"layers do not shrink with {links} links per node")
    vectors, num_shards = _select_valid_vectors(df, id_col, vector_col, shard_rows)
    vector_type = vectors.schema["vector"].dataType.simpleString()
    sharded_df = vectors.withColumn("shard", hash_bucket(num_shards, "id", "vector"))
    graph_df = (
        sharded_df.repartition(get_shuffle_partitions(df), "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: pa.concat_tables(_build_graphs(shard, links, beam)),
            f"shard int, node int, vector {vector_type}, ids array<long>, neighbours array<int>",
        )
    )
    nodes = stage(graph_df)
    release_staged(vectors)
    return VectorIndex(nodes, num_shards, links)


def _select_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str, max_rows: int
) -> tuple[DataFrame, int]:
    """Return the distinct valid `(id, vector)` rows and a bucket count that bounds bucket size."""
    vectors = df.select(F.col(id_col).cast("long"), vector_col).toDF("id", "vector")
    is_finite = "forall(vector, x -> abs(x) < double('Infinity'))"
    valid_df = vectors.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )
    staged_df, metrics = stage_with_metrics(
        valid_df.distinct(), numbers=F.sum(F.array_size("vector"))
    )
    num_buckets = max(
        metrics["rows"] / max_rows, (metrics["numbers"] or 0) / _VALUES_PER_TASK, 1
    )
    return staged_df, math.ceil(num_buckets)


def _group_by_dimension(table: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Group rows by vector dimension, yielding each group and its vectors as a matrix."""
    dims = pc.list_value_length(table["vector"]).to_numpy()
    for dim in np.unique(dims):
        group = table.filter(dims == dim)
        yield group, pc.list_flatten(group["vector"]).to_numpy().reshape(-1, dim)


def _offsets_and_values(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    end_offsets = np.cumsum(pc.list_value_length(lists).to_numpy())
    return np.append(0, end_offsets), pc.list_flatten(lists).to_numpy()


def _build_graphs(shard: pa.Table, links: int, beam: int) -> Iterator[pa.Table]:
    """Build one HNSW graph per vector dimension in the shard.

    Duplicate vectors share one node, since a cluster of them would trap any search that enters it.
    """
    for group, vectors in _group_by_dimension(shard.sort_by("id")):
        unique_vectors, inverse = np.unique(vectors, axis=0, return_inverse=True)
        row_to_node = np.random.default_rng(0).permutation(len(unique_vectors))[
            inverse.ravel()
        ]
        sort_order = np.argsort(row_to_node, kind="stable")
        offsets = np.append(0, np.cumsum(np.bincount(row_to_node))).astype(np.int32)
        first_idx = sort_order[offsets[:-1]]
        graph = HnswGraph.build(vectors[first_idx], links, beam)
        yield pa.table(
            {
                "shard": group["shard"].take(first_idx),
                "node": np.arange(len(first_idx), dtype=np.int32),
                "vector": group["vector"].take(first_idx),
                "ids": pa.ListArray.from_arrays(
                    offsets, group["id"].to_numpy()[sort_order]
                ),
                "neighbours": pa.ListArray.from_arrays(*graph.flat()),
            }
        )


def _search_shard(
    shard: pa.Table,
    block: pa.Table,
    *,
    k: int,
    beam: int | None,
    links: int,
    skip_own: bool,
) -> pa.Table:
    fetch_k, hits = k + skip_own, []
    for nodes, vectors in _group_by_dimension(shard.sort_by("node")):
        graph = HnswGraph.from_flat(
            vectors, *_offsets_and_values(nodes["neighbours"]), links
        )
        lowest_ids = pc.list_slice(nodes["ids"].combine_chunks(), 0, fetch_k)
        for queries, query_vectors in _group_by_dimension(block):
            padding = max(vectors.shape[1] - query_vectors.shape[1], 0)
            query_vectors = np.pad(
                query_vectors[:, : vectors.shape[1]], ((0, 0), (0, padding))
            ).astype(float)
            if beam is None:
                batches = _search_exhaustive(vectors, query_vectors, 2 * fetch_k)
            else:
                batches = graph.search(query_vectors, max(beam, fetch_k))
            for batch_slice, candidates in batches:
                # Sum left to right so duplicate vectors in other shards get identical scores.
                scores = np.cumsum(
                    vectors[candidates] * query_vectors[batch_slice, None], axis=2
                )[..., -1]
                threshold = np.sort(scores, axis=1)[
                    :, -min(fetch_k, candidates.shape[1]), None
                ]
                query_idx, candidate_idx = np.nonzero(scores >= threshold)
                ids = lowest_ids.take(candidates[query_idx, candidate_idx])
                hit_idx = pc.list_parent_indices(ids).to_numpy()
                query_ids = queries["id"].to_numpy()[batch_slice][query_idx[hit_idx]]
                columns = (
                    query_ids,
                    ids.flatten(),
                    scores[query_idx, candidate_idx][hit_idx],
                )
                hits.append(pa.table(columns, ["query", "id", "score"]))
    merged = pa.concat_tables(hits)
    return (
        merged.filter(pc.not_equal(merged["query"], merged["id"]))
        if skip_own
        else merged
    )


def _search_exhaustive(
    vectors: np.ndarray, query_vectors: np.ndarray, k: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Brute-force equivalent of `HnswGraph.search` that scores every node."""
    for start in range(0, len(query_vectors), _EXHAUSTIVE_BATCH_SIZE):
        batch_slice = slice(start, start + _EXHAUSTIVE_BATCH_SIZE)
        yield batch_slice, np.argsort(-query_vectors[batch_slice] @ vectors.T)[:, :k]
