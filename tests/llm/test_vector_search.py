"""Tests for approximate nearest neighbour search, checked against brute force."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from ledgerwatch.llm.queries import nearest_embeddings
from ledgerwatch.llm.small_world import HnswGraph
from ledgerwatch.llm.vector_search import VectorIndex, index_vectors
from ledgerwatch.sources.staging import staging_scope
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import make_df, with_clashing_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(rows, queries, k: int) -> list[tuple]:
    def rank_neighbours(query_id, query):
        scored = (
            (vec_id, math.fsum(map(math.prod, zip(query, vector))))
            for vec_id, vector in rows
        )
        return sorted(
            (hit for hit in scored if hit[0] != query_id),
            key=lambda hit: (-hit[1], hit[0]),
        )

    return [
        (query_id, rank, *hit)
        for query_id, query in queries
        for rank, hit in enumerate(rank_neighbours(query_id, query)[:k], 1)
    ]


def compute_recall(actual, expected) -> float:
    return len({row[0:3:2] for row in actual} & {row[0:3:2] for row in expected}) / len(
        expected
    )


def test_nearest_embeddings_closely_matches_brute_force(spark, sample_dir):
    rows = collect_rows(
        pq.read_table(f"{sample_dir}/embeddings.parquet").select([0, 1])
    )
    expected = brute_force_knn(
        rows, [row for row in rows if row[0] % 20 == 0], len(rows)
    )
    result = nearest_embeddings(spark, sample_dir)
    actual = collect_rows(result)
    scores = {row[0:3:2]: row[3] for row in expected}
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert sorted(row[:2] for row in actual) == sorted(
        row[:2] for row in expected if row[1] <= 20
    )
    assert [row[3] for row in actual] == pytest.approx(
        [scores[row[0:3:2]] for row in actual], 1e-12
    )
    assert compute_recall(actual, [row for row in expected if row[1] <= 20]) > 0.98


def generate_vectors(distribution: str) -> np.ndarray:
    rng = np.random.default_rng(1)
    noise = rng.normal(size=(3000, 32))
    skewed = np.where(rng.random((3000, 1)) < 1 / 3, 1 + noise / 1000, noise)
    return {
        "uniform": noise,
        "unequal lengths": noise * rng.lognormal(0, 0.7, (3000, 1)),
        "off centre": noise + 3,
        "clusters": rng.normal(size=(30, 32))[rng.integers(0, 30, 3000)] + noise / 10,
        "one crowd": skewed / np.linalg.norm(skewed, axis=1, keepdims=True),
        "huge": noise * 1e100,
    }[distribution]


@pytest.mark.parametrize(
    "shape",
    ["uniform", "unequal lengths", "off centre", "clusters", "one crowd", "huge"],
)
def test_hnsw_recall_after_flat_array_round_trip(shape):
    vectors = generate_vectors(shape)
    original = HnswGraph.build(vectors, links=16, beam=64)
    restored = HnswGraph.from_flat(vectors, *original.flat(), links=16)
    assert [layer.shape for layer in restored.layers] == [
        (3000, 33),
        (187, 16),
        (11, 16),
    ]
    assert all(map(np.array_equal, restored.layers, original.layers))
    actual = np.vstack([nodes for _, nodes in restored.search(vectors[:150], 128)])
    expected = np.argsort(-vectors[:150] @ vectors.T)[:, :20]
    assert all(len(set(nodes)) == 128 for nodes in actual)
    assert np.mean([np.isin(*pair) for pair in zip(expected, actual)]) > 0.9


def test_merges_shards_and_blocks_regardless_of_partitioning(spark, no_broadcast):
    rows = list(enumerate(generate_vectors("unequal lengths")[:1500].tolist()))
    vectors_df = make_df(spark, rows, VECTOR_SCHEMA)
    queries = make_df(spark, rows[:30], VECTOR_SCHEMA)
    index, rebuilt = (
        index_vectors(df, shard_rows=400)
        for df in (vectors_df, vectors_df.repartition(5))
    )
    assert index.shards == 4 and sorted(collect_rows(index.nodes)) == sorted(
        collect_rows(rebuilt.nodes)
    )
    actual = collect_rows(
        index.search(queries, 10, beam=16, skip_own=True, block_rows=12)
    )
    recall = compute_recall(actual, brute_force_knn(rows, rows[:30], 10))
    assert len(actual) == 300 and recall > 0.9
    assert index.recall(queries, 10, beam=16, skip_own=True) == pytest.approx(recall)


def test_duplicate_vectors_share_a_node_and_ties_break_by_id(spark):
    vectors = generate_vectors("uniform")[:900]
    vectors[::3] = vectors[0] * 3
    rows = list(enumerate(vectors.tolist()))
    index = index_vectors(make_df(spark, rows, VECTOR_SCHEMA), shard_rows=300)
    assert index.nodes.count() == 600 + index.shards
    queries = [rows[0], rows[897]]
    actual = index.search(make_df(spark, queries, VECTOR_SCHEMA), 5, skip_own=True)
    assert_same_rows(actual, brute_force_knn(rows, queries, 5))


def test_saved_index_can_be_extended_with_new_rows(spark, output_dir):
    rows = list(enumerate(np.round(generate_vectors("uniform")[:300] * 8).tolist()))
    old_df, new_df, queries = (
        make_df(spark, part, VECTOR_SCHEMA)
        for part in (rows[99:], rows[:99], rows[::20])
    )
    with staging_scope():
        index_vectors(old_df, shard_rows=80).save(output_dir)
    saved = VectorIndex.load(spark, output_dir)
    index = saved.union(index_vectors(new_df, shard_rows=80))
    assert (saved.shards, index.shards) == (3, 5)
    assert_same_rows(
        index.search(queries, 5, skip_own=True), brute_force_knn(rows, rows[::20], 5)
    )

    with pytest.raises(ValueError, match="16 and 8 links"):
        saved.union(VectorIndex(saved.nodes, saved.shards, links=8))
    with pytest.raises(ValueError, match="1 links"):
        index_vectors(new_df, links=1)


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [-1.0, 0.0]),
        (3, [0.0, 2.0]),
        (4, [2.0]),
        (5, [1.0] * 5000),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    df = with_clashing_columns(make_df(spark, rows, VECTOR_SCHEMA))
    empty_df = make_df(spark, [], VECTOR_SCHEMA)
    index = index_vectors(df)
    assert_same_rows(
        index.search(df, 20, skip_own=True), brute_force_knn(valid_rows, valid_rows, 20)
    )
    assert collect_rows(index.search(empty_df, 3)) == []
    assert collect_rows(index_vectors(empty_df).search(df, 3)) == []
