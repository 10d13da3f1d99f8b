"""Tests for the embedding range join against a brute-force reference."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerwatch.llm import queries
from ledgerwatch.llm.embedding_dedup import find_similar_vectors
from ledgerwatch.llm.pivots import assign_cells, choose_pivots
from tests.builders import read_records
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import make_df, reference_components, with_clashing_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize_vectors(points: np.ndarray) -> np.ndarray:
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def brute_force_dedup(
    points: np.ndarray, labels: np.ndarray, min_cosine: float
) -> list[tuple]:
    adjacency = (
        normalize_vectors(points) @ normalize_vectors(points).T >= min_cosine
    ) & (labels[:, None] == labels)
    components = reference_components(
        range(len(points)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum() - 1, min_id, min_id == vec_id)
        for vec_id, min_id in components.items()
    ]


def test_query_matches_brute_force(spark, sample_dir):
    _, points, labels = map(
        np.array, zip(*sorted(collect_rows(read_records(sample_dir, "embeddings"))))
    )
    expected = brute_force_dedup(points, labels, 0.98)
    assert_same_rows(queries.embedding_duplicates(spark, sample_dir), expected)


def test_fitted_pivots_have_lower_replication_than_sampled_pivots():
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(50, 256))
    points = normalize_vectors(
        centroids[rng.integers(0, 50, 4500)] + rng.normal(size=(4500, 256)) / 3
    )
    fitted_pivots = choose_pivots(
        points[500:], 0.2, rows=200_000, most=200, block_rows=2048
    )
    sampled_replication, fitted_replication = (
        len(assign_cells(points[:500], np.full(500, len(pivots)), pivots, 0.2)[0]) / 500
        for pivots in (points[500:700], fitted_pivots)
    )
    assert fitted_replication < sampled_replication / 2


def test_vectors_longer_than_pivots_are_compared_on_all_dimensions(spark):
    low_dim = np.random.default_rng(2).normal(size=(60, 3))
    high_dim = np.hstack([low_dim[:20] / 9, np.eye(5000)[np.arange(20) % 4 * 1000]])
    vectors_df = make_df(
        spark, enumerate([*low_dim.tolist(), *high_dim.tolist()]), VECTOR_SCHEMA
    )
    padded = np.vstack([np.pad(low_dim, ((0, 0), (0, 5000))), high_dim])
    expected = brute_force_dedup(padded, np.arange(80) // 60, 0.98)
    assert_same_rows(
        find_similar_vectors(vectors_df, cell_rows=5, block_rows=8), expected
    )


@pytest.mark.parametrize("length, min_cosine", [(4, 0.98), (24, 0.7)])
def test_small_cells_and_tiles_find_each_pair_exactly_once(spark, length, min_cosine):
    rng = np.random.default_rng(length)
    scattered = rng.normal(size=(600, length))
    dense_cluster = scattered[0] + rng.normal(0, 0.2, (300, length))
    points = rng.permutation(
        np.vstack([scattered, dense_cluster, dense_cluster[:40], 3 * scattered[:40]])
    )
    labels = rng.integers(0, 2, len(points))

    expected = brute_force_dedup(points, labels, min_cosine)
    vectors_df = make_df(
        spark, zip(range(len(points)), points.tolist(), labels.tolist()), VECTOR_SCHEMA
    )
    options = {"within": "label", "cell_rows": 25, "block_rows": 40}
    assert_same_rows(
        find_similar_vectors(vectors_df, min_cosine=min_cosine, **options), expected
    )


def test_handles_edge_case_rows(spark, no_broadcast):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [1.0, np.inf],
    ] * 2
    unmatched_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)
    ]
    unmatched_rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
    ]
    unmatched_rows += [(23, [1.0, 0.0, 0.0], 1), (None, [1.0, 0.0], 1)]
    matched_rows = [(30, [1.0, 0.0], 1)] * 2 + [
        (31, [1e300, 1.0], 1),
        (32, [1e-300, -0.0], 1),
    ]

    vectors_df = with_clashing_columns(
        make_df(spark, unmatched_rows + matched_rows, VECTOR_SCHEMA)
    )
    assert_same_rows(
        find_similar_vectors(vectors_df, within="label"),
        [(vec_id, 0, vec_id, True) for vec_id, *_ in unmatched_rows]
        + [(vec_id, 3, 30, vec_id == 30) for vec_id, *_ in matched_rows],
    )
    assert find_similar_vectors(make_df(spark, [], VECTOR_SCHEMA)).count() == 0


def test_counts_neighbors_separately_for_vectors_with_duplicate_ids(spark):
    rows = [
        (1, [1, 0]),
        (1, [0, 1]),
        (2, [1, 0.1]),
        (3, [0.1, 1]),
        (4, [0.05, 1]),
        (5, [1, 1]),
    ]
    result = find_similar_vectors(
        make_df(spark, rows, "vec_id long, embedding array<double>")
    )
    matched_rows = [
        (vec_id, degree, 1, vec_id == 1)
        for vec_id, degree in [(1, 1), (1, 2), (2, 1), (3, 2), (4, 2)]
    ]
    assert_same_rows(result, [*matched_rows, (5, 0, 5, True)])
