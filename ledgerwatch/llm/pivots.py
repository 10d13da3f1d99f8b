"""Sample-based pivot selection for a range join, balancing cell size against replication.

Pivots are unit vectors, and points have a norm of at most 1. Pivots only affect the cell in which
a matching pair is compared, so the join result does not depend on the sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

MAX_PRODUCTS_PER_BATCH = 1 << 20

_KMEANS_ITERATIONS = 3
_HOLDOUT_SIZE = 256


def choose_pivots(
    sample: np.ndarray, radius: float, rows: int, most: int, block_rows: int
) -> np.ndarray:
    """Fit up to `most` pivots, half as many, etc., and return the set that shuffles the fewest rows.

    A vector is shuffled once per block of each cell it is assigned to. More pivots mean fewer
    blocks per cell but more cells per vector. This replication is measured on a holdout set.
    """
    holdout, train = np.split(sample, [min(len(sample) // 2, _HOLDOUT_SIZE)])
    seeds = _drop_nearby_points(train[: 2 * most], radius)[:most]
    if len(seeds) < 2:
        return seeds

    def estimate_shuffle_cost(pivots: np.ndarray) -> float:
        assignments, *_ = assign_cells(
            holdout, np.full(len(holdout), len(pivots)), pivots, radius
        )
        return len(assignments) * (1 + rows / len(pivots) / block_rows)

    pivot_counts = (len(seeds) >> shift for shift in range(len(seeds).bit_length() - 1))
    return min(
        (_fit_spherical_kmeans(train, seeds[:count], radius) for count in pivot_counts),
        key=estimate_shuffle_cost,
    )


def assign_cells(
    points: np.ndarray, pivot_counts: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the point index, cell index and distance to the pivot for each cell assignment.

    Each point's nearest cell comes first, followed by the cells it is replicated to. Point `i`
    only considers the first `pivot_counts[i]` pivots.
    """
    pivots = pivots[: pivot_counts.max()]
    products = np.where(
        np.arange(len(pivots)) < pivot_counts[:, None], points @ pivots.T, -np.inf
    )
    nearest = products.argmax(axis=1)
    # The distance from x to the boundary between pivots h and p is (x.h - x.p) / |h - p|.
    margin = products.max(axis=1, keepdims=True) - products
    point_idx, cell_idx = np.nonzero(
        margin <= radius / 2 * _cosine_to_euclidean(pivots[nearest] @ pivots.T)
    )
    nearest_first = np.lexsort((cell_idx != nearest[point_idx], point_idx))
    point_idx = point_idx[nearest_first]
    cell_idx = cell_idx[nearest_first]
    squared_distances = (
        (points**2).sum(axis=1)[point_idx] + 1 - 2 * products[point_idx, cell_idx]
    )
    return point_idx, cell_idx, np.sqrt(np.maximum(squared_distances, 0))


def _fit_spherical_kmeans(
    sample: np.ndarray, pivots: np.ndarray, radius: float
) -> np.ndarray:
    """Run a few spherical k-means iterations to move cell boundaries into sparse regions."""
    for _ in range(_KMEANS_ITERATIONS):
        sums = pivots / 1000
        for batch in _batch_slices(len(sample), len(pivots)):
            np.add.at(sums, (sample[batch] @ pivots.T).argmax(axis=1), sample[batch])
        pivots = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return _drop_nearby_points(pivots, radius)


def _drop_nearby_points(points: np.ndarray, radius: float) -> np.ndarray:
    """Drop points close to an earlier one, so no boundary splits a cluster of near-duplicates."""
    too_close = np.zeros(len(points), bool)
    for batch in _batch_slices(len(points), len(points)):
        is_near = (
            _cosine_to_euclidean(points[batch] @ points[: batch.stop].T) <= 2 * radius
        )
        too_close[batch] = np.tril(is_near, batch.start - 1).any(axis=1)
    return points[~too_close]


def _batch_slices(rows: int, columns: int) -> Iterator[slice]:
    batch_size = max(MAX_PRODUCTS_PER_BATCH // max(columns, 1), 1)
    return (slice(start, start + batch_size) for start in range(0, rows, batch_size))


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
