"""Near-duplicate vector detection using an exact range join over pivot-based (Voronoi) cells.

Unit vectors with cosine similarity c are sqrt(2 - 2c) apart, so the threshold maps to a radius r.
Each vector's primary cell is that of its nearest pivot. If x and y are within r but have different
primary cells, their distances to the boundary between those cells sum to at most r by the triangle
inequality, so one of them is within r / 2 of it. Each vector is therefore replicated to every cell
whose boundary is that close, unless it lies more than r outside the covering ball of the cell's
primary vectors. Cells are then joined independently, with large cells split into tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.pivots import MAX_PRODUCTS_PER_BATCH, assign_cells, choose_pivots
from ledgerwatch.llm.tiles import (
    Tile,
    deal_into_tiles,
    map_tiles,
    merge_labels,
    stage_with_row_ids,
)
from ledgerwatch.operators.components import connected_components_by_min_id
from ledgerwatch.operators.joins import lookup
from ledgerwatch.sources.staging import release_staged, stage, stage_with_metrics

CELL_ROWS = 1024
BLOCK_ROWS = 2048
MAX_PIVOT_VALUES = 1 << 22

_TILE_RESULT_SCHEMA = "id long, links long, key long, root long"
_TOLERANCE = 1e-6
_SAMPLE_ROWS_PER_PIVOT = 32


def find_similar_vectors(
    vectors: DataFrame,
    *,
    min_cosine: float = 0.98,
    within: str | None = None,
    cell_rows: int = CELL_ROWS,
    block_rows: int = BLOCK_ROWS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Match all vector pairs whose double-precision cosine similarity is at least `min_cosine`.

    Returns one row per input row with its integer id, `n_links` (number of direct matches),
    `component_id` (minimum id in its connected component) and `kept` (whether the row has that id).
    If `within` names a column, only rows with the same non-null value in it are compared.

    Each group uses at most one pivot per `cell_rows` vectors. Pivots are fitted on a sample of at
    most `MAX_PIVOT_VALUES` values and affect only partitioning, never the result. They have the
    dimension of the largest group's vectors; longer vectors are assigned by their leading elements.
    Identical vectors are compared once, and tiles return counts and spanning trees, not pairs.

    Vectors that are null, empty or zero, or contain a null or non-finite element, match nothing.
    Vectors of different dimensions never match. Rows with a null id match nothing and are kept.
    Duplicate rows match each other. Different vectors with the same id have separate link counts
    but share a component. Empty input gives empty output, and other columns are ignored.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    input_df = vectors.select(
        F.col(id_col).cast("long").alias("key"),
        (F.col(within) if within else F.lit(0)).alias("label"),
        F.col(vector_col).alias("vector"),
    )
    is_valid = F.expr(
        "key IS NOT NULL AND label IS NOT NULL AND exists(vector, x -> x != 0)"
        " AND forall(vector, x -> abs(x) < double('Infinity'))"
    ).eqNullSafe(True)
    valid_df = input_df.filter(is_valid).selectExpr(
        "key", "struct(label, size(vector) AS length) AS space", "vector"
    )
    distinct_df = stage_with_row_ids(
        valid_df.groupBy("space", "vector").agg(
            F.min("key").alias("key"), F.count("*").alias("copies")
        )
    )

    radius = math.sqrt(2 - 2 * min_cosine) + _TOLERANCE
    assigned_df = stage(_place(distinct_df, radius, cell_rows, block_rows))
    cell_members_df = _prune_unreachable_cells(assigned_df, radius).select(
        F.struct("space", "cell").alias("group"),
        (F.col("visit") > 0).alias("guest"),
        F.lit(1 / block_rows).alias("load"),
        *("id", "key", "copies", "cells", "vector"),
    )
    join_tile = partial(_join_tile, min_cosine=min_cosine)
    matches_df = stage(
        map_tiles(deal_into_tiles(cell_members_df), join_tile, _TILE_RESULT_SCHEMA)
    )
    release_staged(assigned_df)

    components_df = connected_components_by_min_id(
        matches_df.filter("key != root").select("key", "root")
    )
    vector_results_df = stage(
        distinct_df.join(
            matches_df.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .join(components_df.toDF("key", "component"), "key", "left")
        .selectExpr(
            "space",
            "vector",
            "coalesce(links, 0) + copies - 1 AS n_links",
            "coalesce(component, key) AS component_id",
        )
    )
    release_staged(distinct_df, matches_df)
    valid_results_df = lookup(
        valid_df, vector_results_df, ["space", "vector"], "inner", spread_by="key"
    )
    invalid_df = input_df.filter(~is_valid).selectExpr(
        "key", "0L AS n_links", "key AS component_id"
    )
    combined_df = valid_results_df.select(*invalid_df.columns).union(invalid_df)
    result_df = combined_df.selectExpr("*", "key <=> component_id AS kept")
    return result_df.withColumnRenamed("key", id_col)


def _place(
    distinct_df: DataFrame, radius: float, cell_rows: int, block_rows: int
) -> DataFrame:
    """Add each vector's `cells` (primary first, then replica candidates) and their `distances`."""
    group_sizes_df, largest_group = stage_with_metrics(
        distinct_df.groupBy("space").count(),
        count=F.max("count"),
        length=F.max_by("space.length", "count"),
    )
    num_rows = largest_group["count"] or 1
    dim = largest_group["length"] or 1
    max_pivots = math.ceil(num_rows / cell_rows)
    sample_size = min(
        _SAMPLE_ROWS_PER_PIVOT * max_pivots, max(MAX_PIVOT_VALUES // dim, 1)
    )
    same_dim_df = distinct_df.filter(F.col("space.length") == dim)
    sample = (
        same_dim_df.orderBy(F.xxhash64("key"))
        .limit(sample_size)
        .select("vector")
        .toArrow()
    )
    sample = _to_unit_vectors(sample["vector"].combine_chunks(), dim)
    pivots = choose_pivots(sample, radius, num_rows, max_pivots, block_rows)

    sized_df = lookup(distinct_df, group_sizes_df, "space", "inner", spread_by="id")
    sized_df = sized_df.withColumn(
        "pivots", F.ceil(F.col("count") * len(pivots) / num_rows)
    ).drop("count")
    added_cols = (
        "CAST(NULL AS array<int>) AS cells",
        "CAST(NULL AS array<double>) AS distances",
    )
    schema = sized_df.drop("pivots").selectExpr("*", *added_cols).schema
    pivots_bc = distinct_df.sparkSession.sparkContext.broadcast(pivots)
    return sized_df.mapInArrow(
        lambda batches: _add_cells(batches, pivots_bc, radius), schema
    )


def _add_cells(
    batches: Iterator[pa.RecordBatch], pivots: Broadcast[np.ndarray], radius: float
) -> Iterator[pa.RecordBatch]:
    num_pivots, dim = pivots.value.shape
    chunk_size = max(MAX_PRODUCTS_PER_BATCH // max(num_pivots, dim), 1)
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            points = _to_unit_vectors(chunk["vector"], dim)
            pivot_counts = chunk["pivots"].to_numpy()
            point_idx, cells, distances = assign_cells(
                points, pivot_counts, pivots.value, radius
            )
            offsets = np.searchsorted(point_idx, np.arange(len(points) + 1)).astype(
                np.int32
            )
            for name, values in (
                ("cells", cells.astype(np.int32)),
                ("distances", distances),
            ):
                chunk = chunk.append_column(
                    name, pa.ListArray.from_arrays(offsets, values)
                )
            yield chunk.drop_columns("pivots")


def _prune_unreachable_cells(assigned_df: DataFrame, radius: float) -> DataFrame:
    """Explode `cells`, dropping cells whose covering ball is more than `radius` from the vector."""
    by_primary_cell = assigned_df.groupBy("space", F.col("cells")[0].alias("cell"))
    cell_radii_df = stage(
        by_primary_cell.agg(F.max(F.col("distances")[0]).alias("cover"))
    )
    exploded_df = assigned_df.select("*", F.posexplode("cells").alias("visit", "cell"))
    joined_df = lookup(
        exploded_df, cell_radii_df, ["space", "cell"], "inner", spread_by="id"
    )
    return joined_df.filter(F.expr("distances[visit] - cover") <= radius)


def _join_tile(tile: Tile, min_cosine: float) -> pa.Table:
    """Return the link count and spanning tree root of each matched row within a tile."""
    vectors = tile.rows["vector"].combine_chunks()
    points = _scale_vectors(vectors).reshape(len(vectors), -1)
    sq_norms = np.einsum("ij,ij->i", points, points)
    ids, keys, copies = (tile.rows[name].to_numpy() for name in ("id", "key", "copies"))
    counted_elsewhere, primary_idx = _find_mutual_cell_overlaps(tile)

    link_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    chunk_size = max(MAX_PRODUCTS_PER_BATCH // len(ids), 1)
    for start in range(0, tile.hosts, chunk_size):
        queries = np.arange(start, min(start + chunk_size, tile.hosts))
        is_match = (
            points[queries] @ points.T / np.sqrt(sq_norms[queries, None] * sq_norms)
            >= min_cosine
        )
        is_match &= np.arange(len(ids)) >= tile.first_partner(queries)[:, None]
        for row in np.flatnonzero(is_match.any(axis=1)):
            query = queries[row]
            neighbors = np.flatnonzero(
                is_match[row] & ~counted_elsewhere[query][primary_idx]
            )
            link_counts[query] += copies[neighbors].sum()
            link_counts[neighbors] += copies[query]
            merge_labels(roots, query, neighbors)
    return pa.table(
        {"id": ids, "links": link_counts, "key": keys, "root": keys[roots]}
    ).filter(link_counts > 0)


def _find_mutual_cell_overlaps(tile: Tile) -> tuple[np.ndarray, np.ndarray]:
    """Build a mask to avoid double-counting pairs replicated to each other's primary cells.

    Such pairs are counted only in the lower-numbered cell. Returns a matrix of rows by the tile's
    distinct primary cells, true where the row is replicated to that cell from a higher-numbered
    one, and the column index of each row's primary cell.
    """
    cells = tile.rows["cells"].combine_chunks()
    row_idx = cells.value_parent_indices().to_numpy()
    cell_ids = cells.flatten().to_numpy()
    primary_cells = cell_ids[np.searchsorted(row_idx, np.arange(len(cells)))]
    unique_primaries, primary_idx = np.unique(primary_cells, return_inverse=True)
    is_lower_cell = (cell_ids < primary_cells[row_idx]) & np.isin(
        cell_ids, unique_primaries
    )
    replica_mask = np.zeros((len(cells), len(unique_primaries)), bool)
    replica_mask[
        row_idx[is_lower_cell],
        np.searchsorted(unique_primaries, cell_ids[is_lower_cell]),
    ] = True
    return replica_mask, primary_idx


def _scale_vectors(vectors: pa.Array) -> np.ndarray:
    """Flatten the vectors, scaling each by a power of two so that products cannot overflow."""
    values = vectors.flatten().to_numpy().astype(float)
    lengths = vectors.value_lengths().to_numpy()
    _, exponents = np.frexp(
        np.maximum.reduceat(np.abs(values), np.cumsum(lengths) - lengths)
    )
    return np.ldexp(values, -exponents.repeat(lengths))


def _to_unit_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """L2-normalize, then zero-pad or truncate to `dim`. Resizing never increases distances."""
    values = _scale_vectors(vectors)
    lengths = vectors.value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    matrix = values.take(offsets[:, None] + np.arange(dim), mode="clip")
    norms = np.sqrt(np.add.reduceat(values**2, offsets))
    return matrix * (np.arange(dim) < lengths[:, None]) / norms[:, None]
