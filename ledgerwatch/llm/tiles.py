"""Pairwise comparison of the rows within a group, partitioned into tiles of bounded size.

A group has primary rows (hosts), which are compared with every other row, and secondary rows
(guests), which are compared only with hosts. Both are split into blocks, and a tile combines one
host block with one or two other blocks. Every required pair is compared in exactly one tile,
regardless of group size.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.joins import get_shuffle_partitions
from ledgerwatch.sources.staging import stage

TILE_KEYS = ("group", "first_block", "second_block")


@dataclass(frozen=True)
class Tile:
    """The rows of a tile. The first `hosts` rows form its host block."""

    rows: pa.Table
    hosts: int
    hosts_meet: bool

    def first_partner(self, host_idx: int | np.ndarray) -> int | np.ndarray:
        """Return the start index of the rows that a host must be compared with."""
        return np.where(self.hosts_meet, host_idx + 1, self.hosts)[()]


def stage_with_row_ids(rows: DataFrame) -> DataFrame:
    """Stage rows with a surrogate `id`, used to distribute them across tiles regardless of key.

    The ids are read back from the staged table, so they remain stable after executor loss.
    """
    return stage(rows.withColumn("id", F.monotonically_increasing_id()))


def deal_into_tiles(rows: DataFrame) -> DataFrame:
    """Replicate `rows(group, id, guest, load, ...)` to every tile they belong to.

    `load` is the fraction of a block that a row occupies. The result has the `TILE_KEYS` columns
    and `leads`, which is true for rows in the tile's host block. The input is scanned twice.
    """
    load = F.least("load", F.lit(1.0))
    block_counts = rows.groupBy("group").agg(
        F.ceil(F.sum(F.when(~F.col("guest"), load))).alias("host_blocks"),
        F.ceil(F.sum(F.when(F.col("guest"), load))).alias("guest_blocks"),
    )
    # The first guest block goes to the diagonal tiles, where a host block is compared with itself.
    own_block_sql = "CASE WHEN NOT guest THEN block WHEN block = 0 THEN met ELSE host_blocks + block - 1 END"
    last_block_sql = "host_blocks - 1 + if(guest, 0, coalesce(guest_blocks, 1) - 1)"
    return (
        rows.join(stage(block_counts.filter("host_blocks > 0")), "group")
        .withColumn(
            "block", F.expr("pmod(xxhash64(id), if(guest, guest_blocks, host_blocks))")
        )
        .withColumn("met", F.expr(f"explode(sequence(0L, {last_block_sql}))"))
        .withColumn("first_block", F.expr(f"least({own_block_sql}, met)"))
        .withColumn("second_block", F.expr(f"greatest({own_block_sql}, met)"))
        .withColumn("leads", F.expr("NOT guest AND block <= met"))
        .drop("guest", "load", "host_blocks", "guest_blocks", "block", "met")
    )


def map_tiles(
    tiled_df: DataFrame, func: Callable[[Tile], pa.Table], output_ddl: str
) -> DataFrame:
    """Apply `func` to each tile.

    Tiles are expensive to process relative to their size, so all shuffle partitions are used.
    """

    def process_tile(key, rows):
        _, first_block, second_block = key
        in_host_block = rows["leads"].to_numpy()
        sorted_rows = rows.take(np.lexsort((rows["id"].to_numpy(), ~in_host_block)))
        return func(
            Tile(sorted_rows, int(in_host_block.sum()), first_block == second_block)
        )

    partitioned_df = tiled_df.repartition(get_shuffle_partitions(tiled_df), *TILE_KEYS)
    return partitioned_df.groupBy(*TILE_KEYS).applyInArrow(process_tile, output_ddl)


def merge_labels(labels: np.ndarray, row: int, neighbours: np.ndarray) -> None:
    """Merge the connected components of `row` and `neighbours` in place, using the lowest label."""
    component_labels = np.append(labels[neighbours], labels[row])
    min_label = component_labels.min()
    if (component_labels != min_label).any():
        labels[np.isin(labels, component_labels)] = min_label
