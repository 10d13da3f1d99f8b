"""Copy-on-write upserts that rewrite only the affected partitions of a committed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.sources.layouts import (
    MIN_BUCKETS,
    PartitionLayout,
    compute_bucket_count,
)
from ledgerwatch.sources.output import OVERWRITE, REPLACE, Output, TableWrite
from ledgerwatch.sources.staging import stage_with_metrics

BUCKET_BYTES = 32 << 20


def build_upsert_write(
    output: Output,
    table: str,
    layout: PartitionLayout,
    changes: DataFrame,
    key: Sequence[str],
    *,
    gone: str | None = None,
) -> TableWrite:
    """Build a write that upserts `changes` into the table, using null-safe equality on `key`.

    The key must determine a row's partition. Unaffected partitions are neither read nor written,
    unless the table currently has a different layout, which triggers a one-time full rewrite.

    Args:
        gone: Name of a boolean column that marks a change as a delete.
    """
    changes, metrics = stage_with_metrics(
        changes, touched=layout.partitions_of(layout.source)
    )
    upserts_df = changes.filter(~F.col(gone)).drop(gone) if gone else changes
    if not output.last_change(table):
        return TableWrite(table, REPLACE, upserts_df, layout)

    affected_partitions = metrics["touched"] if layout == output.layout(table) else None
    existing_df = output.read(table, affected_partitions)
    join_condition = [existing_df[name].eqNullSafe(changes[name]) for name in key]
    merged_df = existing_df.join(changes, join_condition, "left_anti").unionByName(
        upserts_df
    )
    if affected_partitions is None:
        return TableWrite(table, REPLACE, merged_df, layout)
    return TableWrite(table, OVERWRITE, merged_df, layout, affected_partitions)


def choose_bucket_layout(
    output: Output, table: str, key: str, rows: DataFrame | None = None
) -> PartitionLayout:
    """Choose a table's hash layout, doubling the bucket count when buckets exceed the target size.

    Pass `rows` for the size estimate when the table is not stored entirely in the output directory.
    """
    rows = output.read_if_any(table) if rows is None else rows
    current_layout = output.layout(table)
    num_buckets = (
        MIN_BUCKETS if rows is None else compute_bucket_count(rows, BUCKET_BYTES)
    )
    return PartitionLayout.hashed(
        key, max(num_buckets, current_layout.buckets) if current_layout else num_buckets
    )
