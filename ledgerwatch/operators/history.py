"""Batch key lookups in a large history table, using predicate pushdown to skip most of it.

Keys increase over time and files are sorted by key, so each Parquet file, row group and page covers
a narrow key range. A batch is mostly new keys plus a few redelivered old ones. Its keys are
bucketed by value, and only the ranges of non-empty buckets are pushed down to the scan. A single
very old key therefore reads one extra page rather than all the history since.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.joins import fits_broadcast

# With many more ranges, the filter's generated code would be too large for the JVM to compile.
MAX_KEY_RANGES = 96

_MAX_BUCKETS = 1 << 15
_BUCKET_BITS = 10
_WIDENING_BITS = 6


def within_keys_of(batch: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """Filter `history` to the batch's integer key ranges, as given by `compute_key_ranges`."""
    ranges = compute_key_ranges(batch, key)
    return history.filter(_build_range_predicate(key, ranges) if ranges else "false")


def find_existing_keys(batch: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """Return the batch keys that exist in `history`, which has unique keys and may be far larger.

    The history is the streamed side of the join, so a small batch filters it without shuffling it.
    """
    history_keys = history.select(key)
    if not fits_broadcast(history_keys):
        history_keys = within_keys_of(batch, history_keys, key)
    return history_keys.join(batch.select(key).distinct(), key, "left_semi")


def compute_key_ranges(
    batch: DataFrame, key: str, limit: int = MAX_KEY_RANGES
) -> list[tuple[int, int]]:
    """Return at most `limit` ascending `(min, max)` ranges that cover all non-null keys.

    Buckets are widened until the non-empty ones are few enough to collect. The ranges are then
    split at the widest gaps between buckets.
    """
    keys = batch.select(F.col(key).cast("bigint").alias("key")).dropna()
    for bits in count(_BUCKET_BITS, _WIDENING_BITS):
        bounds = keys.groupBy(F.shiftright("key", bits)).agg(F.min("key"), F.max("key"))
        buckets = (
            bounds.toDF("bucket", "low", "high")
            .orderBy("bucket")
            .take(_MAX_BUCKETS + 1)
        )
        if len(buckets) <= _MAX_BUCKETS:
            break
    splits_by_gap = sorted(
        range(1, len(buckets)), key=lambda i: buckets[i - 1].high - buckets[i].low
    )
    starts = [0, *sorted(splits_by_gap[: limit - 1])] if buckets else []
    return [
        (buckets[start].low, buckets[end - 1].high)
        for start, end in zip(starts, [*starts[1:], 0])
    ]


def _build_range_predicate(key: str, ranges: Sequence[tuple[int, int]]) -> str:
    """Build the SQL predicate as a binary search tree, so each row takes O(log n) comparisons."""

    def exclude_gaps(ranges: Sequence[tuple[int, int]]) -> str:
        if len(ranges) == 1:
            return "true"
        lower = ranges[: len(ranges) // 2]
        upper = ranges[len(ranges) // 2 :]
        lower_predicate = f"{key} <= {lower[-1][1]}L AND {exclude_gaps(lower)}"
        return (
            f"({lower_predicate} OR {key} >= {upper[0][0]}L AND {exclude_gaps(upper)})"
        )

    return f"{key} >= {ranges[0][0]}L AND {key} <= {ranges[-1][1]}L AND {exclude_gaps(ranges)}"
