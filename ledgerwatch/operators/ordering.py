"""Window functions for window partitions that are too large for a single task.

A plain window sends a whole partition to one task: every row if it has no partition key, and a
third of them if it is keyed by a hot account. `RangePartitionedOrder` splits the sort order into
ranges of roughly equal size, splitting within a group if necessary. Each range is windowed
independently, then adjusted using a small per-range summary of the others.

Range boundaries are fixed values, so a row's range is stable across passes and task retries. They
come from a sample, which affects load balancing but never the result. Boundaries and carry-over
values are single-row tables of arrays, sent to each executor once per stage. The query plan
therefore inlines no values, and grows by only one binary search step when the range count doubles.
"""

from __future__ import annotations

import math
import operator
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, IntegralType, LongType

from ledgerwatch.operators.joins import (
    ROWS_PER_TASK,
    sample_keys,
    get_shuffle_partitions,
)
from ledgerwatch.sources.staging import row_count

RANGE_COLUMN = "_range"

MAX_RANGES = 65_536
_RANGES_PER_PARTITION = 8
_SAMPLE_ROWS_PER_RANGE = 16
_MAX_LISTED_GROUPS = 32
_KEY_TYPE = ArrayType(LongType())


class _RangeOffsets(NamedTuple):
    """Per-range offsets: a value aggregated over the contributing rows in other ranges."""

    kind: DataType
    group_before: list
    ties_before: list
    ties_after: list


class RangePartitionedOrder:
    """Rows sorted by `order` within each `group` and partitioned into ranges.

    All key columns must be non-null integers. Select the columns that the methods return from
    `self.rows`. Each method rereads the rows, so stage them first if they are expensive to compute.

    Args:
        spread_by: a column used to split ties across ranges when many rows may tie in `order`.
        like: a DataFrame with the same keys that is cheaper to read, sampled instead of `rows`.
        size: the row count, if already known.
        ranges: the number of ranges. By default there are several per shuffle partition, and only
            groups that fill a whole range are split, since a window already distributes the rest.
        sample: keys collected by `build_key_sample_agg` during an earlier write, to avoid a scan.
    """

    def __init__(
        self,
        rows: DataFrame,
        order: Sequence[str],
        group: Sequence[str] = (),
        *,
        spread_by: str | None = None,
        like: DataFrame | None = None,
        size: int | None = None,
        ranges: int | None = None,
        sample: Sequence[Sequence[int]] | None = None,
    ):
        self._group = list(group)
        self._order = list(order)
        self._tie = [*group, *order]
        self._keys = [*self._tie, spread_by] if spread_by else self._tie
        keys = (rows if like is None else like).select(*self._keys)
        if not all(isinstance(key.dataType, IntegralType) for key in keys.schema):
            raise TypeError(
                f"sort keys must be integers, not {keys.schema.simpleString()}"
            )
        self.size = keys.count() if size is None else size
        num_ranges = (
            min(ranges, MAX_RANGES) if ranges else _default_range_count(rows, self.size)
        )
        if sample is None and num_ranges > 1:
            sample = sample_keys(keys, self.size, num_ranges * _SAMPLE_ROWS_PER_RANGE)
        self._cuts = _choose_range_bounds(sample, num_ranges) if sample else []
        if group and not ranges:
            bounds_per_group = Counter(self._prefixes(group))
            self._cuts = [
                bound
                for bound in self._cuts
                if bounds_per_group[bound[: len(group)]] > 1
            ]
        self._spark = rows.sparkSession
        self._cut_table = self._as_table(self._cuts, _KEY_TYPE)
        self.rows = self._with_range(rows)

    def cut_groups(self) -> list[tuple]:
        """Return the groups that may span multiple ranges. Every other group is in one range."""
        return sorted(set(self._prefixes(self._group)))

    def position(self) -> Column:
        """Return each row's 1-based position within its group, like `row_number`."""
        (counts,) = self._carried(F.lit(1))
        offset = self._on_lower_cut(self._group, counts.group_before, counts.kind)
        return F.row_number().over(self._window()) + offset.otherwise(0)

    def rank(self) -> Column:
        """Return one plus the number of strictly earlier rows in the group, like `rank`."""
        (counts,) = self._carried(F.lit(1))
        offset = self._on_lower_cut(self._group, counts.group_before, counts.kind)
        tie_offset = self._on_lower_cut(self._tie, counts.ties_before, counts.kind)
        return (
            F.rank().over(self._window())
            + offset.otherwise(0)
            - tie_offset.otherwise(0)
        )

    def running_sums(self, *values: Column) -> list[Column]:
        """Return each value's running sum in the group, including ties. Values must be non-null."""
        return [
            F.sum(value).over(self._window())
            + self._on_lower_cut(self._group, sums.group_before, sums.kind).otherwise(0)
            + self._on_upper_cut(self._tie, sums.ties_after, sums.kind).otherwise(0)
            for value, sums in zip(values, self._carried(*values))
        ]

    def running_max(self, value: Column) -> Column:
        """Return the running maximum of a non-negative value in the group. Rows must not tie."""
        (maxima,) = self._carried(value, aggregate=F.max, combine=max)
        previous_max = self._on_lower_cut(self._group, maxima.group_before, maxima.kind)
        return F.greatest(F.max(value).over(self._window()), previous_max)

    def lags(self, columns: Sequence[str], max_lag: int = 1) -> dict[str, list[Column]]:
        """Return lags 1 to `max_lag` of each column within the group. Columns must be non-null."""
        window = self._window()
        carryover = self._latest_before_range(F.struct(*columns), max_lag)
        row_num = F.row_number().over(window) if max_lag > 1 else F.lit(1)

        def lag(name: str, offset: int) -> Column:
            return F.coalesce(
                F.lag(name, offset).over(window),
                F.get(carryover, offset - row_num)[name],
            )

        return {
            name: [lag(name, offset) for offset in range(1, max_lag + 1)]
            for name in columns
        }

    def last_known(self, column: str) -> Column:
        """Forward-fill a column with its latest non-null value in the group, including this row."""
        window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        carryover = F.get(self._latest_before_range(F.col(column), 1), 0)
        return F.coalesce(F.last(column, ignorenulls=True).over(window), carryover)

    def rows_at(self, first: int, last: int) -> DataFrame:
        """Return the rows at positions `first` to `last`, inclusive, of an ungrouped ordering.

        Only the ranges that contain them are sorted.
        """
        (counts,) = self._carried(F.lit(1))
        offsets, rows = counts.group_before, self.rows
        first_range, last_range = (
            max(bisect_left(offsets, pos) - 1, 0) for pos in (first, last)
        )
        if first_range > 0:
            rows = rows.where(
                _key_to_array(self._keys) > _key_to_array(self._cuts[first_range - 1])
            )
        if last_range < len(self._cuts):
            rows = rows.where(
                _key_to_array(self._keys) <= _key_to_array(self._cuts[last_range])
            )
        position = self._by_range(offsets, counts.kind) + F.row_number().over(
            self._window()
        )
        numbered = rows.withColumn("_position", position)
        return numbered.where(F.col("_position").between(first, last)).drop(
            "_position", RANGE_COLUMN
        )

    def _with_range(self, rows: DataFrame) -> DataFrame:
        """Assign each row's range by binary search over the boundaries, one projection per step.

        Comparing keys as arrays keeps the generated code small enough for the JVM to compile. Do
        not filter on the result: Spark would inline the steps, doubling the filter size with each.
        """
        rows = rows.withColumns(
            {"_key": _key_to_array(self._keys), RANGE_COLUMN: F.lit(0)}
        )
        for level in reversed(range(len(self._cuts).bit_length())):
            is_above = F.col("_key") > F.get(
                self._cut_table, F.expr(f"{RANGE_COLUMN} | {2**level - 1}")
            )
            range_id = F.when(
                is_above, F.expr(f"{RANGE_COLUMN} | {2**level}")
            ).otherwise(F.col(RANGE_COLUMN))
            rows = rows.withColumn(RANGE_COLUMN, range_id)
        return rows.drop("_key")

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._group, RANGE_COLUMN).orderBy(*self._order)

    def _matches_cut(self, keys: Sequence[str], *, upper: bool) -> Column:
        """Check whether the row's leading `keys` match its range's lower or upper boundary."""
        if not keys:
            return F.lit(True)
        bound = F.get(
            self._cut_table, F.col(RANGE_COLUMN) if upper else F.col(RANGE_COLUMN) - 1
        )
        return _key_to_array(keys).eqNullSafe(F.slice(bound, 1, len(keys)))

    def _on_lower_cut(
        self, keys: Sequence[str], values: Sequence, dtype: DataType
    ) -> Column:
        return self._on_cut(keys, values, dtype, upper=False)

    def _on_upper_cut(
        self, keys: Sequence[str], values: Sequence, dtype: DataType
    ) -> Column:
        return self._on_cut(keys, values, dtype, upper=True)

    def _on_cut(
        self, keys: Sequence[str], values: Sequence, dtype: DataType, upper: bool
    ) -> Column:
        if not any(values):
            return F.when(F.lit(False), F.lit(None).cast(dtype))
        return F.when(
            self._matches_cut(keys, upper=upper), self._by_range(values, dtype)
        )

    def _by_range(self, values: Sequence, dtype: DataType) -> Column:
        """Look up the value for the row's range."""
        return F.get(self._as_table(values, dtype), RANGE_COLUMN)

    def _as_table(self, values: Sequence, dtype: DataType) -> Column:
        """Return up to `MAX_RANGES` values as an array, using a scalar subquery, not literals."""
        if not values:
            return F.lit(None).cast(ArrayType(dtype))
        table = pa.table(
            {"by_range": pa.array([values], to_arrow_type(ArrayType(dtype)))}
        )
        return self._spark.createDataFrame(table).scalar()

    def _prefixes(self, keys: Sequence[str]) -> list[tuple]:
        return [bound[: len(keys)] for bound in self._cuts]

    def _rows_near_cuts(self) -> DataFrame:
        """Return the rows that can affect another range: those in groups on a range boundary."""
        if not self._group or not self._cuts:
            return self.rows
        leading_col = self._group[0]
        boundary_keys = sorted({bound[0] for bound in self._cuts})
        if len(boundary_keys) <= _MAX_LISTED_GROUPS:
            return self.rows.where(
                f"{leading_col} IN ({', '.join(map(str, boundary_keys))})"
            )
        table = self._spark.createDataFrame(pa.table({leading_col: boundary_keys}))
        return self.rows.join(F.broadcast(table), leading_col, "left_semi")

    def _carried(
        self,
        *values: Column,
        aggregate: Callable = F.sum,
        combine: Callable = operator.add,
    ) -> list[_RangeOffsets]:
        """Aggregate each value at the range boundaries and propagate the results across ranges."""
        splits_ties = self._keys != self._tie
        boundary_flags = {
            "last_group": self._matches_cut(self._group, upper=True),
            "last_tie": self._matches_cut(self._tie, upper=True) & splits_ties,
            "first_tie": self._matches_cut(self._tie, upper=False) & splits_ties,
        }
        summary = (
            self._rows_near_cuts()
            .withColumns(boundary_flags)
            .groupBy(RANGE_COLUMN, *boundary_flags)
        )
        summary = summary.agg(F.struct(*map(aggregate, values)).alias("sums"))
        summary_rows = summary.collect() if self._cuts else []

        def get_totals(flag_col: str, index: int) -> list:
            sums = [0] * (len(self._cuts) + 1)
            for row in summary_rows:
                if row[flag_col]:
                    sums[row[RANGE_COLUMN]] = combine(
                        sums[row[RANGE_COLUMN]], row.sums[index]
                    )
            return sums

        groups = self._prefixes(self._group)
        ties = self._prefixes(self._tie)
        return [
            _RangeOffsets(
                field.dataType,
                group_before=_compute_range_offsets(
                    get_totals("last_group", index), groups, combine
                ),
                ties_before=_compute_range_offsets(
                    get_totals("last_tie", index), ties, combine
                ),
                ties_after=_compute_range_offsets(
                    get_totals("first_tie", index)[::-1], ties[::-1], combine
                )[::-1],
            )
            for index, field in enumerate(summary.schema["sums"].dataType)
        ]

    def _latest_before_range(self, value: Column, limit: int) -> Column:
        """Return the group's last `limit` non-null values from earlier ranges, latest first."""
        desc_window = Window.partitionBy(RANGE_COLUMN).orderBy(*map(F.desc, self._keys))
        row_num = F.row_number().over(desc_window).alias("_place")
        non_null = self._rows_near_cuts().where(value.isNotNull())
        numbered = non_null.select(
            RANGE_COLUMN, *self._group, value.alias("_value"), row_num
        )
        last_rows = (
            numbered.where(F.col("_place") <= limit).collect() if self._cuts else []
        )
        tails = defaultdict(list)
        for row in sorted(last_rows, key=lambda row: row["_place"]):
            group = tuple(row[name] for name in self._group)
            tails[row[RANGE_COLUMN], group].append(row.asDict(recursive=True)["_value"])

        groups = self._prefixes(self._group)
        carryover: list[list] = [[]]
        for index, group in enumerate(groups):
            previous = carryover[-1] if index and group == groups[index - 1] else []
            carryover.append((tails[index, group] + previous)[:limit])
        return self._on_lower_cut(
            self._group, carryover, ArrayType(numbered.schema["_value"].dataType)
        )


def build_key_sample_agg(staged: DataFrame, *keys: str) -> Column:
    """Build an aggregate sampling distinct keys for a `RangePartitionedOrder` with default ranges.

    It can be applied to any DataFrame with no more rows than `staged`. Sampling is hash-based, so
    task retries add no extra keys.
    """
    size = row_count(staged)
    sample_size = _default_range_count(staged, size) * _SAMPLE_ROWS_PER_RANGE
    is_sampled = F.pmod(F.xxhash64(*keys), F.lit(max(size, 1))) < sample_size
    return F.collect_set(F.when(is_sampled, _key_to_array(keys)))


def assign_ids(
    rows: DataFrame, order: Sequence[str], id_col: str, *, start: int = 1
) -> DataFrame:
    """Assign consecutive ids in the given order, regardless of how the rows are partitioned."""
    ordering = RangePartitionedOrder(rows, order)
    return ordering.rows.withColumn(id_col, ordering.position() + (start - 1)).drop(
        RANGE_COLUMN
    )


def trailing_sums(
    rows: DataFrame,
    group: Sequence[str],
    time_col: str,
    id_col: str,
    lookbacks: Mapping[str, int],
    output_filter: str = "true",
) -> DataFrame:
    """Sum columns over a sliding time window within each group.

    Returns each row's `group`, `time_col` and `id_col`, plus the sum of each column in `lookbacks`
    over the group's rows with a time in (time - lookback, time]. Rows that fail the SQL predicate
    `output_filter` contribute to the sums but are excluded from the result.

    Each value is added at its row's time and subtracted when it leaves the window, so a single
    running sum gives every result, and the cost does not depend on the number of rows per window.
    """

    def build_events(
        source: DataFrame, delay: int, predicate: str, deltas: Mapping[str, str]
    ) -> DataFrame:
        values = (f"{deltas.get(name, 0)} AS {name}" for name in lookbacks)
        event_time = f"{time_col} + {delay} AS {time_col}"
        return source.selectExpr(
            *group, event_time, id_col, f"{predicate} AS _wanted", *values
        )

    timeline = build_events(rows, 0, output_filter, {name: name for name in lookbacks})
    for name, lookback in lookbacks.items():
        expiries = build_events(
            rows.where(f"{name} != 0"), lookback, "false", {name: f"-{name}"}
        )
        timeline = timeline.unionByName(expiries)
    ordering = RangePartitionedOrder(timeline, [time_col], group, spread_by=id_col)
    sums = ordering.running_sums(*map(F.col, lookbacks))
    return (
        ordering.rows.withColumns(dict(zip(lookbacks, sums)))
        .where("_wanted")
        .drop("_wanted", RANGE_COLUMN)
    )


def _default_range_count(rows: DataFrame, size: int) -> int:
    target_count = max(
        get_shuffle_partitions(rows) * _RANGES_PER_PARTITION, size // ROWS_PER_TASK
    )
    return min(target_count, math.isqrt(size), MAX_RANGES)


def _choose_range_bounds(sample: Sequence[Sequence[int]], ranges: int) -> list[tuple]:
    """Return the sorted, inclusive upper bounds of all ranges except the last."""
    keys = sorted(map(tuple, sample))
    return sorted({keys[len(keys) * i // ranges] for i in range(1, ranges)})


def _compute_range_offsets(
    sums: Sequence, boundary_groups: Sequence[tuple], combine: Callable
) -> list:
    """For each range, return the total over earlier ranges of the group on its lower boundary."""
    offsets = [0]
    for index, group in enumerate(boundary_groups):
        previous = offsets[-1] if index and group == boundary_groups[index - 1] else 0
        offsets.append(combine(sums[index], previous))
    return offsets


def _key_to_array(key: Sequence[str | int]) -> Column:
    parts = ", ".join(f"bigint({part})" for part in key)
    return F.expr(f"array({parts})")
