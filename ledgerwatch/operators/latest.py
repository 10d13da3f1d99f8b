"""An as-of join with a range condition that avoids a Cartesian product on hot keys.

An integer range decomposes into O(log n) aligned blocks with power-of-two sizes (dyadic intervals).
A value falls in exactly one block of each size. The latest event with a value in a range is
therefore the latest result of a few plain as-of joins, one per block, which all share one sort.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.joins import lookup
from ledgerwatch.operators.ordering import RangePartitionedOrder
from ledgerwatch.sources.staging import stage, stage_with_metrics

_GRID_CELL_KEYS = ["key", "period", "band"]


def find_latest_in_range(
    probes: DataFrame, events: DataFrame, lookback: int, max_ratio: float
) -> DataFrame:
    """Return `(id, match)` for each matched probe, where `match` is the latest matching event's id.

    A row of `events(id, key, time, value)` matches a row of `probes(id, key, time, low, high)` if
    it has the same key, is strictly earlier by less than `lookback`, and has a value in
    [`low`, `high`]. Ties are broken by highest event id. All columns must be non-null integers,
    values must be positive, and `high` must be at most `max_ratio` times `low`.
    """
    probes, events = _prefilter_by_adjacent_cells(probes, events, lookback, max_ratio)

    def explode_levels(df: DataFrame, max_range_length: str) -> DataFrame:
        levels = f"sequence(0, length(bin(bigint({max_range_length}))) - 1)"
        return df.withColumn("level", F.expr(f"explode({levels})"))

    # Include the block at either end of a range if its parent block would extend past that end.
    start = "shiftright(low - 1, level) + 1"
    end = "shiftright(high + 1, level)"
    boundary_blocks = (
        f"if(({start}) % 2 = 1, {start}, NULL), if({end} % 2 = 1, {end} - 1, NULL)"
    )
    probe_blocks = explode_levels(probes, "high - low + 1").filter(f"{start} < {end}")
    probe_blocks = probe_blocks.withColumn(
        "block", F.expr(f"explode(array_compact(array({boundary_blocks})))")
    )
    event_blocks = explode_levels(events, f"value * {max_ratio - 1}D + 2")
    event_blocks = event_blocks.withColumn("block", F.expr("shiftright(value, level)"))
    columns = "key", "block * 64 + level AS node", "time", "id"
    timeline, metrics = stage_with_metrics(
        probe_blocks.selectExpr(*columns, "0 AS is_event").union(
            event_blocks.selectExpr(*columns, "1")
        )
    )

    timeline = timeline.withColumn(
        "event", F.expr("if(is_event = 1, struct(time, id), NULL)")
    )
    order = ["time", "is_event", "id"]
    ordering = RangePartitionedOrder(
        timeline, order, ["key", "node"], size=metrics["rows"]
    )
    with_latest = ordering.rows.withColumn("latest", ordering.last_known("event"))
    matches = with_latest.filter(f"is_event = 0 AND time - latest.time < {lookback}")
    return matches.groupBy("id").agg(F.max("latest")["id"].alias("match"))


def _prefilter_by_adjacent_cells(
    probes: DataFrame, events: DataFrame, lookback: int, max_ratio: float
) -> tuple[DataFrame, DataFrame]:
    """Drop rows with no candidate match in the same or an adjacent time period and value band."""

    def assign_cells(df: DataFrame, value_col: str) -> DataFrame:
        # Bands are slightly wider than any range, so rounding cannot make a range span three bands.
        band = F.floor(F.ln(value_col) / (math.log(max_ratio) + 1e-9))
        period = F.expr(f"(time - pmod(time, {lookback})) div {lookback}")
        return df.withColumns({"period": period, "band": band})

    probes, events = assign_cells(probes, "low"), assign_cells(events, "value")
    offsets = "stack(4, 0, 0, 0, 1, 1, 0, 1, 1) AS (earlier, higher)"
    candidates = probes.select(*_GRID_CELL_KEYS).distinct().selectExpr("*", offsets)
    candidates = candidates.selectExpr(
        "key",
        "period - earlier AS period",
        "band + higher AS band",
        "earlier",
        "higher",
    )
    event_cells = stage(
        candidates.join(events.select(*_GRID_CELL_KEYS).distinct(), _GRID_CELL_KEYS)
    )
    probe_cells = event_cells.selectExpr(
        "key", "period + earlier AS period", "band - higher AS band"
    )
    return tuple(
        lookup(
            df,
            cells.select(*_GRID_CELL_KEYS).distinct(),
            _GRID_CELL_KEYS,
            "left_semi",
            spread_by="id",
        )
        for df, cells in ((probes, probe_cells), (events, event_cells))
    )
