"""Sessionize transfers per sender to detect bursts, including late-arriving transfers.

A *run* is a session: a maximal sequence of one sender's transfers, each less than a set gap after
the previous one. A *burst* is a session of two or more transfers. Spark's session windows need a
watermark, which would drop late rows, so sessions are stored in a table and merged with each
micro-batch.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.money import coalesce_zero, total
from ledgerwatch.functions.times import (
    HOUR,
    to_micros,
    period_index,
    time_range_bounds,
    time_range_aggregates,
    utc_date,
)
from ledgerwatch.operators.joins import repartition_by_size
from ledgerwatch.schema import SENDER, TRANSFERS
from ledgerwatch.sources.layouts import PartitionLayout
from ledgerwatch.sources.output import Output, TableWrite
from ledgerwatch.sources.rewrites import build_upsert_write
from ledgerwatch.sources.staging import stage_with_metrics
from ledgerwatch.streaming.job import DEFAULT_DELIVERIES, StreamJob

RUNS = "transfer_runs"
BURSTS = "transfer_bursts"

_KEY = (SENDER, "burst_start", "burst_end")
_END_DATE_LAYOUT = PartitionLayout("end_date", "burst_end", "burst_end")


def bursts_job(output: Output, gap: timedelta = HOUR) -> StreamJob:
    """Build a job that upserts the sessions and bursts within `gap` of each new transfer.

    Sessions are partitioned by end date, and a micro-batch rewrites only the affected partitions.
    Transfers in the same period of length `gap` always share a session, so they are pre-aggregated
    before the shuffle. Even for a hot sender, the merge then sees at most two rows per period.
    """

    def build_writes(transfers: DataFrame, batch_name: str) -> list[TableWrite]:
        single_txn_sessions = transfers.filter("txn_time IS NOT NULL").selectExpr(
            SENDER,
            "txn_time AS burst_start",
            "txn_time AS burst_end",
            "1L AS txn_count",
            "amount AS total_amount",
        )
        new_sessions = _aggregate_sessions(
            single_txn_sessions.groupBy(
                SENDER, period_index("burst_start", gap).alias("run")
            )
        )
        new_sessions, metrics = stage_with_metrics(
            new_sessions, **time_range_aggregates("burst_start", "burst_end")
        )
        partial_sessions = new_sessions.withColumn("is_new", F.lit(True))
        row_count = metrics["rows"]
        if metrics["rows"] and output.last_change(RUNS):
            runs = output.read(RUNS, dated=True)
            lower_bound, upper_bound = time_range_bounds(metrics, gap)
            in_range = (F.col("burst_end") > lower_bound) & (
                F.col("burst_start") < upper_bound
            )
            runs = runs.filter(
                in_range & (F.col("end_date") >= utc_date(lower_bound))
            ).drop("end_date")
            row_count += runs.count()
            runs = runs.join(new_sessions, SENDER, "left_semi")
            partial_sessions = partial_sessions.unionByName(
                runs.withColumn("is_new", F.lit(False))
            )
        changes = _merge_sessions(
            repartition_by_size(partial_sessions, row_count, SENDER), gap
        )
        runs = build_upsert_write(
            output, RUNS, _END_DATE_LAYOUT, changes, _KEY, gone="swallowed"
        )
        return [
            runs,
            runs._replace(table=BURSTS, rows=runs.rows.filter("txn_count > 1")),
        ]

    return StreamJob(
        "bursts", TRANSFERS, output, build_writes, ordered=False, options=f"gap {gap}"
    )


def stream_transfer_bursts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    gap: timedelta = HOUR,
    deliveries: int = DEFAULT_DELIVERIES,
    delivery_id: str | None = None,
) -> DataFrame:
    """Replay the transfers and return each burst's time range, transfer count and total amount."""
    output = Output(spark, output_dir)
    job = bursts_job(output, gap)
    job.replay(input_dir, deliveries, delivery_id)
    return output.read(BURSTS)


def _merge_sessions(partial_sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge partial sessions that overlap or are less than `gap` apart. Return the sessions with
    new data, plus the stored sessions they supersede, marked for deletion by `swallowed`.
    """
    sender_window = Window.partitionBy(SENDER).orderBy("burst_start")
    max_prior_end = F.max("burst_end").over(
        sender_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_boundary = F.unix_micros("burst_start") - F.unix_micros(
        max_prior_end
    ) >= to_micros(gap)
    session_id = F.count_if("apart").over(sender_window)
    sessionized = partial_sessions.withColumn("apart", is_boundary).withColumn(
        "run", session_id
    )
    session_window = Window.partitionBy(SENDER, "run")
    with_session_stats = sessionized.withColumns(
        {
            "grows": F.bool_or("is_new").over(session_window),
            "run_start": F.min("burst_start").over(session_window),
            "run_end": F.max("burst_end").over(session_window),
            "run_count": F.sum("txn_count").over(session_window),
            "run_amount": coalesce_zero(F.sum("total_amount").over(session_window)),
        }
    )
    # Emit each merged session once, from its first row.
    changes = with_session_stats.filter("grows").selectExpr(
        SENDER,
        """stack(2,
            apart IS NOT FALSE, run_start, run_end, run_count, run_amount, false,
            NOT is_new AND (burst_start != run_start OR burst_end != run_end),
            burst_start, burst_end, txn_count, total_amount, true
        ) AS (listed, burst_start, burst_end, txn_count, total_amount, swallowed)""",
    )
    return changes.filter("listed").drop("listed")


def _aggregate_sessions(grouped: GroupedData) -> DataFrame:
    return grouped.agg(
        F.min("burst_start").alias("burst_start"),
        F.max("burst_end").alias("burst_end"),
        F.sum("txn_count").alias("txn_count"),
        total("total_amount").alias("total_amount"),
    ).drop("run")
