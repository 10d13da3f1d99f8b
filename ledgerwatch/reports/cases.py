"""Fraud investigation reports: open cases and the outcomes of closed cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.money import cents, percentage
from ledgerwatch.functions.times import DAY, period_index
from ledgerwatch.operators.joins import lookup
from ledgerwatch.operators.ordering import RangePartitionedOrder, assign_ids
from ledgerwatch.schema import (
    CASE_STATUSES,
    CASE_VERDICTS,
    CLEARED,
    CONFIRMED,
    PENDING,
    SENDER,
)
from ledgerwatch.sources.books import LedgerSource, open_ledger
from ledgerwatch.sources.staging import stage
from ledgerwatch.sources.tables import read_table


def pending_case_queue(spark: SparkSession, source: LedgerSource) -> DataFrame:
    """Rank transfers with pending flags by pending flag count, then amount, both descending."""
    ledger = open_ledger(spark, source)
    is_pending = F.col("case_status") == PENDING
    flag_stats = ledger.fraud_log.groupBy("txn_id").agg(
        F.count("*").alias("flag_count"),
        F.count_if(is_pending).alias("pending_flags"),
        F.min(F.when(is_pending, F.col("fraud_time"))).alias("opened_at"),
    )
    transfers = ledger.transfers.select("txn_id", SENDER, "payment_id", "amount")
    flagged = stage(transfers.join(flag_stats, "txn_id"))

    open_cases = flagged.filter("pending_flags > 0").withColumns(
        {"fewer_flags": -F.col("pending_flags"), "less_money": -cents(F.col("amount"))}
    )
    queue = assign_ids(
        open_cases, ["fewer_flags", "less_money", "txn_id"], "queue_position"
    )
    senders = flagged.groupBy(SENDER).agg(F.sum("flag_count").alias("sender_flags"))
    senders = ledger.with_owner(senders, "left").select(SENDER, "name", "sender_flags")
    queue = lookup(queue, senders, SENDER, spread_by="txn_id", like=open_cases)
    return ledger.with_method_type(queue, "left").select(
        "txn_id",
        SENDER,
        F.col("name").alias("sender_name"),
        "method_type",
        "amount",
        "pending_flags",
        "opened_at",
        "sender_flags",
        "queue_position",
    )


def rule_precision(spark: SparkSession, source: LedgerSource) -> DataFrame:
    """Return the percentage of closed cases confirmed as fraud for each flag reason."""
    status = F.col("case_status")
    by_reason = open_ledger(spark, source).fraud_log.groupBy("reason")
    precision = percentage(F.col("confirmed"), F.col("confirmed") + F.col("cleared"))
    return by_reason.agg(
        F.count("*").alias("flag_count"),
        F.count_if(status == CONFIRMED).alias("confirmed"),
        F.count_if(status == CLEARED).alias("cleared"),
    ).withColumn("confirmed_percentage", precision.cast("decimal(5,2)"))


def case_backlog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return end-of-day pending, confirmed and cleared counts, and the oldest pending flag time.

    There is one row per day on which a timestamped flag was raised or received a verdict. A flag is
    pending until its first verdict, regardless of its current status in the fraud log. To avoid a
    row per flag per day, flags are converted to status intervals and identical ones are aggregated.
    """
    events = stage(_load_case_events(spark, input_dir))
    activity = events.groupBy("day").agg(
        F.count_if(F.isnull("verdict_id")), F.count("verdict_id")
    )
    activity = stage(activity.toDF("day", "raised_count", "verdict_count"))
    days = sorted(day for (day,) in activity.select("day").collect())
    intervals = stage(_aggregate_status_intervals(events))

    deltas = intervals.selectExpr(
        "case_status", "stack(2, since, cases, until, -cases) AS (day, n)"
    )
    net_deltas = deltas.groupBy("day").agg(
        *(
            F.expr(f"sum(if(case_status = '{name}', n, 0)) AS {name}")
            for name in CASE_STATUSES
        )
    )
    daily_stats = activity.join(net_deltas, "day", "left").join(
        _find_oldest_pending(intervals, days), "day", "left"
    )
    ordering = RangePartitionedOrder(
        stage(daily_stats.fillna(0)), ["day"], size=len(days)
    )
    running_counts = zip(
        CASE_STATUSES, ordering.running_sums(*map(F.col, CASE_STATUSES))
    )
    return ordering.rows.select(
        F.date_from_unix_date("day").alias("case_date"),
        "raised_count",
        "verdict_count",
        *(count.alias(f"{status.lower()}_count") for status, count in running_counts),
        "oldest_pending",
    )


def _load_case_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load timestamped flags and their verdicts, with the event `day` and effective day `since`."""
    flags = (
        open_ledger(spark, input_dir)
        .fraud_log.select("fraud_id", "fraud_time")
        .dropna()
    )
    raw_verdicts = read_table(spark, input_dir, CASE_VERDICTS)
    verdicts = raw_verdicts.filter(F.col("case_status").isin(*CASE_STATUSES)).distinct()
    verdict_events = lookup(
        verdicts, flags, "fraud_id", "inner", spread_by="verdict_id", like=raw_verdicts
    )
    flag_events = flags.withColumn("case_status", F.lit(PENDING))
    return verdict_events.unionByName(
        flag_events, allowMissingColumns=True
    ).withColumns(
        {
            "day": period_index(F.coalesce("verdict_time", "fraud_time"), DAY).cast(
                "int"
            ),
            "since": period_index(F.greatest("verdict_time", "fraud_time"), DAY).cast(
                "int"
            ),
        }
    )


def _aggregate_status_intervals(events: DataFrame) -> DataFrame:
    """Count `cases` and find the `oldest` flag time per status and day interval `[since, until)`."""
    latest_status = F.max_by(
        "case_status", F.struct("verdict_time", "verdict_id")
    ).alias("case_status")
    daily_statuses = events.groupBy("fraud_id", "fraud_time", "since").agg(
        latest_status
    )
    status_history = F.sort_array(
        F.collect_list(F.struct("since", "case_status"))
    ).alias("steps")
    interval_expr = (
        "struct(step.case_status, step.since, get(steps, n + 1).since AS until)"
    )
    return (
        daily_statuses.groupBy("fraud_id", "fraud_time")
        .agg(status_history)
        .selectExpr(
            "fraud_time", f"inline(transform(steps, (step, n) -> {interval_expr}))"
        )
        .groupBy("case_status", "since", "until")
        .agg(F.count("*").alias("cases"), F.min("fraud_time").alias("oldest"))
    )


def _find_oldest_pending(intervals: DataFrame, days: list[int]) -> DataFrame:
    """Return the oldest pending flag time for each day.

    As in a sparse table, each interval is covered by two blocks of 2^k entries of `days`. Blocks
    are deduplicated before being exploded into days.
    """
    days_array = F.from_json(F.lit(str(days)), "array<int>")
    start_pos = F.array_position(days_array, F.col("since"))
    end_pos = F.coalesce(
        F.array_position(days_array, F.col("until")), F.lit(len(days) + 1)
    )
    block_length = F.call_function(
        "shiftleft", F.lit(1), F.length(F.bin(end_pos - start_pos)) - 1
    )
    block_starts = F.array(start_pos, end_pos - block_length).cast("array<int>")
    return (
        intervals.filter(F.col("case_status") == PENDING)
        .select(
            "oldest",
            block_length.alias("length"),
            F.explode(block_starts).alias("start"),
        )
        .groupBy("start", "length")
        .agg(F.min("oldest").alias("oldest"))
        .select(
            "oldest", F.explode(F.slice(days_array, "start", "length")).alias("day")
        )
        .groupBy("day")
        .agg(F.min("oldest").alias("oldest_pending"))
    )
