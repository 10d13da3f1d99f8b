"""Account status history (SCD Type 2), with outgoing transfer totals for each period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.money import total
from ledgerwatch.operators.accounts import validate_changes
from ledgerwatch.operators.admission import POSTED, admit_transfers
from ledgerwatch.operators.ordering import RANGE_COLUMN, RangePartitionedOrder
from ledgerwatch.schema import (
    ACCOUNT_CHANGES,
    BLOCKED,
    INCOMING_TRANSFERS,
    SENDER,
    TRANSFERS,
)
from ledgerwatch.session import run_in_parallel
from ledgerwatch.sources.books import open_ledger
from ledgerwatch.sources.output import REPLACE, Output, TableWrite
from ledgerwatch.sources.staging import stage, stage_with_metrics
from ledgerwatch.sources.tables import read_table

STATUS_HISTORY = "account_status_history"
SENT_WHILE_BLOCKED = "sent_while_blocked"

_MIN_TIME_SENTINEL = -(2**62)


def account_status_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each account's status periods, with the count and amount sent in each.

    The first period uses the stored status, and input changes start the later ones. Incoming
    transfers that would be posted are assigned to periods by timestamp, and those sent in a blocked
    period are also written to `sent_while_blocked`. Every run overwrites both tables, so reruns
    never double count.
    """
    output = Output(spark, output_dir)

    def build_writes() -> list[TableWrite]:
        ledger = open_ledger(spark, input_dir)
        changes = read_table(spark, input_dir, ACCOUNT_CHANGES)
        incoming = read_table(spark, input_dir, INCOMING_TRANSFERS)
        period_starts, validated = run_in_parallel(
            spark,
            [
                lambda: stage(_find_period_starts(ledger.accounts, changes)),
                lambda: admit_transfers(
                    incoming, ledger.transfers, ledger.accounts, ledger.methods
                ),
            ],
        )
        timeline = stage(
            _build_status_timeline(
                period_starts, validated.filter(F.col("outcome") == POSTED)
            )
        )
        sent_while_blocked = timeline.filter(
            (F.col("is_transfer") == 1) & (F.col("in_force") == BLOCKED)
        )
        return [
            TableWrite(STATUS_HISTORY, REPLACE, _aggregate_status_periods(timeline)),
            TableWrite(
                SENT_WHILE_BLOCKED,
                REPLACE,
                sent_while_blocked.select(*TRANSFERS.columns, "version"),
            ),
        ]

    return output.written_by(output.publish("history", build_writes), STATUS_HISTORY)


def _find_period_starts(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each account's stored status and later changes, dropping consecutive duplicates."""
    status_changes = (
        validate_changes(changes)
        .filter("outcome IS NULL AND account_status != ''")
        .join(accounts, "account_id", "left_semi")
        .groupBy("account_id", F.col("change_time").alias("valid_from"))
        .agg(F.max_by("account_status", "change_id").alias("account_status"))
    )
    initial_statuses = accounts.select("account_id", "account_status")
    statuses, metrics = stage_with_metrics(
        status_changes.unionByName(
            initial_statuses, allowMissingColumns=True
        ).selectExpr(
            "*",
            f"coalesce(unix_micros(valid_from), {_MIN_TIME_SENTINEL}) AS moment",
            "coalesce(account_status, '') AS in_force",
        )
    )
    ordering = RangePartitionedOrder(
        statuses, ["moment"], ["account_id"], size=metrics["rows"]
    )
    (previous_status,) = ordering.lags(["in_force"])["in_force"]
    lagged = ordering.rows.withColumn("previous", previous_status)
    return lagged.filter("NOT previous <=> in_force").drop("previous", RANGE_COLUMN)


def _build_status_timeline(period_starts: DataFrame, transfers: DataFrame) -> DataFrame:
    """Union period starts and timestamped transfers, adding the as-of `version` and `in_force` status."""
    transfer_events = transfers.filter("txn_time IS NOT NULL").selectExpr(
        *TRANSFERS.columns,
        f"{SENDER} AS account_id",
        "unix_micros(txn_time) AS moment",
        "1 AS is_transfer",
    )
    status_events = period_starts.selectExpr("*", "0 AS is_transfer", "0L AS txn_id")
    events = status_events.unionByName(transfer_events, allowMissingColumns=True)
    ordering = RangePartitionedOrder(
        events, ["moment", "is_transfer", "txn_id"], ["account_id"]
    )
    (version,) = ordering.running_sums(1 - F.col("is_transfer"))
    as_of_columns = {"version": version, "in_force": ordering.last_known("in_force")}
    return ordering.rows.withColumns(as_of_columns).drop("moment", RANGE_COLUMN)


def _aggregate_status_periods(timeline: DataFrame) -> DataFrame:
    period_ends = timeline.filter("is_transfer = 0 AND version > 1").selectExpr(
        "account_id", "version - 1 AS version", "valid_from AS valid_to"
    )
    events = timeline.unionByName(period_ends, allowMissingColumns=True)
    return events.groupBy("account_id", "version").agg(
        *(
            F.max(name).alias(name)
            for name in ("account_status", "valid_from", "valid_to")
        ),
        F.count("amount").alias("sent_count"),
        total("amount").alias("sent_amount"),
    )
