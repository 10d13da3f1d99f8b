"""Running totals for dashboards. Each micro-batch rewrites only the affected partitions.

There is no watermark, so late rows are always counted. State grows with the number of accounts
or hours, not with the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.money import total
from ledgerwatch.functions.times import truncate_to_utc_hour
from ledgerwatch.operators.accounts import money_flows
from ledgerwatch.operators.history import within_keys_of
from ledgerwatch.operators.joins import lookup
from ledgerwatch.schema import FRAUD_LOG, MONEY_TOTAL, TRANSFERS
from ledgerwatch.sources.books import open_ledger
from ledgerwatch.sources.layouts import PartitionLayout
from ledgerwatch.sources.output import OVERWRITE, Output, TableWrite
from ledgerwatch.sources.rewrites import choose_bucket_layout, build_upsert_write
from ledgerwatch.sources.staging import stage_with_metrics
from ledgerwatch.streaming.job import DEFAULT_DELIVERIES, StreamJob

HOURLY_FLAGS = "hourly_flags"
ACCOUNT_TOTALS = "account_totals"

# Daily partitions would create small files: only 24 rows per reason, regardless of ledger size.
_MONTHLY_LAYOUT = PartitionLayout(
    "flag_month", "hour_start", "hour_start", monthly=True
)


def build_fraud_monitor_job(output: Output, transfers: DataFrame) -> StreamJob:
    """Build a job that aggregates the count and amount of timestamped flags by hour and reason.

    A join on the stream itself cannot be salted, so each micro-batch looks up its amounts and
    merges its totals into the published ones. Only the transfers and months it references are read.
    """
    group_keys = ["hour_start", "reason"]

    def aggregate_flags(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_keys).agg(
            F.sum("flag_count").alias("flag_count"),
            total("flagged_amount").alias("flagged_amount"),
        )

    def build_writes(flags: DataFrame, batch_name: str) -> list[TableWrite]:
        timestamped_flags = flags.filter("fraud_time IS NOT NULL")
        amounts = within_keys_of(timestamped_flags, transfers, "txn_id").select(
            "txn_id", "amount"
        )
        enriched_flags = lookup(
            timestamped_flags, amounts, "txn_id", "inner", spread_by="fraud_id"
        ).select(
            truncate_to_utc_hour("fraud_time").alias("hour_start"),
            "reason",
            F.lit(1).alias("flag_count"),
            F.col("amount").alias("flagged_amount"),
        )
        hourly_totals, metrics = stage_with_metrics(
            aggregate_flags(enriched_flags),
            months=_MONTHLY_LAYOUT.partitions_of("hour_start"),
        )
        if output.last_change(HOURLY_FLAGS):
            hourly_totals = aggregate_flags(
                hourly_totals.unionByName(output.read(HOURLY_FLAGS, metrics["months"]))
            )
        return [
            TableWrite(
                HOURLY_FLAGS,
                OVERWRITE,
                hourly_totals,
                _MONTHLY_LAYOUT,
                metrics["months"],
            )
        ]

    return StreamJob("fraud_monitor", FRAUD_LOG, output, build_writes, ordered=False)


def account_totals_job(output: Output) -> StreamJob:
    """Build a job that maintains each account's total debits, total credits and net outflow.

    Totals are kept in Spark's state store, so a micro-batch updates only the accounts it contains.
    """

    def build_writes(updated_accounts: DataFrame, batch_name: str) -> list[TableWrite]:
        net_outflow = (
            (F.col("total_debit") - F.col("total_credit"))
            .cast(MONEY_TOTAL)
            .alias("net_outflow")
        )
        totals = updated_accounts.select(
            "account_id",
            "total_debit",
            "total_credit",
            net_outflow,
            "sent_count",
            "last_txn",
        )
        bucket_layout = choose_bucket_layout(output, ACCOUNT_TOTALS, "account_id")
        return [
            build_upsert_write(
                output, ACCOUNT_TOTALS, bucket_layout, totals, ["account_id"]
            )
        ]

    return StreamJob(
        "account_totals", TRANSFERS, output, build_writes, money_flows, ordered=False
    )


def stream_fraud_monitor(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    deliveries: int = DEFAULT_DELIVERIES,
    delivery_id: str | None = None,
) -> DataFrame:
    """Replay the fraud log and return the hourly flag counts and amounts per reason."""
    output = Output(spark, output_dir)
    job = build_fraud_monitor_job(output, open_ledger(spark, input_dir).transfers)
    job.replay(input_dir, deliveries, delivery_id)
    return output.read(HOURLY_FLAGS)


def stream_account_totals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    deliveries: int = DEFAULT_DELIVERIES,
    delivery_id: str | None = None,
) -> DataFrame:
    """Replay the transfers and return totals for every account that sent or received one."""
    output = Output(spark, output_dir)
    job = account_totals_job(output)
    job.replay(input_dir, deliveries, delivery_id)
    return output.read(ACCOUNT_TOTALS)
