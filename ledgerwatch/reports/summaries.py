"""Wide summary tables that combine multiple metrics per account and per day."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.money import coalesce_zero, total
from ledgerwatch.functions.times import is_on_dates, utc_date
from ledgerwatch.operators.joins import repartition_by_size, lookup
from ledgerwatch.reports.activity import (
    MICRO_AMOUNT,
    MICRO_TRANSFERS,
    repeated_amount_senders,
)
from ledgerwatch.reports.risk import risk_points
from ledgerwatch.schema import RECEIVER, SENDER
from ledgerwatch.sources.books import LedgerSource, open_ledger
from ledgerwatch.sources.staging import stage


def account_profiles(spark: SparkSession, source: LedgerSource) -> DataFrame:
    """Summarize the owner, cash flow and risk signals of every account, even without transfers."""
    ledger = open_ledger(spark, source)
    transfers = ledger.transfers
    sent = stage(
        ledger.marked_transfers.groupBy(SENDER).agg(
            F.count("*").alias("sent_count"),
            F.sum("amount").alias("total_debit"),
            F.max("txn_time").alias("last_txn"),
            F.sum("flag_count").alias("flag_count"),
            F.sum(risk_points()).alias("risk_score"),
            (F.count_if(F.col("amount") < MICRO_AMOUNT) > MICRO_TRANSFERS).alias(
                "micro_sender"
            ),
        )
    )
    suspects = sent.filter("flag_count > 0").selectExpr(
        f"{SENDER} AS {RECEIVER}", "true AS suspect"
    )
    account_pairs = transfers.select(SENDER, RECEIVER).distinct()
    payee_stats = (
        lookup(account_pairs, suspects, RECEIVER, spread_by=SENDER, like=transfers)
        .groupBy(SENDER)
        .agg(
            F.count("*").alias("receiver_count"),
            F.bool_or("suspect").alias("pays_flagged"),
        )
    )
    repeats = repeated_amount_senders(spark, ledger).selectExpr(
        SENDER, "true AS repeats_amount"
    )
    sender_stats = sent.join(payee_stats, SENDER).join(
        repeats.distinct(), SENDER, "left"
    )
    received = transfers.groupBy(RECEIVER).agg(F.sum("amount").alias("total_credit"))
    user_names = ledger.users.select("user_id", "name")
    profiles = (
        lookup(ledger.accounts, user_names, "user_id", spread_by="account_id")
        .join(
            sender_stats.withColumnRenamed(SENDER, "account_id"), "account_id", "left"
        )
        .join(received.withColumnRenamed(RECEIVER, "account_id"), "account_id", "left")
    )

    zero_fill_cols = ["sent_count", "receiver_count", "flag_count", "risk_score"]
    return (
        profiles.fillna(0, zero_fill_cols)
        .fillna(False)
        .withColumns(
            {name: coalesce_zero(name) for name in ("total_debit", "total_credit")}
        )
        .select(
            *("account_id", "name", "balance", "account_status"),
            *(
                "sent_count",
                "receiver_count",
                "total_debit",
                "total_credit",
                "last_txn",
            ),
            *(
                "flag_count",
                "risk_score",
                "micro_sender",
                "repeats_amount",
                "pays_flagged",
            ),
        )
    )


def daily_figures(
    spark: SparkSession, source: LedgerSource, *, dates: Sequence[date] = ()
) -> DataFrame:
    """Aggregate volume and fraud metrics by day and method type, plus daily totals (null type).

    Covers `dates`, or the full history if empty. Transfers without a timestamp are grouped under a
    null date. Transfers are pre-aggregated by day, sender and type in size-bounded partitions.
    Counting those rows gives the distinct sender count, so no task has to hold a full set of
    senders in memory.
    """
    ledger = open_ledger(spark, source)
    date_filter = is_on_dates("txn_time", dates) if dates else F.lit(True)
    txns = ledger.marked_transfers.filter(date_filter)
    row_count = ledger.transfers.filter(date_filter).count()
    enriched = ledger.with_method_type(txns).withColumn(
        "txn_date", utc_date("txn_time")
    )
    is_flagged = F.col("flag_count") > 0
    # Duplicate each transfer after the shuffle: one row for its type and one for the daily total.
    exploded = (
        repartition_by_size(enriched, 2 * row_count, "txn_date", SENDER)
        .withColumn("whole_day", F.expr("explode(array(false, true))"))
        .withColumn("method_type", F.expr("if(whole_day, NULL, method_type)"))
    )
    group_keys = "txn_date", "method_type", "whole_day"
    per_sender = exploded.groupBy(*group_keys, SENDER).agg(
        F.count("*").alias("txn_count"),
        F.sum("amount").alias("total_amount"),
        F.count_if(is_flagged).alias("flagged_count"),
        F.sum(F.when(is_flagged, F.col("amount"))).alias("flagged_amount"),
        F.sum("flag_count").alias("flag_count"),
    )
    daily_metrics = per_sender.groupBy(*group_keys).agg(
        F.sum("txn_count").alias("txn_count"),
        total("total_amount").alias("total_amount"),
        F.count(SENDER).alias("sender_count"),
        F.sum("flagged_count").alias("flagged_count"),
        total("flagged_amount").alias("flagged_amount"),
        F.sum("flag_count").alias("flag_count"),
    )
    return daily_metrics.drop("whole_day")
