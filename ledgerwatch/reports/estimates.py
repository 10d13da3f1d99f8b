"""Approximate aggregations that use mergeable sketches to avoid large shuffles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.times import utc_date
from ledgerwatch.schema import RECEIVER, SENDER
from ledgerwatch.sources.books import LedgerSource, open_ledger

# Log2 of the sketch sizes. The standard errors are 1.6% and 0.8%, respectively.
THETA_BITS = 12
HYPERLOGLOG_BITS = 14


def approx_amount_quantiles(
    spark: SparkSession,
    source: LedgerSource,
    *,
    levels: Sequence[int] = (50, 90, 95, 99),
    accuracy: int = 4000,
) -> DataFrame:
    """Estimate amount percentiles per method type and overall (null `method_type`).

    Each result is an observed amount with a relative rank error of at most 1 / `accuracy`.
    """
    ledger = open_ledger(spark, source)
    percentiles = F.percentile_approx(
        "amount", [level / 100 for level in levels], accuracy
    )
    return (
        ledger.with_method_type(ledger.transfers, "left")
        .rollup("method_type")
        .agg(
            F.grouping("method_type").alias("overall"),
            F.count("*").alias("txn_count"),
            F.map_from_arrays(F.lit(list(levels)), percentiles).alias("by_level"),
        )
        .filter("overall = 1 OR method_type IS NOT NULL")
        .select("*", F.explode("by_level").alias("percentile_level", "amount"))
        .select("method_type", "percentile_level", "txn_count", "amount")
    )


def approx_counterparty_counts(spark: SparkSession, source: LedgerSource) -> DataFrame:
    """Estimate the number of distinct payees and payers for each account with transfers.

    A theta sketch retains the smallest hashes, so it is exact for the many accounts with few
    counterparties, and its estimate is unaffected by duplicates or row order.
    """

    def estimate_distinct(column: str) -> Column:
        return F.theta_sketch_estimate(F.theta_sketch_agg(column, THETA_BITS))

    legs = open_ledger(spark, source).transfers.selectExpr(
        f"stack(2, {SENDER}, {RECEIVER}, NULL, {RECEIVER}, NULL, {SENDER})"
        " AS (account_id, payee, payer)"
    )
    return legs.groupBy("account_id").agg(
        estimate_distinct("payee").alias("receivers_estimate"),
        estimate_distinct("payer").alias("senders_estimate"),
    )


def approx_active_senders(
    spark: SparkSession,
    source: LedgerSource,
    *,
    spans_in_days: Sequence[int] = (1, 7, 30),
) -> DataFrame:
    """Estimate distinct senders over trailing windows for each day with transfers.

    Transfers are scanned once to build daily sketches, which are then merged for each window.
    """
    dated_transfers = open_ledger(spark, source).transfers.filter(
        "txn_time IS NOT NULL"
    )
    sketches = dated_transfers.groupBy(utc_date("txn_time").alias("day")).agg(
        F.count("*").alias("transfers"),
        F.hll_sketch_agg(SENDER, HYPERLOGLOG_BITS).alias("senders"),
    )

    def estimate_senders(days: int) -> Column:
        merged_sketch = F.hll_union_agg(F.when(F.col("age") < days, F.col("senders")))
        return F.hll_sketch_estimate(merged_sketch).alias(f"senders_{days}d")

    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(spans_in_days) - 1)))
        )
        .groupBy(F.date_add("day", "age").alias("txn_date"))
        .agg(
            F.sum(F.when(F.col("age") == 0, F.col("transfers"))).alias("txn_count"),
            *map(estimate_senders, spans_in_days),
        )
        .filter("txn_count IS NOT NULL")
    )
