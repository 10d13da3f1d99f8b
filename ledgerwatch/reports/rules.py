"""Backtest the fraud rules on historical transfers and reconcile them with the fraud log.

The single-rule reports return `(txn_id, reason)` for every stored transfer that the rule would
flag under the current limits and statuses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions import rules
from ledgerwatch.functions.money import CENT, coalesce_zero
from ledgerwatch.functions.rules import DEFAULT_LIMITS, Limits
from ledgerwatch.operators.screening import with_payment_method, with_sender_status
from ledgerwatch.schema import MONEY, SENDER
from ledgerwatch.sources.books import LedgerSource, open_ledger


def rule_upi_limit(
    spark: SparkSession, source: LedgerSource, *, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return UPI transfers above the UPI limit."""
    return _find_rule_hits(
        _load_transfers_with_methods(spark, source), rules.UPI_REASON, limits
    )


def rule_card_limit(
    spark: SparkSession, source: LedgerSource, *, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return credit and debit card transfers above the card limit."""
    return _find_rule_hits(
        _load_transfers_with_methods(spark, source), rules.CARD_REASON, limits
    )


def rule_net_banking_limit(
    spark: SparkSession, source: LedgerSource, *, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return net banking transfers above the net banking limit."""
    return _find_rule_hits(
        _load_transfers_with_methods(spark, source), rules.NET_BANKING_REASON, limits
    )


def rule_wallet_limit(
    spark: SparkSession, source: LedgerSource, *, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return wallet transfers above the wallet limit."""
    return _find_rule_hits(
        _load_transfers_with_methods(spark, source), rules.WALLET_REASON, limits
    )


def rule_blocked_sender(spark: SparkSession, source: LedgerSource) -> DataFrame:
    """Return transfers sent from a currently blocked account."""
    ledger = open_ledger(spark, source)
    transfers = with_sender_status(
        ledger.transfers, ledger.accounts, "inner", spread_by="txn_id"
    )
    return _find_rule_hits(transfers, rules.BLOCKED_SENDER_REASON)


def rule_inactive_method(spark: SparkSession, source: LedgerSource) -> DataFrame:
    """Return transfers made with a currently inactive payment method."""
    return _find_rule_hits(
        _load_transfers_with_methods(spark, source), rules.INACTIVE_METHOD_REASON
    )


def fraud_log_reconciliation(
    spark: SparkSession, source: LedgerSource, *, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Find amount-rule flags that are MISSING, REPEATED or UNFOUNDED in the fraud log.

    The two status-based rules cannot be audited because statuses change over time.
    """
    ledger = open_ledger(spark, source)
    amount_rules = rules.amount_rules(limits)
    candidates = ledger.with_method_type(
        ledger.transfers.filter(F.col("amount") > limits.lowest())
    )
    expected = candidates.select(
        "txn_id", F.coalesce(*rules.rule_reason_columns(amount_rules)).alias("reason")
    )
    all_flags = expected.withColumn("logged", F.lit(False)).unionByName(
        ledger.fraud_log.selectExpr("txn_id", "reason", "true AS logged")
    )
    finding = (
        F.when(F.bool_and("logged"), "UNFOUNDED")
        .when(F.count_if("logged") == 0, "MISSING")
        .when(F.count_if("logged") > 1, "REPEATED")
    )
    return (
        all_flags.filter(F.col("reason").isin([rule.reason for rule in amount_rules]))
        .groupBy("txn_id", "reason")
        .agg(F.count_if("logged").alias("logged_count"), finding.alias("finding"))
        .filter("finding IS NOT NULL")
    )


def rule_limit_backtest(
    spark: SparkSession,
    source: LedgerSource,
    *,
    limits: Limits = DEFAULT_LIMITS,
    percents: Sequence[int] = (50, 75, 100, 150, 200),
) -> DataFrame:
    """Backtest the amount rules on the full history, scaling each limit by `percents`.

    Returns one row per method type and limit percentage, including those with no hits.
    """
    ledger = open_ledger(spark, source)

    def explode_scenarios(df: DataFrame) -> DataFrame:
        exploded = df.withColumn("limit_percent", F.explode(F.lit(list(percents))))
        scaled_limit = F.floor(
            limits.of_method_type() * (F.col("limit_percent") * CENT), 2
        )
        return exploded.withColumn("amount_limit", scaled_limit.cast(MONEY))

    candidates = ledger.transfers.filter(
        F.col("amount") >= limits.lowest() * min(percents) // 100
    )
    per_sender = (
        explode_scenarios(ledger.with_method_type(candidates))
        .filter("amount > amount_limit")
        .groupBy("method_type", "limit_percent", SENDER)
        .agg(F.count("*").alias("caught"), F.sum("amount").alias("caught_amount"))
    )
    per_scenario = per_sender.groupBy("method_type", "limit_percent").agg(
        F.sum("caught").alias("txn_count"),
        F.sum("caught_amount").alias("total_amount"),
        F.count("*").alias("sender_count"),
        F.count_if(F.col("caught") > 1).alias("repeat_senders"),
    )
    method_types = [
        name for limit in limits.in_rule_order() for name in limit.method_types
    ]
    all_scenarios = explode_scenarios(
        spark.tvf.explode(F.lit(method_types)).toDF("method_type")
    )
    results = all_scenarios.join(per_scenario, ["method_type", "limit_percent"], "left")
    return results.fillna(0).withColumn("total_amount", coalesce_zero("total_amount"))


def _load_transfers_with_methods(
    spark: SparkSession, source: LedgerSource
) -> DataFrame:
    ledger = open_ledger(spark, source)
    return with_payment_method(
        ledger.transfers, ledger.methods, "inner", spread_by="txn_id"
    )


def _find_rule_hits(
    transfers: DataFrame, reason: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    condition = dict(rules.standard_rules(limits))[reason]
    return transfers.filter(condition).select("txn_id", F.lit(reason).alias("reason"))
