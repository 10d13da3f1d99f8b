"""Risk signals not covered by the fraud rules or the standard reports."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.money import total
from ledgerwatch.functions.rules import DEFAULT_LIMITS, Limits
from ledgerwatch.functions.times import DAY, DEFAULT_AS_OF, timestamp_literal
from ledgerwatch.operators.joins import lookup
from ledgerwatch.schema import BLOCKED, RECEIVER, SENDER
from ledgerwatch.sources.books import LedgerSource, open_ledger
from ledgerwatch.sources.staging import stage


def transfers_to_blocked_accounts(
    spark: SparkSession, source: LedgerSource
) -> DataFrame:
    """Return transfers to currently blocked accounts. The fraud rules check only the sender."""
    ledger = open_ledger(spark, source)
    blocked_accounts = ledger.accounts.filter(F.col("account_status") == BLOCKED)
    blocked_receivers = stage(
        blocked_accounts.select(F.col("account_id").alias(RECEIVER))
    )
    matched = lookup(
        ledger.transfers, blocked_receivers, RECEIVER, "left_semi", spread_by="txn_id"
    )
    return matched.select("txn_id", SENDER, RECEIVER, "amount", "txn_time")


def borrowed_method_transfers(spark: SparkSession, source: LedgerSource) -> DataFrame:
    """Return transfers whose payment method and sender account belong to different users.

    Settlement allows these transfers, but they can indicate a stolen card.
    """
    ledger = open_ledger(spark, source)
    owners_by_key = {
        SENDER: ledger.accounts.selectExpr(
            f"account_id AS {SENDER}", "user_id AS account_user_id"
        ),
        "payment_id": ledger.methods.selectExpr(
            "payment_id", "user_id AS method_user_id"
        ),
    }
    transfers = ledger.transfers
    for join_key, owners in owners_by_key.items():
        transfers = lookup(
            transfers, owners, join_key, spread_by="txn_id", like=ledger.transfers
        )
    mismatched = transfers.filter("account_user_id != method_user_id")
    return mismatched.select(
        "txn_id", "payment_id", "account_user_id", "method_user_id", "amount"
    )


def near_limit_senders(
    spark: SparkSession,
    source: LedgerSource,
    *,
    limits: Limits = DEFAULT_LIMITS,
    share: Decimal = Decimal("0.9"),
    more_than: int = 1,
) -> DataFrame:
    """Find senders that repeatedly pay at or just below a method's limit (possible structuring)."""
    ledger = open_ledger(spark, source)
    amount = F.col("amount")
    limit = limits.of_method_type()
    candidates = ledger.transfers.filter(amount > limits.lowest() * share)
    return (
        ledger.with_method_type(candidates)
        .filter((amount > limit * share) & (amount <= limit))
        .groupBy(SENDER, "method_type")
        .agg(F.count("*").alias("txn_count"), total("amount").alias("total_amount"))
        .filter(F.col("txn_count") > more_than)
    )


def rising_frequency_senders(
    spark: SparkSession,
    source: LedgerSource,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    period: timedelta = 7 * DAY,
) -> DataFrame:
    """Find senders whose transfer count strictly increased over the 3 periods before `as_of`."""

    def is_since(periods_ago: int) -> Column:
        return F.col("txn_time") >= timestamp_literal(as_of - periods_ago * period)

    aliases = {3: "first_count", 2: "second_count", 1: "third_count"}
    return (
        open_ledger(spark, source)
        .transfers.filter(is_since(3) & ~is_since(0))
        .groupBy(SENDER)
        .agg(
            *(
                F.count_if(is_since(n) & ~is_since(n - 1)).alias(name)
                for n, name in aliases.items()
            )
        )
        .filter("first_count < second_count AND second_count < third_count")
    )


def many_flagged_counterparties(
    spark: SparkSession, source: LedgerSource, *, more_than: int = 2
) -> DataFrame:
    """Find senders that paid multiple flagged senders other than themselves, with the total paid."""
    ledger = open_ledger(spark, source)
    suspects = ledger.flagged_senders.select(F.col(SENDER).alias(RECEIVER))
    non_self_transfers = ledger.transfers.filter(f"{SENDER} != {RECEIVER}")
    return (
        lookup(non_self_transfers, suspects, RECEIVER, "left_semi", spread_by="txn_id")
        .groupBy(SENDER)
        .agg(
            F.count_distinct(RECEIVER).alias("suspect_count"),
            total("amount").alias("total_paid"),
        )
        .filter(F.col("suspect_count") > more_than)
    )
