"""Enrich transfers with account and payment method data, and apply the fraud rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.rules import Rule, count_triggered_rules, rule_reason_columns
from ledgerwatch.operators.joins import lookup
from ledgerwatch.operators.ordering import RangePartitionedOrder
from ledgerwatch.schema import PENDING, RECEIVER, SENDER


def with_sender_status(
    rows: DataFrame, accounts: DataFrame, how: str, **lookup_kwargs
) -> DataFrame:
    """Add the sender's `account_status`. Extra keyword arguments are passed to `lookup`."""
    senders = accounts.selectExpr(f"account_id AS {SENDER}", "account_status")
    return lookup(rows, senders, SENDER, how, **lookup_kwargs)


def with_payment_method(
    rows: DataFrame, methods: DataFrame, how: str, **lookup_kwargs
) -> DataFrame:
    """Add `method_type`, `payment_status` and `method_known`, passing extra kwargs to `lookup`."""
    method_lookup = methods.selectExpr(
        "payment_id", "method_type", "payment_status", "true AS method_known"
    )
    return lookup(rows, method_lookup, "payment_id", how, **lookup_kwargs)


def with_screening_columns(
    rows: DataFrame,
    accounts: DataFrame,
    methods: DataFrame,
    *,
    row_id: str,
    account_columns: Sequence[str] = (),
    like: DataFrame | None = None,
) -> DataFrame:
    """Add the columns needed to validate and screen raw transfers, preserving every row.

    These are the rule inputs, plus `sender_known`, `receiver_known` and `method_known`, which are
    true if matched, else null. Each of `account_columns` is added as `sender_*` and `receiver_*`.
    """
    lookup_kwargs = {"spread_by": row_id, "like": rows if like is None else like}
    for side, join_key, unprefixed_columns in (
        ("sender", SENDER, ["account_status"]),
        ("receiver", RECEIVER, []),
    ):
        prefixed_columns = (f"{name} AS {side}_{name}" for name in account_columns)
        party = accounts.selectExpr(
            f"account_id AS {join_key}",
            f"true AS {side}_known",
            *unprefixed_columns,
            *prefixed_columns,
        )
        rows = lookup(rows, party, join_key, **lookup_kwargs)
    return with_payment_method(rows, methods, "left", **lookup_kwargs)


def get_flagged_with_running_count(
    transfers: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return flagged transfers with `flag_count` and its running total `flags_so_far`."""
    flagged = transfers.withColumn("flag_count", count_triggered_rules(rules)).filter(
        "flag_count > 0"
    )
    ordering = RangePartitionedOrder(flagged, ["txn_id"])
    return ordering.rows.withColumn(
        "flags_so_far", *ordering.running_sums(F.col("flag_count"))
    )


def build_fraud_log_entries(
    flagged: DataFrame, rules: Sequence[Rule], last_fraud_id: int
) -> DataFrame:
    """Build one pending fraud log row per triggered rule, using the transfer's timestamp.

    IDs start after `last_fraud_id` and are ordered by the transfers' `flags_so_far`, then by rule.
    """
    exploded_reasons = F.posexplode(
        F.array_compact(F.array(*rule_reason_columns(rules)))
    ).alias("place", "reason")
    first_id = F.col("flags_so_far") - F.col("flag_count") + (last_fraud_id + 1)
    entries = flagged.filter("flag_count > 0").select("*", exploded_reasons)
    return entries.select(
        (first_id + F.col("place")).alias("fraud_id"),
        "txn_id",
        "reason",
        F.col("txn_time").alias("fraud_time"),
        F.lit(PENDING).alias("case_status"),
    )
