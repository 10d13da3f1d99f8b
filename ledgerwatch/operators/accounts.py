"""Lookups and updates for the accounts table. Updates return the full updated table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.constraints import empty_text_as_null, row_checks
from ledgerwatch.functions.money import MAX_AMOUNT, total
from ledgerwatch.schema import (
    ACCOUNT_CHANGES,
    ACCOUNTS,
    BLOCKED,
    MONEY,
    RECEIVER,
    SENDER,
)

MAX_FLAGS = 1


class UnknownAccountError(LookupError):
    """Raised when a balance is requested for an account that does not exist."""


def get_account_balances(
    accounts: DataFrame, ids: DataFrame, *, strict: bool = True
) -> DataFrame:
    """Return `(account_id, balance, found)` for each distinct non-null `account_id` in `ids`.

    Raises `UnknownAccountError` for an unknown account unless `strict` is False.
    """
    requested_ids = ids.select("account_id").dropna().distinct()
    existing = accounts.selectExpr("account_id", "balance", "true AS found")
    balances = requested_ids.join(existing, "account_id", "left").fillna(False, "found")
    if strict and (unknown := balances.filter("NOT found").first()):
        raise UnknownAccountError(f"account {unknown.account_id} does not exist")
    return balances


def money_flows(transfers: DataFrame) -> DataFrame:
    """Aggregate debits, credits, sent transfer count and latest send time per `account_id`.

    A self-transfer counts as both a debit and a credit. `transfers` may be a streaming DataFrame.
    """
    entries = transfers.selectExpr(
        f"stack(2, {SENDER}, amount, NULL, txn_time, {RECEIVER}, NULL, amount, NULL)"
        " AS (account_id, debit, credit, sent_at)"
    )
    return entries.groupBy("account_id").agg(
        total("debit").alias("total_debit"),
        total("credit").alias("total_credit"),
        F.count("debit").alias("sent_count"),
        F.max("sent_at").alias("last_txn"),
    )


def apply_transfers(accounts: DataFrame, transfers: DataFrame) -> DataFrame:
    """Apply settled transfers to balances. Null balances stay null; overflow raises an error."""
    net = money_flows(transfers).selectExpr(
        "account_id", "total_credit - total_debit AS net"
    )
    return _apply_net_amount(accounts.join(net, "account_id", "left"))


def block_repeat_offenders(
    accounts: DataFrame, flagged_senders: DataFrame, max_flags: int = MAX_FLAGS
) -> DataFrame:
    """Block every account with more than `max_flags` flags as a sender. Never unblocks accounts.

    Adds `flag_count`, `blocked_by_sweep`, and `already_blocked` (the status before the sweep).
    """
    flags = flagged_senders.selectExpr(f"{SENDER} AS account_id", "flag_count")
    return _block_over_flag_limit(accounts.join(flags, "account_id", "left"), max_flags)


def aggregate_account_deltas(transfers: DataFrame, prior_flags: DataFrame) -> DataFrame:
    """Aggregate the transfers' `net` and `new_flags`, and the total `flag_count`, per `account_id`.

    Every row of both inputs must have a sender and a `flag_count`. Uses a single shuffle.
    """
    deltas = transfers.selectExpr(
        f"stack(2, {SENDER}, -amount, bigint(flag_count), {RECEIVER}, amount, 0L)"
        " AS (account_id, net, new_flags)"
    )
    prior = prior_flags.selectExpr(
        f"{SENDER} AS account_id", "0L AS new_flags", "flag_count"
    )
    entries = deltas.unionByName(prior, allowMissingColumns=True).fillna(
        0, "flag_count"
    )
    return entries.groupBy("account_id").agg(
        total("net").alias("net"),
        F.sum("new_flags").alias("new_flags"),
        F.sum(F.col("flag_count") + F.col("new_flags")).alias("flag_count"),
    )


def apply_account_deltas(
    accounts: DataFrame, deltas: DataFrame, max_flags: int = MAX_FLAGS
) -> DataFrame:
    """Apply the output of `aggregate_account_deltas` to accounts in a single join.

    Equivalent to `apply_transfers` followed by `block_repeat_offenders`.
    """
    joined = accounts.join(deltas.drop("new_flags"), "account_id", "left")
    return _block_over_flag_limit(_apply_net_amount(joined), max_flags)


def blocking(condition: Column) -> dict[str, Column]:
    """Return columns that block accounts matching `condition` and mark those already blocked."""
    status = F.col("account_status")
    return {
        "account_status": F.when(condition, BLOCKED).otherwise(status),
        "already_blocked": status.eqNullSafe(BLOCKED),
    }


def validate_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate changes and add `outcome`: why the whole change is rejected, or null if valid."""
    rejections = (F.when(check.broken, check.outcome) for check in row_checks(ACCOUNTS))
    return changes.distinct().withColumn("outcome", F.coalesce(*rejections))


def apply_changes(
    accounts: DataFrame, changes: DataFrame, applied_changes: DataFrame | None = None
) -> DataFrame:
    """Merge valid, deduplicated changes into accounts.

    Balance and status each take the latest value provided, by `change_time` and then `change_id`.
    A late-arriving change therefore never overwrites a newer one in `applied_changes`, and
    replaying an applied change is a no-op. Changes to unknown accounts are ignored.
    """
    update_cols = ("balance", "account_status")
    all_changes = changes.withColumn("is_new", F.lit(True))
    if applied_changes is not None:
        all_changes = all_changes.unionByName(applied_changes, allowMissingColumns=True)

    def get_latest_value(name: str) -> Column:
        order = F.struct("change_time", "change_id", F.isnull("is_new"))
        sort_key = F.when(F.isnotnull(name), order)
        return F.max_by(F.when(F.col("is_new"), F.col(name)), sort_key).alias(
            f"new_{name}"
        )

    per_account = all_changes.withColumns(empty_text_as_null(ACCOUNT_CHANGES)).groupBy(
        "account_id"
    )
    updates = per_account.agg(*map(get_latest_value, update_cols))
    return (
        accounts.join(updates, "account_id", "left")
        .withColumns({name: F.coalesce(f"new_{name}", name) for name in update_cols})
        .select(*ACCOUNTS.columns)
    )


def _apply_net_amount(accounts: DataFrame) -> DataFrame:
    new_balance = F.col("balance") + F.zeroifnull("net")
    overflow = F.raise_error(
        F.format_string("the balance of account %d overflows", "account_id")
    )
    checked = F.when(F.abs(new_balance) > MAX_AMOUNT, overflow).otherwise(
        new_balance.cast(MONEY)
    )
    return accounts.withColumn("balance", checked).drop("net")


def _block_over_flag_limit(accounts: DataFrame, max_flags: int) -> DataFrame:
    exceeds_limit = F.col("flag_count") > max_flags
    with_counts = accounts.fillna(0, "flag_count")
    return with_counts.withColumns(
        {"blocked_by_sweep": exceeds_limit, **blocking(exceeds_limit)}
    )
