"""Accounts table maintenance: keyed updates, the fraud blocking sweep and balance lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.operators.accounts import (
    MAX_FLAGS,
    apply_changes,
    get_account_balances,
    block_repeat_offenders,
    validate_changes,
)
from ledgerwatch.schema import ACCOUNT_CHANGES, ACCOUNTS, SENDER, TRANSFER_REQUESTS
from ledgerwatch.sources.books import (
    Books,
    open_ledger,
    build_quarantine_write,
    build_replace_write,
)
from ledgerwatch.sources.output import APPEND, REPLACE, TableWrite
from ledgerwatch.sources.staging import stage
from ledgerwatch.sources.tables import digest, read_table

APPLIED_CHANGES = "applied_changes"
CHANGE_COUNTS = "change_counts"
SWEPT_ACCOUNTS = "swept_accounts"
SWEPT_FLAGS = "swept_flag_counts"


def update_accounts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    delivery_id: str | None = None,
) -> DataFrame:
    """Merge incoming balance and status changes into accounts, keeping the latest values.

    Changes that violate a constraint are quarantined. Those applied by an earlier delivery are
    skipped, since reapplying a balance would undo any intervening transfers. Returns every account
    with the number of this delivery's changes applied to it, in this run or an earlier one.
    """
    books = Books(spark, input_dir, output_dir)
    changes = read_table(spark, input_dir, ACCOUNT_CHANGES)

    def build_writes() -> list[TableWrite]:
        validated = stage(validate_changes(changes))
        valid_changes = validated.filter("outcome IS NULL").drop("outcome")
        updated = apply_changes(
            books.ledger().accounts, valid_changes, books.read_if_any(APPLIED_CHANGES)
        )
        counts = valid_changes.groupBy("account_id").agg(
            F.count("*").alias("changes_applied")
        )
        return [
            build_replace_write(ACCOUNTS, updated),
            TableWrite(CHANGE_COUNTS, REPLACE, counts),
            TableWrite(
                APPLIED_CHANGES,
                APPEND,
                books.unpublished(APPLIED_CHANGES, valid_changes, "change_id"),
            ),
            build_quarantine_write(
                ACCOUNT_CHANGES,
                validated.filter("outcome IS NOT NULL"),
                unless_in=books,
            ),
        ]

    step = books.once(f"update {delivery_id or digest(changes)}", build_writes)
    accounts, counts = (
        books.written_by(step, name) for name in (ACCOUNTS.name, CHANGE_COUNTS)
    )
    return accounts.join(counts, "account_id", "left").fillna(0, "changes_applied")


def block_fraud_accounts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    max_flags: int = MAX_FLAGS,
) -> DataFrame:
    """Block every account with more than `max_flags` flags as a sender across all history.

    Affected accounts are written to the `swept_accounts` table. The sweep is idempotent.
    Returns every account with its flag count and whether the sweep blocks it.
    """
    books = Books(spark, input_dir, output_dir)
    step = books.publish("sweep", lambda: build_sweep_writes(books, max_flags))
    accounts, flag_counts = (
        books.written_by(step, name) for name in (ACCOUNTS.name, SWEPT_FLAGS)
    )
    return block_repeat_offenders(accounts, flag_counts, max_flags).drop(
        "already_blocked"
    )


def build_sweep_writes(books: Books, max_flags: int = MAX_FLAGS) -> list[TableWrite]:
    """Build the writes for a blocking sweep over the full fraud log, to be committed atomically."""
    ledger = books.ledger()
    flag_counts = stage(ledger.flagged_senders)
    updated_accounts = block_repeat_offenders(ledger.accounts, flag_counts, max_flags)
    blocked_accounts = updated_accounts.filter("blocked_by_sweep").select(
        "account_id", "flag_count", "already_blocked"
    )
    return [
        build_replace_write(ACCOUNTS, updated_accounts),
        TableWrite(SWEPT_ACCOUNTS, REPLACE, blocked_accounts),
        TableWrite(SWEPT_FLAGS, REPLACE, flag_counts),
    ]


def get_balance(
    spark: SparkSession, input_dir: str, *, strict: bool = False
) -> DataFrame:
    """Return the stored balance of every sender in the transfer requests.

    An unknown account yields a row with `found` false, or fails the job if `strict` is set.
    `register_views` exposes the same lookup as a SQL function.
    """
    requests = read_table(spark, input_dir, TRANSFER_REQUESTS)
    senders = requests.select(F.col(SENDER).alias("account_id"))
    return get_account_balances(
        open_ledger(spark, input_dir).accounts, senders, strict=strict
    )
