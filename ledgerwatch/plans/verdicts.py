"""Record investigators' verdicts and unblock cleared accounts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.operators.joins import lookup
from ledgerwatch.schema import (
    ACCOUNTS,
    ACTIVE,
    BLOCKED,
    CASE_STATUSES,
    CASE_VERDICTS,
    CLEARED,
    FRAUD_LOG,
    SENDER,
)
from ledgerwatch.sources.books import Books, build_quarantine_write
from ledgerwatch.sources.output import APPEND, REPLACE, TableWrite
from ledgerwatch.sources.staging import stage
from ledgerwatch.sources.tables import digest, read_table

ACCEPTED_VERDICTS = "accepted_verdicts"
UNBLOCKED_ACCOUNTS = "unblocked_accounts"
CASES = "cases"


def record_verdicts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    delivery_id: str | None = None,
) -> DataFrame:
    """Apply the latest verdict to each flag, and unblock senders whose flags are all cleared.

    The latest verdict is chosen across all deliveries, so a late arrival cannot overwrite a newer
    one. Verdicts with an unknown flag or status are quarantined. The fraud log is partitioned by
    date, and once it is in the output directory, only partitions with a status change are rewritten.
    Returns every flag with its status, its sender's status, and whether verdicts unblocked the sender.
    """
    books = Books(spark, input_dir, output_dir)
    verdicts = read_table(spark, input_dir, CASE_VERDICTS)
    step = f"verdicts {delivery_id or digest(verdicts)}"
    return books.written_by(
        books.once(step, partial(_build_verdict_writes, books, verdicts)), CASES
    )


def _build_verdict_writes(books: Books, verdicts: DataFrame) -> list[TableWrite]:
    ledger = books.ledger()
    validated = stage(_validate_verdicts(verdicts, ledger.fraud_log))
    accepted = validated.filter("outcome IS NULL").select(*CASE_VERDICTS.columns)
    prior_verdicts = books.read_if_any(ACCEPTED_VERDICTS)
    flags = _apply_verdicts(
        ledger.fraud_log,
        accepted if prior_verdicts is None else accepted.unionByName(prior_verdicts),
    )
    senders = ledger.transfers.select("txn_id", SENDER)
    flags = stage(
        lookup(flags, senders, "txn_id", spread_by="fraud_id", like=ledger.fraud_log)
    )

    all_cleared = F.bool_and(F.col("case_status").eqNullSafe(CLEARED)).alias("cleared")
    by_sender = flags.groupBy(F.col(SENDER).alias("account_id")).agg(all_cleared)
    should_unblock = (
        F.col("cleared") & (F.col("account_status") == BLOCKED)
    ).eqNullSafe(True)
    new_status = F.when(should_unblock, ACTIVE).otherwise(F.col("account_status"))
    accounts = ledger.accounts.join(by_sender, "account_id", "left")
    accounts = stage(
        accounts.withColumns(
            {"unblocked": should_unblock, "account_status": new_status}
        )
    )
    unblocked = accounts.filter("unblocked").select("account_id")

    def build_incremental_append(table_name: str, df: DataFrame) -> TableWrite:
        return TableWrite(
            table_name, APPEND, books.unpublished(table_name, df, df.columns[0])
        )

    return [
        books.change_rows(FRAUD_LOG, flags, F.col("rejudged")),
        books.change_rows(ACCOUNTS, accounts, F.col("unblocked")),
        build_incremental_append(ACCEPTED_VERDICTS, accepted),
        build_incremental_append(UNBLOCKED_ACCOUNTS, unblocked),
        build_quarantine_write(
            CASE_VERDICTS, validated.filter("outcome IS NOT NULL"), unless_in=books
        ),
        TableWrite(
            CASES,
            REPLACE,
            _build_cases(flags, accounts, books.read_if_any(UNBLOCKED_ACCOUNTS)),
        ),
    ]


def _validate_verdicts(verdicts: DataFrame, fraud_log: DataFrame) -> DataFrame:
    """Deduplicate verdicts and add `outcome`: the rejection reason, or null if valid."""
    known_flags = fraud_log.selectExpr("fraud_id", "true AS known")
    joined = lookup(
        verdicts.distinct(),
        known_flags,
        "fraud_id",
        spread_by="verdict_id",
        like=verdicts,
    )
    has_valid_status = F.col("case_status").isin(*CASE_STATUSES).eqNullSafe(True)
    outcome = F.when(F.isnull("known"), "UNKNOWN_FLAG").when(
        ~has_valid_status, "UNKNOWN_STATUS"
    )
    return joined.withColumn("outcome", outcome)


def _apply_verdicts(fraud_log: DataFrame, verdicts: DataFrame) -> DataFrame:
    latest_verdicts = verdicts.groupBy("fraud_id").agg(
        F.max_by("case_status", F.struct("verdict_time", "verdict_id")).alias(
            "verdict"
        ),
        F.max("verdict_time").alias("verdict_time"),
    )
    joined = fraud_log.join(latest_verdicts, "fraud_id", "left")
    new_status = F.coalesce("verdict", "case_status")
    updates = {
        "case_status": new_status,
        "rejudged": ~new_status.eqNullSafe(F.col("case_status")),
    }
    return joined.withColumns(updates).drop("verdict")


def _build_cases(
    flags: DataFrame, accounts: DataFrame, previously_unblocked: DataFrame | None
) -> DataFrame:
    if previously_unblocked is not None:
        unblocked_lookup = previously_unblocked.withColumn("before", F.lit(True))
        is_still_unblocked = (
            F.col("before") & (F.col("account_status") == ACTIVE)
        ).eqNullSafe(True)
        accounts = accounts.join(unblocked_lookup, "account_id", "left")
        accounts = accounts.withColumn(
            "unblocked", F.col("unblocked") | is_still_unblocked
        )
    senders = accounts.selectExpr(
        f"account_id AS {SENDER}", "account_status", "unblocked"
    )
    cases = lookup(flags, senders, SENDER, spread_by="fraud_id").fillna(
        False, "unblocked"
    )
    return cases.select(
        "fraud_id",
        "txn_id",
        "case_status",
        "verdict_time",
        SENDER,
        "account_status",
        "unblocked",
    )
