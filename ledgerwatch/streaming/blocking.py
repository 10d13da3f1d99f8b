"""Block an account as soon as it exceeds the fraud flag limit, without waiting for a batch run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.operators.accounts import MAX_FLAGS, blocking
from ledgerwatch.operators.history import within_keys_of
from ledgerwatch.operators.joins import lookup
from ledgerwatch.schema import ACCOUNTS, FRAUD_LOG, SENDER
from ledgerwatch.sources.books import Books
from ledgerwatch.sources.output import APPEND, TableWrite
from ledgerwatch.sources.staging import stage, stage_with_metrics
from ledgerwatch.streaming.job import DEFAULT_DELIVERIES, StreamJob

BLOCK_NOTICES = "block_notices"
FIRST_FLAGS = "first_flags"


def build_blocking_job(books: Books, max_flags: int = MAX_FLAGS) -> StreamJob:
    """Build a job that streams the fraud log and blocks accounts with more than `max_flags` flags.

    The log must arrive in `fraud_id` order. The state table `first_flags` stores each account's
    flags up to and including the one that triggers the block. Counts never expire, but state is
    bounded at `max_flags + 1` rows per account.
    """

    def build_writes(flags_df: DataFrame, batch_id: str) -> list[TableWrite]:
        transfers_df = within_keys_of(flags_df, books.ledger().transfers, "txn_id")
        senders_df = transfers_df.selectExpr("txn_id", f"{SENDER} AS account_id")
        flags_df = lookup(flags_df, senders_df, "txn_id", "inner", spread_by="fraud_id")
        flags_df = flags_df.selectExpr(
            "account_id", "fraud_id", "fraud_time", "true AS is_new"
        )
        if books.last_change(FIRST_FLAGS):
            flags_df = stage(flags_df)
            flagged_ids_df = flags_df.select("account_id").distinct()
            prior_flags_df = books.read(FIRST_FLAGS).join(
                flagged_ids_df, "account_id", "left_semi"
            )
            flags_df = flags_df.unionByName(
                prior_flags_df.withColumn("is_new", F.lit(False))
            )
        flag_rank = F.row_number().over(
            Window.partitionBy("account_id").orderBy("is_new", "fraud_id")
        )
        ranked_df = flags_df.withColumn("place", flag_rank).filter(
            F.col("place") <= max_flags + 1
        )
        buckets = books.buckets_of("account_id")
        ranked_df, metrics = stage_with_metrics(
            ranked_df.filter("is_new"), buckets=buckets
        )

        triggering_flags_df = ranked_df.filter(F.col("place") > max_flags)
        should_block = F.isnotnull("fraud_id")
        accounts_df = books.accounts_in(metrics["buckets"]).join(
            triggering_flags_df, "account_id", "left"
        )
        accounts_df = accounts_df.withColumns(blocking(should_block))
        notices_df = accounts_df.filter(should_block).selectExpr(
            "account_id", "fraud_id", "fraud_time AS blocked_at", "already_blocked"
        )
        return [
            TableWrite(
                FIRST_FLAGS,
                APPEND,
                ranked_df.select("account_id", "fraud_id", "fraud_time"),
            ),
            TableWrite(BLOCK_NOTICES, APPEND, notices_df),
            books.change_rows(ACCOUNTS, accounts_df, should_block),
        ]

    return StreamJob(
        "blocking", FRAUD_LOG, books, build_writes, options=f"max_flags {max_flags}"
    )


def stream_block_accounts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    max_flags: int = MAX_FLAGS,
    deliveries: int = DEFAULT_DELIVERIES,
    delivery_id: str | None = None,
) -> DataFrame:
    """Replay the fraud log and return one notice per blocked account, with the triggering flag."""
    books = Books(spark, input_dir, output_dir)
    job = build_blocking_job(books, max_flags)
    job.replay(input_dir, deliveries, delivery_id)
    return books.read(BLOCK_NOTICES)
