"""Streaming ledger jobs that screen transfers and settle requests as they arrive.

A transfer updates two accounts and takes the next ledger-wide ID, which per-key state cannot
express. Each micro-batch therefore runs the batch operators against the published ledger.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.rules import (
    DEFAULT_LIMITS,
    Limits,
    Rule,
    describe_rules,
    standard_rules,
)
from ledgerwatch.operators.ordering import RangePartitionedOrder
from ledgerwatch.plans.batches import (
    BLOCKS,
    OUTCOMES,
    accounts_with_activity,
    batch_writes,
)
from ledgerwatch.plans.posting import build_posting_writes
from ledgerwatch.schema import FRAUD_LOG, INCOMING_TRANSFERS, TRANSFER_REQUESTS
from ledgerwatch.sources.books import Books
from ledgerwatch.sources.output import TableWrite
from ledgerwatch.sources.staging import stage_with_metrics, staging_scope
from ledgerwatch.sources.tables import read_table
from ledgerwatch.streaming.job import BATCH_BYTES, DEFAULT_DELIVERIES, StreamJob


def build_screening_job(books: Books, rules: Sequence[Rule]) -> StreamJob:
    """Build a job that posts and screens transfers, rejecting redelivered ones as duplicates."""

    def build_writes(
        incoming_transfers: DataFrame, batch_name: str
    ) -> list[TableWrite]:
        return build_posting_writes(books, incoming_transfers, rules)

    return StreamJob(
        "screening",
        INCOMING_TRANSFERS,
        books,
        build_writes,
        options=describe_rules(rules),
    )


def build_settlement_job(
    books: Books, rules: Sequence[Rule], *, sweep: bool
) -> StreamJob:
    """Build a settlement and screening job. `sweep` blocks repeat offenders after each batch."""

    def build_writes(requests: DataFrame, batch_name: str) -> list[TableWrite]:
        return batch_writes(books, requests, batch_name, rules, sweep, streamed=True)

    options = f"sweep {sweep}; {describe_rules(rules)}"
    return StreamJob(
        "settlement", TRANSFER_REQUESTS, books, build_writes, options=options
    )


def build_scheduled_sweeps_job(
    books: Books, rules: Sequence[Rule], batch_end_ids: Sequence[int]
) -> StreamJob:
    """Build a settlement job for replays that blocks repeat offenders only after `batch_end_ids`.

    The request IDs must be ascending. Each ends a logical batch of one or more micro-batches.
    """

    def build_writes(requests: DataFrame, micro_batch_name: str) -> list[TableWrite]:
        max_request_id = requests.agg(F.max("request_id")).collect()[0][0]
        batch_name = f"settlement {bisect_left(batch_end_ids, max_request_id):06d}"
        sweep = max_request_id in batch_end_ids or not batch_end_ids
        return batch_writes(books, requests, batch_name, rules, sweep, streamed=True)

    options = f"sweep after {list(batch_end_ids)}; {describe_rules(rules)}"
    return StreamJob(
        "settlement",
        TRANSFER_REQUESTS,
        books,
        build_writes,
        options=options,
        breaks=batch_end_ids,
    )


def stream_detect_fraud(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    limits: Limits = DEFAULT_LIMITS,
    deliveries: int = DEFAULT_DELIVERIES,
    delivery_id: str | None = None,
) -> DataFrame:
    """Screen the incoming transfers as a stream and return all flags raised."""
    books = Books(spark, input_dir, output_dir)
    job = build_screening_job(books, standard_rules(limits))
    job.replay(input_dir, deliveries, delivery_id)
    return books.read(FRAUD_LOG.name).drop("fraud_id")


def stream_process_transfers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    limits: Limits = DEFAULT_LIMITS,
    deliveries: int = DEFAULT_DELIVERIES,
    delivery_id: str | None = None,
) -> DataFrame:
    """Settle and screen requests as a stream; return each one's outcome, `txn_id` and flag count.

    The job blocks no accounts, so the result does not depend on batch boundaries.
    """
    books = Books(spark, input_dir, output_dir)
    job = build_settlement_job(books, standard_rules(limits), sweep=False)
    job.replay(input_dir, deliveries, delivery_id)
    return books.read(OUTCOMES).select("request_id", "outcome", "txn_id", "flag_count")


def stream_process_with_blocking(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    limits: Limits = DEFAULT_LIMITS,
    deliveries: int = DEFAULT_DELIVERIES,
    batch_bytes: int = BATCH_BYTES,
    delivery_id: str | None = None,
) -> DataFrame:
    """Settle and screen requests as a stream, blocking repeat offenders after each batch.

    The requests are split, in order, into `deliveries` equal-sized batches. More batches block
    offenders sooner, and so flag more of their transfers. A batch larger than `batch_bytes` runs as
    several micro-batches, which does not affect the result. Returns each account's final state,
    with the transfers it sent, their flags, and the batch that blocked it (`blocked_after`).
    """
    books = Books(spark, input_dir, output_dir)
    batch_end_ids = _compute_batch_end_ids(
        read_table(spark, input_dir, TRANSFER_REQUESTS), deliveries
    )
    job = build_scheduled_sweeps_job(books, standard_rules(limits), batch_end_ids)
    replace(job, batch_bytes=batch_bytes).replay(input_dir, 1, delivery_id)
    latest_blocks = books.read(BLOCKS).groupBy("account_id").agg({"batch": "max"})
    accounts = accounts_with_activity(books.ledger().accounts, books.read(OUTCOMES))
    return accounts.join(
        latest_blocks.toDF("account_id", "blocked_after"), "account_id", "left"
    )


def _compute_batch_end_ids(requests: DataFrame, num_batches: int) -> list[int]:
    """Return the last request ID of each equal-sized batch, ignoring duplicates and file layout."""
    with staging_scope():
        request_ids, metrics = stage_with_metrics(
            requests.select("request_id").distinct()
        )
        ordering = RangePartitionedOrder(
            request_ids, ["request_id"], size=metrics["rows"]
        )
        end_positions = [
            ordering.size * batch_number // num_batches
            for batch_number in range(1, num_batches + 1)
        ]
        batch_ends = ordering.rows.withColumn("place", ordering.position()).filter(
            F.col("place").isin(end_positions)
        )
        return sorted(row.request_id for row in batch_ends.collect())
