"""Post externally settled transfers and screen them for fraud on ingestion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.rules import (
    DEFAULT_LIMITS,
    Limits,
    Rule,
    describe_rules,
    count_triggered_rules,
    standard_rules,
)
from ledgerwatch.operators.admission import POSTED, admit_transfers
from ledgerwatch.operators.screening import (
    get_flagged_with_running_count,
    build_fraud_log_entries,
)
from ledgerwatch.schema import FRAUD_LOG, INCOMING_TRANSFERS, TRANSFERS
from ledgerwatch.sources.books import Books, append_rows, build_quarantine_write
from ledgerwatch.sources.output import APPEND, TableWrite
from ledgerwatch.sources.tables import digest, read_table

OUTCOMES = "posting_outcomes"


def post_transfers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    limits: Limits = DEFAULT_LIMITS,
    extra_rules: Sequence[Rule] = (),
    delivery_id: str | None = None,
) -> DataFrame:
    """Append the incoming transfers that satisfy the ledger's constraints, along with their flags.

    Balances are neither checked nor updated, and flagged transfers are still posted. Rejected rows
    are quarantined. Returns each incoming row's outcome and flag count.
    """
    books = Books(spark, input_dir, output_dir)
    step = post_incoming_transfers(
        books, input_dir, [*standard_rules(limits), *extra_rules], delivery_id
    )
    return books.written_by(step, OUTCOMES)


def detect_fraud(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    limits: Limits = DEFAULT_LIMITS,
    extra_rules: Sequence[Rule] = (),
    delivery_id: str | None = None,
) -> DataFrame:
    """Run the fraud rules over the incoming transfers and return the new fraud log entries.

    A flag must reference a posted transfer, so this runs the same step as `post_transfers`.
    Running both on the same output directory posts and flags each transfer only once.
    """
    books = Books(spark, input_dir, output_dir)
    step = post_incoming_transfers(
        books, input_dir, [*standard_rules(limits), *extra_rules], delivery_id
    )
    return books.appended_by(step, FRAUD_LOG)


def build_posting_writes(
    books: Books, incoming: DataFrame, rules: Sequence[Rule]
) -> list[TableWrite]:
    """Build the writes that post a batch of incoming transfers, to be committed atomically."""
    ledger = books.ledger()
    validated = admit_transfers(
        incoming, ledger.transfers, ledger.accounts, ledger.methods
    )
    is_posted = F.col("outcome") == POSTED
    last_fraud_id = books.last_id(FRAUD_LOG)
    flags = build_fraud_log_entries(
        get_flagged_with_running_count(validated.filter(is_posted), rules),
        rules,
        last_fraud_id,
    )
    flag_count = F.when(is_posted, count_triggered_rules(rules)).alias("flag_count")
    return [
        append_rows(TRANSFERS, validated.filter(is_posted)),
        append_rows(FRAUD_LOG, flags, after_id=last_fraud_id),
        build_quarantine_write(INCOMING_TRANSFERS, validated.filter(~is_posted)),
        TableWrite(
            OUTCOMES,
            APPEND,
            validated.select("row_id", "txn_id", "outcome", flag_count),
        ),
    ]


def post_incoming_transfers(
    books: Books, input_dir: str, rules: Sequence[Rule], delivery_id: str | None
) -> str:
    """Post the incoming transfers in `input_dir` unless already posted, and return the step name."""
    incoming = read_table(books.spark, input_dir, INCOMING_TRANSFERS)
    step = f"post {delivery_id or digest(incoming)}"
    return books.once(
        step,
        lambda: build_posting_writes(books, incoming, rules),
        describe_rules(rules),
    )
