"""Ledger maintenance: backfill the fraud log and export the ledger as Parquet tables."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.functions.rules import DEFAULT_LIMITS, Limits
from ledgerwatch.operators.ordering import assign_ids
from ledgerwatch.reports.audit import scan_tables
from ledgerwatch.reports.rules import fraud_log_reconciliation
from ledgerwatch.schema import FRAUD_LOG, LEDGER_TABLES, Table
from ledgerwatch.session import run_in_parallel
from ledgerwatch.sources.books import Books, LedgerSource, append_rows, open_ledger
from ledgerwatch.sources.bucketed import write_bucketed
from ledgerwatch.sources.files import Location
from ledgerwatch.sources.layouts import compute_bucket_count
from ledgerwatch.sources.output import TableWrite
from ledgerwatch.sources.staging import output_folder, stage
from ledgerwatch.sources.tables import table_path

EXPORT_BUCKET_BYTES = 1 << 30


def append_missing_flags(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Backfill and return the amount-rule flags that are missing from the fraud log.

    New flags continue the ID sequence in `txn_id` order and use their transfer's timestamp.
    A rerun adds no rows.
    """
    books = Books(spark, input_dir, output_dir)

    def build_writes() -> list[TableWrite]:
        ledger = books.ledger()
        last_id = books.last_id(FRAUD_LOG)
        findings = fraud_log_reconciliation(spark, ledger, limits=limits)
        missing_flags = stage(findings.filter("finding = 'MISSING'"))
        transfer_times = ledger.transfers.selectExpr("txn_id", "txn_time AS fraud_time")
        timestamped_flags = stage(missing_flags.join(transfer_times, "txn_id"))
        flags = assign_ids(timestamped_flags, ["txn_id"], "fraud_id", start=last_id + 1)
        return [append_rows(FRAUD_LOG, flags, after_id=last_id)]

    return books.appended_by(books.publish("repair", build_writes), FRAUD_LOG)


def export_ledger(
    spark: SparkSession,
    source: LedgerSource,
    output_dir: str | None = None,
    *,
    bucket_bytes: int = EXPORT_BUCKET_BYTES,
) -> DataFrame:
    """Export the five ledger tables to a new, self-contained directory and return their profile.

    The export is atomic and works with any Parquet reader. Transfers and flags are bucketed
    identically by `txn_id`, with up to about `bucket_bytes` of transfers per bucket, so reports on
    the export can join them without a shuffle.
    """
    ledger = open_ledger(spark, source)
    target = Location(spark, output_folder(spark, output_dir))
    if target.exists():
        raise FileExistsError(str(target))
    temp_dir = Location(spark, f"{target}.draft-{uuid.uuid4().hex}")
    num_buckets = compute_bucket_count(ledger.transfers, bucket_bytes)

    def write_table(table: Table) -> None:
        df = ledger.table(table)
        path = table_path(str(temp_dir), table)
        if table.bucket_column:
            write_bucketed(df, path, table.bucket_column, num_buckets)
        else:
            df.write.parquet(path)

    run_in_parallel(spark, [partial(write_table, table) for table in LEDGER_TABLES])
    temp_dir.move_to(target)
    return scan_tables(spark, str(target))
