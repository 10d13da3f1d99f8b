"""Partition transfers and flags by date, and append only to partitions with new rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.money import total
from ledgerwatch.functions.rules import DEFAULT_LIMITS, Limits, standard_rules
from ledgerwatch.functions.times import utc_date
from ledgerwatch.plans.posting import post_incoming_transfers
from ledgerwatch.schema import FRAUD_LOG, MONEY_TOTAL, PENDING, TRANSFERS, Table
from ledgerwatch.sources.books import Books
from ledgerwatch.sources.tables import read_table


def append_rows(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    limits: Limits = DEFAULT_LIMITS,
    delivery_id: str | None = None,
) -> DataFrame:
    """Partition transfers and the fraud log by UTC date, then post and screen incoming transfers.

    Both tables are written in full only on the first run. Late-arriving rows go to their event
    date's partition, rows without a timestamp go to the null partition, and existing files are never
    modified. Returns control totals per table and date, read back from storage, with `added_rows`
    relative to the opening ledger.
    """
    books = Books(spark, input_dir, output_dir)
    books.once("store by date", lambda: books.own_copies(TRANSFERS, FRAUD_LOG))
    post_incoming_transfers(books, input_dir, standard_rules(limits), delivery_id)
    pending_count = F.count_if(F.col("case_status") == PENDING)
    transfer_totals = _compute_date_totals(
        books, TRANSFERS, total("amount"), F.lit(None)
    )
    return transfer_totals.unionByName(
        _compute_date_totals(books, FRAUD_LOG, F.lit(None), pending_count)
    )


def _compute_date_totals(
    books: Books, table: Table, total_amount: Column, pending_count: Column
) -> DataFrame:
    opening_df = read_table(books.spark, books.opening_ledger, table)
    opening_counts = opening_df.groupBy(
        utc_date(table.time_column).alias("opening_date")
    ).count()
    current_df = books.read(table.name, dated=True).withColumnRenamed(
        table.date_column, "ledger_date"
    )
    current_totals = current_df.groupBy("ledger_date").agg(
        F.count("*").alias("row_count"),
        F.max(table.key).alias("highest_id"),
        total_amount.cast(MONEY_TOTAL).alias("total_amount"),
        pending_count.cast("bigint").alias("pending_count"),
    )
    return current_totals.join(
        opening_counts, F.expr("ledger_date <=> opening_date"), "left"
    ).select(
        F.lit(table.name).alias("table_name"),
        "ledger_date",
        "row_count",
        (F.col("row_count") - F.zeroifnull("count")).alias("added_rows"),
        "highest_id",
        "total_amount",
        "pending_count",
    )
