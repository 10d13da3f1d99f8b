"""Query a ledger through SQL views while it is being updated."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.rules import DEFAULT_LIMITS, Limits, standard_rules
from ledgerwatch.plans.accounts import build_sweep_writes
from ledgerwatch.plans.batches import book_input
from ledgerwatch.reports.views import register_views
from ledgerwatch.schema import TRANSFER_REQUESTS
from ledgerwatch.sources.books import Books
from ledgerwatch.sources.output import APPEND, TableWrite
from ledgerwatch.sources.tables import digest, read_table

ACCOUNT_READINGS = "account_readings"

_READINGS_SQL = """
WITH by_transfer AS (
    SELECT txn_id, count(*) AS flags, sum(amount) AS flagged FROM fraud_transactions GROUP BY txn_id
), by_sender AS (
    SELECT sender_account_id AS account_id, sum(flags) AS flags, sum(flagged) AS flagged
    FROM by_transfer JOIN {transfers} USING (txn_id)
    GROUP BY sender_account_id
)
SELECT account_id,
       get_balance(account_id) AS balance,
       listed IS NOT NULL AS listed_blocked,
       coalesce(flags, 0) AS flag_count,
       CAST(coalesce(flagged, 0) AS DECIMAL(22, 2)) AS flagged_amount
FROM (SELECT account_id FROM account_balances)
LEFT JOIN (SELECT account_id, true AS listed FROM blocked_accounts) USING (account_id)
LEFT JOIN by_sender USING (account_id)
"""


def query_live_ledger(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    limits: Limits = DEFAULT_LIMITS,
    delivery_id: str | None = None,
) -> DataFrame:
    """Settle the requests and run the blocking sweep, snapshotting accounts via SQL at each stage.

    The views and `get_balance` are registered once and reflect subsequent ledger updates. Returns
    snapshots for the OPENING, SETTLED and SWEPT stages. These are persisted in `account_readings`,
    so a rerun returns the original results.
    """
    books = Books(spark, input_dir, output_dir)
    delivery_id = delivery_id or digest(read_table(spark, input_dir, TRANSFER_REQUESTS))
    register_views(spark, books)

    def take_snapshot(stage: str) -> DataFrame:
        def build_writes() -> list[TableWrite]:
            snapshot = spark.sql(_READINGS_SQL, transfers=books.ledger().transfers)
            return [
                TableWrite(
                    ACCOUNT_READINGS,
                    APPEND,
                    snapshot.select(F.lit(stage).alias("stage"), "*"),
                )
            ]

        return books.written_by(
            books.once(f"read {stage} {delivery_id}", build_writes), ACCOUNT_READINGS
        )

    opening_snapshot = take_snapshot("OPENING")
    batch = book_input(
        books, input_dir, standard_rules(limits), delivery_id, sweep=False
    )
    settled_snapshot = take_snapshot("SETTLED")
    books.once(f"sweep after {batch}", lambda: build_sweep_writes(books))
    return reduce(
        DataFrame.unionByName,
        [opening_snapshot, settled_snapshot, take_snapshot("SWEPT")],
    )
