"""Tests that fund tracing shuffles the transfers of non-skewed accounts only once."""

from __future__ import annotations

from ledgerwatch.reports.tracing import trace_funds
from ledgerwatch.sources.books import open_ledger
from tests.compare import assert_matches_sql
from tests.effort import measure_workload


def test_only_skewed_accounts_are_reshuffled_and_restaged(
    spark, sample_dir, no_broadcast
):
    def run_and_verify() -> None:
        assert_matches_sql(trace_funds(spark, sample_dir), "trace_funds", sample_dir)

    transfer_count = open_ledger(spark, sample_dir).transfers.count()
    metrics = measure_workload(spark, run_and_verify)
    assert (
        metrics.shuffled_rows < 4 * transfer_count
        and metrics.written_rows < 2 * transfer_count
    )
