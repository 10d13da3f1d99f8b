"""Tests that task count, not task size, grows with the input, even with one shuffle partition."""

from __future__ import annotations

from collections.abc import Iterator

import pytest

from ledgerwatch.operators import joins
from ledgerwatch.reports.audit import constraint_violations
from ledgerwatch.sources.books import open_ledger
from ledgerwatch.sources.output import Output
from ledgerwatch.streaming.bursts import bursts_job
from tests.compare import assert_matches_sql
from tests.effort import measure_workload


@pytest.fixture
def small_tasks(spark, monkeypatch) -> Iterator[None]:
    """Lower ROWS_PER_TASK so that the 40,000 sample transfers fill 100 tasks."""
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 400, raising=False)
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 1)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def test_runs_are_merged_in_many_tasks(spark, sample_dir, output_dir, small_tasks):
    transfers_df = open_ledger(spark, sample_dir).transfers
    runs_write, _ = bursts_job(Output(spark, output_dir)).writes(transfers_df, "batch")
    assert len(runs_write.rows.inputFiles()) > 50


def test_constraint_audit_distributes_keys_across_tasks(
    spark, sample_dir, small_tasks, monkeypatch
):
    def run_and_verify() -> None:
        violations_df = constraint_violations(spark, sample_dir)
        assert_matches_sql(violations_df, "constraint_violations", sample_dir)

    monkeypatch.setattr(joins, "ROWS_PER_TASK", 5_000)
    assert measure_workload(spark, run_and_verify).task_rows < 10_000
