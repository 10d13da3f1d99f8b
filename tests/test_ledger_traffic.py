"""Tests that ledger operations keep shuffle volume and on-disk size low."""

from __future__ import annotations

from pathlib import Path

from ledgerwatch.sources.books import open_ledger
from ledgerwatch.sources.output import REPLACE, Output, TableWrite
from tests.compare import assert_same_rows
from tests.effort import measure_workload


def test_flagged_transfer_lookup_avoids_shuffling_unflagged_rows(
    spark, sample_dir, no_broadcast
):
    ledger = open_ledger(spark, sample_dir)
    flagged_df = ledger.sifted_flagged_transfers()
    assert (
        measure_workload(spark, flagged_df.collect).shuffled_rows
        < ledger.transfers.count() / 4
    )
    assert_same_rows(flagged_df, ledger.flagged_transfers)


def test_published_tables_are_smaller_than_default_parquet(
    spark, sample_dir, output_dir, tmp_path
):
    def get_parquet_size(directory) -> int:
        return sum(file.stat().st_size for file in Path(directory).rglob("*.parquet"))

    transfers = open_ledger(spark, sample_dir).transfers
    output = Output(spark, output_dir)
    output.publish("copy", lambda: [TableWrite("copy", REPLACE, transfers)])
    transfers.write.parquet(str(tmp_path / "default"))
    assert get_parquet_size(output_dir) < 0.8 * get_parquet_size(tmp_path / "default")
    assert_same_rows(output.read("copy"), transfers)
