"""Tests for multi-file and date-partitioned tables."""

from __future__ import annotations

import re
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerwatch import Output, open_ledger
from ledgerwatch.plans.posting import post_transfers
from ledgerwatch.reports.audit import scan_tables
from ledgerwatch.schema import FRAUD_LOG, TRANSFERS
from ledgerwatch.sources.books import BaseLedgerChangedError
from ledgerwatch.streaming.dashboards import stream_account_totals
from tests.builders import make_arrow_table, make_flag, transfer, write_file
from tests.compare import assert_matches_sql
from tests.faults import stopped_before_commit


@pytest.fixture(scope="module")
def partitioned_dir(messy_dir, tmp_path_factory) -> str:
    input_dir = shutil.copytree(
        messy_dir, tmp_path_factory.mktemp("partitioned") / "input"
    )
    for table in (TRANSFERS, FRAUD_LOG):
        path = input_dir / f"{table.name}.parquet"
        arrow_table = pq.read_table(path)
        path.unlink()
        with_date = arrow_table.append_column(
            table.date_column, arrow_table[table.time_column].cast(pa.date32())
        )
        pq.write_to_dataset(with_date, path, [table.date_column])
    return str(input_dir)


def test_multi_file_table_streams_in_place_when_resumed_from_copied_input(
    spark, partitioned_dir, messy_dir, output_dir, tmp_path
):
    with stopped_before_commit(2):
        stream_account_totals(spark, partitioned_dir, output_dir)
    copied_dir = str(shutil.copytree(partitioned_dir, tmp_path / "copy"))
    result = stream_account_totals(spark, copied_dir, output_dir)
    assert_matches_sql(result, "stream_account_totals", messy_dir)
    assert len(Output(spark, output_dir).commits) >= 3
    assert not list(Path(output_dir, "streams").rglob("*.parquet"))


@pytest.mark.parametrize(
    "column, replacement",
    [("amount", None), ("txn_time", None), ("txn_status", None)]
    + [("amount", [1.0]), ("txn_id", ["1"])],
)
def test_detects_schema_mismatch_in_second_file(spark, make_input, column, replacement):
    input_dir = make_input()
    path = Path(input_dir, "transfers.parquet")
    path.unlink()
    write_file(path / "1.parquet", TRANSFERS, [transfer(1, amount="-9999999999.99")])
    write_file(path / "3.parquet", TRANSFERS, [transfer(3, seconds=None)])
    assert scan_tables(spark, input_dir).filter("row_count = 2").count() == len(
        TRANSFERS.columns
    )

    invalid_table = make_arrow_table(TRANSFERS, [transfer(2)]).drop_columns(column)
    if replacement:
        invalid_table = invalid_table.append_column(column, pa.array(replacement))
    pq.write_table(invalid_table, path / "2.parquet")
    with pytest.raises(ValueError, match=rf"transfers\.{column}"):
        scan_tables(spark, input_dir)


def test_rejects_modified_base_ledger(spark, make_input, output_dir):
    input_dir = make_input(
        transfers=[transfer(1)], fraud_log=[make_flag(1, 1), make_flag(2, 1)]
    )
    post_transfers(spark, input_dir, output_dir)
    write_file(Path(input_dir, "fraud_log.parquet"), FRAUD_LOG, [make_flag(1, 1)])
    with pytest.raises(BaseLedgerChangedError, match="fraud_log"):
        open_ledger(spark, output_dir).fraud_log.count()
