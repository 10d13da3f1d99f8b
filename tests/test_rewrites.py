"""Tests that appends and upserts preserve table layout and only touch affected partitions."""

from __future__ import annotations

from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerwatch import Books, Output, open_ledger
from ledgerwatch.plans import appending
from ledgerwatch.plans.verdicts import record_verdicts
from ledgerwatch.schema import ACCOUNTS, TRANSFERS
from ledgerwatch.sources import rewrites
from ledgerwatch.sources.books import append_rows, build_replace_write
from ledgerwatch.sources.layouts import PartitionLayout
from ledgerwatch.sources.output import APPEND, OVERWRITE, REPLACE, TableWrite
from ledgerwatch.sources.rewrites import choose_bucket_layout, build_upsert_write
from tests.builders import (
    account,
    make_arrow_table,
    at,
    make_flag,
    make_method,
    transfer,
)
from tests.compare import assert_same_rows
from tests.faults import stopped_before_commit, unreadable

SECONDS_PER_DAY = 86_400


def change(output: Output, updates_df, **options) -> None:
    layout = choose_bucket_layout(output, "totals", "id")
    output.publish(
        "change",
        lambda: [
            build_upsert_write(output, "totals", layout, updates_df, ["id"], **options)
        ],
    )


def count_files_by_partition(df) -> Counter:
    return Counter(Path(path).parent.name.partition("=")[2] for path in df.inputFiles())


def test_upsert_replaces_rows_by_key_including_null_keys(spark, output_dir):
    output, expected = Output(spark, output_dir), {}
    for version, keys in enumerate(
        [[None, *range(19)], [1], [None, 1], [None, 20], [], [20]]
    ):
        updates_df = spark.createDataFrame(
            [(key, version) for key in keys], "id long, version long"
        )
        change(output, updates_df)
        expected.update(dict.fromkeys(keys, version))
        stored_df = Output(spark, output_dir).read("totals")
        assert_same_rows(stored_df, expected.items())
        assert len(output.commits[-1].parts["totals"].partitions) <= len(keys)
        assert set(count_files_by_partition(stored_df).values()) == {1}


def test_upsert_can_delete_keys_and_empty_a_partition(spark, output_dir):
    output = Output(spark, output_dir)
    output.once("first", lambda: [TableWrite("totals", REPLACE, spark.range(3))])
    change(output, spark.range(2, 4).selectExpr("id", "id = 2 AS gone"), gone="gone")
    assert_same_rows(output.read("totals"), [(0,), (1,), (3,)])
    change(output, spark.range(4).selectExpr("id", "true AS gone"), gone="gone")
    assert output.read("totals").collect() == []


def test_bucket_count_doubles_when_target_size_is_exceeded(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(rewrites, "BUCKET_BYTES", 2200)
    output = Output(spark, output_dir)
    for row_count in (5000, 1):
        change(output, spark.range(row_count))
    assert [commit.parts["totals"].layout.buckets for commit in output.commits] == [
        8,
        16,
    ]
    assert output.read("totals").count() == 5000


def test_rejects_writes_incompatible_with_layout(spark, output_dir):
    output = Output(spark, output_dir)
    df = spark.range(50)
    change(output, df)
    for write, expected_error in (
        (
            TableWrite("totals", APPEND, df, PartitionLayout.hashed("id", 4)),
            "has the layout",
        ),
        (
            TableWrite("totals", OVERWRITE, df, partitions=["bucket=0"]),
            "not overwritten",
        ),
    ):
        with pytest.raises(ValueError, match=expected_error):
            output.once("broken", lambda: [write])
    assert Output(spark, output_dir).read("totals").count() == 50


def test_append_and_replace_preserve_account_bucketing(spark, make_input, output_dir):
    books = Books(spark, make_input(accounts=map(account, range(40))), output_dir)
    accounts_df = books.ledger().accounts
    new_account_df = spark.sql("SELECT 77 AS account_id")
    books.once(
        "change",
        lambda: [books.change_rows(ACCOUNTS, accounts_df, accounts_df.balance > 0)],
    )
    books.once("replace", lambda: [build_replace_write(ACCOUNTS, accounts_df)])
    books.once("append", lambda: [append_rows(ACCOUNTS, new_account_df)])
    bucket_df = books.accounts_in(
        new_account_df.agg(books.buckets_of("account_id")).first()[0]
    )
    assert bucket_df.filter("account_id = 77").count() == 1 and bucket_df.count() < 15


def test_file_count_per_date_depends_on_size_not_input_partitioning(
    spark, empty_dir, output_dir, no_broadcast
):
    rows = [
        transfer(key, seconds=max(key % 1000 - 997, 0) * SECONDS_PER_DAY)
        for key in range(30_000, 0, -1)
    ]
    repartitioned_df = spark.createDataFrame(
        make_arrow_table(TRANSFERS, rows)
    ).repartition(12)
    books = Books(spark, empty_dir, output_dir)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    try:
        books.once("append", lambda: [append_rows(TRANSFERS, repartitioned_df)])
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    file_counts = count_files_by_partition(books.read("transfers"))
    assert 1 < file_counts.pop("2025-03-03") < 12 and file_counts == {
        "2025-03-04": 1,
        "2025-03-05": 1,
    }
    for path in Path(output_dir).rglob("*.parquet"):
        txn_ids = pq.read_table(path)["txn_id"].to_pylist()
        assert txn_ids == sorted(txn_ids)


def test_append_writes_only_date_partitions_with_new_rows(
    spark, make_input, output_dir
):
    incoming = [
        transfer(7, amount=200_000, seconds=-400 * SECONDS_PER_DAY),
        transfer(8),
        transfer(2, amount=1),
    ]
    input_dir = make_input(
        accounts=[account(1), account(2)],
        payment_methods=[make_method(1)],
        transfers=[
            transfer(1),
            transfer(2, seconds=SECONDS_PER_DAY),
            transfer(3, amount=-4, seconds=None),
        ],
        fraud_log=[make_flag(5, 3, seconds=None, status=None)],
        incoming_transfers=[(i, *row) for i, row in enumerate(incoming)],
    )
    with stopped_before_commit(2):
        appending.append_rows(spark, input_dir, output_dir)
    files_before = set(open_ledger(spark, output_dir).transfers.inputFiles())
    late_date = date(2024, 1, 28)
    monday = date(2025, 3, 3)
    tuesday = date(2025, 3, 4)
    assert_same_rows(
        appending.append_rows(spark, input_dir, output_dir),
        [
            ("transfers", late_date, 1, 1, 7, 200_000, None),
            ("transfers", monday, 2, 1, 8, 20, None),
            ("transfers", tuesday, 1, 0, 2, 10, None),
            ("transfers", None, 1, 0, 3, -4, None),
            ("fraud_log", late_date, 1, 1, 6, None, 1),
            ("fraud_log", None, 1, 0, 5, None, 0),
        ],
    )
    stored_df = Output(spark, output_dir).read("transfers", dated=True)
    assert (
        len(files_before) == 3 and len(set(stored_df.inputFiles()) - files_before) == 2
    )
    with unreadable(
        path for path in stored_df.inputFiles() if f"={monday}" not in path
    ):
        assert_same_rows(
            stored_df.filter(stored_df.txn_date == monday).select("txn_id"),
            [(1,), (8,)],
        )


def test_verdicts_rewrite_only_date_partitions_with_status_changes(
    spark, make_input, output_dir
):
    offsets = [0, SECONDS_PER_DAY, SECONDS_PER_DAY, 2 * SECONDS_PER_DAY, None]
    input_dir = make_input(
        accounts=[account(1)],
        transfers=[transfer(1)],
        fraud_log=[
            make_flag(key, 1, seconds=seconds) for key, seconds in enumerate(offsets)
        ],
    )
    record_verdicts(spark, input_dir, output_dir)
    statuses = {1: "Cleared", 3: "Pending", 4: "Confirmed"}
    verdicts = [(key, key, status, at(0)) for key, status in statuses.items()]
    record_verdicts(spark, make_input(case_verdicts=verdicts), output_dir)

    parts = Output(spark, output_dir).commits[-1].parts
    assert [name[11:21] for name in parts["fraud_log"].partitions] == [
        "2025-03-04",
        "__HIVE_DEF",
    ]
    assert (parts["fraud_log"].rows, parts["accounts"].rows) == (3, 0)
    expected = [
        make_flag(n, 1, seconds=offsets[n], status=statuses.get(n, "Pending"))
        for n in range(5)
    ]
    assert_same_rows(open_ledger(spark, output_dir).fraud_log, expected)
