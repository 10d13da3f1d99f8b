"""Tests for key-range pruning: a batch scans only the history ranges that contain its keys."""

from __future__ import annotations

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerwatch import Books
from ledgerwatch.functions.rules import standard_rules
from ledgerwatch.operators import history
from ledgerwatch.operators.history import compute_key_ranges, within_keys_of
from ledgerwatch.plans.posting import OUTCOMES
from ledgerwatch.schema import INCOMING_TRANSFERS, TRANSFERS
from ledgerwatch.sources.staging import stage
from ledgerwatch.streaming.transfers import build_screening_job
from tests.builders import account, make_arrow_table, make_method, transfer, write_file
from tests.compare import assert_same_rows, collect_rows


def keys(spark, values):
    return spark.createDataFrame(pa.table({"id": pa.array(values, pa.int64())}))


def count_scanned_rows(df) -> int:
    """Execute `df`, a filtered Parquet scan, and return the scan node's output row count."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_key_ranges_exclude_widest_gaps(spark):
    batch = keys(spark, [None, -(2**63), 5, 7, 5000, 90_000, 90_001, 2**63 - 1])
    min_range = (-(2**63),) * 2
    max_range = (2**63 - 1,) * 2
    assert compute_key_ranges(batch, "id") == [
        min_range,
        (5, 7),
        (5000, 5000),
        (90_000, 90_001),
        max_range,
    ]
    assert compute_key_ranges(batch, "id", 4) == [
        min_range,
        (5, 5000),
        (90_000, 90_001),
        max_range,
    ]
    assert_same_rows(within_keys_of(batch, batch, "id"), batch.dropna())
    assert within_keys_of(keys(spark, [None]), batch, "id").count() == 0


def test_pruning_retains_batch_keys_when_buckets_widen_and_ranges_merge(
    spark, monkeypatch
):
    monkeypatch.setattr(history, "_MAX_BUCKETS", 300)
    values = random.Random(1).sample(range(-(10**7), 10**7), 2000)
    batch = keys(spark, values[:500])
    assert len(compute_key_ranges(batch, "id")) == history.MAX_KEY_RANGES
    retained_keys = {
        key for (key,) in collect_rows(within_keys_of(batch, keys(spark, values), "id"))
    }
    assert set(values[:500]) <= retained_keys and len(retained_keys) < 1400


def test_largest_range_filter_stays_under_jit_method_size_limit(spark, capsys):
    ids = stage(spark.range(2**40, 2**41, 2**31))
    within_keys_of(ids, ids, "id").explain("codegen")
    assert (
        0
        < int(re.search(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)[1])
        < 8000
    )


def test_old_id_in_micro_batch_scans_one_extra_row_group(
    spark, make_input, output_dir, tmp_path, no_broadcast, monkeypatch
):
    input_dir = make_input(
        accounts=[account(1), account(2)], payment_methods=[make_method(1)]
    )
    existing_transfers = make_arrow_table(TRANSFERS, map(transfer, range(50_000)))
    pq.write_table(
        existing_transfers, Path(input_dir, "transfers.parquet"), row_group_size=500
    )
    ids = [3, 49_999, 50_000, 50_001]
    write_file(
        tmp_path / "in" / "1.parquet",
        INCOMING_TRANSFERS,
        [(n, *transfer(n)) for n in ids],
    )
    scanned_row_counts = []

    def prune_and_measure(*args):
        pruned_df = within_keys_of(*args)
        scanned_row_counts.append(count_scanned_rows(pruned_df))
        return pruned_df

    monkeypatch.setattr(history, "within_keys_of", prune_and_measure)
    books = Books(spark, input_dir, output_dir)
    build_screening_job(books, standard_rules()).watch(
        str(tmp_path / "in")
    ).awaitTermination()
    assert scanned_row_counts == [2 * 500]
    outcomes = ["DUPLICATE_KEY"] * 2 + ["POSTED"] * 2
    assert_same_rows(
        books.read(OUTCOMES).select("txn_id", "outcome"), zip(ids, outcomes)
    )
