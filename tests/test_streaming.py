"""Streams give the batch result, whatever their batches and however often they are stopped."""

from __future__ import annotations

import random
import re
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest

from ledgerwatch import Books, Output, open_ledger
from ledgerwatch.functions.rules import standard_rules
from ledgerwatch.schema import TRANSFERS
from ledgerwatch.sources import staging
from ledgerwatch.streaming import blocking, bursts, dashboards, transfers
from ledgerwatch.streaming.job import StreamJob
from tests.builders import (
    account,
    at,
    make_flag,
    make_method,
    read_records,
    make_request,
    transfer,
    write_file,
)
from tests.compare import (
    STATEMENTS,
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_sql,
)
from tests.faults import stopped_before_commit, unreadable
from tests.serial import SerialLedger, assert_same_ledger


@pytest.fixture
def deliver(tmp_path):
    """A function that drops rows into an inbox and lets a job catch up with it."""
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def run(job: StreamJob, rows: list[tuple]) -> None:
        write_file(inbox / f"{len(list(inbox.iterdir()))}.parquet", job.feed, rows)
        job.watch(str(inbox)).awaitTermination()

    return run


@pytest.mark.parametrize(
    "replay", [dashboards.stream_account_totals, bursts.stream_transfer_bursts]
)
def test_a_batch_published_just_before_a_stop_counts_once(
    spark, messy_dir, output_dir, replay
):
    publish = Output.once

    def publish_then_stop(output, *step):
        publish(output, *step)
        if len(output.commits) == 2:
            raise OSError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped"
    ):
        patch.setattr(Output, "once", publish_then_stop)
        replay(spark, messy_dir, output_dir)
    assert_matches_sql(replay(spark, messy_dir, output_dir), replay.__name__, messy_dir)


def test_streamed_settlement_equals_the_serial_ledger_across_a_stop(
    spark, messy_dir, output_dir
):
    with stopped_before_commit(2):
        transfers.stream_process_transfers(spark, messy_dir, output_dir)
    result = transfers.stream_process_transfers(spark, messy_dir, output_dir)

    serial = SerialLedger(messy_dir)
    expected = [
        (
            row["request_id"],
            row["outcome"],
            row["txn_id"],
            row["txn_id"] and len(row["reasons"]),
        )
        for row in serial.book()
    ]
    assert_same_rows(result, expected)
    assert_same_ledger(open_ledger(spark, output_dir), serial)


def test_a_block_rewrites_only_the_bucket_of_its_account(
    spark, make_input, output_dir, deliver
):
    folder = make_input(
        accounts=map(account, range(80)), transfers=[transfer(1), transfer(2, sender=2)]
    )
    books = Books(spark, folder, output_dir)
    for key in (1, 2):
        deliver(blocking.build_blocking_job(books, max_flags=0), [make_flag(key, key)])
    first, second = (commit.parts["accounts"] for commit in books.commits)
    assert (first.rows, len(first.partitions), len(second.partitions)) == (80, 8, 1)
    expected = [
        account(key, status="BLOCKED" if key in (1, 2) else "ACTIVE")
        for key in range(80)
    ]
    assert_same_rows(books.ledger().accounts, expected)


def test_a_micro_batch_opens_and_rewrites_only_the_buckets_of_its_accounts(
    spark, make_input, output_dir, deliver, capsys
):
    folder = make_input(
        accounts=[account(n, 9) for n in range(80)], payment_methods=[make_method(1)]
    )
    books = Books(spark, folder, output_dir)
    job = transfers.build_settlement_job(books, standard_rules(), sweep=True)
    deliver(job, [make_request(1, 1, 2, 5)])
    stored = books.ledger().accounts.select("account_id", "_metadata.file_path")
    needed = {path for key, path in collect_rows(stored) if key in (2, 3)}
    others = set(stored.inputFiles()) - {
        path.replace("file:", "file://") for path in needed
    }
    with unreadable(others):
        deliver(job, [make_request(2, 2, 3, 14)])
        deliver(job, [make_request(3, 2, 3, 1)])

    written = [len(commit.parts["accounts"].partitions) for commit in books.commits]
    assert written == [8, len(needed), 0] and len(others) == 8 - len(needed)
    accounts = open_ledger(spark, output_dir).accounts
    assert others < set(accounts.inputFiles())
    assert_same_rows(
        accounts, [account(key, {1: 4, 2: 0, 3: 23}.get(key, 9)) for key in range(80)]
    )
    accounts.explain()
    assert re.findall(
        "FileScan|Join|Union|Window|Filter ", capsys.readouterr().out
    ) == ["FileScan"]


def test_bytes_split_the_work_of_a_blocking_replay_but_not_its_sweeps(
    spark, messy_dir, output_dir
):
    half = Path(messy_dir, "transfer_requests.parquet").stat().st_size // 2 + 1
    result = transfers.stream_process_with_blocking(
        spark, messy_dir, output_dir, batch_bytes=half
    )
    assert len(Output(spark, output_dir).commits) == 4

    serial = SerialLedger(messy_dir)
    blocked_after = {}
    ids = sorted({row["request_id"] for row in serial.requests})
    for number in range(3):
        last = ids[len(ids) * (number + 1) // 3 - 1]
        serial.book([row for row in serial.requests if row["request_id"] <= last])
        blocked_after.update(dict.fromkeys(serial.sweep(), f"settlement {number:06d}"))
    expected = [
        (*row, blocked_after.get(row[0])) for row in serial.accounts_with_activity()
    ]
    assert_same_rows(result, expected)


def test_a_batch_of_flags_reads_only_its_range_of_transfers(
    spark, make_input, output_dir, monkeypatch, capsys
):
    folder = make_input(
        transfers=map(transfer, range(99)),
        fraud_log=[make_flag(1, 40), make_flag(2, 42)],
    )
    books = Books(spark, folder, output_dir)
    write = staging.write_measured

    def explain_and_write(rows, *arguments, **measures):
        rows.explain("formatted")
        return write(rows, *arguments, **measures)

    monkeypatch.setattr(staging, "write_measured", explain_and_write)
    ledger = books.ledger()
    monitor = dashboards.build_fraud_monitor_job(books, ledger.transfers)
    for job in (blocking.build_blocking_job(books), monitor):
        job.writes(ledger.fraud_log, "batch")
        plans = capsys.readouterr().out
        assert "GreaterThanOrEqual(txn_id,40), LessThanOrEqual(txn_id,42)" in plans


def test_a_late_flag_rewrites_only_its_month_of_the_monitor(
    spark, make_input, output_dir, deliver
):
    ledger = open_ledger(spark, make_input(transfers=[transfer(1)]))
    output, day = Output(spark, output_dir), 86_400
    job = dashboards.build_fraud_monitor_job(output, ledger.transfers)
    last_of_february = -2 * day - 1
    times = [last_of_february, last_of_february + 1, 20 * day, 40 * day]
    deliver(
        job, [make_flag(number, 1, seconds=time) for number, time in enumerate(times)]
    )
    deliver(job, [make_flag(9, 1, seconds=last_of_february)])

    first, late = (commit.parts[dashboards.HOURLY_FLAGS] for commit in output.commits)
    assert len(first.partitions) == 3
    assert late.partitions == late.overwrites == ["flag_month=2025-02-01"]
    hours = output.read(dashboards.HOURLY_FLAGS).select("hour_start", "flag_count")
    assert_same_rows(
        hours, [(at(-2 * day - 3600), 2), *((at(time), 1) for time in times[1:])]
    )


def test_one_transfer_rewrites_only_the_runs_next_to_it(spark, output_dir, deliver):
    output = Output(spark, output_dir)
    job = bursts.bursts_job(output)
    deliver(job, [transfer(number, seconds=number * 7000) for number in range(100)])
    deliver(job, [transfer(100, seconds=50 * 7000 + 3500)])
    for part in output.commits[-1].parts.values():
        assert part.partitions == part.overwrites == ["end_date=2025-03-07"]
    assert_same_rows(
        output.read(bursts.RUNS).groupBy("txn_count").count(), [(1, 98), (3, 1)]
    )
    assert_same_rows(output.read(bursts.BURSTS), [(1, at(350_000), at(357_000), 3, 30)])


def test_a_replay_is_one_query_of_batches_sized_by_bytes(
    spark, messy_dir, output_dir, monkeypatch
):
    start = Mock(wraps=StreamJob.start)
    monkeypatch.setattr(
        StreamJob, "start", lambda *given, **trigger: start(*given, **trigger)
    )
    output = Output(spark, output_dir)
    size = Path(messy_dir, "transfers.parquet").stat().st_size
    replace(dashboards.account_totals_job(output), batch_bytes=size // 4 + 1).replay(
        messy_dir
    )
    assert (start.call_count, len(output.commits)) == (1, 4)


def test_streamed_blocks_end_where_a_sweep_would(spark, messy_dir, output_dir):
    blocking.stream_block_accounts(spark, messy_dir, output_dir, deliveries=5)
    swept = run_sql(messy_dir, STATEMENTS["block_fraud_accounts"]).select(range(4))
    assert_same_rows(open_ledger(spark, output_dir).accounts, swept)


def test_a_late_transfer_joins_two_bursts(spark, output_dir, deliver):
    output = Output(spark, output_dir)
    job = bursts.bursts_job(output)
    seconds = [0, 10, 7000, 7000, 10_600, None]
    deliver(
        job, [transfer(number, seconds=time) for number, time in enumerate(seconds)]
    )
    assert_same_rows(
        output.read(bursts.BURSTS),
        [(1, at(0), at(10), 2, 20), (1, at(7000), at(7000), 2, 20)],
    )
    deliver(job, [transfer(10, seconds=3500)])
    assert_same_rows(output.read(bursts.BURSTS), [(1, at(0), at(7000), 5, 50)])


@pytest.mark.parametrize(
    "make_job, table, name",
    [
        (bursts.bursts_job, bursts.BURSTS, "stream_transfer_bursts"),
        (
            dashboards.account_totals_job,
            dashboards.ACCOUNT_TOTALS,
            "stream_account_totals",
        ),
    ],
)
def test_one_running_query_follows_files_in_any_order(
    spark, messy_dir, tmp_path, make_job, table, name
):
    rows = collect_rows(read_records(messy_dir, "transfers"))
    random.Random(6).shuffle(rows)
    for number in range(5):
        write_file(tmp_path / "inbox" / f"{number}.parquet", TRANSFERS, rows[number::5])
    files = spark.readStream.schema(TRANSFERS.schema).option("maxFilesPerTrigger", 1)
    output = Output(spark, str(tmp_path / "output"))

    stream = files.parquet(str(tmp_path / "inbox"))
    query = make_job(output).start(stream, processingTime="0 seconds")
    query.processAllAvailable()
    query.stop()
    assert len(output.commits) == 5
    assert_matches_sql(output.read(table), name, messy_dir)


def test_a_replay_of_other_rows_into_the_same_output_is_refused(
    spark, make_input, output_dir
):
    bursts.stream_transfer_bursts(
        spark, make_input(transfers=[transfer(1)]), output_dir
    )
    with pytest.raises(ValueError, match="replay of other transfers"):
        bursts.stream_transfer_bursts(
            spark, make_input(transfers=[transfer(2)]), output_dir
        )
