"""Tests that approximate reports stay within their stated error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from ledgerwatch import Ledger, open_ledger
from ledgerwatch.reports import estimates
from ledgerwatch.schema import RECEIVER, SENDER
from ledgerwatch.sources.staging import stage
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture(scope="module", params=["messy", "beyond the size of a sketch"])
def ledger(request, spark, messy_dir) -> Ledger:
    messy_ledger = open_ledger(spark, messy_dir)
    if request.param == "messy":
        return messy_ledger
    transfers = spark.range(200_000).selectExpr(
        "id AS txn_id",
        f"if(id < 60000, id DIV 20000, pmod(xxhash64(id), 90000)) AS {SENDER}",
        f"if(id > 170000, 5, pmod(xxhash64(id, 1), 50000)) AS {RECEIVER}",
        "498 + pmod(id, 9) AS payment_id",
        "cast(exp(pmod(xxhash64(id, 2), 10000) / 600) - 5 AS decimal(12,2)) AS amount",
        "timestamp_seconds(pmod(id * 7919, 20) * 3 * 86400 + pmod(id, 86400)) AS txn_time",
    )
    return Ledger.of(transfers=stage(transfers), payment_methods=messy_ledger.methods)


def test_quantiles_are_observed_amounts_within_rank_error(spark, ledger):
    method_types = dict(
        collect_rows(ledger.methods.select("payment_id", "method_type"))
    )
    groups = defaultdict(list)
    for amount, payment_id in sorted(
        collect_rows(ledger.transfers.select("amount", "payment_id"))
    ):
        for group in {None, method_types.get(payment_id)}:
            groups[group].append(amount)

    result = collect_rows(estimates.approx_amount_quantiles(spark, ledger))
    expected_keys = [
        (group, percentile) for group in groups for percentile in (50, 90, 95, 99)
    ]
    assert_same_rows([row[:2] for row in result], expected_keys)
    for group, percentile, count, amount in result:
        lower_rank = bisect_left(groups[group], amount)
        upper_rank = bisect_right(groups[group], amount)
        assert count == len(groups[group]) and lower_rank < upper_rank
        assert lower_rank <= (percentile / 100 + 0.001) * count + 1
        assert upper_rank >= (percentile / 100 - 0.001) * count - 1


def test_counterparty_counts_are_within_tolerance_and_ignore_duplicates(spark, ledger):
    payees = defaultdict(set)
    payers = defaultdict(set)
    for sender, receiver in collect_rows(ledger.transfers.select(SENDER, RECEIVER)):
        payees[sender].add(receiver)
        payers[receiver].add(sender)

    result = collect_rows(estimates.approx_counterparty_counts(spark, ledger))
    assert sorted(row[0] for row in result) == sorted(payees.keys() | payers.keys())
    for account, *counts in result:
        assert counts == pytest.approx(
            [len(payees[account]), len(payers[account])], rel=0.05
        )

    duplicated = Ledger.of(
        transfers=ledger.transfers.union(ledger.transfers).coalesce(1)
    )
    assert_same_rows(estimates.approx_counterparty_counts(spark, duplicated), result)


def test_active_senders_over_trailing_windows(spark, ledger):
    senders_by_day = defaultdict(list)
    for sender, txn_time in collect_rows(
        ledger.transfers.select(SENDER, "txn_time").dropna()
    ):
        senders_by_day[txn_time.date()].append(sender)

    result = collect_rows(estimates.approx_active_senders(spark, ledger))
    assert sorted(row[0] for row in result) == sorted(senders_by_day)
    for day, txn_count, *approx_counts in result:
        windows = (
            [date for date in senders_by_day if 0 <= (day - date).days < days]
            for days in (1, 7, 30)
        )
        exact_counts = [
            len({sender for date in window for sender in senders_by_day[date]})
            for window in windows
        ]
        assert txn_count == len(senders_by_day[day])
        assert approx_counts == pytest.approx(exact_counts, rel=0.05)


@pytest.mark.parametrize(
    "report",
    [
        estimates.approx_amount_quantiles,
        estimates.approx_counterparty_counts,
        estimates.approx_active_senders,
    ],
)
def test_empty_ledger_returns_no_estimates(spark, empty_dir, report):
    assert report(spark, empty_dir).count() == 0
