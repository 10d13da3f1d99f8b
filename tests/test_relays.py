"""Tests for payment relay chains and the underlying range as-of join."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from ledgerwatch.operators.latest import find_latest_in_range
from ledgerwatch.reports.relays import relay_chains
from tests.builders import make_flag, transfer
from tests.compare import assert_matches_sql, assert_same_rows


@pytest.mark.parametrize("ratio, largest", [(1.12, 150), (3, 10**12)])
def test_range_join_matches_brute_force_on_skewed_key_with_ties(
    spark, no_broadcast, ratio, largest
):
    rng = random.Random(1)
    rows = [
        (
            row_id,
            rng.choice([0, 0, 0, 1, 2]),
            rng.randint(-40, 40),
            rng.randint(1, largest),
        )
        for row_id in range(1200)
    ]
    events = rows[::2]
    probes = [(*row, int(row[3] * ratio)) for row in rows[1::2]]
    expected = []
    for probe_id, probe_key, probe_time, low, high in probes:
        matches = [
            (event_time, event_id)
            for event_id, event_key, event_time, value in events
            if event_key == probe_key
            and 0 < probe_time - event_time < 10
            and low <= value <= high
        ]
        expected += [(probe_id, max(matches)[1])] if matches else []

    def make_df(values, columns):
        return spark.createDataFrame(pa.table(list(zip(*values)), columns.split()))

    input_dfs = make_df(probes, "id key time low high"), make_df(
        events, "id key time value"
    )
    assert 200 < len(expected) < 600
    assert_same_rows(find_latest_in_range(*input_dfs, 10, ratio), expected)


def test_boundary_conditions_and_cycle_to_origin(spark, make_input):
    transfers = [
        transfer(1, 1, 2, 100, 0),
        transfer(2, 2, 3, "90.01", 3599),
        transfer(3, 3, 1, "90.01", 3600),
        # Excluded: too late, same timestamp, amount too low or high, self-transfer, null timestamp.
        *(
            transfer(4, 2, 9, 95, 3600),
            transfer(5, 2, 9, 95, 0),
            transfer(6, 2, 9, 90, 9),
        ),
        *(
            transfer(7, 2, 9, "100.01", 9),
            transfer(8, 2, 2, 95, 9),
            transfer(9, 2, 9, 95, None),
        ),
    ]
    input_dir = make_input(
        transfers=transfers,
        fraud_log=[make_flag(1, 1), make_flag(2, 1), make_flag(3, 3)],
    )
    expected = [(2, 1, 1, 1, 2, 1, False), (3, 2, 1, 1, 3, 2, True)]
    assert_same_rows(relay_chains(spark, input_dir), expected)


def test_long_chain_with_repeated_accounts(spark, make_input):
    transfers = [
        transfer(900 - n, n % 7, (n + 1) % 7, 5000 - n, n * 60) for n in range(150)
    ]
    input_dir = make_input(
        transfers=transfers, fraud_log=[make_flag(n, 900 - 9 * n) for n in range(12)]
    )
    assert (
        assert_matches_sql(relay_chains(spark, input_dir), "relay_chains", input_dir)
        == 149
    )
