"""Tests for streaming scores: model quality, batch independence and data leakage."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ledgerwatch import Output
from ledgerwatch.functions.times import DEFAULT_CUTOFF
from ledgerwatch.streaming.scoring import MODEL, QUALITY, stream_score_transfers
from tests.builders import START, make_flag, make_method, read_records, transfer
from tests.compare import collect_rows


def test_holdout_auc_on_sample_ledger(spark, sample_dir, output_dir):
    rows = collect_rows(stream_score_transfers(spark, sample_dir, output_dir))
    flags, transfers = (
        read_records(sample_dir, name) for name in ("fraud_log", "transfers")
    )
    holdout = [
        row
        for row in transfers
        if not row["txn_time"] or row["txn_time"] >= DEFAULT_CUTOFF
    ]
    assert sorted(row[:2] for row in rows) == sorted(
        row[:2] for row in collect_rows(holdout)
    )

    confirmed_ids = {
        row["txn_id"] for row in flags if row["case_status"] == "Confirmed"
    }
    positives = [score for txn_id, _, score in rows if txn_id in confirmed_ids]
    negatives = [score for txn_id, _, score in rows if txn_id not in confirmed_ids]
    auc = (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2
    metrics = Output(spark, output_dir).read(QUALITY).first()
    assert auc > 0.95 and metrics == (
        len(positives),
        len(negatives),
        pytest.approx(auc, abs=0.01),
    )


def test_scores_ignore_batching_future_transfers_and_holdout_flags(
    spark, make_input, output_dir
):
    rng = random.Random(1)
    # Training and scoring transfers arrive interleaved around the cutoff.
    transfers = [
        transfer(
            n,
            rng.choice([1, 1, 2, 3]),
            9,
            rng.randint(1, 150_000),
            n - rng.randint(100, 200),
        )
        for n in range(300)
    ] + [transfer(-1, seconds=None, payment_id=404)]
    flags = [
        make_flag(row[0], row[0], status="Confirmed")
        for row in transfers[::2]
        if row[4] > 100_000
    ]
    training_ids = {row[0] for row in transfers if row[6] and row[6] < START}
    full_dir = make_input(
        transfers=transfers, fraud_log=flags, payment_methods=[make_method(1)]
    )
    subset_dir = make_input(
        transfers=[row for row in transfers if row[0] < 250],
        fraud_log=[row for row in flags if row[1] in training_ids],
        payment_methods=[make_method(1)],
    )
    expected = collect_rows(
        stream_score_transfers(spark, full_dir, cutoff=START, deliveries=1)
    )
    scores = collect_rows(
        stream_score_transfers(
            spark, subset_dir, output_dir, cutoff=START, deliveries=4
        )
    )
    assert sorted(scores) == sorted(row for row in expected if row[0] < 250)
    weights = dict(collect_rows(Output(spark, output_dir).read(MODEL)))
    assert weights["over_limit"] > 0 and weights["transfers_before"] != 0


def test_scores_are_constant_without_confirmed_cases(spark, make_input):
    input_dir = make_input(
        transfers=[transfer(n, amount=10**n, seconds=n - 3) for n in range(6)]
    )
    scores = collect_rows(
        stream_score_transfers(spark, input_dir, cutoff=START, deliveries=1)
    )
    assert len(scores) == 3 and len({row[2] for row in scores}) == 1
