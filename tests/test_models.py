"""Tests for model ranking quality on holdout data and for data leakage."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerwatch import Ledger, Output, open_ledger
from ledgerwatch.functions.times import DEFAULT_CUTOFF
from ledgerwatch.models.anomaly import transfer_anomaly_scores
from ledgerwatch.models.case_outcome import predict_case_outcome
from ledgerwatch.models.flagged_accounts import predict_flagged_accounts
from tests.builders import make_flag, read_records, transfer
from tests.compare import collect_rows


def area_under_roc(scores: dict, labels: dict) -> float:
    """Return ROC AUC: the probability that a positive outranks a negative, with ties as 0.5."""
    ranks = pd.Series({key: scores[key] for key in labels}).rank()
    positives = [key for key, label in labels.items() if label]
    u_statistic = ranks[positives].sum() - len(positives) * (len(positives) + 1) / 2
    return u_statistic / len(positives) / (len(labels) - len(positives))


def assert_quality(spark, output_dir, model_name, scores, labels, at_least):
    auc = area_under_roc(scores, labels)
    assert auc >= at_least
    metrics = Output(spark, output_dir).read(f"{model_name}/quality").first()
    assert metrics.positives == sum(labels.values())
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.005)


def with_table_overrides(ledger: Ledger, **overrides) -> Ledger:
    return Ledger(
        lambda table: overrides.get(table.name, ledger.table(table)).repartition(3)
    )


def test_case_outcome_model_meets_min_auc_without_leakage(
    spark, sample_dir, output_dir
):
    result = collect_rows(predict_case_outcome(spark, sample_dir, output_dir))
    scores = {fraud_id: score for fraud_id, _, score in result}
    holdout = {
        row["fraud_id"]: row["case_status"]
        for row in read_records(sample_dir, "fraud_log")
        if row["fraud_time"] and row["fraud_time"] >= DEFAULT_CUTOFF
    }
    assert len(result) == len(holdout) and all(0 <= scores[key] <= 1 for key in holdout)
    label_map = {"Confirmed": True, "Cleared": False}
    labels = {
        key: label_map[status] for key, status in holdout.items() if status in label_map
    }
    assert_quality(spark, output_dir, "case_outcome", scores, labels, at_least=0.78)

    ledger = open_ledger(spark, sample_dir)
    status = F.when(
        F.col("fraud_time") < DEFAULT_CUTOFF, F.col("case_status")
    ).otherwise("Cleared")
    relabeled_ledger = with_table_overrides(
        ledger, fraud_log=ledger.fraud_log.withColumn("case_status", status)
    )
    assert sorted(
        collect_rows(predict_case_outcome(spark, relabeled_ledger))
    ) == sorted(result)


def test_flagged_accounts_model_meets_min_auc_without_leakage(
    spark, sample_dir, output_dir
):
    flag_counts = Counter(
        row["txn_id"] for row in read_records(sample_dir, "fraud_log")
    )
    past_flags, future_flags = Counter(), Counter()
    for row in read_records(sample_dir, "transfers"):
        if row["txn_time"] and row["txn_time"] < DEFAULT_CUTOFF + timedelta(days=31):
            period_flags = (
                past_flags if row["txn_time"] < DEFAULT_CUTOFF else future_flags
            )
            period_flags[row["sender_account_id"]] += flag_counts[row["txn_id"]]

    result = collect_rows(predict_flagged_accounts(spark, sample_dir, output_dir))
    assert sorted(row[:2] for row in result) == sorted(past_flags.items())
    scores = {sender: score for sender, _, score in result}
    labels = {sender: future_flags[sender] > 0 for sender in past_flags}
    assert_quality(spark, output_dir, "flagged_accounts", scores, labels, at_least=0.83)

    ledger = open_ledger(spark, sample_dir)
    past_transfers_df = ledger.transfers.where(F.col("txn_time") < DEFAULT_CUTOFF)
    past_flags_df = ledger.fraud_log.join(past_transfers_df, "txn_id", "left_semi")
    pre_cutoff_ledger = with_table_overrides(
        ledger, transfers=past_transfers_df, fraud_log=past_flags_df
    )
    assert sorted(
        collect_rows(predict_flagged_accounts(spark, pre_cutoff_ledger))
    ) == sorted(result)


def test_anomaly_model_meets_min_auc_without_leakage(spark, sample_dir, output_dir):
    result = collect_rows(transfer_anomaly_scores(spark, sample_dir, output_dir))
    fraud_log = read_records(sample_dir, "fraud_log")
    confirmed_ids = {
        row["txn_id"] for row in fraud_log if row["case_status"] == "Confirmed"
    }
    txn_ids = [row["txn_id"] for row in read_records(sample_dir, "transfers")]
    assert len(result) == len(txn_ids) and all(0 <= score < 1000 for _, score in result)
    labels = {txn_id: txn_id in confirmed_ids for txn_id in txn_ids}
    assert_quality(spark, output_dir, "anomaly", dict(result), labels, at_least=0.8)

    ledger = open_ledger(spark, sample_dir)
    unlabeled_ledger = with_table_overrides(
        ledger, fraud_log=ledger.fraud_log.where("false")
    )
    assert sorted(
        collect_rows(transfer_anomaly_scores(spark, unlabeled_ledger))
    ) == sorted(result)


def test_scores_are_constant_without_training_signal(spark, make_input):
    offset_seconds = -8 * 7 * 86_400
    input_dir = make_input(
        transfers=[
            transfer(key, key, amount=10**key, seconds=offset_seconds)
            for key in (1, 2, 3)
        ],
        fraud_log=[
            make_flag(1, 1, seconds=offset_seconds, status="Cleared"),
            make_flag(2, 2),
            make_flag(3, 3, None),
        ],
    )
    for model, expected_count in (
        (predict_case_outcome, 2),
        (predict_flagged_accounts, 3),
    ):
        scores = [row[2] for row in collect_rows(model(spark, input_dir))]
        assert scores == [scores[0]] * expected_count and 0 < scores[0] < 1


@pytest.mark.parametrize(
    "model", [predict_case_outcome, predict_flagged_accounts, transfer_anomaly_scores]
)
def test_empty_ledger_produces_no_scores(spark, empty_dir, model):
    assert model(spark, empty_dir).count() == 0
