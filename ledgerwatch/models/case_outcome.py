"""Predict which fraud flags will be confirmed, using investigators' verdicts as labels."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.rules import standard_rules
from ledgerwatch.functions.times import DEFAULT_CUTOFF, timestamp_literal, utc_hour
from ledgerwatch.models import logistic
from ledgerwatch.models.workflow import run_model
from ledgerwatch.operators.joins import lookup
from ledgerwatch.schema import CLEARED, CONFIRMED
from ledgerwatch.sources.books import LedgerSource, open_ledger
from ledgerwatch.sources.output import Output
from ledgerwatch.sources.staging import stage, staging_scope


@staging_scope()
def predict_case_outcome(
    spark: SparkSession,
    source: LedgerSource,
    output_dir: str | None = None,
    *,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict the probability of confirmation for every flag raised at or after `cutoff`.

    The model is trained on the verdicts of earlier flags. Later ones are used only for evaluation.
    """
    ledger = open_ledger(spark, source)
    transfers = stage(
        ledger.flagged_transfers.select("txn_id", "amount", "txn_time", "flag_count")
    )
    flags = lookup(ledger.fraud_log, transfers, "txn_id", spread_by="fraud_id")
    features = _features()
    is_holdout = F.col("fraud_time") >= timestamp_literal(cutoff)
    has_verdict = F.col("case_status").isin(CONFIRMED, CLEARED)
    is_confirmed = F.col("case_status") == CONFIRMED

    def score(model: DataFrame) -> DataFrame:
        probability = logistic.predict_probability(model, features).alias(
            "fraud_probability"
        )
        return flags.filter(is_holdout).select("fraud_id", "txn_id", probability)

    def join_labels(scores: DataFrame) -> DataFrame:
        labelled_df = scores.join(
            ledger.fraud_log.filter(is_holdout & has_verdict), "fraud_id"
        )
        return labelled_df.select(
            F.col("fraud_probability").alias("score"), is_confirmed.alias("label")
        )

    return run_model(
        Output(spark, output_dir),
        "case_outcome",
        fit=lambda: logistic.fit(
            flags.filter(~is_holdout & has_verdict), features, is_confirmed
        ),
        score=score,
        outcomes=join_labels,
    )


def _features() -> dict[str, Column]:
    """Return the features available when a flag is raised. None of them uses the case status."""
    log_amount = F.log10(F.abs("amount") + 1)
    hour = utc_hour("txn_time")
    return {
        "amount_size": log_amount,
        "amount_size_squared": log_amount * log_amount,
        "not_a_payment": F.col("amount") <= 0,
        "at_night": hour < 5,
        "hour_sine": F.sin(hour * math.tau / 24),
        "hour_cosine": F.cos(hour * math.tau / 24),
        "flags_on_transfer": F.log2("flag_count"),
        **{
            f"reason: {rule.reason}": F.col("reason") == rule.reason
            for rule in standard_rules()
        },
    }
