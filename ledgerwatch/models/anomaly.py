"""Unsupervised anomaly scoring for transfers.

Uses the histogram-based outlier score (HBOS; Goldstein and Dengel, 2012). Each feature is binned,
the model stores the bin counts, and a transfer's score sums the negative log frequency of its bins.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.rules import DEFAULT_LIMITS
from ledgerwatch.functions.times import utc_hour
from ledgerwatch.ledger import Ledger
from ledgerwatch.models.workflow import run_model
from ledgerwatch.operators.joins import lookup
from ledgerwatch.schema import CONFIRMED, SENDER
from ledgerwatch.sources.books import LedgerSource, open_ledger
from ledgerwatch.sources.output import Output
from ledgerwatch.sources.staging import stage, staging_scope

_UNKNOWN_BIN = -99


@staging_scope()
def transfer_anomaly_scores(
    spark: SparkSession, source: LedgerSource, output_dir: str | None = None
) -> DataFrame:
    """Compute an anomaly score for every transfer; higher scores are more anomalous.

    Features cover the amount, the payment method, the time of day and the sender's other transfers.
    The fraud log is used only to evaluate the scores against confirmed cases.
    """
    ledger = open_ledger(spark, source)
    features = _feature_bins()
    bin_cols = (column.alias(name) for name, column in features.items())
    binned_df = stage(_add_context_features(ledger).select("txn_id", *bin_cols))

    def fit() -> DataFrame:
        return (
            binned_df.unpivot([], list(features), "trait", "bin")
            .groupBy("trait", "bin")
            .count()
        )

    def score(model: DataFrame) -> DataFrame:
        histograms: dict[str, dict[int, int]] = {name: {} for name in features}
        for feature, bin_id, count in sorted(model.collect()):
            histograms[feature][bin_id] = count
        anomaly_score = sum(
            _negative_log_frequency(F.col(name), histogram)
            for name, histogram in histograms.items()
        )
        return binned_df.select("txn_id", anomaly_score.alias("anomaly_score"))

    def join_labels(scores: DataFrame) -> DataFrame:
        confirmed_cases = ledger.fraud_log.filter(F.col("case_status") == CONFIRMED)
        labels = confirmed_cases.selectExpr("txn_id", "true AS label").distinct()
        labelled_df = scores.join(labels, "txn_id", "left")
        return labelled_df.selectExpr(
            "anomaly_score AS score", "label IS NOT NULL AS label"
        )

    output = Output(spark, output_dir)
    return run_model(output, "anomaly", fit=fit, score=score, outcomes=join_labels)


def _add_context_features(ledger: Ledger) -> DataFrame:
    """Add the method type, the log amount (`size`) and its mean over the sender's other transfers
    (`usual_size`).

    The log10 amount is scaled by 100 and rounded to an integer so that its sums are exact.
    """
    log_amount = F.round(F.log10(F.abs(F.col("amount").cast("double")) + 1) * 100).cast(
        "bigint"
    )
    transfers = ledger.transfers.withColumn("size", log_amount)
    sender_stats = transfers.groupBy(SENDER).agg(
        F.count("*").alias("sent"), F.sum("size").alias("sizes")
    )
    enriched_df = ledger.with_method_type(
        lookup(transfers, sender_stats, SENDER, spread_by="txn_id"), "left"
    )
    return enriched_df.withColumn(
        "usual_size", F.expr("try_divide(sizes - size, sent - 1)")
    )


def _feature_bins() -> dict[str, Column]:
    """Return each feature's bin. Amounts have ten digits, so no feature exceeds about forty bins."""
    bin_width = 50
    log_amount = F.col("size")
    mean_log_amount = F.col("usual_size")
    log_limit = F.log10(DEFAULT_LIMITS.of_method_type()) * 100
    bins = {
        "amount": F.signum("amount") * F.ceil(log_amount / bin_width),
        "amount_for_method": F.floor((log_amount - log_limit) / bin_width),
        "amount_for_sender": F.round((log_amount - mean_log_amount) / bin_width),
        "sender_usual_amount": F.floor(mean_log_amount / bin_width),
        "hour": utc_hour("txn_time"),
    }
    return {
        name: F.ifnull(column.cast("int"), F.lit(_UNKNOWN_BIN))
        for name, column in bins.items()
    }


def _negative_log_frequency(bin_col: Column, histogram: dict[int, int]) -> Column:
    """Return a bin's negative log frequency, Laplace-smoothed so it is finite for unseen bins."""
    total = sum(histogram.values()) + len(histogram) + 1
    bin_scores = {
        bin_id: math.log(total / (count + 1)) for bin_id, count in histogram.items()
    }
    entries = ", ".join(f"{bin_id}, {score!r}D" for bin_id, score in bin_scores.items())
    score_map = F.expr(f"cast(map({entries}) AS map<int, double>)")
    return F.coalesce(F.try_element_at(score_map, bin_col), F.lit(math.log(total)))
