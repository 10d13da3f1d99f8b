"""Tests that live scoring trains on blocks of examples and orders each batch in one shuffle."""

from __future__ import annotations

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import functions as F

from ledgerwatch.models import live_risk, logistic
from ledgerwatch.schema import SENDER
from tests.compare import assert_same_rows
from tests.effort import measure_workload


def test_blockwise_fit_matches_spark_ml_weights(spark):
    training_df = spark.range(6_400, numPartitions=3).selectExpr(
        "double(id % 7) AS a", "log1p(id) AS b", "double(id % 7 + id % 5 > 7) AS label"
    )
    features = {"a": F.col("a"), "constant": F.lit(3), "b": F.col("b")}
    weights = {}

    def fit() -> None:
        weights.update(logistic.fit(training_df, features, F.col("label")).collect())

    assert measure_workload(spark, fit).written_rows < 640
    vectors_df = training_df.withColumn("features", array_to_vector(F.array("a", "b")))
    model = GeneralizedLinearRegression(family="binomial", regParam=0.005).fit(
        vectors_df
    )
    expected = {
        logistic.INTERCEPT: model.intercept,
        **dict(zip("ab", model.coefficients)),
    }
    assert weights == pytest.approx(expected, abs=1e-5)


def test_prior_totals_and_running_sums_share_one_shuffle(spark, no_broadcast):
    metric_exprs = [f"1L AS {name}" for name in live_risk.SENDER_METRICS]
    key_exprs = "id AS txn_id", f"id % 2 AS {SENDER}", "false AS training"
    batch_df = spark.range(400).selectExpr(*key_exprs, *metric_exprs)
    prior_totals_df = spark.range(1).selectExpr(f"id AS {SENDER}", *metric_exprs)
    result = live_risk.add_prior_totals(batch_df, 400, prior_totals_df).select(
        "txn_id", "past_sent"
    )
    assert measure_workload(spark, result.collect).shuffled_rows == 401
    assert_same_rows(result, [(n, n // 2 + (n % 2 == 0)) for n in range(400)])
