"""The workflow shared by all models: fit and save, score with the saved model, and evaluate."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.sources.output import REPLACE, Output, TableWrite
from ledgerwatch.sources.staging import stage_with_metrics

log = logging.getLogger(__name__)


def run_model(
    output: Output,
    name: str,
    *,
    fit: Callable[[], DataFrame],
    score: Callable[[DataFrame], DataFrame],
    outcomes: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Publish `<name>/model`, `<name>/scores` and `<name>/quality`, and return the scores.

    Args:
        fit: returns the fitted model as a small table.
        score: returns the scores, given the model as read back from the output directory.
        outcomes: returns `(score, label)` for the scored rows that have a ground-truth label.
    """

    def publish(table: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        table = f"{name}/{table}"
        output.publish(table, lambda: [TableWrite(table, REPLACE, build_df())])
        return output.read(table)

    model = publish("model", fit)
    scores = publish("scores", lambda: score(model))
    publish("quality", lambda: quality(name, outcomes(scores)))
    return scores


def quality(name: str, outcomes: DataFrame) -> DataFrame:
    """Return one row with the class counts and ROC AUC, which is null unless both classes occur."""
    outcomes, counts = stage_with_metrics(
        outcomes.select("score", F.col("label").cast("double")),
        positives=F.count_if(F.col("label") == 1),
    )
    positives = counts["positives"]
    negatives = counts["rows"] - counts["positives"]
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    auc = evaluator.evaluate(outcomes) if positives and negatives else None
    log.info(
        "%s: area under ROC %s (%d positive, %d negative)",
        name,
        auc,
        positives,
        negatives,
    )
    return outcomes.sparkSession.range(1, numPartitions=1).select(
        F.lit(positives).cast("bigint").alias("positives"),
        F.lit(negatives).cast("bigint").alias("negatives"),
        F.lit(auc).cast("double").alias("area_under_roc"),
    )
