"""Features for predicting, at arrival time, whether a transfer will become a confirmed case.

Sender history is stored as a few integer running totals. These add up exactly across batches, so a
stream that keeps them as state gives every transfer the same score regardless of batch boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.rules import BLOCKED_SENDER_REASON, Limits
from ledgerwatch.functions.times import utc_hour
from ledgerwatch.operators.ordering import RANGE_COLUMN, RangePartitionedOrder
from ledgerwatch.operators.screening import with_payment_method
from ledgerwatch.schema import CONFIRMED, INACTIVE, SENDER

# Per-transfer metrics that are accumulated into each sender's running totals.
SENDER_METRICS = (
    "sent",
    "size",
    "at_night",
    "over_limit",
    "inactive",
    "flagged",
    "blocked",
    "confirmed",
)

_SIZE_SCALE = 1000
_MIN_ID = -(2**63)


def case_outcomes(fraud_log: DataFrame) -> DataFrame:
    """Return, per flagged `txn_id`, whether its sender was `blocked` and its case `confirmed`."""
    return fraud_log.groupBy("txn_id").agg(
        F.lit(True).alias("flagged"),
        F.bool_or(F.col("reason") == BLOCKED_SENDER_REASON).alias("blocked"),
        F.bool_or(F.col("case_status") == CONFIRMED).alias("confirmed"),
    )


def observe(
    transfers: DataFrame,
    methods: DataFrame,
    fraud_log: DataFrame,
    is_training: Column,
    limits: Limits,
) -> DataFrame:
    """Return each transfer's id, sender, `training` indicator and `SENDER_METRICS`.

    Only training rows may use the fraud log. All other rows are treated as unflagged.
    """
    with_methods = with_payment_method(transfers, methods, "left", spread_by="txn_id")
    with_outcomes = with_methods.join(case_outcomes(fraud_log), "txn_id", "left")
    metrics = {
        "sent": F.lit(1),
        "size": F.log10(F.abs("amount") + 1) * _SIZE_SCALE,
        "at_night": utc_hour("txn_time") < 5,
        "over_limit": F.col("amount") > limits.of_method_type(),
        "inactive": F.col("payment_status") == INACTIVE,
        **{
            name: is_training & F.col(name)
            for name in ("flagged", "blocked", "confirmed")
        },
    }
    metric_cols = (
        F.zeroifnull(metrics[name].cast("bigint")).alias(name)
        for name in SENDER_METRICS
    )
    return with_outcomes.select(
        "txn_id", SENDER, is_training.eqNullSafe(True).alias("training"), *metric_cols
    )


def sender_totals(observations: DataFrame, prior_totals: DataFrame | None) -> DataFrame:
    """Sum the `SENDER_METRICS` per sender, including any `prior_totals`."""
    metrics_df = observations.select(SENDER, *SENDER_METRICS)
    combined_df = (
        metrics_df if prior_totals is None else metrics_df.unionByName(prior_totals)
    )
    return combined_df.groupBy(SENDER).agg(
        *(F.sum(name).alias(name) for name in SENDER_METRICS)
    )


def add_prior_totals(
    observations: DataFrame, size: int, prior_totals: DataFrame | None = None
) -> DataFrame:
    """Add `past_*` for each metric: its sum over the sender's lower `txn_id`s plus `prior_totals`.

    To avoid a join, prior totals are unioned in as a seed row that sorts first for each sender.
    """
    df = observations
    if prior_totals is not None:
        seed_df = prior_totals.withColumn("txn_id", F.lit(_MIN_ID))
        df = observations.unionByName(seed_df, allowMissingColumns=True)
    ordering = RangePartitionedOrder(
        df, ["txn_id"], [SENDER], like=observations, size=size
    )
    sums = ordering.running_sums(*map(F.col, SENDER_METRICS))
    df = ordering.rows.withColumns(
        {
            f"past_{name}": total - F.col(name)
            for name, total in zip(SENDER_METRICS, sums)
        }
    )
    return df.filter("training IS NOT NULL").drop(RANGE_COLUMN)


def features() -> Mapping[str, Column]:
    """Return the model's feature expressions over the output of `add_prior_totals`."""
    is_suspect = "(over_limit + inactive + past_blocked > 0)"
    expressions = {
        "amount_size": f"size / {_SIZE_SCALE}",
        "above_own_habit": f"(size - try_divide(past_size, past_sent)) / {_SIZE_SCALE}",
        "at_night": "at_night",
        "over_limit": "over_limit",
        "inactive_method": "inactive",
        "seen_blocked": "past_blocked > 0",
        "suspect": is_suspect,
        "suspect_at_night": f"if({is_suspect}, at_night, 0)",
        "suspect_amount_size": f"if({is_suspect}, size / {_SIZE_SCALE}, 0)",
        "transfers_before": "log1p(past_sent)",
        "breaches_before": "log1p(past_over_limit + past_inactive)",
        "flagged_share": "past_flagged / (past_sent + 1)",
        "confirmed_share": "past_confirmed / (past_flagged + 2)",
    }
    return {name: F.expr(expression) for name, expression in expressions.items()}
