"""Predict which accounts will soon send a flagged transfer, based on their past behaviour."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.rules import DEFAULT_LIMITS, Limits
from ledgerwatch.functions.times import DAY, DEFAULT_CUTOFF, timestamp_literal
from ledgerwatch.models import logistic
from ledgerwatch.models.workflow import run_model
from ledgerwatch.operators.screening import with_payment_method
from ledgerwatch.schema import INACTIVE, SENDER
from ledgerwatch.sources.books import LedgerSource, open_ledger
from ledgerwatch.sources.output import Output
from ledgerwatch.sources.staging import stage, staging_scope

_LONG_LOOKBACK = 28 * DAY
_SHORT_LOOKBACK = 7 * DAY


@staging_scope()
def predict_flagged_accounts(
    spark: SparkSession,
    source: LedgerSource,
    output_dir: str | None = None,
    *,
    cutoff: datetime = DEFAULT_CUTOFF,
    horizon: timedelta = 31 * DAY,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Predict each existing sender's probability of a flagged transfer in `horizon` after `cutoff`.

    The model is trained on the same task one horizon earlier, so training and scoring both use only
    transfers dated before the cutoff. Later transfers are used only for evaluation.
    """
    ledger = open_ledger(spark, source)
    transfers = with_payment_method(
        ledger.marked_transfers,
        ledger.methods,
        "left",
        spread_by="txn_id",
        like=ledger.transfers,
    )
    snapshots = stage(
        transfers.groupBy(SENDER).agg(
            _point_in_time_aggregates(cutoff - horizon, horizon, limits).alias(
                "earlier"
            ),
            _point_in_time_aggregates(cutoff, horizon, limits).alias("present"),
        )
    )
    training_df, scoring_df = (
        snapshots.select(SENDER, f"{name}.*").filter("transfers > 0")
        for name in ("earlier", "present")
    )
    features = _features()

    def score(model: DataFrame) -> DataFrame:
        probability = logistic.predict_probability(model, features).alias(
            "flag_probability"
        )
        return scoring_df.select(SENDER, "past_flags", probability)

    def join_labels(scores: DataFrame) -> DataFrame:
        labelled_df = scores.join(scoring_df, SENDER)
        return labelled_df.selectExpr(
            "flag_probability AS score", "flagged_next AS label"
        )

    return run_model(
        Output(spark, output_dir),
        "flagged_accounts",
        fit=lambda: logistic.fit(training_df, features, F.col("flagged_next")),
        score=score,
        outcomes=join_labels,
    )


def _point_in_time_aggregates(
    as_of: datetime, horizon: timedelta, limits: Limits
) -> Column:
    """Aggregate a sender's history before `as_of`, and whether a flag follows within `horizon`."""
    txn_time = F.col("txn_time")
    is_flagged = F.col("flag_count") > 0
    is_past = txn_time < timestamp_literal(as_of)
    in_long_lookback = is_past & (txn_time >= timestamp_literal(as_of - _LONG_LOOKBACK))
    in_short_lookback = is_past & (
        txn_time >= timestamp_literal(as_of - _SHORT_LOOKBACK)
    )
    in_horizon = ~is_past & (txn_time < timestamp_literal(as_of + horizon))
    limit_used = F.try_divide(F.col("amount").cast("double"), limits.of_method_type())
    return F.struct(
        F.count_if(is_past).alias("transfers"),
        F.sum(F.when(is_past, F.col("flag_count"))).alias("past_flags"),
        F.count_if(is_past & is_flagged).alias("flagged"),
        F.count_if(in_long_lookback).alias("recent_transfers"),
        F.count_if(in_long_lookback & is_flagged).alias("recently_flagged"),
        F.count_if(in_short_lookback & is_flagged).alias("just_flagged"),
        F.count_if(is_past & (F.col("payment_status") == INACTIVE)).alias(
            "on_inactive_methods"
        ),
        F.max(F.when(is_past, limit_used)).alias("limit_used"),
        (F.count_if(in_horizon & is_flagged) > 0).alias("flagged_next"),
    )


def _features() -> dict[str, Column]:
    """Return ratio and fixed-window count features, which are comparable across history lengths."""
    return {
        "recent_transfers": F.log1p("recent_transfers"),
        "recently_flagged": F.log1p("recently_flagged"),
        "just_flagged": F.log1p("just_flagged"),
        "ever_flagged": F.col("flagged") > 0,
        "flagged_share": F.col("flagged") / F.col("transfers"),
        "used_inactive_method": F.col("on_inactive_methods") > 0,
        "closeness_to_limit": F.log10(F.greatest("limit_used", F.lit(0.001))),
    }
