"""Streaming inference: score each transfer with a fraud model as it arrives."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.rules import DEFAULT_LIMITS, Limits
from ledgerwatch.functions.times import DEFAULT_CUTOFF, timestamp_literal
from ledgerwatch.ledger import Ledger
from ledgerwatch.models import live_risk, logistic
from ledgerwatch.models.workflow import quality
from ledgerwatch.operators.bloom import bloom_prefilter
from ledgerwatch.operators.history import within_keys_of
from ledgerwatch.schema import SENDER, TRANSFERS
from ledgerwatch.sources.books import open_ledger
from ledgerwatch.sources.output import APPEND, REPLACE, Output, TableWrite
from ledgerwatch.sources.rewrites import choose_bucket_layout, build_upsert_write
from ledgerwatch.sources.staging import stage, stage_with_metrics
from ledgerwatch.streaming.job import DEFAULT_DELIVERIES, StreamJob

MODEL = "live_risk/model"
SCORES = "live_risk/scores"
QUALITY = "live_risk/quality"
SENDER_HISTORY = "live_risk/sender_pasts"


def build_scoring_job(
    output: Output,
    ledger: Ledger,
    cutoff: datetime = DEFAULT_CUTOFF,
    limits: Limits = DEFAULT_LIMITS,
) -> StreamJob:
    """Build a job that scores transfers in `txn_id` order, except those dated before `cutoff`.

    If the output has no model yet, one is first trained on the ledger's pre-cutoff transfers and
    saved. The state is one row of running totals per sender, stored in hash buckets.
    """
    is_training = F.col("txn_time") < timestamp_literal(cutoff)
    options = f"cutoff {cutoff}; {limits}"
    features = live_risk.features()

    def train() -> list[TableWrite]:
        training_df = ledger.transfers.filter(is_training)
        observations = live_risk.observe(
            training_df, ledger.methods, ledger.fraud_log, is_training, limits
        )
        observations, metrics = stage_with_metrics(observations)
        training_df = live_risk.add_prior_totals(observations, metrics["rows"])
        return [
            TableWrite(
                MODEL, REPLACE, logistic.fit(training_df, features, F.col("confirmed"))
            )
        ]

    output.once("train live_risk", train, options)
    fraud_probability = logistic.predict_probability(
        output.read(MODEL), features
    ).alias("fraud_probability")

    def build_writes(transfers: DataFrame, batch_name: str) -> list[TableWrite]:
        flags = within_keys_of(
            transfers.filter(is_training), ledger.fraud_log, "txn_id"
        )
        bucket_layout = choose_bucket_layout(output, SENDER_HISTORY, SENDER)
        stored_layout = output.layout(SENDER_HISTORY)
        observations, metrics = stage_with_metrics(
            live_risk.observe(transfers, ledger.methods, flags, is_training, limits),
            buckets=(stored_layout or bucket_layout).partitions_of(SENDER),
            scored=F.count_if(~F.col("training")),
        )
        prior_totals = None
        if stored_layout:
            prior_totals = output.read(SENDER_HISTORY, metrics["buckets"])
            prior_totals = stage(
                prior_totals.join(
                    observations.select(SENDER).distinct(), SENDER, "left_semi"
                )
            )
        candidates = observations
        candidate_metrics = metrics
        if metrics["scored"] < metrics["rows"] / 2:
            # Only senders with a transfer to score need their rows sorted.
            prefiltered = bloom_prefilter(
                observations, observations.filter("NOT training"), SENDER
            )
            candidates, candidate_metrics = stage_with_metrics(prefiltered)
        scoring_df = live_risk.add_prior_totals(
            candidates, candidate_metrics["rows"], prior_totals
        ).filter("NOT training")
        totals = live_risk.sender_totals(observations, prior_totals)
        return [
            TableWrite(
                SCORES, APPEND, scoring_df.select("txn_id", SENDER, fraud_probability)
            ),
            build_upsert_write(output, SENDER_HISTORY, bucket_layout, totals, [SENDER]),
        ]

    return StreamJob("scoring", TRANSFERS, output, build_writes, options=options)


def stream_score_transfers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime = DEFAULT_CUTOFF,
    limits: Limits = DEFAULT_LIMITS,
    deliveries: int = DEFAULT_DELIVERIES,
    delivery_id: str | None = None,
) -> DataFrame:
    """Train on the transfers before `cutoff`, then replay and score all other transfers.

    A score is the probability of confirmed fraud. It depends on the transfer, its payment method
    and its sender's earlier transfers, never on the flags of a scored transfer. Those flags are
    used only for the evaluation metrics in the `live_risk/quality` table.
    """
    output = Output(spark, output_dir)
    ledger = open_ledger(spark, input_dir)
    build_scoring_job(output, ledger, cutoff, limits).replay(
        input_dir, deliveries, delivery_id
    )
    scores = output.read(SCORES)
    labeled_scores = scores.join(
        live_risk.case_outcomes(ledger.fraud_log), "txn_id", "left"
    ).selectExpr("fraud_probability AS score", "confirmed IS TRUE AS label")
    evaluation_step = f"measure {output.last_change(SCORES).step}"
    output.once(
        evaluation_step,
        lambda: [TableWrite(QUALITY, REPLACE, quality("live_risk", labeled_scores))],
    )
    return scores
