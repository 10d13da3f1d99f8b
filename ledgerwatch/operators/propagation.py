"""Personalised PageRank over weighted edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.joins import repeated_lookup
from ledgerwatch.sources.staging import release_staged, stage, stage_with_metrics


def propagate_risk(
    links: DataFrame, seeds: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Propagate a total `risk` of 1 from `seeds(account_id, weight)` along `links(payer, payee,
    weight)`. Accounts that are never reached are omitted from the result.

    Each iteration distributes an account's risk to its payees in proportion to the edge weights.
    A fraction `1 - damping` of all risk teleports to the seeds, as does the risk of dangling nodes
    (accounts with no payees). Only the scores are reshuffled and restaged, never the edges.
    """
    links = stage(links)
    out_weights = stage(
        links.groupBy(F.col("payer").alias("account_id")).agg(
            F.sum("weight").alias("paid_out")
        )
    )
    seeds, seed_metrics = stage_with_metrics(seeds, weight=F.sum("weight"))

    def distribute_to_seeds(total_risk: float) -> DataFrame:
        share = F.col("weight") * (total_risk / (seed_metrics["weight"] or 1))
        return seeds.select("account_id", share.alias("risk"))

    scores = previous = distribute_to_seeds(1.0)
    with repeated_lookup(links, "payer", spread_by="payee") as join_links:
        for _ in range(iterations):
            payers, payer_metrics = stage_with_metrics(
                scores.join(out_weights, "account_id"), risk=F.sum("risk")
            )
            release_staged(previous)
            previous = payers
            rates = payers.selectExpr("account_id AS payer", "risk / paid_out AS rate")
            propagated = join_links(rates).select(
                F.col("payee").alias("account_id"),
                (F.col("rate") * F.col("weight") * damping).alias("risk"),
            )
            contributions = propagated.unionByName(
                distribute_to_seeds(1 - damping * (payer_metrics["risk"] or 0))
            )
            scores = contributions.groupBy("account_id").agg(
                F.sum("risk").alias("risk")
            )
        scores = stage(scores)
    release_staged(previous, links, out_weights, seeds)
    return scores
