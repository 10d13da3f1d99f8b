"""Shortest paths from every account to the nearest of a set of target accounts."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.joins import lookup
from ledgerwatch.sources.staging import release_staged, stage, stage_with_metrics


def find_nearest_targets(links: DataFrame, targets: DataFrame) -> DataFrame:
    """Find each account's nearest target in `targets(account_id)` along `links(payer, payee)`.

    For each account that can reach a target, returns the shortest path length, `hops`, and the
    lowest `target` id at that distance. Path length is unbounded.

    Runs a breadth-first search backwards from the targets until the frontier is empty, keeping only
    the edges whose payer is still unvisited.
    """
    frontier = stage(targets.selectExpr("account_id", "account_id AS target"))
    levels = [frontier.withColumn("hops", F.lit(0))]
    edges = links.select("payer", "payee")
    remaining = edges.distinct()
    for hops in count(1):
        expanded = _expand_frontier(remaining, frontier, like=edges)
        labelled, metrics = stage_with_metrics(expanded, arrived=F.count("target"))
        release_staged(edges)
        edges = labelled
        if not metrics["arrived"]:
            break
        reached = labelled.filter("target IS NOT NULL").groupBy(
            F.col("payer").alias("account_id")
        )
        frontier = stage(reached.agg(F.min("target").alias("target")))
        levels.append(frontier.withColumn("hops", F.lit(hops)))
        remaining = labelled.filter("target IS NULL").select("payer", "payee")
    release_staged(edges)
    return reduce(DataFrame.unionByName, levels)


def _expand_frontier(
    links: DataFrame, frontier: DataFrame, like: DataFrame
) -> DataFrame:
    """Drop the frontier's outgoing edges and label its incoming edges with their `target`."""
    payers = frontier.toDF("payer", "target")
    payees = frontier.toDF("payee", "target")
    unvisited = lookup(
        links, payers, "payer", "left_anti", spread_by="payee", like=like
    )
    return lookup(unvisited, payees, "payee", spread_by="payer", like=like)
