"""Multi-hop analysis of the payment graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.money import total
from ledgerwatch.operators.components import connected_components
from ledgerwatch.operators.cycles import find_directed_triangles
from ledgerwatch.operators.joins import lookup
from ledgerwatch.operators.paths import find_nearest_targets
from ledgerwatch.operators.propagation import propagate_risk
from ledgerwatch.schema import RECEIVER, SENDER
from ledgerwatch.sources.books import LedgerSource, open_ledger
from ledgerwatch.sources.staging import stage


def three_account_cycles(spark: SparkSession, source: LedgerSource) -> DataFrame:
    """Find directed cycles of three accounts, with their transfer count and total amount."""
    edges = (
        _build_account_edges(open_ledger(spark, source).transfers)
        .groupBy("payer", "payee")
        .agg(F.count("*").alias("txn_count"), F.sum("amount").alias("total_amount"))
    )
    return find_directed_triangles(edges)


def fraud_rings(spark: SparkSession, source: LedgerSource) -> DataFrame:
    """Group accounts connected by flagged transfers into rings, with size and flagged amount.

    Each ring is a connected component, identified by its lowest account ID.
    """
    edges = stage(_build_account_edges(open_ledger(spark, source).flagged_transfers))
    members = connected_components(edges.select("payer", "payee")).toDF(
        "account_id", "component"
    )
    outflows = edges.groupBy(F.col("payer").alias("account_id")).agg(
        F.sum("amount").alias("paid")
    )
    rings = (
        members.join(outflows, "account_id", "left")
        .groupBy("component")
        .agg(
            F.min("account_id").alias("ring_id"),
            F.count("*").alias("ring_size"),
            total("paid").alias("ring_amount"),
        )
    )
    return lookup(members, rings, "component", "inner", spread_by="account_id").drop(
        "component"
    )


def fraud_exposure_hops(spark: SparkSession, source: LedgerSource) -> DataFrame:
    """Compute the shortest payment path, in hops, from each account to a flagged sender.

    `nearest_suspect` is the lowest flagged sender ID at that distance. Both it and `hops` are null
    if no path exists.
    """
    ledger = open_ledger(spark, source)
    suspects = ledger.flagged_senders.select(F.col(SENDER).alias("account_id"))
    shortest_paths = find_nearest_targets(
        _build_account_edges(ledger.transfers), suspects
    )
    exposure = ledger.accounts.join(shortest_paths, "account_id", "left")
    return exposure.selectExpr("account_id", "hops", "target AS nearest_suspect")


def risk_propagation(
    spark: SparkSession,
    source: LedgerSource,
    *,
    iterations: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Score accounts by propagating risk from flagged senders through the payment graph.

    Each account is seeded with its share of all flags and distributes risk in proportion to the
    positive amounts it paid to other accounts. Scores sum to 1 across accounts with transfers, or
    are all 0 if there are no flags.
    """
    ledger = open_ledger(spark, source)
    edges = (
        _build_account_edges(ledger.transfers)
        .filter("amount > 0")
        .groupBy("payer", "payee")
        .agg(F.sum("amount").cast("double").alias("weight"))
    )
    seeds = ledger.flagged_senders.selectExpr(
        f"{SENDER} AS account_id", "flag_count AS weight"
    )
    risk_scores = propagate_risk(edges, seeds, iterations, damping)
    active_accounts = ledger.account_flows.select("account_id")
    return active_accounts.join(risk_scores, "account_id", "left").fillna(0.0, "risk")


def _build_account_edges(transfers: DataFrame) -> DataFrame:
    edges = transfers.selectExpr(f"{SENDER} AS payer", f"{RECEIVER} AS payee", "amount")
    return edges.filter("payer != payee")
