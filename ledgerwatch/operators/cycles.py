"""Directed triangle detection by intersecting degree-ordered adjacency lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.joins import lookup
from ledgerwatch.schema import MONEY_TOTAL
from ledgerwatch.sources.staging import stage


def find_directed_triangles(links: DataFrame) -> DataFrame:
    """Find each distinct cycle a -> b -> c -> a in `links(payer, payee, txn_count, total_amount)`.

    Edges must be distinct, with no self-loops. Each cycle starts at its lowest account id and
    includes the sums of `txn_count` and `total_amount` over its three edges.

    Accounts are ranked by degree, and each adjacency list holds only higher-ranked neighbours.
    With m edges, no list is longer than sqrt(2m), and a hub's list is nearly empty. A cycle is
    found at the edge opposite its highest-ranked account, which appears in the lists of both
    endpoints. Two-hop paths are never enumerated.
    """
    links = stage(_orient_edges_by_rank(stage(links)))
    incoming = _build_adjacency_lists(
        links.filter("NOT upward"), "payee", "payer"
    ).toDF("payer", "inward")
    outgoing = _build_adjacency_lists(links.filter("upward"), "payer", "payee").toDF(
        "payee", "onward"
    )

    joined = lookup(links, incoming, "payer", "inner", spread_by="payee")
    joined = lookup(joined, outgoing, "payee", "inner", spread_by="payer", like=links)
    common_neighbour = F.explode(
        F.array_intersect(F.map_keys("inward"), F.map_keys("onward"))
    )
    cycles = joined.withColumn("third", common_neighbour).selectExpr(
        "least(array(payer, payee, third), array(payee, third, payer), array(third, payer, payee))"
        " AS accounts",
        "txn_count + inward[third].txn_count + onward[third].txn_count AS txn_count",
        "total_amount + inward[third].total_amount + onward[third].total_amount AS total_amount",
    )
    return cycles.select(
        *(
            F.col("accounts")[i].alias(f"account_{suffix}")
            for i, suffix in enumerate("abc")
        ),
        "txn_count",
        F.col("total_amount").cast(MONEY_TOTAL),
    )


def _orient_edges_by_rank(links: DataFrame) -> DataFrame:
    """Mark edges that point `upward` in rank; drop edges of accounts that only pay or receive."""
    endpoints = links.selectExpr(
        "stack(2, payer, true, payee, false) AS (account, pays)"
    )
    degrees = (
        endpoints.groupBy("account")
        .agg(F.count("*").alias("degree"), F.count_if("pays").alias("outgoing"))
        .filter("outgoing > 0 AND outgoing < degree")
        .drop("outgoing")
    )
    ranked = links
    for node_col, other_col in (("payer", "payee"), ("payee", "payer")):
        node_degrees = degrees.toDF(node_col, f"{node_col}_degree")
        ranked = lookup(
            ranked, node_degrees, node_col, "inner", spread_by=other_col, like=links
        )
    is_upward = (
        "payer_degree < payee_degree OR (payer_degree = payee_degree AND payer < payee)"
    )
    return ranked.selectExpr(*links.columns, f"{is_upward} AS upward")


def _build_adjacency_lists(
    links: DataFrame, node_col: str, neighbour_col: str
) -> DataFrame:
    entries = F.collect_list(
        F.struct(neighbour_col, F.struct("txn_count", "total_amount"))
    )
    return stage(
        links.groupBy(node_col).agg(F.map_from_entries(entries).alias("neighbours"))
    )
