"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.joins import lookup
from ledgerwatch.sources.staging import release_staged, stage, stage_with_metrics

_STEPS_PER_HASH = 4


def connected_components(links: DataFrame) -> DataFrame:
    """Label nodes by connected component, given undirected edges as two id columns.

    Returns `(node, component)`, where the label is the id of one of the component's nodes.
    `links` is read more than once, so it should be staged.

    Each iteration merges every node into its lowest-hash neighbour, until no edges remain.
    A new hash seed shrinks the graph by a constant factor regardless of its shape, so even a long
    chain takes O(log n) iterations. Each seed is reused a few times, so a star graph takes two.
    """
    links = links.toDF("a", "b")
    mappings = []
    while True:
        mappings.append(
            stage(_choose_leaders(links, seed=len(mappings) // _STEPS_PER_HASH))
        )
        contracted, metrics = stage_with_metrics(_contract_edges(links, mappings[-1]))
        release_staged(links)
        links = contracted
        if not metrics["rows"]:
            break
    release_staged(links)

    labels = mappings.pop()
    for leaders in reversed(mappings):
        merged = lookup(
            leaders, labels.toDF("leader", "component"), "leader", spread_by="node"
        )
        relabelled = stage(
            merged.selectExpr("node", "coalesce(component, leader) AS component")
        )
        release_staged(labels, leaders)
        labels = relabelled
    return labels.toDF("node", "component")


def connected_components_by_min_id(links: DataFrame) -> DataFrame:
    """Compute `connected_components` and label each component with its minimum node id."""
    components = connected_components(links)
    min_ids = stage(components.groupBy("component").agg(F.min("node").alias("lowest")))
    labelled = lookup(components, min_ids, "component", "inner", spread_by="node")
    return labelled.selectExpr("node", "lowest AS component")


def _choose_leaders(links: DataFrame, seed: int) -> DataFrame:
    edges = links.selectExpr("stack(2, a, b, b, a) AS (node, other)")
    candidates = edges.groupBy("node").agg(
        F.expr(f"min_by(other, xxhash64({seed}, other)) AS other")
    )
    return candidates.selectExpr(
        "node",
        f"if(xxhash64({seed}, other) < xxhash64({seed}, node), other, node) AS leader",
    )


def _contract_edges(links: DataFrame, leaders: DataFrame) -> DataFrame:
    edges = links
    for node_col, other_col, leader_col in (("a", "b", "x"), ("b", "a", "y")):
        edges = lookup(
            edges,
            leaders.toDF(node_col, leader_col),
            node_col,
            spread_by=other_col,
            like=links,
        )
    return (
        edges.filter("x != y")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
        .distinct()
    )
