"""Aggregate node-to-root paths in a forest of any depth using pointer doubling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.joins import lookup
from ledgerwatch.sources.staging import release_staged, stage_with_metrics


def sum_paths_to_root(edges: DataFrame) -> DataFrame:
    """Return each `node` in `edges(node, parent, ...)` with its `root` and the remaining columns
    summed along the path to that root. Roots have no row of their own, and the graph must be acyclic.

    Each iteration replaces a node's pointer with its ancestor's, so a path of n edges takes log n
    iterations. Ancestors with very many descendants are salted to mitigate join skew.
    """
    _, _, *value_columns = edges.columns
    paths = edges.withColumn("arrived", F.lit(False))
    while True:
        parent_paths = paths.toDF(
            "parent", "ancestor", *(f"above_{name}" for name in paths.columns[2:])
        )
        extended_paths = lookup(
            paths.filter("NOT arrived"), parent_paths, "parent", spread_by="node"
        ).select(
            "node",
            F.coalesce("ancestor", "parent").alias("parent"),
            *(
                (F.col(name) + F.zeroifnull(f"above_{name}")).alias(name)
                for name in value_columns
            ),
            F.coalesce("above_arrived", F.lit(True)).alias("arrived"),
        )
        all_paths = extended_paths.union(paths.filter("arrived"))
        next_paths, metrics = stage_with_metrics(
            all_paths, on_the_way=F.count_if(~F.col("arrived"))
        )
        release_staged(paths)
        paths = next_paths
        if not metrics["on_the_way"]:
            return paths.drop("arrived").withColumnRenamed("parent", "root")
