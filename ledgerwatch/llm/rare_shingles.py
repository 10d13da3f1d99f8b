"""Exact prefix filtering (Xiao et al., WWW 2008) for large candidate groups, e.g. templated pages.

Sort a group's shingles by ascending document frequency. If two sets have similarity t, their first
shared shingle is within the first 1 - t of the larger set and the first (1 - t) / (1 + t) of the
smaller one. If that shingle is *rare*, its few documents can be compared pairwise. If it is common,
the smaller set has very few rare shingles. Pages with enough content of their own have more than
that, so a shared template alone never requires comparing them.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.operators.joins import lookup
from ledgerwatch.sources.staging import release_staged, stage

MAX_DOCUMENT_FREQUENCY = 32


def split_by_rarity(
    shingle_sets: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return small candidate groups as `(group, id)`, and the ids of sets with an all-rare prefix.

    `shingle_sets(id, shingles)` must be staged. Any two sets with all-rare prefixes that meet the
    similarity threshold are guaranteed to share a group.
    """

    def prefix_length_sql(overlap: Fraction) -> str:
        return f"size * {overlap.denominator - overlap.numerator}L div {overlap.denominator} + 1"

    probe_prefix = prefix_length_sql(threshold)
    index_prefix = prefix_length_sql(2 * threshold / (1 + threshold))
    exploded = shingle_sets.selectExpr(
        "id", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    common = (
        exploded.groupBy("shingle")
        .count()
        .filter(F.col("count") > MAX_DOCUMENT_FREQUENCY)
    )
    common = stage(common.select("shingle"))
    rare = lookup(exploded, common, "shingle", "left_anti", spread_by="id")
    postings = rare.groupBy("shingle").agg(
        F.collect_list(F.struct("id", "size")).alias("holders")
    )
    # Shingles with identical posting lists are interchangeable, so count and rank them as one run.
    runs = postings.groupBy(F.sort_array("holders").alias("holders")).count()
    runs = runs.selectExpr(
        "xxhash64(holders) AS group", "size(holders) AS n", "count", "inline(holders)"
    )
    running_count = F.sum("count").over(Window.partitionBy("id").orderBy("n", "group"))
    ranked = stage(
        runs.withColumn("last", running_count).filter(f"last - count < {probe_prefix}")
    )
    release_staged(common)

    in_index_prefix = F.expr(f"last - count < {index_prefix}")
    candidates = (
        ranked.filter("n > 1")
        .groupBy("group")
        .agg(F.collect_list("id").alias("ids"), F.bool_or(in_index_prefix).alias("led"))
    )
    groups = candidates.filter("led AND size(ids) > 1").selectExpr(
        "group", "explode(ids) AS id"
    )
    return stage(groups), stage(
        ranked.filter(f"last >= {index_prefix}").select("id").distinct()
    )
