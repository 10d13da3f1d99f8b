"""Mix data sources to target weights using Pareto order sampling (Rosen, 1997)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.operators.joins import lookup, make_unique_column_name
from ledgerwatch.sources.staging import release_staged, stage

Weights = Mapping[str | None, float] | Sequence[float]


def word_count(text: str | Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(
        F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")
    ).cast("long")


class Mixture:
    """A sampling plan that allocates `budget` times the corpus word count to sources by weight.

    Each source is capped at `max_copies` times its word count, and the excess is redistributed by
    weight. Every document is first replicated once per full pass over its source that fits in the
    target. The remaining words come from one extra copy of a sample drawn with probability
    proportional to size. The sample size is fixed at the sum of the inclusion probabilities, and
    the documents with the lowest ratio of random odds to inclusion odds are selected.

    `weights` is either a mapping from source to weight (0 if omitted) or a sequence that is cycled
    over the sources in code point order. Planning sorts one row per source in a single task;
    documents are never sorted or partitioned by source.

    Null is a valid source and sorts last. Null and blank texts have size 0 and are never sampled.
    Sampling hashes `seed`, id and size, so it is deterministic, null ids need no special handling,
    and duplicate rows get the same number of copies: all rows tied at the cutoff are selected.
    Texts are never truncated, so a source can miss its target by about the size of its longest
    document. Empty input produces empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        *,
        budget: float = 1.0,
        max_copies: int = 2,
        seed: int = 0,
        id_col: str = "doc_id",
        source_col: str = "source",
        text_col: str = "text",
    ):
        values = weights.values() if isinstance(weights, Mapping) else weights
        if not values or min(values) < 0 or budget < 0 or max_copies < 1:
            raise ValueError(
                "need weights and a budget that are not negative, and a copy at least"
            )
        self._docs, self._seed = docs, seed
        self._id = id_col
        self._source = source_col
        self._text = text_col
        # Wrap the source in a struct to get a null-safe join and grouping key.
        self._stratum = F.struct(F.col(source_col).alias("source"))
        sizes = docs.select(id_col, self._stratum, word_count(text_col))
        self._sizes = stage(sizes.toDF("id", "stratum", "size"))

        histogram = stage(self._sizes.groupBy("stratum", "size").count())
        targets = stage(_compute_source_targets(histogram, weights, budget, max_copies))
        sampling_rates = stage(_compute_sampling_rates(histogram, targets))
        rank = _pareto_rank(F.col("id"), F.col("size"), F.col("rate"), seed)
        eligible = lookup(
            self._sizes, sampling_rates, "stratum", spread_by="id"
        ).filter("size > 0")
        cutoffs = _compute_rank_cutoffs(eligible.withColumn("rank", rank))
        self._plan = stage(sampling_rates.join(cutoffs, "stratum", "left"))
        release_staged(histogram, targets, sampling_rates)

    def allocation(self) -> DataFrame:
        """Return each row's id, `size`, `source_size`, `target`, `taken` (words), `copies` and source."""
        plans = self._plan.select("stratum", F.struct("*").alias("plan"))
        copies = self._copies(F.col("id"), F.col("size"), F.col("plan"))
        return lookup(self._sizes, plans, "stratum", spread_by="id").select(
            F.col("id").alias(self._id),
            "size",
            "plan.source_size",
            "plan.target",
            (copies * F.col("size")).alias("taken"),
            copies.alias("copies"),
            F.col("stratum.source").alias(self._source),
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with all input columns and one row per allocated copy."""
        stratum_col, size_col, plan_col = (
            make_unique_column_name(self._docs, n) for n in ("stratum", "size", "plan")
        )
        with_sizes = self._docs.withColumns(
            {stratum_col: self._stratum, size_col: word_count(self._text)}
        )
        plans = self._plan.select("stratum", F.struct("*")).toDF(stratum_col, plan_col)
        strata = self._sizes.select(F.col("stratum").alias(stratum_col))
        with_plans = lookup(
            with_sizes, plans, stratum_col, spread_by=f"`{self._id}`", like=strata
        )
        copies = self._copies(F.col(self._id), F.col(size_col), F.col(plan_col))
        replicated = with_plans.withColumn(
            size_col, F.explode(F.array_repeat(F.lit(0), copies))
        )
        return replicated.drop(stratum_col, size_col, plan_col)

    def _copies(self, doc_id: Column, size: Column, plan: Column) -> Column:
        rank = _pareto_rank(doc_id, size, plan["rate"], self._seed)
        extra_copy = F.when(rank <= plan["cutoff"], 1).otherwise(0)
        return F.when(size > 0, plan["whole"] + extra_copy).otherwise(0).cast("int")


def _compute_source_targets(
    histogram: DataFrame, weights: Weights, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's target word count by weighted water-filling, up to its cap.

    The level is the number of words per unit of weight. Sources that saturate first are capped and
    the others share the remaining budget. Capping too few or too many sources underestimates the
    level, so the correct level is the maximum.
    """
    sources = histogram.groupBy("stratum").agg(
        F.expr("sum(size * count) AS source_size"),
        F.expr("ceil(sqrt(sum(count))) AS bins"),
    )
    weighted = sources.withColumns(
        {
            "weight": _source_weight(weights),
            "cap": F.col("source_size") * float(max_copies),
        }
    )
    cap_window = Window.orderBy(
        F.try_divide("cap", "weight").asc_nulls_last(), "stratum"
    )
    full_window = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capped_words = F.sum("cap").over(cap_window) - F.col("cap")
    uncapped_weight = (
        F.sum("weight").over(full_window)
        - F.sum("weight").over(cap_window)
        + F.col("weight")
    )
    level = F.try_divide(
        F.sum("source_size").over(full_window) * budget - capped_words, uncapped_weight
    )
    levels = weighted.withColumn(
        "level", F.when(F.col("weight") > 0, level).otherwise(0)
    )
    target = F.least("cap", F.col("weight") * F.max("level").over(full_window))
    targets = levels.select("stratum", "source_size", "bins", target.alias("target"))
    return targets.withColumn(
        "whole", F.expr("floor(target / greatest(source_size, 1))")
    )


def _source_weight(weights: Weights) -> Column:
    source = F.col("stratum.source")
    if isinstance(weights, Mapping):
        cases = (
            F.when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        return F.coalesce(*cases, F.lit(0.0))
    position = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
    return F.lit([float(value) for value in weights])[position % len(weights)]


def _compute_sampling_rates(histogram: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the `rate` at which probabilities min(1, rate * size) yield the remaining words, and their
    sum as `sample_size`. The rate is solved like the level in `_compute_source_targets`.
    """
    sizes = histogram.filter("size > 0").join(targets, "stratum")
    size_window = Window.partitionBy("stratum").orderBy("size")
    words = F.col("size").cast("double") * F.col("count")
    larger_doc_words = F.col("source_size") - F.sum(words).over(size_window)
    remaining_words = F.expr("target - whole * source_size")
    rate = (remaining_words - larger_doc_words) / F.sum(words * F.col("size")).over(
        size_window
    )
    sampling_rates = (
        sizes.withColumn("rate", rate)
        .withColumn("rate", F.max("rate").over(Window.partitionBy("stratum")))
        .groupBy("stratum", "rate")
        .agg(F.expr("bigint(round(sum(count * least(1, rate * size)))) AS sample_size"))
    )
    return targets.join(sampling_rates, "stratum", "left")


def _pareto_rank(doc_id: Column, size: Column, rate: Column, seed: int) -> Column:
    """Return Q / (1 + Q) for Q = odds(uniform) / odds(inclusion), preserving order within [0, 1]."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, size), 12) + 0.5
    ) / 2**52
    inclusion_prob = F.least(rate * size, F.lit(1.0))
    q_numerator = uniform * (1 - inclusion_prob)
    q_denominator = (1 - uniform) * inclusion_prob
    return q_numerator / (q_numerator + q_denominator)


def _compute_rank_cutoffs(ranked: DataFrame) -> DataFrame:
    """Find the rank of the last sampled document in each source by two-pass exact selection.

    A source's n documents are counted in sqrt(n) rank bins, and only the bin containing the cutoff
    is sorted, so no task processes more than about sqrt(n) of its rows.
    """
    binned = ranked.selectExpr(
        "id", "stratum", "sample_size", "rank", "floor(rank * bins) AS bin"
    )
    cutoff_bins = stage(_find_sample_boundary(binned, "bin"))
    join_keys = ["stratum", "bin"]
    cutoff_bin_rows = lookup(
        binned.drop("sample_size"), cutoff_bins, join_keys, "inner", spread_by="id"
    )
    return _find_sample_boundary(cutoff_bin_rows, "rank").selectExpr(
        "stratum", "rank AS cutoff"
    )


def _find_sample_boundary(df: DataFrame, order_col: str) -> DataFrame:
    """Find the `order_col` value where each sample ends and the number of rows sampled at it."""
    counts = df.groupBy("stratum", "sample_size", order_col).count()
    preceding_count = F.sum("count").over(
        Window.partitionBy("stratum").orderBy(order_col)
    ) - F.col("count")
    remaining = counts.withColumn("sample_size", F.col("sample_size") - preceding_count)
    return remaining.filter("sample_size BETWEEN 1 AND count").drop("count")
