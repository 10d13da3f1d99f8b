"""Logistic regression, stored as a readable table of weights and scored in plain Spark SQL.

Fitting makes about a dozen passes over the examples, so they are staged as packed numeric blocks.
Each task processes its blocks with matrix multiplication and returns one small matrix of sums.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from functools import partial, reduce
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.session import runs_on_executors
from ledgerwatch.sources.staging import release_staged, stage

INTERCEPT = "(intercept)"

_REGULARISATION = 0.005
_MAX_ITERATIONS = 25
_TOLERANCE = 1e-6
_MIN_PROBABILITY = 1e-16

_EXAMPLES_PER_BLOCK = 32
_BLOCKS_PER_BATCH = 128

# Floating-point sums vary in their last digits with the partitioning. Rounding the weights makes
# the model reproducible regardless of how the examples are partitioned.
_WEIGHT_DECIMALS = 5


def fit(
    examples: DataFrame, features: Mapping[str, Column], label: Column
) -> DataFrame:
    """Fit a model and return it as `(feature, weight)` rows. Null features are treated as 0.

    Constant features are dropped. If the label is constant, or all features are, the result is an
    intercept-only model.
    """
    names = [INTERCEPT, *features]
    columns = [
        F.lit(1.0),
        *map(_to_double_or_zero, features.values()),
        label.cast("double"),
    ]
    numeric_df = examples.select(
        *(column.alias(f"_{i}") for i, column in enumerate(columns))
    )
    blocks = stage(numeric_df.mapInArrow(_pack_blocks, "block binary"))
    aggregate = partial(_aggregate_blocks, blocks, len(columns))

    col_max, neg_col_min = aggregate(
        _compute_column_bounds, np.fmax, np.full((2, len(columns)), -np.inf)
    )
    has_variance = -neg_col_min < col_max
    if has_variance[-1] and has_variance[:-1].any():
        used = np.array([True, *has_variance[1:-1], False])
        weights = dict(zip(compress(names, used), _fit_irls(aggregate, used)))
    else:
        negatives, positives = aggregate(_count_classes, np.add, np.zeros(2))
        weights = {INTERCEPT: math.log((positives + 1) / (negatives + 1))}
    release_staged(blocks)
    rounded = [round(float(weight), _WEIGHT_DECIMALS) for weight in weights.values()]
    table = pa.table({"feature": list(weights), "weight": rounded})
    return examples.sparkSession.createDataFrame(table)


def predict_probability(model: DataFrame, features: Mapping[str, Column]) -> Column:
    """Return the positive-class probability. `features` must match those used to fit the model."""
    terms = {INTERCEPT: F.lit(1), **features}
    log_odds = sum(
        _to_double_or_zero(terms[name]) * weight
        for name, weight in sorted(model.collect())
    )
    return 1 / (1 + F.exp(-log_odds))


def _to_double_or_zero(feature: Column) -> Column:
    return F.zeroifnull(feature.cast("double"))


def _fit_irls(aggregate: Callable[..., np.ndarray], used: np.ndarray) -> np.ndarray:
    """Fit weights for the `used` columns by iteratively reweighted least squares (IRLS).

    The first weight is the intercept, which is not regularised.
    """
    size = used.sum() + 1

    def solve_step(weights: np.ndarray | None) -> np.ndarray:
        gram = aggregate(
            partial(_compute_weighted_gram_matrix, used, weights),
            np.add,
            np.zeros((size, size)),
        )
        if not np.isfinite(gram).all():
            raise ValueError("labels and features must be finite numbers")
        moments = gram / gram[0, 0]
        penalty = np.full(size - 1, _REGULARISATION)
        if weights is None:
            # Scale the penalty so the initial estimate is fitted as if on standardised columns.
            variances = np.diag(moments) - moments[0] ** 2
            penalty *= variances[:-1] / math.sqrt(variances[-1])
        penalty[0] = 0
        return np.linalg.solve(moments[:-1, :-1] + np.diag(penalty), moments[:-1, -1])

    weights = solve_step(None)
    for _ in range(_MAX_ITERATIONS):
        prev_weights, weights = weights, solve_step(weights)
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    return weights


def _aggregate_blocks(
    blocks: DataFrame,
    width: int,
    measure: Callable,
    combine: np.ufunc,
    neutral: np.ndarray,
) -> np.ndarray:
    """Unpack blocks into `width`-column matrices, apply `measure` and reduce with `combine`."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        acc = neutral
        for batch in batches:
            for start in range(0, len(batch), _BLOCKS_PER_BATCH):
                packed = b"".join(
                    batch["block"].slice(start, _BLOCKS_PER_BATCH).to_pylist()
                )
                acc = combine(acc, measure(np.frombuffer(packed).reshape(-1, width)))
        yield pa.record_batch({"result": [acc.tobytes()]})

    results = blocks.mapInArrow(aggregate_partition, "result binary").collect()
    partial_aggregates = (
        np.frombuffer(result).reshape(neutral.shape) for (result,) in results
    )
    return reduce(combine, partial_aggregates, neutral)


@runs_on_executors
def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        examples = np.column_stack(
            [col.to_numpy(zero_copy_only=False) for col in batch.columns]
        )
        starts = range(0, len(examples), _EXAMPLES_PER_BLOCK)
        blocks = [
            examples[start : start + _EXAMPLES_PER_BLOCK].tobytes() for start in starts
        ]
        yield pa.record_batch({"block": pa.array(blocks, pa.binary())})


def _compute_column_bounds(examples: np.ndarray) -> np.ndarray:
    return np.stack([np.fmax.reduce(examples), -np.fmin.reduce(examples)])


def _count_classes(examples: np.ndarray) -> np.ndarray:
    return np.bincount(examples[:, -1] == 1, minlength=2)


def _compute_weighted_gram_matrix(
    used: np.ndarray, weights: np.ndarray | None, examples: np.ndarray
) -> np.ndarray:
    """Compute the weighted Gram matrix of the `used` columns and the IRLS working response."""
    features = examples[:, used]
    labels = examples[:, -1]
    if weights is None:
        working_response = np.log((labels + 0.5) / (1.5 - labels))
        variance = 1.0
    else:
        log_odds = features @ weights
        probability = np.clip(
            (1 + np.tanh(log_odds / 2)) / 2, _MIN_PROBABILITY, 1 - _MIN_PROBABILITY
        )
        variance = probability * (1 - probability)
        working_response = log_odds + (labels - probability) / variance
    augmented = np.column_stack([features, working_response])
    return (augmented.T * variance) @ augmented
