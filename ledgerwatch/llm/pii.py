"""PII detection using weak supervision (based on Ratner et al., NeurIPS 2016).

Spans matched by `pii_patterns` are always treated as PII. Other candidates have no ground truth, so
the labelers in `pii_labelers` vote on them. Expectation-maximisation estimates each labeler's
reliability and the class prior from their agreement. The resulting soft labels train a logistic
span classifier, which makes the final prediction. It is trained on each example both with and
without its votes, so it learns to use shape and context for spans on which every labeler abstains.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.pii_labelers import (
    FEATURE_SLOTS,
    PII_KINDS,
    LABELERS,
    Candidate,
    find_candidates,
)
from ledgerwatch.llm.pii_patterns import find_base_spans
from ledgerwatch.llm.tasks import (
    broadcast_model,
    map_batches,
    map_column,
    slice_batches,
    sanitize_text,
)
from ledgerwatch.sources.staging import release_staged, stage

EXAMPLES_PER_KIND = 20_000

_RESULT_SCHEMA = "spans array<struct<kind string, start long, end long, score double>>, redacted string"

_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.85, 20
_RELIABILITY_RANGE = (0.6, 0.995)
_SHARE_RANGE = (0.25, 0.75)
_ALL_ABSTAIN_PROBABILITY = 0.05
# The labelers have low recall, so abstention is weak evidence and these examples are downweighted.
_ALL_ABSTAIN_WEIGHT = 0.1
_TRAINING_STEPS = 100


@dataclass(frozen=True)
class SpanModel:
    """Labeler reliabilities and classifier weights for each PII kind.

    There is one weight per feature slot, followed by three per labeler: negative, abstain, positive.
    """

    reliabilities: np.ndarray
    weights: np.ndarray

    def probabilities(self, candidates: Sequence[Candidate]) -> np.ndarray:
        """Predict the probability that each candidate is PII."""
        *_, kinds, votes, features = map(np.array, zip(*candidates))
        slots, offsets = _build_classifier_inputs(votes, features)
        return _sigmoid(offsets + self.weights[kinds[:, None], slots].sum(axis=1))

    def spans(self, text: str, min_score: float) -> list[tuple[str, int, int, float]]:
        """Return rule-based spans, then candidates above `min_score` not covered by earlier spans."""
        spans = [(*span, 1.0) for span in find_base_spans(text)]
        if candidates := list(find_candidates(text)):
            covered = np.zeros(len(text), bool)
            for _, start, end, _ in spans:
                covered[start:end] = True
            for (start, end, kind, *_), score in zip(
                candidates, self.probabilities(candidates).tolist()
            ):
                if score > min_score and not covered[start:end].all():
                    covered[start:end] = True
                    spans.append((PII_KINDS[kind].name, start, end, score))
        return spans


def train_span_model(
    docs: DataFrame,
    *,
    examples_per_kind: int = EXAMPLES_PER_KIND,
    text_col: str = "text",
) -> SpanModel:
    """Estimate reliabilities from the votes on every candidate, then train the classifier.

    Spark counts candidates by kind and vote pattern, which gives at most a few thousand groups.
    For each kind, the classifier is trained on a sample of up to about `examples_per_kind` distinct
    candidates with a vote, and up to the same number without.
    """
    schema = "kind int, votes array<tinyint>, features array<smallint>"
    candidates = stage(
        map_batches(docs.select(sanitize_text(text_col)), _featurize_candidates, schema)
    )
    vote_patterns = sorted(candidates.groupBy("kind", "votes").count().collect())
    stratum_sizes = np.ones((len(PII_KINDS), 2))
    for kind, votes, count in vote_patterns:
        stratum_sizes[kind, int(any(votes))] += count
    rates = np.minimum(examples_per_kind / stratum_sizes, 1)
    rate = F.lit(rates.ravel().tolist())[
        F.expr("2 * kind + int(exists(votes, vote -> vote != 0))")
    ]
    sample = candidates.filter(
        F.pmod(F.xxhash64("votes", "features"), 2**40) / 2**40 < rate
    )
    examples = sorted(sample.groupBy(*candidates.columns).count().collect())
    release_staged(candidates)

    reliabilities, weights = [], []
    for kind in range(len(PII_KINDS)):
        vote_counts = [
            (*votes, n) for kind_index, votes, n in vote_patterns if kind_index == kind
        ]
        vote_counts = np.array(vote_counts, np.int64).reshape(-1, len(LABELERS) + 1)
        reliability, class_prior = estimate_reliabilities(
            vote_counts[:, :-1], vote_counts[:, -1]
        )
        kind_examples = [example[1:] for example in examples if example[0] == kind]
        reliabilities.append(reliability)
        weights.append(
            _train_classifier(
                kind_examples, rates[kind, 1] / rates[kind, 0], reliability, class_prior
            )
        )
    return SpanModel(np.array(reliabilities), np.array(weights, np.float32))


def detect_pii(
    docs: DataFrame,
    model: SpanModel,
    *,
    min_score: float = 0.55,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, PII `spans` and `redacted` text, with each span replaced by its kind.

    A span has a kind, start and exclusive end offsets in code points, and a score. Spans are ordered
    by kind, with the four rule-based kinds first, and then by start. No shuffle is required.

    Null and empty texts have no spans and are redacted to an empty string. Texts are never
    truncated. Rows are processed independently, so duplicates are preserved, ids may be null, and
    empty input produces empty output. Other columns are ignored.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def detect_batch(texts: pa.Array) -> tuple[list, list]:
        text_list = texts.to_pylist()
        spans = [model_broadcast.value.spans(text, min_score) for text in text_list]
        return spans, list(map(_redact, text_list, spans))

    return map_column(
        docs, [id_col], sanitize_text(text_col), detect_batch, _RESULT_SCHEMA
    )


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, float]:
    """Estimate each labeler's accuracy when it votes, and the class prior among rows with a vote.

    `counts` is the frequency of each row of votes. Labelers are assumed to make independent errors
    and be better than random. The prior is clipped so that a noisy corpus cannot override a labeler.
    """
    reliability = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    class_prior = 0.5
    counts = counts * votes.any(axis=1)
    # A row with a single vote has no agreement signal, so it says nothing about labeler accuracy.
    overlap_counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    for _ in range(_TRAINING_STEPS):
        posterior = compute_soft_labels(votes, reliability, class_prior)
        correct_votes = (overlap_counts * posterior) @ (votes > 0) + (
            overlap_counts * (1 - posterior)
        ) @ (votes < 0)
        total_votes = overlap_counts @ (votes != 0)
        estimate = (correct_votes + _PRIOR_RELIABILITY * _PRIOR_VOTES) / (
            total_votes + _PRIOR_VOTES
        )
        reliability = estimate.clip(*_RELIABILITY_RANGE)
        class_prior = (counts @ posterior + _PRIOR_VOTES / 2) / (
            counts.sum() + _PRIOR_VOTES
        )
        class_prior = np.clip(class_prior, *_SHARE_RANGE)
    return reliability, class_prior


def compute_soft_labels(
    votes: np.ndarray, reliability: np.ndarray, class_prior: float
) -> np.ndarray:
    """Return the probability that each row of votes is positive, or a low default if all abstain."""
    posterior = _sigmoid(_logit(class_prior) + votes @ _logit(reliability))
    return np.where(votes.any(axis=1), posterior, _ALL_ABSTAIN_PROBABILITY)


def _train_classifier(
    examples: Sequence[tuple],
    abstain_scale: float,
    reliability: np.ndarray,
    class_prior: float,
) -> np.ndarray:
    """Fit logistic regression to soft labels by accelerated gradient descent with a curvature bound.

    The weights are regularized towards the weighted vote, which dominates where data is sparse.
    `abstain_scale` corrects for the different sampling rate of examples without a vote.
    """
    prior_weights = np.append(
        np.zeros(FEATURE_SLOTS), np.outer(_logit(reliability), [-1, 0, 1])
    )
    if not examples:
        return prior_weights
    votes, features, counts = map(np.array, zip(*examples))
    labels = compute_soft_labels(votes, reliability, class_prior)
    has_vote = votes.any(axis=1)
    counts = counts * np.where(has_vote, 1, _ALL_ABSTAIN_WEIGHT * abstain_scale)
    augmented_rows = np.append(np.arange(len(votes)), np.flatnonzero(has_vote))
    slots, offsets = _build_classifier_inputs(
        np.vstack([votes, 0 * votes[has_vote]]), features[augmented_rows]
    )
    labels = labels[augmented_rows]
    counts = counts[augmented_rows]

    def sum_by_slot(values: np.ndarray) -> np.ndarray:
        return np.bincount(
            slots.ravel(), values.repeat(slots.shape[1]), len(prior_weights)
        )

    step_sizes = 1 / (sum_by_slot(counts) * slots.shape[1] / 4 + 1)
    step_sizes[FEATURE_SLOTS + 1 :: 3] = 0
    weights = lookahead = prior_weights
    for iteration in range(_TRAINING_STEPS):
        errors = counts * (_sigmoid(offsets + lookahead[slots].sum(axis=1)) - labels)
        prev_weights = weights
        weights = lookahead - step_sizes * (
            sum_by_slot(errors) + lookahead - prior_weights
        )
        lookahead = weights + iteration / (iteration + 3) * (weights - prev_weights)
    return weights


def _build_classifier_inputs(
    votes: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each candidate's active weight indices and fixed log-odds offset."""
    slots = np.hstack(
        [features, FEATURE_SLOTS + 3 * np.arange(len(LABELERS)) + 1 + votes]
    )
    return slots, np.where(votes.any(axis=1), 0, _logit(_ALL_ABSTAIN_PROBABILITY))


def _featurize_candidates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    types = pa.int32(), pa.list_(pa.int8()), pa.list_(pa.int16())
    for batch in slice_batches(batches):
        if rows := [
            candidate[2:]
            for text in batch[0].to_pylist()
            for candidate in find_candidates(text)
        ]:
            yield pa.record_batch(
                [*map(pa.array, zip(*rows), types)], Candidate._fields[2:]
            )


def _redact(text: str, spans: list[tuple]) -> str:
    segments, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            segments += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*segments, text[cursor:]])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _logit(probabilities: np.ndarray | float) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
