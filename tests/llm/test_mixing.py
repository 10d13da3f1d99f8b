"""Tests for per-source mixture targets and Pareto sampling."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerwatch.llm import queries
from ledgerwatch.llm.mixing import Mixture
from tests.builders import read_records
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import LONG_TEXT_WORD_COUNT, make_df


def make_sized_documents(spark, rows):
    documents = (
        (doc_id, source, "w " * size) for doc_id, (source, size) in enumerate(rows)
    )
    return make_df(spark, documents, "doc_id long, source string, text string")


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # In code point order the weights are Z 3, a 1, b 2, é 3, null 1. Z's share of 1,500 words is
    # 450, capped at 20; b's share is then 423, capped at 400; the other three split 1,080.
    docs = make_sized_documents(
        spark, [("a", 190), (None, 200), ("é", 400), ("b", 200), ("Z", 10)]
    )
    result = (
        Mixture(docs, (3, 1, 2), budget=1.5).allocation().select("source", "target")
    )
    assert_same_rows(
        result, [("Z", 20), ("b", 400), ("a", 216), ("é", 648), (None, 216)]
    )


def test_pareto_sample_has_fixed_size_and_selects_lowest_odds_ratios(spark):
    rng = random.Random(1)
    sizes = np.array([int(rng.lognormvariate(3, 1)) + 1 for _ in range(3000)])
    docs = make_sized_documents(
        spark, [*(("hot", size) for size in sizes.tolist()), ("unwanted", sizes.sum())]
    )
    mixture = Mixture(docs, {"hot": 1}, budget=0.7, seed=7)
    result = mixture.allocation().filter("source = 'hot'").orderBy("doc_id")
    hash_col = F.xxhash64(F.lit(7), "doc_id", "size")
    hashes, copies = np.array(collect_rows(result.select(hash_col, "copies"))).T

    low, high = 0.0, 1.0
    for _ in range(60):
        probs = np.minimum((rate := (low + high) / 2) * sizes, 1)
        low, high = (rate, high) if probs @ sizes < 0.4 * sizes.sum() else (low, rate)
    uniform = hashes.astype(np.uint64) / 2**64
    sample = np.argsort(uniform / (1 - uniform) * (1 - probs) / probs)[
        : round(probs.sum())
    ]
    assert copies.tolist() == (1 + np.isin(np.arange(len(sizes)), sample)).tolist()
    assert copies @ sizes == pytest.approx(1.4 * sizes.sum(), rel=0.02)
    doc_counts = Counter(
        doc_id for (doc_id,) in collect_rows(mixture.documents().select("doc_id"))
    )
    assert doc_counts == dict(enumerate(copies))


def test_source_mix_is_deterministic_and_close_to_targets(spark, sample_dir):
    first_run, second_run = (
        collect_rows(queries.source_mix(spark, sample_dir)) for _ in range(2)
    )
    assert_same_rows(first_run, second_run)
    sampled_words = defaultdict(int)
    for _, size, _, target, words, _, source in first_run:
        assert words in (0, size, 2 * size)
        sampled_words[source, target] += words
    assert sum(target for _, target in sampled_words) == pytest.approx(
        1.5 * sum(row[1] for row in first_run)
    )
    assert all(
        words == pytest.approx(target, rel=0.06)
        for (_, target), words in sampled_words.items()
    )


def test_source_mix_sizes_and_targets_match_reference(spark, sample_dir):
    input_dir = sample_dir.replace("sf0.01", "sf0.001")
    documents = [
        (row["doc_id"], len(row["text"].encode().split()), row["source"])
        for row in read_records(input_dir, "documents")
    ]
    sizes = {
        source: sum(row[1] for row in documents if row[2] == source)
        for *_, source in documents
    }
    weights = dict(zip(sorted(sizes), cycle((3, 1, 2))))
    targets = {}
    while weights:
        rate = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            source
            for source, weight in weights.items()
            if rate * weight > 2 * sizes[source]
        ]
        for source in capped or list(weights):
            targets[source] = min(rate * weights.pop(source), 2 * sizes[source])
    result = queries.source_mix(spark, input_dir).select(
        "doc_id", "size", "source_size", "target"
    )
    assert_same_rows(
        result,
        [
            (doc_id, n, sizes[source], targets[source])
            for doc_id, n, source in documents
        ],
    )


def test_handles_edge_case_rows(odd_docs, no_docs, no_broadcast):
    mixture = Mixture(odd_docs, (1,), budget=1.5)
    rows = collect_rows(
        mixture.allocation().select("doc_id", "size", "source_size", "copies")
    )
    assert_same_rows(
        [row for row in rows if row[0] != 4],
        [
            (1, 0, 60, 0),
            (2, 0, LONG_TEXT_WORD_COUNT, 0),
            (3, 0, LONG_TEXT_WORD_COUNT, 0),
        ]
        + [(doc_id, 30, 60, 2) for doc_id in (5, 5, 6, None)],
    )
    mixed_df = mixture.documents()
    assert mixed_df.columns == odd_docs.columns and mixed_df.count() == sum(
        row[3] for row in rows
    )
    assert set(collect_rows(mixed_df)) <= set(collect_rows(odd_docs))
    assert Mixture(no_docs, (1,)).allocation().count() == 0
    empty_text_allocation = Mixture(odd_docs.filter("doc_id < 4"), (1,)).allocation()
    assert_same_rows(empty_text_allocation.select("target", "taken"), [(0, 0)] * 3)
