"""Tests for BM25 search against reference SQL and brute-force scoring."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from ledgerwatch.llm import posting_lists
from ledgerwatch.llm.lexical_search import Bm25, TextIndex, index_texts, split_terms
from ledgerwatch.llm.posting_lists import PostingList, top_k_documents
from ledgerwatch.llm.queries import BENCHMARK_MATCHES_SQL, benchmark_matches
from ledgerwatch.sources.staging import staging_scope
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_df,
    generate_text,
    texts,
    with_clashing_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def terms_of(text: str | None) -> list[str]:
    lowercased = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowercased)


def brute_force_bm25(docs, items, k: int, k1: int = 20, b: int = 50) -> list[tuple]:
    term_freqs = [
        (doc_id, Counter(terms_of(text))) for doc_id, text, *_ in docs if terms_of(text)
    ]
    num_docs = len(term_freqs)
    total_terms = sum(tf.total() for _, tf in term_freqs)
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)

    def score_document(tf: Counter, terms: set[str]) -> int:
        length_norm = 100 - b + b * tf.total() * num_docs // total_terms
        return sum(
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))
            for term in terms & tf.keys()
        )

    results = []
    for query_id in {item_id for item_id, _ in items}:
        terms = {
            term
            for item_id, text in items
            if item_id == query_id
            for term in terms_of(text)
        }
        hits = [
            (doc_id, score)
            for doc_id, tf in term_freqs
            if (score := score_document(tf, terms))
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0]))
        results += [(query_id, rank, *hit) for rank, hit in enumerate(hits[:k], 1)]
    return results


def test_query_matches_reference_sql(spark, sample_dir):
    result = benchmark_matches(spark, sample_dir)
    expected = run_sql(sample_dir, BENCHMARK_MATCHES_SQL)
    assert result.columns == expected.column_names and expected.num_rows > 1000
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_same_rows(result, expected)


@given(st.lists(st.text(max_size=20), max_size=5))
def test_terms_are_runs_of_alphanumeric_or_non_ascii_characters(samples):
    assert split_terms(pa.array(samples, pa.string())).to_pylist() == [
        *map(terms_of, samples)
    ]


@given(
    st.lists(
        st.dictionaries(st.integers(0, 30), st.integers(0, 4), min_size=1), max_size=6
    ),
    st.integers(1, 8),
    st.integers(0, 20),
)
def test_top_k_pruning_is_exact_for_any_short_list_threshold(
    postings, k, short_list_threshold
):
    lists = [
        PostingList.of(*np.array(sorted(term_postings.items())).T)
        for term_postings in postings
    ]
    total_scores = sum(map(Counter, postings), Counter())
    expected = sorted(total_scores.items(), key=lambda hit: (-hit[1], hit[0]))[:k]
    assert sorted(top_k_documents(lists, k, short_list_threshold)) == sorted(expected)


def test_long_posting_list_is_probed_only_for_short_list_candidates(monkeypatch):
    bisect_spy = Mock(wraps=posting_lists.bisect_left)
    monkeypatch.setattr(posting_lists, "bisect_left", bisect_spy)
    long_list = PostingList.of(np.arange(100_000), np.arange(100_000) % 7)
    short_lists = [
        PostingList.of(np.arange(start, 100_000, 9000), np.full(12, 50))
        for start in (0, 5)
    ]
    assert [
        score for _, score in top_k_documents([long_list, *short_lists], 3, 100)
    ] == [56] * 3
    assert 3 <= bisect_spy.call_count <= 24


@pytest.mark.parametrize("scoring", [Bm25(), Bm25(k1_tenths=12, b_percent=75)])
def test_segments_shards_and_blocks_do_not_change_the_ranking(
    spark, no_broadcast, scoring
):
    rng = random.Random(2)
    samples = [f"every {generate_text(rng, rng.randrange(40))}" for _ in range(400)] + [
        "Every th ou"
    ] * 200
    rng.shuffle(samples)
    items = list(
        enumerate([*(generate_text(rng, 6) for _ in range(20)), "th OU", "every"])
    )
    index = index_texts(texts(spark, samples).repartition(3), segment_bytes=2000)
    result = index.search(
        make_df(spark, items, ITEM_SCHEMA),
        7,
        scoring=scoring,
        shard_terms=1500,
        block_terms=40,
    )
    assert index.segments.filter("term IS NULL").count() > 10
    expected = brute_force_bm25(
        enumerate(samples), items, 7, scoring.k1_tenths, scoring.b_percent
    )
    assert_same_rows(result, expected)


def test_incrementally_updated_index_matches_full_corpus_scores(
    spark, no_docs, output_dir
):
    rng = random.Random(3)
    samples = [generate_text(rng, rng.randrange(30)) for _ in range(120)]
    docs = texts(spark, samples)
    items = [(item_id, generate_text(rng, 5)) for item_id in range(10)]
    with staging_scope():
        index_texts(no_docs).save(f"{output_dir}/empty")
        index_texts(docs.filter("doc_id % 3 > 0"), segment_bytes=500).save(
            f"{output_dir}/old"
        )
    empty_index, existing_index = (
        TextIndex.load(spark, f"{output_dir}/{name}") for name in ("empty", "old")
    )
    index = empty_index.union(existing_index).union(
        index_texts(docs.filter("doc_id % 3 = 0"))
    )
    result = index.search(make_df(spark, items, ITEM_SCHEMA), 6, shard_terms=700)
    assert_same_rows(result, brute_force_bm25(enumerate(samples), items, 6))

    with pytest.raises(AnalysisException, match="already exists"):
        index.save(f"{output_dir}/old")


def test_handles_edge_case_rows(spark, odd_docs, no_docs):
    items = [row[:2] for row in EDGE_CASE_ROWS] + [
        (7, "unheard-of"),
        (8, "th"),
        (8, "ing"),
        (9, "?!"),
    ]
    queries = with_clashing_columns(make_df(spark, items, ITEM_SCHEMA))
    index = index_texts(odd_docs)
    assert_same_rows(
        index.search(queries, 4), brute_force_bm25(EDGE_CASE_ROWS, items, 4)
    )
    assert collect_rows(index.search(queries.filter("item_id = 7"), 4)) == []
    assert collect_rows(index.search(make_df(spark, [], ITEM_SCHEMA), 4)) == []
    assert collect_rows(index_texts(no_docs).search(queries, 4)) == []
