"""Tests for exact deduplication."""

from __future__ import annotations

import re
from hashlib import sha256

from ledgerwatch.llm import exact_dedup, queries, sieve
from ledgerwatch.llm.exact_dedup import find_exact_duplicates
from ledgerwatch.sources.staging import stage
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import texts


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.exact_copies(spark, sample_dir)
    assert_same_rows(result, run_sql(sample_dir, queries.EXACT_COPIES_SQL))
    assert result.filter("NOT kept").count() > 0


def test_each_refinement_separates_texts_even_with_a_saturated_filter(
    spark, monkeypatch, capsys
):
    docs = texts(spark, ["same, A", "Same, a", "same, b", "else, a", "É", "é"])
    unique_rows = [(doc_id, doc_id, 1, True) for doc_id in range(2, 6)]
    for filter_words in (sieve.FILTER_WORDS, 1):
        monkeypatch.setattr(sieve, "FILTER_WORDS", filter_words)
        result = find_exact_duplicates(docs, prefix_chars=4)
        assert_same_rows(result, [(0, 1, 2, False), (1, 1, 2, True), *unique_rows])
    result.explain()
    assert not re.search("Python|Arrow", capsys.readouterr().out)


def test_hash_column_reuses_grouping_hash(spark, monkeypatch, capsys):
    def explain_and_stage(df):
        df.explain()
        return stage(df)

    monkeypatch.setattr(exact_dedup, "stage", explain_and_stage)
    docs = texts(spark, ["Ab", "aB", "other", None]).selectExpr(
        "*", "'replaced' AS hash"
    )
    result = find_exact_duplicates(docs, hash_col="hash")
    expected = [(1, b"ab"), (1, b"ab"), (2, b"other"), (3, b"")]
    assert_same_rows(
        result.select("keep_id", "hash"),
        [(keep_id, sha256(text).hexdigest()) for keep_id, text in expected],
    )
    assert capsys.readouterr().out.count("sha2(") == 1


def test_handles_edge_case_rows(odd_docs, no_docs, no_broadcast):
    result = find_exact_duplicates(odd_docs)
    assert_same_rows(
        result.select("doc_id", "keep_id", "group_size", "kept"),
        [
            *((1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True), (4, 4, 1, True)),
            *((5, 6, 4, False), (5, 6, 4, False), (6, 6, 4, True), (None, 6, 4, False)),
        ],
    )
    assert result.filter("digest = 'digest' AND survives = 'survives'").count() == 8
    assert find_exact_duplicates(no_docs).count() == 0
