"""Tests that infilling examples match the reference SQL and round-trip losslessly."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerwatch.llm.fill_in_middle import (
    GRAPHEME_PATTERN,
    LINE_PATTERN,
    TOKEN_PATTERN,
    InfillingConfig,
    Sentinels,
    fill_in_middle,
    restore_text,
)
from ledgerwatch.llm.queries import INFILLING_EXAMPLES_SQL, infilling_examples
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, texts


def collect_round_trips(docs, config=InfillingConfig()):
    restored = restore_text(F.col("output"), F.col("form"), config.sentinels)
    return fill_in_middle(docs, config).withColumn("restored", restored).collect()


def test_query_matches_reference_sql(spark, sample_dir):
    result = infilling_examples(spark, sample_dir)
    expected = run_sql(sample_dir, INFILLING_EXAMPLES_SQL)
    assert result.columns == expected.column_names
    assert set(expected["form"].to_pylist()) == {"plain", "psm", "spm"}
    assert_same_rows(result, expected)


@pytest.mark.parametrize("unit", [TOKEN_PATTERN, LINE_PATTERN, GRAPHEME_PATTERN])
def test_texts_with_sentinel_fragments_round_trip(spark, unit):
    rng = random.Random(1)
    fragments = ["<", ">", "P", "S", "M", "<P", "M>", "\n", " ", "é", "é", "😀", "\0"]
    samples = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(2000)
    ]
    rows = collect_round_trips(
        texts(spark, samples), InfillingConfig(unit, percent=100, spm_percent=50)
    )
    assert [row.restored for row in sorted(rows)] == samples
    for row in rows:
        expect_plain = not samples[row.doc_id] or re.search(
            "<[PSM]>", samples[row.doc_id]
        )
        assert (row.form == "plain") == bool(expect_plain)


def test_split_points_cover_all_unit_boundaries():
    config = InfillingConfig(LINE_PATTERN, percent=100)
    text = "one\ntwo\n\nfour"
    examples = [config.example(str(doc_id), text) for doc_id in range(300)]
    assert {example[0] for example in examples} == {4}
    split_points = {
        (prefix_len, prefix_len + middle_len)
        for _, _, prefix_len, middle_len, _ in examples
    }
    boundaries = [0, 4, 8, 9, 13]
    assert split_points == {
        (start, end) for start in boundaries for end in boundaries if start <= end
    }


def test_split_points_vary_with_seed():
    assert (
        len(
            {
                InfillingConfig(seed=seed).example("7", LONG_TEXT[:999])
                for seed in range(9)
            }
        )
        > 7
    )


def test_supports_custom_sentinels(spark):
    sentinels = Sentinels("<|fim_prefix|>", "<|fim_suffix|>", "<|fim_middle|>")
    (row,) = collect_round_trips(
        texts(spark, ["a <P> b"]), InfillingConfig(percent=100, sentinels=sentinels)
    )
    assert row.restored == "a <P> b" and all(
        sentinel in row.output for sentinel in sentinels
    )


def test_rejects_lossy_configs():
    for sentinels in (("##", "<S>", "<M>"), ("<P>", "<P>", "<M>"), ("ab", "bc", "de")):
        with pytest.raises(ValueError, match="overlap"):
            InfillingConfig(sentinels=Sentinels(*sentinels))
    with pytest.raises(ValueError, match="unmatched"):
        InfillingConfig(unit="[a-z]+").example("1", "two words")


def test_handles_edge_case_rows(odd_docs, no_docs):
    rows = collect_round_trips(odd_docs)
    input_rows = [(doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_ROWS]
    expected = [
        (doc_id, len(re.findall(TOKEN_PATTERN, text)), text)
        for doc_id, text in input_rows
    ]
    assert_same_rows([(row.doc_id, row.n, row.restored) for row in rows], expected)
    assert {row[1:] for row in rows if row.doc_id in (1, 2)} == {
        (0, "plain", None, None, "", "")
    }
    assert len({row for row in rows if row.doc_id == 5}) == 1
    assert collect_rows(fill_in_middle(no_docs)) == []
