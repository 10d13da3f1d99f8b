"""Tests for individual corpus pipeline stages and the end-to-end run."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

from tokenizers import Tokenizer

import corpus_pipeline
from ledgerwatch.llm.queries import default_tokenizer_path
from ledgerwatch.sources.staging import stage
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    apply_random_edits,
    make_df,
    generate_text,
    with_clashing_columns,
)


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(1)
    language_by_id = {doc_id: ("en", "de")[doc_id % 2] for doc_id in range(100, 180)}
    clean_texts = {
        doc_id: generate_text(rng, 100, language)
        for doc_id, language in language_by_id.items()
    }
    boilerplate = generate_text(rng, 40)
    texts = {
        doc_id: f"{boilerplate}\n{text}" if doc_id < 120 else text
        for doc_id, text in clean_texts.items()
    }
    # Document 200 only becomes a near duplicate after boilerplate removal.
    texts |= {
        200: apply_random_edits(rng, clean_texts[100], 1),
        201: clean_texts[150],
        202: boilerplate,
        203: "это проверка " * 9,
    }
    rows = [
        (doc_id, text, language_by_id.get(doc_id), "c", len(text))
        for doc_id, text in texts.items()
    ]
    docs = input_df = with_clashing_columns(
        make_df(spark, rows + EDGE_CASE_ROWS, DOCUMENT_SCHEMA)
    )

    stage_outputs = {}
    for name, transform in corpus_pipeline.STAGES[:-1]:
        docs = stage(transform(spark, docs, ""))
        assert docs.dtypes == input_df.dtypes
        stage_outputs[name] = collect_rows(docs.select("doc_id", "text", "n_chars"))

    for name, extra_ids in {
        "language_id": [4, 5, 5, 6, None, 200, 201, 202],
        "line_dedup": [4, 5, 5, 6, None, 200, 201],
        "near_dedup": [4, 5, None],
    }.items():
        assert_same_rows(
            [row[:1] for row in stage_outputs[name]], zip([*clean_texts, *extra_ids])
        )
    assert {(doc_id, text, len(text)) for doc_id, text in clean_texts.items()} <= set(
        stage_outputs["near_dedup"]
    )
    short_rows = [row for row in stage_outputs["near_dedup"] if row[0] != 4]
    assert_same_rows(
        [row for row in stage_outputs["source_mixing"] if row[0] != 4], short_rows * 2
    )

    reference_tokenizer = Tokenizer.from_file(default_tokenizer_path())
    assert_same_rows(
        corpus_pipeline.encode_documents(spark, docs, "").select("doc_id", "ids"),
        [
            (doc_id, reference_tokenizer.encode(text).ids)
            for doc_id, text, _ in stage_outputs["source_mixing"]
        ],
    )


def test_downstream_stages_handle_edge_case_rows_in_isolation(spark, odd_docs):
    def run_stage(transform) -> list[tuple]:
        result = transform(spark, odd_docs, "")
        assert result.dtypes == odd_docs.dtypes
        return [row[:5] for row in collect_rows(result)]

    assert_same_rows(run_stage(corpus_pipeline.remove_boilerplate), EDGE_CASE_ROWS)
    assert_same_rows(
        run_stage(corpus_pipeline.remove_near_copies),
        [*EDGE_CASE_ROWS[:5], EDGE_CASE_ROWS[-1]],
    )
    mixed_rows = run_stage(corpus_pipeline.mix_sources)
    assert_same_rows([row for row in mixed_rows if row[0] != 4], EDGE_CASE_ROWS[4:] * 2)
    assert mixed_rows.count(EDGE_CASE_ROWS[3]) in (1, 2)

    reference_tokenizer = Tokenizer.from_file(default_tokenizer_path())
    assert_same_rows(
        corpus_pipeline.encode_documents(spark, odd_docs, "").select("doc_id", "ids"),
        [
            (doc_id, reference_tokenizer.encode(text or "").ids)
            for doc_id, text, *_ in EDGE_CASE_ROWS
        ],
    )


def test_removes_low_frequency_footer_but_keeps_small_duplicate_groups(spark):
    rng = random.Random(2)
    footer = generate_text(rng, 8)
    duplicate_text = generate_text(rng, 30)
    clean_docs = [(generate_text(rng, 30), "large") for _ in range(300)] + [
        (duplicate_text, "small")
    ] * 4
    input_docs = [
        (f"{text}\n{footer}", source) for text, source in clean_docs[:6]
    ] + clean_docs[6:]
    rows = [
        (doc_id, text, "en", source, len(text))
        for doc_id, (text, source) in enumerate(input_docs)
    ]
    result = corpus_pipeline.remove_boilerplate(
        spark, make_df(spark, rows, DOCUMENT_SCHEMA), ""
    )
    assert_same_rows(result.select("text", "source"), clean_docs)


def test_removes_only_lines_in_over_one_percent_of_source_documents(spark, sample_dir):
    def count_docs_per_line(df):
        rows = collect_rows(df.select("source", "text"))
        line_sets = (
            {(source, line.strip()) for line in text.split("\n")}
            for source, text in rows
        )
        return Counter(pair for pairs in line_sets for pair in pairs if pair[1])

    # Each source in this sample has 500 documents.
    docs = spark.read.parquet(
        str(Path(sample_dir).with_name("sf0.1") / "documents.parquet")
    )
    before = count_docs_per_line(docs)
    after = count_docs_per_line(corpus_pipeline.remove_boilerplate(spark, docs, ""))
    assert dict(before - after) == {pair: n for pair, n in before.items() if n > 5}


def test_empty_input_returns_no_rows(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.count() == 0 and "ids" in result.columns
