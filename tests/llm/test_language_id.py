"""Tests for language identification: held-out accuracy and the contribution of each signal."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerwatch.llm import queries
from ledgerwatch.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_text_model,
)
from ledgerwatch.llm.markup import declared_language
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import SYLLABLES, make_df, generate_text

PAGE_SCHEMA = "doc_id string, text string, host string, declared string"
AMBIGUOUS_WORD = "hotel"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (f"{generate_text(rng, 60, language)[:200]} {AMBIGUOUS_WORD}", language)
        for language in list(SYLLABLES) * 80
    ]
    train_df = make_df(spark, rows, "text string, lang string")
    return train_text_model(train_df, examples_per_language=60)


def test_held_out_accuracy(spark, sample_dir):
    docs = queries.read_corpus_table(spark, sample_dir, "documents")
    is_held_out = F.pmod(F.xxhash64("text"), F.lit(2)) == 0
    model = train_text_model(docs.filter(~is_held_out))
    predictions = identify_languages(
        docs.filter(is_held_out), model, keep=["lang"], host_col="source"
    )
    assert (
        predictions.selectExpr("avg(int(accepted AND language = lang))").first()[0]
        > 0.98
    )


def test_query_covers_documents_and_pages(spark, sample_dir):
    docs, pages = (
        queries.read_corpus_table(spark, sample_dir, table)
        for table in ("documents", "pages")
    )
    predictions = queries.languages(spark, sample_dir)
    assert predictions.count() == docs.count() + pages.count()
    matching_df = predictions.join(pages, "page_id").filter(
        F.col("language") == declared_language("html")
    )
    assert matching_df.count() > 0.9 * pages.count()


def test_metadata_determines_language_only_for_ambiguous_text(
    spark, model, no_broadcast
):
    rng = random.Random(2)
    language_by_host = {
        "news.one.com": "de",
        "shop.one.com": "de",
        "two.com": "en",
        "three.example": "es",
    }
    corpus = [
        (None, generate_text(rng, 30, language), host, language)
        for host, language in list(language_by_host.items()) * 60
    ]
    cases = [
        (("host", AMBIGUOUS_WORD, "two.com", None), "en"),
        (("domain", AMBIGUOUS_WORD, "new.one.com", None), "de"),
        (("learned suffix", AMBIGUOUS_WORD, "four.example", None), "es"),
        (("country suffix", AMBIGUOUS_WORD, "five.com.mx", None), "es"),
        (("declaration", AMBIGUOUS_WORD, "six.org", "en"), "en"),
        (("no letters", "12 34", "two.com", None), "en"),
        (("clear text", generate_text(rng, 30, "es"), "two.com", "en"), "es"),
        (("other script", "это просто проверка " * 5, "two.com", None), "und"),
    ]
    pages = make_df(spark, corpus + [page for page, _ in cases], PAGE_SCHEMA)
    predictions = identify_languages(
        pages, model, host_col="host", declared_col="declared"
    ).dropna()
    predictions = collect_rows(predictions.select("doc_id", "language", "accepted"))
    assert_same_rows(
        [row[:2] for row in predictions],
        [(page[0], language) for page, language in cases],
    )
    accepted_ids = {doc_id for doc_id, _, is_accepted in predictions if is_accepted}
    assert {"host", "clear text"} <= accepted_ids and not {
        "no letters",
        "other script",
    } & accepted_ids


def test_posteriors_match_reference_implementation(spark, model):
    rng = random.Random(3)
    hosts = ["a.one.com", "b.one.com", "two.com", "three.de", "four.mx"]
    languages = model.languages
    rows = [
        (
            f"{i:02d}",
            generate_text(rng, rng.randrange(3), rng.choice(languages[:3])),
            rng.choice(hosts),
            declared,
        )
        for i, declared in enumerate(rng.choices([*languages[:3], None], k=60))
    ]
    is_readable, text_probs = map(
        np.array, model.evidence(pa.array([row[1] for row in rows]))
    )
    declared_probs = [
        text_probs[i][languages.index(rows[i][3])]
        for i in np.flatnonzero(is_readable)
        if rows[i][3]
    ]
    declared_accuracy = (sum(declared_probs) + 9) / (len(declared_probs) + 10)

    def sum_votes(host_suffix: str) -> np.ndarray:
        return text_probs[
            is_readable & [row[2].endswith(host_suffix) for row in rows]
        ].sum(axis=0)

    def smooth_counts(counts: np.ndarray, parent_prior: np.ndarray) -> np.ndarray:
        return (counts + 10 * parent_prior) / (counts.sum() + 10)

    expected = []
    for i, (doc_id, _, host, declared) in enumerate(rows):
        domain = ".".join(host.split(".")[-2:])
        suffix = host.split(".")[-1]
        tld_language_mask = np.array(languages) == suffix.replace("mx", "es")
        prior = smooth_counts(sum_votes("") - sum_votes(suffix), np.full(4, 0.25))
        prior = (prior + tld_language_mask) / (1 + tld_language_mask.sum())
        prior = smooth_counts(sum_votes(suffix) - sum_votes(domain), prior)
        prior = smooth_counts(sum_votes(domain) - sum_votes(host), prior)
        prior = smooth_counts(sum_votes(host) - is_readable[i] * text_probs[i], prior)
        joint = text_probs[i] * (0.99 * prior + 0.01 / 4)
        joint *= np.where(
            np.array(languages) == declared,
            declared_accuracy,
            (1 - declared_accuracy) / 3,
        )
        expected.append((doc_id, languages[joint.argmax()], joint.max() / joint.sum()))
    pages = make_df(spark, rows, PAGE_SCHEMA)
    predictions = identify_languages(
        pages, model, host_col="host", declared_col="declared"
    )
    assert_same_rows(predictions.select("doc_id", "language", "confidence"), expected)


def test_training_excludes_rare_and_invalid_labels(spark):
    noisy_labels = ["".join(letters) for letters in product("qxzjkvwy", repeat=3)] + [
        "",
        "7",
        None,
    ]
    labels = ["en", " EN-us", "de_AT"] * 40 + noisy_labels
    docs = make_df(
        spark, [("some text", label) for label in labels], "text string, lang string"
    )
    assert train_text_model(docs).languages == ("de", "en", "und")
    capped_model = train_text_model(docs, max_languages=3, min_examples=1)
    assert capped_model.languages == ("de", "en", "jjj", "und")


def test_handles_edge_case_rows(model, odd_docs, no_docs):
    filtered_df = filter_by_language(
        odd_docs, train_text_model(odd_docs), host_col="source"
    )
    assert_same_rows(filtered_df, odd_docs.filter("doc_id IS NULL OR doc_id > 3"))
    assert filter_by_language(odd_docs, model, languages=["de"]).count() == 0
    untrained_predictions = identify_languages(odd_docs, train_text_model(no_docs))
    assert_same_rows(
        untrained_predictions.select("language", "accepted"), [("und", False)] * 8
    )
    assert identify_languages(no_docs, model).count() == 0
