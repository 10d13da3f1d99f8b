"""Tests for the masked language model: numerical correctness and scoring of held-out text."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from ledgerwatch.llm import averaging, queries
from ledgerwatch.llm.lm_scoring import (
    MAX_PERPLEXITY,
    compute_pseudo_likelihoods,
    tokenize,
    train_masked_model,
)
from ledgerwatch.llm.window_network import WindowNetwork
from tests.builders import read_records
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import LONG_TEXT_WORD_COUNT, generate_text, texts


def generate_sentences(rng: random.Random, count: int) -> str:
    """Generate synthetic text in which each word is determined by the previous or next word."""
    return " ".join(f"a{n} b{n} ." for n in rng.choices(range(10), k=count))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    corpus = texts(spark, [generate_sentences(rng, 300) for _ in range(900)])
    return train_masked_model(corpus.repartition(3))


@pytest.fixture
def network():
    rng = np.random.default_rng(2)
    network = WindowNetwork.initial(rng.integers(0, 50, 23), 4, 3, 6, seed=0, trees=9)
    network.weights = {
        name: rng.normal(size=w.shape) / 2 for name, w in network.weights.items()
    }
    return network


def test_probabilities_sum_to_one(network):
    windows = np.tile([3, 1, 4, 1], (23, 1))
    assert np.exp(
        network.log_probabilities(windows, np.arange(23))
    ).sum() == pytest.approx(1)


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(3)
    windows = rng.integers(0, 23, (40, 4))
    tokens = rng.integers(0, 23, 40)
    base_log_likelihood = network.log_probabilities(windows, tokens).sum()
    for name, (rows, gradient) in network.gradients(windows, tokens).items():
        step = rng.normal(0, 1e-7, gradient.shape)
        network.weights[name][rows] += step
        loss_delta = (
            base_log_likelihood - network.log_probabilities(windows, tokens).sum()
        )
        network.weights[name][rows] -= step
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_tokenize_splits_words_and_punctuation():
    samples = ["Über-all, it's 3.5!", "", " \n", "...x"]
    tokens, doc_indices = tokenize(pa.array(samples))
    expected = [
        (i, token)
        for i, text in enumerate(samples)
        for token in re.findall(r"\w+|\S", text.lower())
    ]
    assert list(zip(doc_indices, map(bytes.decode, tokens.to_pylist()))) == expected


def test_predicts_held_out_text_from_bidirectional_context(spark, model):
    rng = random.Random(4)
    fluent = generate_sentences(rng, 100)
    # Compare against the same words in random order and against out-of-vocabulary words.
    shuffled = " ".join(rng.sample(fluent.split(), 300))
    gibberish = "qzxv jjkw " * 50
    scored = compute_pseudo_likelihoods(
        texts(spark, [fluent, shuffled, gibberish]), model
    )
    perplexities = [row.perplexity for row in scored.orderBy("doc_id").collect()]
    # With one-sided context, a third of the tokens have ten candidates: perplexity 10 ** (1 / 3) = 2.15.
    assert perplexities[0] < 1.5 and 10 < perplexities[1] < perplexities[2]


def test_score_sums_token_log_probs_independently_of_adjacent_documents(model):
    text = "a1 b1 . a2 b7"
    ids = np.pad(model.token_ids(tokenize(pa.array([text]))[0]), 2, constant_values=256)
    expected = sum(
        model.network.log_probabilities(np.delete([ids[i : i + 5]], 2, 1), ids[[i + 2]])
        for i in range(5)
    )
    counts, scores = model.score(pa.array(["a3 b3", text, "", "unseen"]))
    assert counts.tolist() == [2, 5, 0, 1] and scores[1] == pytest.approx(
        expected[0], rel=1e-4
    )


def test_out_of_vocabulary_words_are_scored_by_frequency(spark, no_broadcast):
    # These synthetic words share a first byte and byte bigrams, so only frequency distinguishes them.
    counts = {"xaxbxcx": 40, "xbxaxcx": 10, "xcxaxbx": 1, "xcxbxax": 0}
    corpus = texts(
        spark, ["the " * 100, *(f"{word} " * n for word, n in counts.items())]
    )
    model = train_masked_model(corpus, vocabulary_size=1)
    scored = compute_pseudo_likelihoods(texts(spark, list(counts)), model).orderBy(
        "doc_id"
    )
    probs = np.exp([row.log_likelihood for row in scored.collect()])
    assert probs / probs.sum() * 51 == pytest.approx(list(counts.values()), abs=0.01)


def test_out_of_vocabulary_words_provide_distinct_context(spark):
    # Synthetic phrases in which only the first word predicts the second.
    rng = random.Random(5)
    phrases = ["xaxbx left", "xbxax right"]
    corpus = [" ".join(rng.choices(phrases, k=500)) for _ in range(400)] + [
        "left right " * 2000
    ]
    model = train_masked_model(texts(spark, corpus).coalesce(1), vocabulary_size=2)
    order = rng.sample([0, 1] * 50, 100)
    swapped_phrases = ["xbxax left", "xaxbx right"]
    held_out = texts(
        spark, [" ".join(pair[i] for i in order) for pair in (phrases, swapped_phrases)]
    )
    original_row, swapped_row = (
        compute_pseudo_likelihoods(held_out, model).orderBy("doc_id").collect()
    )
    assert original_row.log_likelihood > swapped_row.log_likelihood + 100


def test_every_position_is_a_training_target(spark):
    model = train_masked_model(
        texts(spark, [" ".join(f"w{n} w{n}" for n in range(200))])
    )
    tree = model.network.tree
    ids = model.token_ids(model.vocabulary)
    # A parent node's non-bias weights stay zero until a word in its subtree is a training target.
    parent_weights = model.network.weights["node"][tree.nodes[tree.offsets[ids]], 1:]
    assert parent_weights.any(axis=1).sum() == 200


def test_unspaced_scripts_are_split_into_characters_and_scores_are_finite(spark, model):
    tokens = tokenize(pa.array(["ab漢字cd 𠀀か—ไท 한글"]))[0].to_pylist()
    assert [*map(bytes.decode, tokens)] == [
        "ab",
        "漢",
        "字",
        "cd",
        "𠀀",
        "か",
        "—",
        "ไ",
        "ท",
        "한글",
    ]
    scored = compute_pseudo_likelihoods(texts(spark, ["q" * 300, "漢" * 104]), model)
    long_word_row, chinese_row = sorted(scored.collect())
    assert (long_word_row.perplexity, chinese_row.n_tokens) == (MAX_PERPLEXITY, 104)
    assert chinese_row.perplexity < MAX_PERPLEXITY and np.isfinite(
        long_word_row.log_likelihood
    )


def test_sharded_training_converges_and_is_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(averaging, "FAN_IN", 2)
    rng = random.Random(6)
    corpus = texts(spark, [generate_sentences(rng, 300) for _ in range(600)])
    single_partition_model, multi_partition_model = (
        train_masked_model(corpus.repartition(n), shard_tokens=50_000) for n in (1, 16)
    )
    for name, weights in single_partition_model.network.weights.items():
        assert np.array_equal(weights, multi_partition_model.network.weights[name])
    counts, scores = multi_partition_model.score(
        pa.array([generate_sentences(rng, 100)])
    )
    assert np.exp(-scores / counts) < 1.5


def test_unlimited_vocabulary_includes_every_word(spark):
    words = [*generate_text(random.Random(7), 300).split(), "long" * 50]
    model = train_masked_model(texts(spark, [" ".join(words)]), vocabulary_size=None)
    assert {*map(bytes.decode, model.vocabulary.to_pylist())} == set(words)
    assert model.tail.count() == 0


def test_query_matches_per_token_reference(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.001")
    model = train_masked_model(queries.read_corpus_table(spark, data_dir, "documents"))
    weights = model.network.weights
    tree = model.network.tree
    punctuation = rb"!-/:-@\[-`{-~"
    tokens_by_doc = {
        row["doc_id"]: re.findall(
            rb"[%s]|[^\s%s]+" % (punctuation, punctuation), row["text"].lower().encode()
        )
        for row in read_records(data_dir, "documents")
    }
    word_to_id = {word: 257 + i for i, word in enumerate(model.vocabulary.to_pylist())}
    oov_counts = Counter(
        word
        for words in tokens_by_doc.values()
        for word in words
        if word not in word_to_id
    )
    total_by_first_byte = Counter(word[0] for word in oov_counts.elements())
    distinct_by_first_byte = Counter(word[0] for word in oov_counts)

    def compute_probability(word: bytes, window: list[int]) -> float:
        hidden = np.maximum(weights["embedding"][window].ravel() @ weights["hidden"], 0)
        hidden[0], token_id = 1, word_to_id.get(word, word[0])
        exp_logits = np.exp(weights["root"] @ hidden.astype(float))
        prob = exp_logits[tree.roots[token_id]] / exp_logits.sum()
        for step in range(*tree.offsets[token_id : token_id + 2]):
            prob /= 1 + np.exp(
                -tree.turns[step] * weights["node"][tree.nodes[step]] @ hidden
            )
        if word in word_to_id:
            return prob
        spelling_prob = np.exp(
            sum(model.classes.spelling[a * 256 + b] for a, b in pairwise(word + b" "))
        )
        unseen_weight = distinct_by_first_byte[word[0]] + 1
        return (
            prob
            * (oov_counts[word] + unseen_weight * spelling_prob)
            / (total_by_first_byte[word[0]] + unseen_weight)
        )

    scored = queries.fluency_scores(spark, data_dir).collect()
    assert oov_counts and len(scored) == len(tokens_by_doc)
    for doc_id, n_tokens, log_likelihood, _ in scored:
        words = pa.array(tokens_by_doc[doc_id], pa.binary())
        ids = [256, 256, *model.context_ids(words, model.token_ids(words)), 256, 256]
        windows = ([*ids[i : i + 2], *ids[i + 3 : i + 5]] for i in range(len(words)))
        expected = np.log(
            [*map(compute_probability, tokens_by_doc[doc_id], windows)]
        ).sum()
        assert (n_tokens, log_likelihood) == (
            len(words),
            pytest.approx(expected, rel=1e-5),
        )


def test_handles_edge_case_rows(odd_docs, no_docs):
    rows = collect_rows(
        compute_pseudo_likelihoods(odd_docs, train_masked_model(odd_docs))
    )
    assert_same_rows(
        [row for row in rows if not row[1]],
        [(doc_id, 0, 0, None) for doc_id in (1, 2, 3)],
    )
    assert sorted(row[1] for row in rows if row[2] < 0) == [30] * 4 + [
        LONG_TEXT_WORD_COUNT
    ]
    assert np.ptp([row[2] for row in rows if row[1] == 30]) < 1e-3
    untrained_model = train_masked_model(no_docs)
    assert compute_pseudo_likelihoods(no_docs, untrained_model).count() == 0
    assert np.isfinite(untrained_model.score(pa.array(["any text"]))[1]).all()
    assert untrained_model.score(pa.array([""]))[0] == [0]
