"""Score documents by masked pseudo-likelihood (based on Salazar et al., ACL 2020).

Each token is masked in turn and predicted from its left and right context; a document's score is
the sum of these log-probabilities. Tokens are lowercased words, single punctuation marks, and
single characters of scripts that are written without spaces.

The network directly predicts its vocabulary of the most frequent words. For out-of-vocabulary
(tail) words it predicts a class: the first byte. A word's Witten-Bell probability in its class is

    (word count + k * P(spelling)) / (class count + k)

where k is the number of distinct words in the class plus one. Tail word counts are stored in a
Spark table, which grows with the corpus and is joined to the texts on a 64-bit word hash. Tail
words in the context window use hashed embeddings.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.averaging import (
    DELTA_SCHEMA,
    apply_averaged_deltas,
    compute_weight_deltas,
)
from ledgerwatch.llm.tasks import (
    broadcast_model,
    map_batches,
    map_column,
    slice_batches,
    sanitize_text,
)
from ledgerwatch.llm.window_network import WindowNetwork
from ledgerwatch.operators.joins import lookup, get_shuffle_partitions
from ledgerwatch.sources.staging import release_staged, stage

SHARD_TOKENS = 1 << 21
MAX_PERPLEXITY = 1e30

_NUM_BYTE_VALUES = 256
_BOUNDARY_TOKEN_ID = _NUM_BYTE_VALUES
_END_OF_WORD = ord(" ")
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_COUNT_SLICE_SIZE = 1 << 22
_SHUFFLE_BUFFER_SIZE = 1 << 20
_TRAINING_BATCH_SIZE = 4096
_SCORING_BATCH_SIZE = 2048
_SPACES = string.whitespace.encode()
_MARKS = string.punctuation.encode()
_SPACE, _MARK, _WIDE = 1, 2, 3
_BYTE_CLASS_TABLE = bytes(
    _SPACE * (byte in _SPACES) + _MARK * (byte in _MARKS) + _WIDE * (byte >= 0xE0)
    for byte in range(_NUM_BYTE_VALUES)
)
# Scripts without spaces: Thai to Burmese, Khmer, Chinese and Japanese, and rare CJK ideographs.
_UNSPACED_SCRIPT_RANGES = (
    (0x0E00, 0x1080),
    (0x1780, 0x1800),
    (0x3000, 0xA000),
    (0x20000, 0x32000),
)
# Two-byte UTF-8 prefixes of the characters in those ranges.
_UNSPACED_SCRIPT_PREFIXES = np.unique(
    [
        int.from_bytes(chr(code).encode()[:2])
        for span in _UNSPACED_SCRIPT_RANGES
        for code in range(*span, 64)
    ]
)


@dataclass(frozen=True)
class TailClasses:
    """Tail word statistics: log P(next byte | byte), and total and distinct words per class."""

    spelling: np.ndarray
    occurrences: np.ndarray
    distinct: np.ndarray

    def as_unseen(self, words: pa.Array) -> np.ndarray:
        """Return log P(word | class), treating each word as unseen in the corpus."""
        log_backoff = np.log(
            (self.distinct + 1) / (self.occurrences + self.distinct + 1)
        )
        pairs, word_indices = _encode_byte_pairs(words)
        return log_backoff[_first_bytes(words)] + np.bincount(
            word_indices, self.spelling[pairs], len(words)
        )

    def gains(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Return each word's log-probability gain over `as_unseen`, given its count."""
        discounted_probs = (
            counts / (self.occurrences + self.distinct + 1)[_first_bytes(words)]
        )
        return np.logaddexp(0, np.log(discounted_probs) - self.as_unseen(words))


@dataclass(frozen=True)
class MaskedModel:
    """A masked language model. Token ids are the 256 tail classes, the boundary, then vocabulary.

    `tail` maps each hashed tail `word` to its `gain`. It is excluded when the model is broadcast.
    """

    vocabulary: pa.Array
    classes: TailClasses
    network: WindowNetwork
    reach: int
    tail: DataFrame | None = None

    def score(self, texts: pa.Array, *, list_tail: bool = False) -> tuple:
        """Return each text's token count and total log-probability, excluding tail gains.

        With `list_tail`, also return each text's distinct tail word hashes and their counts, so
        that `compute_pseudo_likelihoods` can add the gains.
        """
        tokens, text_indices = tokenize(texts)
        ids = self.token_ids(tokens)
        context_ids = self.context_ids(tokens, ids)
        scores = np.zeros(len(ids))
        for positions, windows in self.windows(
            context_ids, text_indices, np.arange(len(ids)), _SCORING_BATCH_SIZE
        ):
            scores[positions] = self.network.log_probabilities(windows, ids[positions])
        is_tail = ids < _NUM_BYTE_VALUES
        tail_words = tokens.filter(is_tail)
        scores[is_tail] += self.classes.as_unseen(tail_words)
        totals = np.bincount(text_indices, None, len(texts)), np.bincount(
            text_indices, scores, len(texts)
        )
        return (
            (
                *totals,
                _count_words_by_text(tail_words, text_indices[is_tail], len(texts)),
            )
            if list_tail
            else totals
        )

    def learn(
        self, texts: pa.Array, learning_rate: float, rng: np.random.Generator
    ) -> None:
        """Train the network in place, using each token as the target once."""
        tokens, text_indices = tokenize(texts)
        ids = self.token_ids(tokens)
        context_ids = self.context_ids(tokens, ids)
        masked_positions = rng.permutation(len(ids))
        for positions, windows in self.windows(
            context_ids, text_indices, masked_positions, _TRAINING_BATCH_SIZE
        ):
            self.network.learn(windows, ids[positions], learning_rate)

    def token_ids(self, tokens: pa.Array) -> np.ndarray:
        vocab_indices = pc.index_in(tokens, self.vocabulary).fill_null(-1).to_numpy()
        return np.where(
            vocab_indices < 0,
            _first_bytes(tokens),
            _BOUNDARY_TOKEN_ID + 1 + vocab_indices,
        )

    def context_ids(self, tokens: pa.Array, ids: np.ndarray) -> np.ndarray:
        """Return each token's embedding index. Tail words hash to buckets after the vocabulary."""
        tail_offset = _BOUNDARY_TOKEN_ID + 1 + len(self.vocabulary)
        is_tail = ids < _NUM_BYTE_VALUES
        num_buckets = len(self.network.weights["embedding"]) - tail_offset
        context_ids = ids.copy()
        context_ids[is_tail] = (
            tail_offset + (_hash_words(tokens.filter(is_tail)) >> 32) % num_buckets
        )
        return context_ids

    def windows(
        self,
        ids: np.ndarray,
        text_indices: np.ndarray,
        masked_positions: np.ndarray,
        batch_size: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of masked positions and their context windows, padded at text boundaries."""
        padded_positions = np.arange(len(ids)) + (text_indices + 1) * self.reach
        padded_ids = np.full(
            padded_positions.max(initial=0) + self.reach + 1,
            _BOUNDARY_TOKEN_ID,
            np.int32,
        )
        padded_ids[padded_positions] = ids
        offsets = np.r_[-self.reach : 0, 1 : self.reach + 1]
        windows = np.column_stack(
            [padded_ids.take(padded_positions + offset) for offset in offsets]
        )
        for start in range(0, len(masked_positions), batch_size):
            positions = masked_positions[start : start + batch_size]
            yield positions, windows.take(positions, axis=0).astype(np.intp)


def train_masked_model(
    docs: DataFrame,
    *,
    vocabulary_size: int | None = 16_000,
    tail_embeddings: int = 1 << 15,
    reach: int = 2,
    embedding_size: int = 8,
    hidden_size: int = 16,
    rounds: int = 3,
    epochs: int = 1,
    learning_rate: float = 0.1,
    shard_tokens: int = SHARD_TOKENS,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> MaskedModel:
    """Train a model on all documents to predict each token from `reach` tokens on either side.

    Words are counted over the whole corpus. Documents are then hash-partitioned by id and text into
    `rounds`, and each round into shards of about `shard_tokens` tokens. Each shard trains its own
    copy of the network, using each of its tokens as the target once, and the copies are averaged.
    The model therefore depends only on the rows, not on file layout, row order or the cluster.

    `vocabulary_size` only splits words between the network and the tail; no word is dropped. `None`
    puts every word in the network, which then grows with the corpus and must fit in task memory.
    The tail is a staged table, so the model is valid until the enclosing `staging_scope` exits.
    """
    texts = docs.select(sanitize_text(text_col).alias("text"))
    partial_counts = map_batches(texts, _count_words, "n long, word binary")
    word_counts = stage(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n")).select("n", "word")
    )
    vocabulary, token_counts, classes = _build_vocabulary(word_counts, vocabulary_size)
    tail = stage(_compute_tail_gains(word_counts, vocabulary, classes))
    release_staged(word_counts)

    network = WindowNetwork.initial(
        token_counts,
        2 * reach,
        embedding_size,
        hidden_size,
        seed,
        context_only=tail_embeddings,
    )
    model = MaskedModel(vocabulary, classes, network, reach)
    num_shards = max(math.ceil(token_counts.sum() / (rounds * shard_tokens)), 1)
    keyed_docs = docs.select(
        F.xxhash64(id_col, text_col), sanitize_text(text_col)
    ).toDF("key", "text")
    sharded_docs = keyed_docs.withColumn("shard", F.pmod(F.xxhash64("key"), num_shards))
    for step in range(epochs * rounds):
        round_docs = sharded_docs.filter(F.pmod("key", rounds) == step % rounds)
        model = _train_round(model, round_docs, num_shards, learning_rate, (seed, step))
    return replace(model, tail=tail)


def compute_pseudo_likelihoods(
    docs: DataFrame,
    model: MaskedModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `n_tokens`, `log_likelihood` (pseudo-log-likelihood, in nats) and
    `perplexity`. Perplexity is high for text unlike the training corpus. To keep it finite, it is
    capped at `MAX_PERPLEXITY`, which very long unknown words can reach.

    Null and empty texts have no tokens, a log-likelihood of 0 and a null perplexity. Long texts are
    not truncated. Rows are processed independently: duplicates are preserved, ids may be null, and
    empty input gives empty output. Other columns are ignored. Tail words and scores are shuffled,
    but texts are not.
    """
    model_broadcast = broadcast_model(docs.sparkSession, replace(model, tail=None))
    scored = map_column(
        docs,
        [F.col(id_col).alias("id")],
        sanitize_text(text_col),
        lambda texts: model_broadcast.value.score(texts, list_tail=True),
        "n_tokens long, score double, words array<struct<word long, uses int>>",
    )
    # Materialize the nondeterministic row ids so both sides of the join below see the same values.
    scored = stage(scored.withColumn("row", F.monotonically_increasing_id()))
    tail_counts = scored.select("row", F.inline("words"))
    matched_words = lookup(tail_counts, model.tail, "word", "inner", spread_by="row")
    gains = matched_words.groupBy("row").agg(F.expr("sum(uses * gain) AS gain"))
    likelihoods = scored.join(gains, "row", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("score") + F.coalesce("gain", F.lit(0.0))).alias("log_likelihood"),
    )
    perplexity = F.least(
        F.exp(-F.col("log_likelihood") / F.col("n_tokens")), F.lit(MAX_PERPLEXITY)
    )
    return likelihoods.withColumn(
        "perplexity", F.when(F.col("n_tokens") > 0, perplexity)
    )


def tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of UTF-8 tokens and the index of each token's source text."""
    lowercased, text_starts = _get_bytes_and_offsets(
        pc.binary_join_element_wise(pc.utf8_lower(texts), "", " ")
    )
    content = lowercased.tobytes()
    byte_classes = np.frombuffer(content.translate(_BYTE_CLASS_TABLE), np.uint8)
    is_space = byte_classes == _SPACE
    wide_starts = np.flatnonzero(byte_classes == _WIDE)
    is_boundary = is_space | (byte_classes == _MARK)
    is_boundary |= np.roll(is_boundary, 1)
    wide_starts = wide_starts[
        np.isin(
            lowercased[wide_starts].astype(int) * _NUM_BYTE_VALUES
            + lowercased[wide_starts + 1],
            _UNSPACED_SCRIPT_PREFIXES,
        )
    ]
    is_boundary[wide_starts] = is_boundary[
        wide_starts + 3 + (lowercased[wide_starts] >= 0xF0)
    ] = True
    starts = np.flatnonzero(is_boundary & ~is_space)
    inclusive_ends = np.flatnonzero(np.roll(is_boundary, -1) & ~is_space)
    text_indices = np.arange(len(texts)).repeat(
        np.diff(starts.searchsorted(text_starts))
    )
    offsets = np.append(0, np.cumsum(inclusive_ends + 1 - starts)).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(content.translate(None, _SPACES)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(text_indices), buffers), text_indices


def _build_vocabulary(
    word_counts: DataFrame, size: int | None
) -> tuple[pa.Array, np.ndarray, TailClasses]:
    """Return the most frequent words, the count of each token id, and the tail class statistics."""
    ranked = (word_counts if size is None else word_counts.filter("n > 1")).orderBy(
        F.desc("n"), "word"
    )
    top_words = (ranked if size is None else ranked.limit(size)).toArrow()
    byte_counts = (
        word_counts.mapInArrow(_count_bytes, "cell long, n double")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )

    count_matrix = np.zeros((_NUM_BYTE_VALUES + 2, _NUM_BYTE_VALUES))
    count_matrix.ravel()[byte_counts[0].to_numpy()] = byte_counts[1].to_numpy()
    pair_counts, (occurrences, distinct) = (
        count_matrix[:_NUM_BYTE_VALUES] + 0.1,
        count_matrix[_NUM_BYTE_VALUES:],
    )
    vocabulary = top_words["word"].combine_chunks().cast(pa.binary())
    vocab_counts = top_words["n"].to_numpy()
    np.subtract.at(occurrences, _first_bytes(vocabulary), vocab_counts)
    np.subtract.at(distinct, _first_bytes(vocabulary), 1)
    pair_log_probs = np.log(
        pair_counts / pair_counts.sum(axis=1, keepdims=True)
    ).ravel()
    token_counts = np.concatenate([occurrences, [0], vocab_counts])
    return vocabulary, token_counts, TailClasses(pair_log_probs, occurrences, distinct)


def _compute_tail_gains(
    word_counts: DataFrame, vocabulary: pa.Array, classes: TailClasses
) -> DataFrame:
    vocab_broadcast = broadcast_model(word_counts.sparkSession, (vocabulary, classes))

    def compute_gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, classes = vocab_broadcast.value
        for batch in slice_batches(batches):
            counts, tail_words = batch.filter(
                pc.invert(pc.is_in(batch["word"], vocabulary))
            ).columns
            gains = classes.gains(tail_words, counts.to_numpy())
            yield pa.record_batch({"word": _hash_words(tail_words), "gain": gains})

    return map_batches(word_counts, compute_gains, "word long, gain double")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _COUNT_SLICE_SIZE):
        words, counts = pc.value_counts(tokenize(batch["text"])[0]).flatten()
        yield pa.record_batch({"n": counts, "word": words})


def _count_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count byte pairs across distinct words, then total and distinct words by first byte."""
    pair_counts = np.zeros(_NUM_BYTE_VALUES**2)
    occurrences = np.zeros(_NUM_BYTE_VALUES)
    distinct = np.zeros(_NUM_BYTE_VALUES)
    for batch in slice_batches(batches):
        first_bytes = _first_bytes(batch["word"])
        pair_counts += np.bincount(
            _encode_byte_pairs(batch["word"])[0], None, _NUM_BYTE_VALUES**2
        )
        occurrences += np.bincount(first_bytes, batch["n"].to_numpy(), _NUM_BYTE_VALUES)
        distinct += np.bincount(first_bytes, None, _NUM_BYTE_VALUES)
    counts = np.concatenate([pair_counts, occurrences, distinct])
    yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})


def _count_words_by_text(
    words: pa.Array, text_indices: np.ndarray, num_texts: int
) -> pa.Array:
    hashes = _hash_words(words)
    hashes = hashes[np.argsort(text_indices << 32 | hashes >> 32 & 0xFFFFFFFF)]
    run_starts = np.flatnonzero(
        np.diff(text_indices, prepend=-1) | np.diff(hashes, prepend=0)
    )
    columns = hashes[run_starts], np.diff(run_starts, append=len(hashes)).astype(
        np.int32
    )
    offsets = np.searchsorted(
        text_indices[run_starts], np.arange(num_texts + 1)
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(columns, ["word", "uses"])
    )


def _train_round(
    model: MaskedModel,
    sharded_docs: DataFrame,
    num_shards: int,
    learning_rate: float,
    seed: tuple[int, int],
) -> MaskedModel:
    model_broadcast = broadcast_model(sharded_docs.sparkSession, model)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_model = model_broadcast.value
        rows = (
            row
            for batch in slice_batches(batches)
            for row in zip(*batch.to_pydict().values())
        )
        for shard, shard_rows in groupby(rows, itemgetter(0)):
            local_model = replace(base_model, network=base_model.network.copy())
            rng = np.random.default_rng([*seed, shard])
            for texts in _iter_deterministic_chunks(text for _, text in shard_rows):
                local_model.learn(texts, learning_rate, rng)
            if deltas := list(
                compute_weight_deltas(shard, base_model.network, local_model.network)
            ):
                yield pa.RecordBatch.from_pylist(deltas)

    num_partitions = min(num_shards, get_shuffle_partitions(sharded_docs))
    partitioned_docs = sharded_docs.repartitionById(
        num_partitions, (F.col("shard") % num_partitions).cast("int")
    )
    sorted_docs = partitioned_docs.sortWithinPartitions("shard", "key").selectExpr(
        "shard", "binary(text)"
    )
    network = apply_averaged_deltas(
        model.network,
        map_batches(sorted_docs, train_partition, DELTA_SCHEMA),
        num_shards,
    )
    model_broadcast.unpersist()
    return replace(model, network=network)


def _iter_deterministic_chunks(texts: Iterable[bytes]) -> Iterator[pa.Array]:
    """Chunk texts by size. Unlike `slice_batches`, boundaries do not depend on Arrow batching."""
    chunk, buffered_bytes = [], 0
    for text in texts:
        chunk.append(text)
        buffered_bytes += len(text) + 1
        if buffered_bytes >= _SHUFFLE_BUFFER_SIZE:
            yield pa.array(chunk).view(pa.string())
            chunk, buffered_bytes = [], 0
    if chunk:
        yield pa.array(chunk).view(pa.string())


def _get_bytes_and_offsets(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the words' concatenated bytes and their start offsets, plus the final end offset."""
    words = words.cast(pa.binary())
    if not len(words):
        return np.zeros(0, np.uint8), np.zeros(1, np.int32)
    _, offsets, content = words.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(words) + 1, 4 * words.offset)
    return (
        np.frombuffer(content, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _first_bytes(words: pa.Array) -> np.ndarray:
    content, offsets = _get_bytes_and_offsets(words)
    return content[offsets[:-1]]


def _hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit polynomial hash over all bytes of each word, stable across processes."""
    content, offsets = _get_bytes_and_offsets(words)
    lengths = np.diff(offsets)
    powers = np.cumprod(np.full(lengths.max(initial=0), _HASH_FACTOR))
    positions = np.arange(len(content)) - np.repeat(offsets[:-1], lengths)
    return np.add.reduceat(
        (content + np.uint64(1)) * powers[positions], offsets[:-1]
    ).view(np.int64)


def _encode_byte_pairs(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode each (byte, next byte) pair as an integer; return the codes and their word indices."""
    content, offsets = _get_bytes_and_offsets(words)
    next_bytes = np.roll(content, -1)
    next_bytes[offsets[1:] - 1] = _END_OF_WORD
    word_indices = np.repeat(np.arange(len(words)), np.diff(offsets))
    return content.astype(np.int32) * _NUM_BYTE_VALUES + next_bytes, word_indices
