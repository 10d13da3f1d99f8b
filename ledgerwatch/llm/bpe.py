"""Linear-time backtracking byte-pair encoding (BPE), with decoding through an offset table.

A token sequence is the byte-pair encoding of its text if and only if every adjacent pair is
*compatible*: encoding their concatenated text returns the same two tokens. The encoder therefore
does not replay merges. It scans each word from right to left, taking the longest token ending at
the current position, as found by an Aho-Corasick automaton. If the pair is incompatible, it tries
shorter tokens or backtracks. Each suffix has only one valid encoding, so no position is reached
twice.
"""

from __future__ import annotations

import json
import math
import re
from array import array
from codecs import charmap_decode
from collections.abc import Callable, Sequence
from itertools import count
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerwatch.llm.tasks import broadcast_model, map_column, sanitize_text
from ledgerwatch.llm.word_rules import WordRules

WORD_CACHE_SIZE = 250_000
PAIR_CACHE_SIZE = 80_000

_MAX_CACHED_WORD_LENGTH = 64
_WORD_END_SHIFT = 0x1000


def encode_texts(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    round_trip: bool = False,
    keep: Sequence[str] = ("doc_id",),
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each row, returning the `keep` columns and `ids`, plus `decoded` if `round_trip`.

    `tokenizer_path` is a byte-level BPE file in the `tokenizers` format, read only on the driver.
    Special tokens are recognized in the text but never added. No shuffle is required.

    Null and empty texts have no tokens, and long texts and words are not truncated. Rows are
    encoded independently, so duplicates are preserved and empty input gives empty output. The
    `keep` columns may contain nulls, and other columns are ignored.
    """
    codec_bc = broadcast_model(docs.sparkSession, Codec(tokenizer_path))

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = codec_bc.value.encode(texts)
        return [ids, codec_bc.value.decode(ids)] if round_trip else [ids]

    output_schema = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return map_column(docs, keep, sanitize_text(text_col), encode_batch, output_schema)


def decode_ids(
    df: DataFrame,
    tokenizer_path: str,
    *,
    keep: Sequence[str] = ("doc_id",),
    ids_col: str = "ids",
) -> DataFrame:
    """Decode each row's token ids, returning the `keep` columns and the `decoded` text.

    A tokenizer with a byte-level decoder restores the text, replacing invalid UTF-8 with U+FFFD.
    Without a decoder, tokens are joined with spaces. Null arrays are treated as empty, and null or
    unknown ids are skipped.
    """
    codec_bc = broadcast_model(df.sparkSession, Codec(tokenizer_path))
    ids = F.coalesce(F.col(ids_col).cast("array<bigint>"), F.array())
    return map_column(
        df, keep, ids, lambda batch: [codec_bc.value.decode(batch)], "decoded string"
    )


class Codec:
    """Encodes and decodes batches of texts. Intermediate token ids are stored as packed bytes."""

    def __init__(self, path: str):
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        _check_supported(config)
        self._rules = WordRules(config, Tokenizer.from_str(config_json))
        self._encoder = WordEncoder(config["model"])
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._special_ids = {
            text: _pack_ids([token_id]) for text, token_id in added_tokens.items()
        }
        special_patterns = sorted(
            map(re.escape, self._special_ids), key=len, reverse=True
        )
        self._special = re.compile(f"({'|'.join(special_patterns) or '(?!)'})")
        self._words = _BoundedCache(self._encode_word, WORD_CACHE_SIZE)

        self._separator = b"" if config["decoder"] else b" "
        id_to_token = {
            token_id: text for text, token_id in config["model"]["vocab"].items()
        }
        id_to_bytes = {
            token_id: _token_to_bytes(text, config["decoder"])
            for token_id, text in id_to_token.items()
        }
        id_to_bytes |= {
            token_id: text.encode() for text, token_id in added_tokens.items()
        }
        entries = [
            id_to_bytes[token_id] + self._separator if token_id in id_to_bytes else b""
            for token_id in range(max(id_to_bytes) + 2)
        ]
        self._bytes = np.frombuffer(b"".join(entries), np.uint8)
        self._offsets = np.cumsum([0, *map(len, entries)])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        encoded = [self._encode_text(text) for text in texts.to_pylist()]
        offsets = np.cumsum([0, *map(len, encoded)]) // 4
        ids = np.frombuffer(b"".join(encoded), np.int32)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def decode(self, sequences: pa.ListArray) -> list[str]:
        ids = sequences.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._offsets) - 2
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        starts = self._offsets[ids]
        lengths = self._offsets[ids + 1] - starts
        out_offsets = np.append(0, np.cumsum(lengths))
        byte_indices = np.repeat(starts - out_offsets[:-1], lengths) + np.arange(
            out_offsets[-1]
        )
        buffer = self._bytes[byte_indices].tobytes()
        ends = out_offsets[np.cumsum(sequences.value_lengths().to_numpy())].tolist()
        return [
            buffer[start:end].removesuffix(self._separator).decode(errors="replace")
            for start, end in zip([0, *ends], ends)
        ]

    def _encode_text(self, text: str) -> bytes:
        encoded = []
        for part in self._special.split(text):
            if part in self._special_ids:
                encoded.append(self._special_ids[part])
            else:
                encoded.extend(map(self._words.__getitem__, self._rules.words(part)))
        return b"".join(encoded)

    def _encode_word(self, word: str) -> bytes:
        byte_level_word, _ = charmap_decode(word.encode(), None, _BYTE_ALPHABET)
        return _pack_ids(self._encoder.encode(byte_level_word))


class WordEncoder:
    """Backtracking BPE encoder. Tokens are indexed by rank: base symbols, then merges in order.

    If the vocabulary has an end-of-word suffix, word-final symbols are treated as distinct symbols.
    """

    def __init__(self, model: dict):
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._word_end = model["end_of_word_suffix"] or ""
        base_tokens = [
            token for token in model["vocab"] if len(self._symbols(token)) == 1
        ]
        tokens = [*base_tokens, *map("".join, merges)]
        ranks = {token: rank for rank, token in enumerate(tokens)}
        self._parts = [None] * len(base_tokens) + [
            (ranks[left], ranks[right]) for left, right in merges
        ]
        self._merged = {parts: rank for rank, parts in enumerate(self._parts) if parts}
        if len(ranks) < len(tokens) or any(
            max(pair) > rank for pair, rank in self._merged.items()
        ):
            raise ValueError("each token must come from one merge of earlier tokens")
        self._ids = array("i", map(model["vocab"].get, tokens))
        self._lengths = [len(self._symbols(token)) for token in tokens]

        # A token is unreachable if encoding its own text does not produce that token.
        reachable = {}
        for rank, parts in enumerate(self._parts):
            if (
                not parts
                or reachable.keys() >= {*parts}
                and self._stay_apart(parts, until=rank)
            ):
                reachable[rank] = self._symbols(tokens[rank])
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for rank, symbols in reachable.items():
            self._automaton.add_word(symbols, rank)
        self._automaton.make_automaton()
        self._next_shorter = [None] * len(tokens)
        for rank, symbols in reachable.items():
            self._next_shorter[rank] = self._longest_matches(symbols[1:]).get(
                len(symbols) - 2
            )
        self._compatible = _BoundedCache(self._stay_apart, PAIR_CACHE_SIZE)

    def encode(self, word: str) -> list[int]:
        """Return the token ids for a word already mapped to the byte-level alphabet."""
        longest_matches = self._longest_matches(self._symbols(word + self._word_end))
        tokens, end = [], len(word) - 1
        token = longest_matches.get(end)
        while end >= 0:
            if not tokens or self._compatible[token, tokens[-1]]:
                tokens.append(token)
                end -= self._lengths[token]
                token = longest_matches.get(end)
            else:
                while (token := self._next_shorter[token]) is None:
                    token = tokens.pop()
                    end += self._lengths[token]
        return [self._ids[token] for token in reversed(tokens)]

    def _longest_matches(self, symbols: str) -> dict[int, int]:
        """Map each end position to its longest matching token, which the automaton yields first."""
        return dict(reversed(list(self._automaton.iter(symbols))))

    def _stay_apart(self, pair: tuple[int, int], until: float = math.inf) -> bool:
        """Return True if no merge ranked below `until` crosses the boundary between two tokens.

        Undoes their merges in reverse order, checking at each step whether the two tokens at the
        boundary would have merged earlier. Merges of equal rank apply left to right.
        """
        left, right = pair
        while self._merged.get((left, right), math.inf) >= until:
            if not self._parts[max(left, right)]:
                return True
            if left > right:
                until, left = left, self._parts[left][1]
            else:
                until, right = right + 1, self._parts[right][0]
        return False

    def _symbols(self, token: str) -> str:
        stem = token.removesuffix(self._word_end)
        if stem in ("", token):
            return token
        return stem[:-1] + chr(ord(stem[-1]) + _WORD_END_SHIFT)


class _BoundedCache(dict):
    """Memoization cache that evicts its newer half when full, since frequent keys appear early."""

    def __init__(self, compute: Callable, capacity: int):
        self._compute, self._capacity = compute, capacity

    def __missing__(self, key):
        value = self._compute(key)
        if len(key) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) >= self._capacity:
                for _ in range(self._capacity // 2):
                    self.popitem()
            self[key] = value
        return value


def _pack_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


def _build_byte_alphabet() -> str:
    """Map printable non-space bytes to themselves and other bytes to code points from U+0100 up."""
    extra_chars = map(chr, count(256))
    return "".join(
        c if c.isprintable() and c != " " else next(extra_chars)
        for c in map(chr, range(256))
    )


_BYTE_ALPHABET = _build_byte_alphabet()


def _token_to_bytes(token: str, decoder: dict | None) -> bytes:
    return bytes(map(_BYTE_ALPHABET.index, token)) if decoder else token.encode()


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model["type"] != "BPE"
        or last_step.get("type") != "ByteLevel"
        or last_step["add_prefix_space"]
        or (config["decoder"] or last_step)["type"] != "ByteLevel"
        or any(model.get(option) for option in unsupported_model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
