"""Test the backtracking BPE encoder against the `tokenizers` library and a naive merge loop."""

from __future__ import annotations

import hashlib
import os
import random
from itertools import pairwise, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerwatch.llm import queries
from ledgerwatch.llm.bpe import Codec, WordEncoder, decode_ids, encode_texts
from tests.builders import read_records
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_df

BYTE_LEVEL_TOKENIZER_PATH = os.path.join(
    os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
)
# Unicode special casing and composition, newer code points, special tokens and unusual whitespace.
EDGE_CASE_STRINGS = [
    *"\u039f\u0394\u039f\u03a3 \u0130 \u01c5 e\u0301 \u0301 \u212b".split(),
    *"\ud55c\uae00 \u1112\u1161 \u0663\xbd \U0001f469\u200d\U0001f467 \U00011f04 \ua7cb".split(),
    *"<|endoftext|> <|ENDOFTEXT|> <|startoftext|> </w> 's 'LL !' word 2024".split(),
    *" \t\n\r\x00\x1c\x85\xa0\u180e\u2003\u2028\ufeff",
]
TOKENIZERS = {
    "word_ends": queries.default_tokenizer_path(),
    "byte_level": BYTE_LEVEL_TOKENIZER_PATH,
}


@pytest.fixture(scope="module", params=TOKENIZERS.values(), ids=list(TOKENIZERS))
def assert_like_library(request):
    codec = Codec(request.param)
    reference_tokenizer = Tokenizer.from_file(request.param)

    def assert_matches_reference(texts: list[str]) -> None:
        expected = [
            encoding.ids
            for encoding in reference_tokenizer.encode_batch(
                texts, add_special_tokens=False
            )
        ]
        ids = codec.encode(pa.array(texts))
        assert ids.to_pylist() == expected
        assert codec.decode(ids) == reference_tokenizer.decode_batch(
            expected, skip_special_tokens=False
        )

    return assert_matches_reference


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_STRINGS) | st.just(" ") | st.text(max_size=8),
        max_size=30,
    )
)
def test_arbitrary_text_matches_reference_tokenizer(assert_like_library, fragments):
    assert_like_library(["".join(fragments)])


def test_latin_characters_and_long_words_match_reference_tokenizer(assert_like_library):
    latin_texts = [f"a{c}b {c}{c} 1{c}! '{c}  {c}" for c in map(chr, range(0x300))]
    long_word = "".join(random.Random(1).choices("etaoinshr", k=50_000))
    assert_like_library(
        [*latin_texts, long_word, "a" * 30_001, "=-" * 9_999, "." * 20_003]
    )


@pytest.mark.parametrize("seed", range(20))
def test_random_merge_tables_with_unreachable_tokens_match_naive_bpe(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 14:
        if "".join(pair := tuple(rng.choices(tokens[:8], k=2))) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
    encoder = WordEncoder(
        {"vocab": vocabulary, "merges": merges, "end_of_word_suffix": None}
    )

    for word in product("ab", repeat=9):
        symbols = list(word)
        while applicable_merges := [
            merge for merge in merges if merge in pairwise(symbols)
        ]:
            index = list(pairwise(symbols)).index(applicable_merges[0])
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        assert [
            tokens[token_id] for token_id in encoder.encode("".join(word))
        ] == symbols


def test_round_trip_query_matches_reference_tokenizer(spark, sample_dir):
    reference_tokenizer = Tokenizer.from_file(queries.default_tokenizer_path())
    expected = []
    for row in read_records(sample_dir, "documents"):
        ids = reference_tokenizer.encode(row["text"], add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), reference_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs)
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(queries.token_round_trips(spark, sample_dir), expected)


def test_edge_case_rows_round_trip_exactly(odd_docs, no_docs):
    decoded = decode_ids(
        encode_texts(odd_docs, BYTE_LEVEL_TOKENIZER_PATH), BYTE_LEVEL_TOKENIZER_PATH
    )
    assert_same_rows(
        decoded, [(doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_ROWS]
    )
    assert (
        encode_texts(no_docs, BYTE_LEVEL_TOKENIZER_PATH, round_trip=True).count() == 0
    )


def test_null_and_unknown_ids_are_skipped(spark):
    token_id_lists = [None, [], [64, None, -1, 10**12, 65]]
    decoded = decode_ids(
        make_df(spark, enumerate(token_id_lists), "doc_id long, ids array<long>"),
        BYTE_LEVEL_TOKENIZER_PATH,
    )
    assert_same_rows(decoded, enumerate(["", "", "ab"]))
