"""Tests for near-duplicate detection, the Hamming join and tiling, checked against brute force."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerwatch.llm import minhash, queries
from ledgerwatch.llm.hamming import SYMBOL_DTYPE, SignatureLayout, find_shared_buckets
from ledgerwatch.llm.minhash import drop_near_duplicates, find_near_duplicates
from ledgerwatch.llm.tiles import TILE_KEYS, deal_into_tiles
from tests.builders import read_records
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    LONG_TEXT,
    apply_random_edits,
    make_df,
    reference_components,
    generate_text,
    texts,
)


def shingles(text: str | None, size: int) -> set[int]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - size + 1, 1) if words else 0)
    return {hash(tuple(words[start : start + size])) for start in starts}


def brute_force_dedup(documents: dict[int, str], shingle_size: int) -> list[tuple]:
    shingle_sets = {
        key: shingles(text, shingle_size) for key, text in documents.items()
    }
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(
            sorted(shingle_sets.items(), key=lambda item: len(item[1])), 2
        )
        if x and 5 * len(x) >= 4 * len(y) and 9 * len(x & y) >= 4 * (len(x) + len(y))
    ]
    cluster_ids = reference_components(shingle_sets, edges)
    return [
        (key, len(shingle_sets[key]), cluster_ids[key], cluster_ids[key] == key)
        for key in shingle_sets
    ]


def test_near_duplicate_query_matches_brute_force(spark, sample_dir):
    documents = {
        row["doc_id"]: row["text"] for row in read_records(sample_dir, "documents")
    }
    assert_same_rows(
        queries.near_copies(spark, sample_dir), brute_force_dedup(documents, 4)
    )


def test_small_tiles_handle_skewed_cluster_edit_chain_and_shared_passage(
    spark, no_broadcast
):
    rng = random.Random(2)
    original = generate_text(rng, 120)
    passage = generate_text(rng, 60)
    chain = [generate_text(rng, 120)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    at_threshold, below_threshold = (
        [f"{prefix}{i}" for i in range(104)] for prefix in "ab"
    )
    documents = [
        *(apply_random_edits(rng, original, rng.randint(0, 5)) for _ in range(150)),
        *(f"{passage} {generate_text(rng, rng.randint(3, 40))}" for _ in range(60)),
        *chain,
        *(
            " ".join(words)
            for words in (
                at_threshold,
                at_threshold[:84],
                below_threshold,
                below_threshold[:83],
            )
        ),
        *("two words", "Two\twords", "two", "É", "é", "a\xa0b", "a b"),
    ]
    rng.shuffle(documents)
    result = find_near_duplicates(texts(spark, documents), block_rows=16)
    assert_same_rows(result, brute_force_dedup(dict(enumerate(documents)), 5))


def test_templated_pages_generate_few_candidate_pairs(spark, monkeypatch):
    rng = random.Random(6)
    original_tiler = minhash.deal_into_tiles
    pair_counts = []

    def count_pairs_and_tile(df):
        pairs = df.groupBy("group").agg(
            F.expr("count_if(NOT guest) * (count(*) - 1) AS pairs")
        )
        pair_counts.append(pairs.agg(F.sum("pairs")).first()[0])
        return original_tiler(df)

    monkeypatch.setattr(minhash, "deal_into_tiles", count_pairs_and_tile)
    # Any two pages have a Jaccard similarity of 0.73; the first 100 each get one near duplicate.
    template = generate_text(rng, 200)
    pages = [f"{template} {generate_text(rng, 36)}" for _ in range(400)]
    pages += [apply_random_edits(rng, page, rng.randint(1, 6)) for page in pages[:100]]
    result = find_near_duplicates(texts(spark, pages), block_rows=256)
    assert_same_rows(result, brute_force_dedup(dict(enumerate(pages)), 5))
    assert sum(pair_counts) < 3 * len(pages)


def test_handles_edge_case_rows(odd_docs, no_docs):
    assert_same_rows(
        find_near_duplicates(odd_docs),
        [
            *((key, 0, key, True) for key in (1, 2, 3)),
            (4, len(shingles(LONG_TEXT, 5)), 4, True),
            *(
                (5, 26, 5, True),
                (5, 26, 5, True),
                (6, 26, 5, False),
                (None, 26, None, True),
            ),
        ],
    )
    assert find_near_duplicates(no_docs).count() == 0


def test_texts_sharing_a_doc_id_each_match_their_near_duplicates(spark):
    rng = random.Random(5)
    first, second, third, unique_text = (generate_text(rng, 200) for _ in range(4))
    same_id_rows = [(1, first), (1, second), (1, third)]
    near_dups = [
        (key, apply_random_edits(rng, text, 1))
        for key, text in enumerate((first, second, third), 2)
    ]
    docs = make_df(
        spark,
        [*same_id_rows, *same_id_rows, *near_dups, (5, unique_text)],
        "doc_id long, text string",
    )
    assert_same_rows(drop_near_duplicates(docs), [*same_id_rows, (5, unique_text)])


def test_each_pair_within_hamming_radius_is_found_in_exactly_one_bucket(spark):
    layout = SignatureLayout(chunks=3, chunk_length=4)
    signatures = (
        np.random.default_rng(3)
        .choice([0, 1, 256], (150, layout.length))
        .astype(SYMBOL_DTYPE)
    )
    df = make_df(spark, enumerate(map(bytes, signatures)), "id long, signature binary")
    buckets = defaultdict(list)
    for bucket, key in sorted(
        collect_rows(find_shared_buckets(df, layout).select("bucket", "id"))
    ):
        buckets[bucket].append(key)

    actual = [
        (keys[position], key)
        for bucket, keys in buckets.items()
        for i, key in enumerate(keys)
        for position in layout.close(signatures[key], signatures[keys[:i]], bucket)
    ]
    pairs = combinations(range(len(signatures)), 2)
    expected = [
        (a, b)
        for a, b in pairs
        if (signatures[a] != signatures[b]).sum() <= layout.radius
    ]
    assert expected and sorted(actual) == expected


@pytest.mark.parametrize("similarity", [0.5, 0.7, 0.8, 0.95, 1.0])
def test_layout_meets_target_false_negative_rate(similarity):
    layout = SignatureLayout.for_similarity(similarity, 1e-3)
    distances = np.random.default_rng(4).binomial(
        layout.length, 1 - similarity, 200_000
    )
    assert (distances > layout.radius).mean() < 1.3e-3


def test_tiles_are_bounded_and_cover_each_candidate_pair_once(spark):
    rows = [(key % 2, key, key >= 70, 0.1) for key in range(200)] + [
        (2, 200, True, 0.1)
    ]
    tiled_df = deal_into_tiles(
        make_df(spark, rows, "group long, id long, guest boolean, load double")
    )
    tiles = defaultdict(list)
    for *tile, key, leads in sorted(
        collect_rows(tiled_df.select(*TILE_KEYS, "id", "leads"))
    ):
        tiles[tuple(tile)].append((key, leads))

    pair_counts = Counter(
        (a, b)
        for (_, first_block, second_block), members in tiles.items()
        for (a, a_leads), (b, b_leads) in combinations(members, 2)
        if a_leads != b_leads or a_leads and first_block == second_block
    )
    assert pair_counts == {
        (a, b): 1 for a, b in combinations(range(200), 2) if a < 70 and a % 2 == b % 2
    }
    assert max(map(len, tiles.values())) < 40
