"""Near-duplicate detection using b-bit MinHash signatures and a multi-index Hamming join.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Assign representatives whose signatures are within the Hamming radius to a bucket (`hamming`).
3. Compare each one with its hub, the best-connected document in its buckets. This assigns one label
   to most of a large near-duplicate cluster in linear time.
4. In buckets that still have multiple labels, compare all rows with different labels in bounded
   tiles. For oversized buckets, an exact filter (`rare_shingles`) first prunes most of these pairs.

Every edge is verified on the full shingle sets. Tiles return spanning trees instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.hamming import (
    NO_PROBE,
    SYMBOL_DTYPE,
    SignatureLayout,
    find_shared_buckets,
)
from ledgerwatch.llm.rare_shingles import split_by_rarity
from ledgerwatch.llm.sieve import split_by_possible_match
from ledgerwatch.llm.tasks import map_column, sanitize_text
from ledgerwatch.llm.tiles import (
    TILE_KEYS,
    Tile,
    deal_into_tiles,
    map_tiles,
    merge_labels,
    stage_with_row_ids,
)
from ledgerwatch.operators.components import connected_components_by_min_id
from ledgerwatch.operators.joins import lookup, make_unique_column_name
from ledgerwatch.sources.staging import release_staged, stage, stage_with_metrics

BLOCK_ROWS = 2048
SHINGLES_PER_ROW = 1000

_SCREENED_SCHEMA = (
    "group long, first_block long, second_block long, leads boolean, id long"
)
_ROLES_SCHEMA = "label long, distinctive boolean"
_LINKS_SCHEMA = "a long, b long, root long, id long"
_CHUNK_SIZE = 1024
_MIX_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_32 = np.uint32(0x9E3779B1)


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    similarity: float = 0.8,
    miss_chance: float = 2e-4,
    block_rows: int = BLOCK_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find connected components of documents linked by Jaccard similarity of at least `similarity`.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than `shingle_words`
    is a single shingle. Returns, for every row, its integer id, `n_shingles`, `component_id` (the
    component's minimum id) and `kept` (whether the row has that id).

    `miss_chance` bounds the probability that a pair exactly at the threshold falls outside the
    Hamming radius; it drops sharply for more similar pairs. No pair below the threshold is linked.
    A tile holds up to two blocks of `block_rows` documents, or fewer if they are long.

    Null and blank texts never match. Texts are never truncated. Rows that share an id are treated
    as one document, with the edges of all their texts. A row with a null id never matches, has a
    null component and is kept. Empty input produces empty output, and other columns are ignored.
    """
    layout = SignatureLayout.for_similarity(similarity, miss_chance)
    matcher = _JaccardMatcher(
        shingle_words, Fraction(similarity).limit_denominator(10**6), layout
    )
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc"), sanitize_text(text_col).alias("text")
    )
    texts = texts.withColumn("content", F.xxhash64("text"))
    sketch_schema = "n_shingles long, set_id binary, signature binary"
    sketches = stage(
        map_column(
            texts, ["doc", "content"], F.col("text"), matcher.sketch, sketch_schema
        )
    )
    valid_sketches = sketches.filter("n_shingles > 0 AND doc IS NOT NULL")

    representatives, duplicate_edges = _deduplicate_shingle_sets(valid_sketches)
    members = find_shared_buckets(representatives, layout)
    candidates = _join_candidate_texts(members, representatives, texts)
    release_staged(representatives)

    def verify_matches(tiles: DataFrame, by_bucket: bool) -> DataFrame:
        find_edges = partial(matcher.links, by_bucket=by_bucket)
        return stage(map_tiles(tiles, find_edges, _LINKS_SCHEMA))

    def build_tiles(groups: DataFrame, *columns: str) -> DataFrame:
        load = (
            F.greatest(F.col("n_shingles") / SHINGLES_PER_ROW, F.lit(1.0)) / block_rows
        )
        assignments = deal_into_tiles(
            groups.join(candidates.select("id", load.alias("load")), "id")
        )
        return assignments.join(candidates.select("id", *columns), "id")

    hub_edges = verify_matches(
        build_tiles(_group_by_hub(members), "doc", "signature", "text"), by_bucket=False
    )
    labelled = members.join(hub_edges.select("root", "id"), "id", "left").selectExpr(
        "bucket AS group", "id", "coalesce(root, id) AS label", "false AS distinctive"
    )
    unresolved, max_hosts = _filter_mixed_buckets(labelled)
    if max_hosts > (skew_threshold := block_rows // 4):
        skewed = (
            unresolved.filter(F.col("hosts") > skew_threshold)
            .select("id")
            .distinct()
            .join(candidates, "id")
        )
        shingle_sets = map_column(
            skewed, ["id"], F.col("text"), matcher.shingles, "shingles array<long>"
        )
        unresolved, _ = _filter_mixed_buckets(
            _split_buckets_by_rarity(
                unresolved, stage(shingle_sets), matcher.similarity
            )
        )
    bucket_tiles = build_tiles(unresolved.drop("hosts"), "signature")
    screened = map_tiles(
        bucket_tiles, matcher.screen, f"{_SCREENED_SCHEMA}, {_ROLES_SCHEMA}"
    )
    bucket_edges = verify_matches(
        screened.join(candidates.drop("n_shingles"), "id"), by_bucket=True
    )

    edges = duplicate_edges.union(hub_edges.union(bucket_edges).select("a", "b"))
    components = connected_components_by_min_id(edges).toDF("doc", "component")
    release_staged(
        duplicate_edges, members, unresolved, candidates, hub_edges, bucket_edges
    )
    component_id = F.coalesce("component", "doc")
    return sketches.join(components, "doc", "left").select(
        F.col("doc").alias(id_col),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, deduplicated by id and text.

    All columns are preserved, as are all rows with a null id.
    """
    components = find_near_duplicates(docs, id_col=id_col, text_col=text_col, **options)
    components = components.filter(F.col(id_col).isNotNull())
    key_col = make_unique_column_name(docs, "key")
    kept_col = make_unique_column_name(docs, "kept")
    duplicate_ids = (
        components.groupBy(id_col, "kept").count().filter("count > 1 OR NOT kept")
    )
    duplicate_ids = stage(duplicate_ids.drop("count").toDF(key_col, kept_col))
    docs_with_id = docs.filter(F.col(id_col).isNotNull())
    affected, unaffected = split_by_possible_match(
        docs_with_id, F.col(id_col).cast("long"), duplicate_ids.select(key_col)
    )
    retained = affected.join(
        duplicate_ids.filter(f"NOT {kept_col}"),
        F.col(id_col) == F.col(key_col),
        "left_anti",
    )
    deduplicated = retained.dropDuplicates([id_col, text_col])
    return unaffected.union(deduplicated).union(docs.filter(F.col(id_col).isNull()))


def hash_shingles(text: str, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's shingles of `shingle_words` words."""
    tokens = text.encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    if not tokens:
        return hashes
    n_shingles = max(len(tokens) - shingle_words + 1, 1)
    shingles = hashes[:n_shingles]
    for offset in range(1, min(shingle_words, len(tokens))):
        shingles = (shingles ^ (shingles >> 29)) * _MIX_64 + hashes[
            offset : offset + n_shingles
        ]
    shingles.sort()
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def _deduplicate_shingle_sets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each shingle set's lowest-id document with a new `id`, and edges to its duplicates."""
    representatives = stage_with_row_ids(
        sketches.groupBy("set_id", "n_shingles", "signature").agg(
            F.min("doc").alias("doc"),
            F.min_by("content", "doc").alias("content"),
            F.max("doc").alias("last"),
        )
    )
    duplicated_sets = representatives.filter("doc != last").selectExpr(
        "set_id", "doc AS a"
    )
    members = lookup(sketches, duplicated_sets, "set_id", "inner", spread_by="doc")
    return representatives, stage(members.selectExpr("a", "doc AS b").filter("a != b"))


def _join_candidate_texts(
    members: DataFrame, representatives: DataFrame, texts: DataFrame
) -> DataFrame:
    """Join texts to the representatives that share a bucket, prefiltering to minimize the shuffle."""
    ids = members.select("id")
    join_keys = ["doc", "content"]
    representatives, _ = split_by_possible_match(
        representatives.drop("set_id", "last"), F.col("id"), ids
    )
    sketches = stage(representatives.join(ids.distinct(), "id"))
    texts, _ = split_by_possible_match(texts, F.col("doc"), sketches.select("doc"))
    candidates = stage(
        sketches.join(texts, join_keys).dropDuplicates(join_keys).drop("content")
    )
    release_staged(sketches)
    return candidates


def _group_by_hub(members: DataFrame) -> DataFrame:
    """Group documents by hub (their best-connected neighbour), with the hub as the group's host."""
    degree = F.sum("size").over(Window.partitionBy("id"))
    ranked = members.select(
        "bucket", F.struct(degree.alias("reach"), "id").alias("hub")
    )
    hubs = stage(ranked.groupBy("bucket").agg(F.max("hub").alias("hub")))
    assignments = (
        members.join(hubs, "bucket")
        .groupBy("id")
        .agg(F.max("hub")["id"].alias("group"))
    )
    spokes = stage(assignments.filter("id != group"))
    hub_rows = spokes.selectExpr("group AS id", "group").distinct()
    return spokes.union(hub_rows).selectExpr(
        "group", "id", "id AS label", "id != group AS guest"
    )


def _filter_mixed_buckets(labelled: DataFrame) -> tuple[DataFrame, int]:
    """Return members of buckets that still need comparisons, with a `hosts` count, and its maximum.

    Rows that share a label need no comparison with each other, and neither do distinctive rows.
    The largest such class in each bucket is flagged `guest`; `hosts` counts the remaining rows.
    """
    classified = stage(
        labelled.withColumn("class", F.expr("if(distinctive, -1, label)"))
    )
    bucket_stats = (
        classified.groupBy("group", "class")
        .count()
        .groupBy("group")
        .agg(
            F.max_by("class", "count").alias("common"),
            F.expr("sum(count) - max(count) AS hosts"),
        )
    )
    mixed_buckets, metrics = stage_with_metrics(
        bucket_stats.filter("hosts > 0"), hosts=F.max("hosts")
    )
    unresolved = classified.join(mixed_buckets, "group").withColumn(
        "guest", F.expr("class = common")
    )
    unresolved = stage(unresolved.drop("class", "common"))
    release_staged(classified, mixed_buckets)
    return unresolved, metrics["hosts"] or 0


def _split_buckets_by_rarity(
    labelled: DataFrame, shingle_sets: DataFrame, similarity: Fraction
) -> DataFrame:
    """Flag distinctive members and add the smaller buckets in which they are compared instead."""
    groups, distinctive = split_by_rarity(shingle_sets, similarity)
    release_staged(shingle_sets)
    distinctive = distinctive.withColumn("distinctive", F.lit(True))
    flagged = labelled.select("group", "id", "label").join(distinctive, "id", "left")
    rare_buckets = groups.join(labelled.select("id", "label").distinct(), "id")
    rare_buckets = rare_buckets.withColumn("group", F.col("group").bitwiseOR(NO_PROBE))
    return flagged.unionByName(rare_buckets, allowMissingColumns=True).fillna(
        False, "distinctive"
    )


@dataclass(frozen=True)
class _JaccardMatcher:
    """Executor-side MinHash sketching, candidate filtering and Jaccard verification."""

    shingle_words: int
    similarity: Fraction
    layout: SignatureLayout

    def sketch(self, texts: pa.Array) -> Iterator[tuple]:
        """Compute each text's shingle count, set digest and signature (16 bits per MinHash value)."""
        seeds = (xxhash.xxh32_intdigest(b"", i) for i in range(self.layout.length))
        multipliers = np.fromiter(seeds, np.uint32)[:, None] | 1
        sketches = []
        for text in texts.to_pylist():
            shingles = hash_shingles(text, self.shingle_words)
            hashes = (shingles >> 32).astype(np.uint32)
            min_hashes = np.full(self.layout.length, 2**32 - 1, np.uint32)
            for start in range(0, len(hashes), _CHUNK_SIZE):
                permuted = multipliers * hashes[start : start + _CHUNK_SIZE]
                min_hashes = np.minimum(min_hashes, permuted.min(axis=1))
            signature = (min_hashes * _MIX_32 >> 16).astype(SYMBOL_DTYPE).tobytes()
            sketches.append(
                (len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), signature)
            )
        return zip(*sketches)

    def shingles(self, texts: pa.Array) -> list[list[np.ndarray]]:
        """Compute each text's set of shingle hashes."""
        shingle_sets = (
            hash_shingles(text, self.shingle_words) for text in texts.to_pylist()
        )
        return [[hashes.view(np.int64) for hashes in shingle_sets]]

    def screen(self, tile: Tile) -> pa.Table:
        """Filter a bucket's tile to rows in a candidate pair, whose texts are needed to verify it."""
        is_candidate = np.zeros(len(tile.rows), bool)
        for host, neighbours in self._candidates(
            tile, tile.rows["label"].to_numpy(), by_bucket=True
        ):
            is_candidate[host] = is_candidate[neighbours] = True
        return tile.rows.select(
            [*TILE_KEYS, "leads", "id", "label", "distinctive"]
        ).filter(is_candidate)

    def links(self, tile: Tile, by_bucket: bool) -> pa.Table:
        """Return a spanning forest over the tile's labels, verified on the full shingle sets.

        Each edge connects documents `a` and `b`, which represent shingle sets `root` and `id`.
        In a hub's tile, the root is the hub.
        """
        labels, docs, ids = (
            tile.rows[name].to_numpy() for name in ("label", "doc", "id")
        )
        _, first_row, label_index = np.unique(
            labels, return_index=True, return_inverse=True
        )
        roots = first_row[label_index]
        texts = tile.rows["text"]
        get_shingles = cache(
            lambda row: hash_shingles(texts[row].as_py(), self.shingle_words)
        )
        for host, neighbours in self._candidates(tile, roots, by_bucket):
            is_similar = self._similar(
                get_shingles(host), [get_shingles(row) for row in neighbours.tolist()]
            )
            merge_labels(roots, host, neighbours[is_similar])
        merged = first_row[roots[first_row] != first_row]
        parents = roots[merged]
        return pa.table(
            {
                "a": docs[parents],
                "b": docs[merged],
                "root": ids[parents],
                "id": ids[merged],
            }
        )

    def _candidates(
        self, tile: Tile, labels: np.ndarray, by_bucket: bool
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each host row with the rows in its Hamming radius whose label currently differs."""
        packed = b"".join(tile.rows["signature"].to_pylist())
        signatures = np.frombuffer(packed, SYMBOL_DTYPE).reshape(-1, self.layout.length)
        bucket = None
        distinctive = np.zeros(len(signatures), bool)
        if by_bucket:
            bucket = tile.rows["group"][0].as_py()
            distinctive = tile.rows["distinctive"].to_numpy()
        for host in range(tile.hosts):
            start = tile.first_partner(host)
            in_radius = start + self.layout.close(
                signatures[host], signatures[start:], bucket
            )
            in_radius = (
                in_radius[~distinctive[in_radius]] if distinctive[host] else in_radius
            )
            if len(neighbours := in_radius[labels[in_radius] != labels[host]]):
                yield host, neighbours

    def _similar(
        self, query_set: np.ndarray, candidate_sets: list[np.ndarray]
    ) -> np.ndarray:
        sizes = np.fromiter(map(len, candidate_sets), np.int64, len(candidate_sets))
        shingles = np.concatenate(candidate_sets)
        in_query = (
            query_set.take(np.searchsorted(query_set, shingles), mode="clip")
            == shingles
        )
        intersection = np.diff(
            np.append(0, np.cumsum(in_query))[np.cumsum(sizes)], prepend=0
        )
        union = len(query_set) + sizes - intersection
        return (
            intersection * self.similarity.denominator
            >= union * self.similarity.numerator
        )
