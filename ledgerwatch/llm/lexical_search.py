"""Ranked full-text search using integer BM25 over a document-sharded inverted index.

A term is a maximal run of digits, letters and non-ASCII characters, with A-Z lowercased. Indexing
needs no shuffle: each task converts size-bounded *segments* of its texts into two kinds of rows.

    segment, term, docs, counts    posting list: the term's document numbers and term frequencies
    segment, ids, counts           one per segment, with a null term: document ids and lengths

A search sums the document frequencies of the query terms across all segments, so scores do not
depend on sharding. It then shuffles only those terms' posting lists into shards and merges the
per-shard top-k results.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerwatch.llm.posting_lists import PostingList, top_k_documents
from ledgerwatch.llm.shards import (
    top_k_hits,
    explode_buckets,
    hash_bucket,
    read_index,
    search_shards,
    write_index,
)
from ledgerwatch.llm.tasks import map_batches, map_column, slice_batches, sanitize_text
from ledgerwatch.operators.joins import lookup
from ledgerwatch.sources.staging import stage, stage_with_metrics

SEGMENT_BYTES = 1 << 23
SHARD_TERMS = 1 << 22
BLOCK_TERMS = 1 << 17

_SCALE = 1_000_000_000
_IS_TERM_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class Bm25:
    """BM25 in 64-bit integers, so sums are exact in any order. For `N` documents, `L` total terms:

    weight = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
    norm   = 100 - b_percent + (b_percent * document length * N) div L
    score  = sum of weight * ((10 ** 9 * tf) div (1000 * tf + k1_tenths * norm))
    """

    k1_tenths: int = 20
    b_percent: int = 50

    def weight(self, doc_freq: Column, num_docs: int) -> Column:
        return F.floor(1000 * F.ln(F.lit(2.0 * num_docs + 2) / (2 * doc_freq + 1)))

    def norms(
        self, doc_lengths: np.ndarray, num_docs: int, total_terms: int
    ) -> np.ndarray:
        relative_lengths = (
            doc_lengths.astype(object) * (self.b_percent * num_docs) // total_terms
        )
        return 100 - self.b_percent + relative_lengths.astype(np.int64)

    def saturated(self, tf: np.ndarray, norms: np.ndarray) -> np.ndarray:
        tf = tf.astype(np.int64)
        return _SCALE * tf // (1000 * tf + self.k1_tenths * norms)


@dataclass(frozen=True)
class TextIndex:
    """An inverted index: the segments table, non-empty document count and total term count."""

    segments: DataFrame
    documents: int
    terms: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TextIndex:
        """Load a saved index from a directory."""
        segments, metadata = read_index(spark, path)
        return cls(segments, **metadata)

    def save(self, path: str) -> None:
        """Write the index to a new directory so that later applications can search it."""
        write_index(self.segments, path, documents=self.documents, terms=self.terms)

    def union(self, other: TextIndex) -> TextIndex:
        """Merge two indexes into one that gives exactly the same scores as a full rebuild.

        Segments store counts rather than weights, so existing documents need no reindexing.
        """
        (max_segment_id,) = self.segments.agg(F.zeroifnull(F.max("segment"))).first()
        renumbered = other.segments.withColumn(
            "segment", F.col("segment") + (max_segment_id + 1)
        )
        segments = self.segments.unionByName(renumbered)
        return TextIndex(
            segments, self.documents + other.documents, self.terms + other.terms
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        scoring: Bm25 = Bm25(),
        short_share: float = 0.1,
        shard_terms: int = SHARD_TERMS,
        block_terms: int = BLOCK_TERMS,
        id_col: str = "item_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Return each query's top `k` documents with a score above 0 as `(query, rank, id, score)`.

        Ties are broken by ascending id, nulls last. Query terms are deduplicated, and long queries
        are not truncated. Rows with the same id, including null, form one query. Null or empty
        queries, empty input and an empty index produce no rows. Other columns are ignored.

        The following options affect only performance, never the result.

        Args:
            short_share: maximum fraction of a shard's documents in a "short" posting list.
            shard_terms: approximate number of document terms per shard.
            block_terms: approximate number of query terms per task.
        """
        tokenized = map_column(
            queries,
            [F.col(id_col).alias("query")],
            sanitize_text(text_col),
            lambda texts: [split_terms(texts)],
            "terms array<string>",
        )
        query_terms = tokenized.select(
            "query", F.explode("terms").alias("term")
        ).distinct()
        query_terms, metrics = stage_with_metrics(query_terms)
        num_blocks = max(math.ceil(metrics["rows"] / block_terms), 1)
        num_shards = max(math.ceil(self.terms / shard_terms), 1)
        query_terms = query_terms.withColumn("block", hash_bucket(num_blocks, "query"))
        term_blocks = stage(query_terms.select("term", "block").distinct())

        by_term = self.segments.join(term_blocks, "term", "left_semi").groupBy("term")
        weights = stage(
            by_term.agg(scoring.weight(F.sum("df"), self.documents).alias("weight"))
        )
        weighted_terms = lookup(
            query_terms, weights.where("weight > 0"), "term", "inner", spread_by="query"
        )
        doc_metadata = self.segments.where("term IS NULL").withColumn(
            "block", explode_buckets(num_blocks)
        )
        index_rows = (
            self.segments.join(term_blocks, "term")
            .unionByName(doc_metadata)
            .drop("df", "length")
        )

        id_type = index_rows.schema["ids"].dataType.elementType.simpleString()
        corpus = self.documents, self.terms
        hits = search_shards(
            index_rows.withColumn("shard", hash_bucket(num_shards, "segment")),
            weighted_terms.withColumn("shard", explode_buckets(num_shards)),
            partial(
                _search_shard,
                k=k,
                scoring=scoring,
                corpus=corpus,
                short_share=short_share,
            ),
            f"query {dict(query_terms.dtypes)['query']}, id {id_type}, score long",
        )
        return top_k_hits(hits, k)


def index_texts(
    docs: DataFrame,
    *,
    segment_bytes: int = SEGMENT_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> TextIndex:
    """Build an inverted index of all terms in the texts, without truncation.

    Texts with no terms, including nulls, are skipped. Duplicate rows are indexed as separate
    documents, ids may be null, and other columns are ignored. The index is a staged table, so it
    survives executor loss and is valid until the enclosing `staging_scope` exits.
    """
    input_df = docs.select(id_col, sanitize_text(text_col)).toDF("id", "text")
    schema = StructType.fromDDL(
        "segment long, term string, df int, length long, docs array<int>, counts array<int>,"
        f" ids array<{input_df.schema['id'].dataType.simpleString()}>"
    )
    arrow_schema = to_arrow_schema(schema)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_segment_id = TaskContext.get().partitionId() << 32
        for segment_id, segment in enumerate(
            _iter_segments(batches, segment_bytes), first_segment_id
        ):
            for columns in _build_segment_rows(segment):
                num_rows = len(columns["counts"])
                columns["segment"] = np.full(num_rows, segment_id)
                arrays = [
                    columns.get(f.name, pa.nulls(num_rows, f.type))
                    for f in arrow_schema
                ]
                yield from pa.table(arrays, schema=arrow_schema).to_batches(10_000)

    segments, metrics = stage_with_metrics(
        map_batches(input_df, index_partition, schema),
        documents=F.sum(F.array_size("ids")),
        terms=F.sum("length"),
    )
    return TextIndex(segments, metrics["documents"] or 0, metrics["terms"] or 0)


def split_terms(texts: pa.Array) -> pa.ListArray:
    """Split each text into terms, preserving order and duplicates."""
    lowercased = [text.lower() + b" " for text in texts.cast(pa.binary()).to_pylist()]
    content = np.frombuffer(b"".join(lowercased), np.uint8)
    is_term_byte = _IS_TERM_BYTE.take(content)
    starts, ends = (
        np.flatnonzero(is_term_byte != np.roll(is_term_byte, 1)).reshape(-1, 2).T
    )
    term_offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
    buffers = [None, pa.py_buffer(term_offsets), pa.py_buffer(content[is_term_byte])]
    terms = pa.Array.from_buffers(pa.string(), len(starts), buffers)
    list_offsets = starts.searchsorted(np.cumsum([0, *map(len, lowercased)]))
    return pa.ListArray.from_arrays(list_offsets.astype(np.int32), terms)


def _iter_segments(
    batches: Iterable[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.Table]:
    """Yield an `(id, terms)` table per roughly `segment_bytes` of text, skipping termless rows."""
    tables, buffered_bytes = [], 0
    for batch in slice_batches(batches, min(segment_bytes, 1 << 18)):
        terms = split_terms(batch["text"])
        has_terms = pc.greater(terms.value_lengths(), 0)
        tables.append(pa.table({"id": batch["id"], "terms": terms}).filter(has_terms))
        buffered_bytes += batch.nbytes
        if buffered_bytes >= segment_bytes:
            yield pa.concat_tables(tables)
            tables, buffered_bytes = [], 0
    if tables:
        yield pa.concat_tables(tables)


def _build_segment_rows(segment: pa.Table) -> Iterator[dict]:
    if not segment:
        return
    doc_lengths = pc.list_value_length(segment["terms"]).to_numpy()
    single_list_offsets = pa.array([0, len(segment)], pa.int32())
    yield {
        "length": [doc_lengths.sum()],
        "ids": pa.ListArray.from_arrays(
            single_list_offsets, segment["id"].combine_chunks()
        ),
        "counts": pa.ListArray.from_arrays(single_list_offsets, doc_lengths),
    }
    encoded_terms = (
        pc.list_flatten(segment["terms"]).combine_chunks().dictionary_encode()
    )
    term_doc_keys = encoded_terms.indices.to_numpy().astype(np.int64) << 32
    term_doc_keys |= np.arange(len(segment)).repeat(doc_lengths)
    postings, term_freqs = np.unique(term_doc_keys, return_counts=True)
    doc_freqs = np.bincount(postings >> 32).astype(np.int32)
    offsets = np.append(0, np.cumsum(doc_freqs)).astype(np.int32)
    yield {
        "term": encoded_terms.dictionary,
        "df": doc_freqs,
        "docs": pa.ListArray.from_arrays(offsets, postings.astype(np.int32)),
        "counts": pa.ListArray.from_arrays(offsets, term_freqs.astype(np.int32)),
    }


def _search_shard(
    shard: pa.Table,
    block: pa.Table,
    *,
    k: int,
    scoring: Bm25,
    corpus: tuple[int, int],
    short_share: float,
) -> pa.Table:
    queries, terms, weights = (
        block[name].to_pylist() for name in ("query", "term", "weight")
    )
    ids, postings_by_term = _merge_shard_segments(
        shard, dict(zip(terms, weights)), scoring, corpus
    )
    postings_by_query = defaultdict(list)
    for query, term in zip(queries, terms):
        if term in postings_by_term:
            postings_by_query[query].append(postings_by_term[term])
    hits = [
        (query, doc_index, score)
        for query, posting_lists in postings_by_query.items()
        for doc_index, score in top_k_documents(
            posting_lists, k, int(short_share * len(ids))
        )
    ]
    query_ids, doc_indices, scores = zip(*hits) if hits else ((), (), ())
    hit_ids = ids.take(pa.array(doc_indices, pa.int32()))
    return pa.table(
        {"query": pa.array(query_ids), "id": hit_ids, "score": pa.array(scores)}
    )


def _merge_shard_segments(
    shard: pa.Table, weights: dict[str, int], scoring: Bm25, corpus: tuple[int, int]
) -> tuple[pa.Array, dict[str, PostingList]]:
    """Merge a shard's segments into sorted document ids and posting lists that index into them."""
    doc_metadata = (
        shard.filter(shard["term"].is_null()).sort_by("segment").combine_chunks()
    )
    ids = pc.list_flatten(doc_metadata["ids"]).combine_chunks()
    id_order = pc.sort_indices(ids).to_numpy()
    norms = scoring.norms(pc.list_flatten(doc_metadata["counts"]).to_numpy(), *corpus)
    segment_offsets = np.append(
        0, np.cumsum(pc.list_value_length(doc_metadata["ids"]).to_numpy())
    )

    row_term_ids = (
        pc.index_in(shard["term"], pa.array(list(weights))).fill_null(-1).to_numpy()
    )
    term_rows = shard.filter(row_term_ids >= 0)
    row_term_ids = row_term_ids[row_term_ids >= 0]
    doc_freqs = pc.list_value_length(term_rows["docs"]).to_numpy()
    segment_indices = (
        doc_metadata["segment"].to_numpy().searchsorted(term_rows["segment"].to_numpy())
    )
    doc_positions = (
        segment_offsets[segment_indices].repeat(doc_freqs)
        + pc.list_flatten(term_rows["docs"]).to_numpy()
    )
    scores = scoring.saturated(
        pc.list_flatten(term_rows["counts"]).to_numpy(), norms[doc_positions]
    )
    doc_indices = np.argsort(id_order)[doc_positions]
    term_ids = row_term_ids.astype(np.int64).repeat(doc_freqs)
    posting_order = np.argsort(term_ids << 32 | doc_indices)
    indices_by_term = np.split(
        posting_order, np.cumsum(np.bincount(term_ids, minlength=len(weights)))
    )
    postings_by_term = {
        term: PostingList.of(doc_indices[indices], weight * scores[indices])
        for (term, weight), indices in zip(weights.items(), indices_by_term)
        if len(indices)
    }
    return ids.take(id_order), postings_by_term
