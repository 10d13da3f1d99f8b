"""Queries that run each operator with its production settings on a full table in a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.bpe import encode_texts
from ledgerwatch.llm.embedding_dedup import find_similar_vectors
from ledgerwatch.llm.exact_dedup import find_exact_duplicates
from ledgerwatch.llm.fill_in_middle import fill_in_middle, restore_text
from ledgerwatch.llm.language_id import (
    identify_languages,
    extract_page_features,
    train_text_model,
)
from ledgerwatch.llm.lexical_search import index_texts
from ledgerwatch.llm.license_scan import scan_licenses
from ledgerwatch.llm.line_dedup import drop_boilerplate_lines
from ledgerwatch.llm.lm_scoring import compute_pseudo_likelihoods, train_masked_model
from ledgerwatch.llm.markup import url_host, visible_text
from ledgerwatch.llm.minhash import find_near_duplicates
from ledgerwatch.llm.mixing import Mixture
from ledgerwatch.llm.pii import detect_pii, train_span_model
from ledgerwatch.llm.pii_patterns import BASE_KINDS
from ledgerwatch.llm.vector_search import index_vectors
from ledgerwatch.sources.staging import stage

TOKENIZER_FILE = "word_bpe_49k.json"
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5

EXACT_COPIES_SQL = """
WITH normalised AS (
    SELECT doc_id,
           translate(coalesce(text, ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id = max(doc_id) OVER same_text AS kept,
       sha256(text) AS text_sha256
FROM normalised
WINDOW same_text AS (PARTITION BY text)
"""

INFILLING_EXAMPLES_SQL = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[A-Za-z]+|[^A-Za-z]') AS units, len(units) AS n,
           [('0x' || sha256('1:' || doc_id)[8 * i + 1 : 8 * i + 8])::BIGINT FOR i IN range(4)] AS h
    FROM documents
), cut AS (
    SELECT *, list_sort([h[1] % (n + 1), h[2] % (n + 1)]) AS cuts,
           coalesce(array_to_string(units[1 : cuts[1]], ''), '') AS prefix,
           coalesce(array_to_string(units[cuts[1] + 1 : cuts[2]], ''), '') AS middle,
           coalesce(array_to_string(units[cuts[2] + 1 : n], ''), '') AS suffix,
           CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
       if(form = 'plain', NULL, length(prefix)) AS prefix_chars,
       if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM cut
"""

BENCHMARK_MATCHES_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), counts AS (
    SELECT is_item, id, term, count(*) AS tf
    FROM (
        SELECT is_item, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM texts
    )
    GROUP BY ALL
), postings AS (
    SELECT id AS doc_id, term, tf,
           sum(tf) OVER (PARTITION BY id) AS n,
           count(*) OVER (PARTITION BY term) AS df,
           count(DISTINCT id) OVER () AS documents,
           sum(tf) OVER () AS terms
    FROM counts WHERE NOT is_item
), scores AS (
    SELECT item.id AS item_id, doc_id,
           sum(floor(1000 * ln((2 * documents + 2)::DOUBLE / (2 * df + 1)))::BIGINT
               * (1000000000 * p.tf // (1000 * p.tf + 20 * (50 + 50 * n * documents // terms)))
           )::BIGINT AS score
    FROM counts item JOIN postings p USING (term)
    WHERE is_item
    GROUP BY ALL
)
SELECT item_id,
       (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 50
"""


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read `<table_name>.parquet` from `folder`."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def default_tokenizer_path() -> str:
    """Return the path to `TOKENIZER_FILE` under `$TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license texts and notices, and their most restrictive terms."""
    licenses = scan_licenses(read_corpus_table(spark, folder, "documents"))
    return licenses.withColumn("matches", _format_spans(F.col("matches"), "license"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster embeddings within each label, linking pairs with cosine similarity >= 0.98."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    return find_similar_vectors(embeddings, min_cosine=0.98, within="label")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return all PII spans per document, with counts and a hash of the pattern-based spans."""
    docs = read_corpus_table(spark, folder, "documents")
    detections = detect_pii(docs, train_span_model(docs))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return detections.select(
        "doc_id",
        *(
            F.array_size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(_format_spans(filter_spans(*BASE_KINDS), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans"), "kind").alias("spans"),
    )


def pages_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's visible text, dropping lines found on over 10% of its host's pages."""
    pages = read_corpus_table(spark, folder, "pages")
    page_texts = pages.select("page_id", url_host("url"), visible_text("html"))
    return drop_boilerplate_lines(
        stage(page_texts.toDF("page_id", "host", "text")), id_col="page_id"
    )


def token_round_trips(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count, with hashes of its token ids and decoded text."""
    docs = read_corpus_table(spark, folder, "documents")
    return encode_texts(
        docs, tokenizer or default_tokenizer_path(), round_trip=True
    ).select(
        "doc_id",
        F.array_size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word allocation in a mixture 1.5 times the size of the corpus."""
    docs = read_corpus_table(spark, folder, "documents")
    return Mixture(docs, SOURCE_WEIGHTS, budget=MIX_BUDGET).allocation()


def fluency_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's pseudo-likelihood under a masked model trained on all documents."""
    docs = read_corpus_table(spark, folder, "documents")
    return compute_pseudo_likelihoods(docs, train_masked_model(docs))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs that share 80% of their 4-word shingles."""
    return find_near_duplicates(
        read_corpus_table(spark, folder, "documents"), shingle_words=4
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of each document (by `doc_id`) and web page (by `page_id`).

    Pages use their declared language and URL as extra signals. Documents only have a source, which
    is used as the host. The text model is trained on the documents' `lang` column.
    """
    docs = read_corpus_table(spark, folder, "documents")
    pages = extract_page_features(read_corpus_table(spark, folder, "pages"))
    texts = docs.selectExpr("doc_id", "text", "source AS host").unionByName(
        pages.select("page_id", "text", "host", "declared"), allowMissingColumns=True
    )
    return identify_languages(
        texts,
        train_text_model(docs),
        keep=("doc_id", "page_id"),
        host_col="host",
        declared_col="declared",
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication, ignoring ASCII case."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    duplicates = find_exact_duplicates(docs, hash_col="text_sha256")
    return duplicates.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fill-in-the-middle split and hashes of the output and restored text."""
    examples = fill_in_middle(read_corpus_table(spark, folder, "documents"))
    restored = restore_text(F.col("output"), F.col("form"))
    digests = {
        "output_sha256": F.sha2("output", 256),
        "restored_sha256": F.sha2(restored, 256),
    }
    return examples.withColumns(digests).drop("output")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by inner product for every 20th embedding.

    Self-matches are excluded.
    """
    embeddings = read_corpus_table(spark, folder, "embeddings")
    queries = embeddings.filter("vec_id % 20 = 0")
    nearest = index_vectors(embeddings).search(queries, 20, skip_own=True)
    return nearest.toDF("query_id", "rank", "vec_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 documents by lexical search score for each benchmark item."""
    index = index_texts(read_corpus_table(spark, folder, "documents"))
    matches = index.search(read_corpus_table(spark, folder, "benchmark"), 50)
    return matches.toDF("item_id", "rank", "doc_id", "score")


def _format_spans(spans: Column, label_field: str) -> Column:
    """Format spans as a comma-separated string of `label:start:end` entries."""

    def format_span(span: Column) -> Column:
        return F.concat_ws(":", span[label_field], span["start"], span["end"])

    return F.array_join(F.transform(spans, format_span), ",")
