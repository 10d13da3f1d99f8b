"""Convert raw documents to token ids: filter by language, deduplicate, mix sources and tokenize.

    spark-submit --conf spark.checkpoint.dir=SCRATCH corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last preserve the input columns, including extra ones, and return no rows for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch import get_session
from ledgerwatch.llm.bpe import encode_texts
from ledgerwatch.llm.language_id import filter_by_language, train_text_model
from ledgerwatch.llm.line_dedup import drop_boilerplate_lines
from ledgerwatch.llm.minhash import drop_near_duplicates
from ledgerwatch.llm.mixing import Mixture
from ledgerwatch.llm.queries import MIX_BUDGET, SOURCE_WEIGHTS, default_tokenizer_path
from ledgerwatch.operators.joins import make_unique_column_name
from ledgerwatch.sources.staging import release_staged, stage, staging_scope

# A source spans many sites, so boilerplate has a much lower document frequency than in one site.
BOILERPLATE_RATIO = 0.01
BOILERPLATE_MIN_DOCUMENTS = 5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are not confidently classified as one of the languages in `lang`.

    Labels are only used for training, so a document with a null or wrong `lang` is still classified
    by its text and source. Null, empty and letterless texts are dropped, as are texts where two
    languages tie. Duplicate rows get the same result, and long texts are not truncated.
    """
    return filter_by_language(docs, train_text_model(docs), host_col="source")


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in more than 1% of a source's documents, and update `n_chars`.

    A line must also appear in at least five documents, which preserves coincidental matches and
    small groups of duplicates. Documents containing only boilerplate are dropped. Those with no
    boilerplate, or with a null text or source, are unchanged. Duplicate rows count as separate
    documents, long texts are not truncated, and a line at exactly 1% is kept.
    """
    dropped_count_col = make_unique_column_name(docs, "lines_dropped")
    cleaned_df = drop_boilerplate_lines(
        docs,
        max_ratio=BOILERPLATE_RATIO,
        min_pages=BOILERPLATE_MIN_DOCUMENTS,
        host_col="source",
        count_col=dropped_count_col,
    )
    is_modified = F.col(dropped_count_col) > 0
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
    filtered_df = cleaned_df.filter(~is_modified | F.col("text").rlike(r"\S"))
    return filtered_df.withColumn("n_chars", n_chars).drop(dropped_count_col)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the lowest id in each cluster.

    Documents match if their five-word shingles are at least 80% similar. Duplicate rows collapse to
    one. Documents with no words or a null id are always kept. Long texts are not truncated.
    """
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source weights.

    Copies keep their `doc_id`. Null counts as its own source, and documents with no words are
    dropped. Long texts are not truncated. Duplicate rows, and any others whose random draws tie,
    are sampled the same number of times.
    """
    return Mixture(docs, SOURCE_WEIGHTS, budget=MIX_BUDGET).documents()


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token `ids` and a SHA-256 hash of the decoded text for each row, including duplicates.

    Null and empty texts have no tokens, and long texts are not truncated. Merges of equal rank
    apply left to right. Only `doc_id`, `lang` and `source` are passed through.
    """
    keep_cols = ("doc_id", "lang", "source")
    return encode_texts(
        docs, default_tokenizer_path(), round_trip=True, keep=keep_cols
    ).select(
        *keep_cols,
        F.array_size("ids").cast("long").alias("n_tokens"),
        "ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in `sf_dir`.

    Each result is written as Parquet to the shared checkpoint directory and read back, so losing an
    executor recomputes at most part of one stage. Unneeded staged data is freed after each stage.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, transform in STAGES:
        with staging_scope() as scope:
            staged_df = scope.keep(stage(transform(spark, docs, sf_dir)))
        release_staged(docs)
        docs = staged_df
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input_folder", help="holds documents.parquet")
    parser.add_argument("output_folder", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    run(get_session(), arguments.input_folder).write.parquet(arguments.output_folder)
