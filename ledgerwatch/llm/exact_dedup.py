"""Exact deduplication by progressive candidate filtering, using only DataFrame operations."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.sieve import mark_possible_matches
from ledgerwatch.operators.joins import lookup, make_unique_column_name
from ledgerwatch.sources.staging import release_staged, stage

RESULT_COLUMNS = ("keep_id", "group_size", "kept")


def lower_ascii(text: str | Column) -> Column:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)


def find_exact_duplicates(
    docs: DataFrame,
    *,
    prefix_chars: int = 128,
    id_col: str = "doc_id",
    text_col: str = "text",
    hash_col: str | None = None,
) -> DataFrame:
    """Group texts that are identical after ASCII lowercasing and mark the largest id as kept.

    Candidates are narrowed by length, then by a hash of their first `prefix_chars` characters. Only
    the remaining candidates are normalized and hashed in full with SHA-256. A Bloom filter selects
    them during the scan, so no text is shuffled.

    Returns every row without its text column, followed by `keep_id`, `group_size` and `kept`, which
    replace input columns of the same names. Null and empty texts are equal, and texts are compared
    in full regardless of length. Duplicate rows count toward `group_size` and get the same result.
    A null id is kept only if its group has no non-null id. Empty input gives empty output.

    Args:
        hash_col: Optional output column for the hex SHA-256 of every normalized text. The final
            comparison reuses these hashes, so no text is hashed twice.
    """
    text = F.coalesce(text_col, F.lit(""))
    length = F.octet_length(text)
    prefix_hash = F.xxhash64(length, lower_ascii(F.substring(text, 1, prefix_chars)))

    fingerprints_df = stage(
        docs.select(id_col, length, prefix_hash).toDF("id", "length", "prefix")
    )
    dup_lengths_df = stage(_find_duplicate_keys(fingerprints_df, "length"))
    dup_prefixes_df = _find_duplicate_keys(
        lookup(fingerprints_df, dup_lengths_df, "length", "left_semi", spread_by="id"),
        "prefix",
    )

    candidate_col = make_unique_column_name(docs, "survives")
    digest_col = make_unique_column_name(docs, "digest")
    marked_df = mark_possible_matches(docs, prefix_hash, dup_prefixes_df, candidate_col)
    full_hash = F.sha2(lower_ascii(text), 256)
    if hash_col:
        marked_df = marked_df.withColumn(hash_col, full_hash)
        full_hash = F.col(hash_col)
    marked_df = marked_df.withColumn(
        digest_col, F.when(F.col(candidate_col), F.unhex(full_hash))
    )
    hashed_df = stage(marked_df.drop(candidate_col, text_col, *RESULT_COLUMNS))
    release_staged(fingerprints_df, dup_lengths_df)

    candidates_df = hashed_df.filter(F.col(digest_col).isNotNull())
    groups_df = candidates_df.groupBy(digest_col).agg(
        F.max(id_col).alias("keep_id"), F.count("*").alias("group_size")
    )
    unique_df = hashed_df.filter(F.col(digest_col).isNull()).withColumns(
        {"keep_id": F.col(id_col), "group_size": F.lit(1).cast("long")}
    )
    joined_df = lookup(
        candidates_df, stage(groups_df), digest_col, "inner", spread_by=f"`{id_col}`"
    )
    result_df = unique_df.unionByName(joined_df).drop(digest_col)
    return result_df.withColumn("kept", F.col(id_col).eqNullSafe(F.col("keep_id")))


def _find_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).count().filter("count > 1").select(key)
