"""A Bloom filter built from DataFrame operations, used to drop most rows before a shuffle join.

It has no false negatives, so prefiltering does not change the result of a later exact match.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.joins import fits_broadcast, make_unique_column_name

DEFAULT_NUM_WORDS = 1 << 20


def mark_possible(
    df: DataFrame,
    key: Column,
    keys: DataFrame,
    output_col: str,
    num_words: int = DEFAULT_NUM_WORDS,
) -> DataFrame:
    """Add a boolean `output_col` that is false only where `key` is definitely not in `keys`.

    `keys` must have a single column of the same type as `key`. The broadcast table has at most
    `num_words` rows.
    """
    word_col = make_unique_column_name(df, "word")
    bits_col = make_unique_column_name(df, "bits")
    build_word, build_mask = _hash_to_word_and_mask(F.col(keys.columns[0]), num_words)
    bitset = keys.groupBy(build_word.alias(word_col)).agg(
        F.bit_or(build_mask).alias(bits_col)
    )
    probe_word, probe_mask = _hash_to_word_and_mask(key, num_words)
    joined = df.join(F.broadcast(bitset), probe_word == F.col(word_col), "left")
    might_contain = F.col(bits_col).bitwiseAND(probe_mask).eqNullSafe(probe_mask)
    return joined.withColumn(output_col, might_contain).drop(word_col, bits_col)


def bloom_prefilter(df: DataFrame, table: DataFrame, on: str) -> DataFrame:
    """Keep all rows whose integer join key `on` is in `table`, usually with few false positives.

    Returns `df` unchanged if the table is small enough to broadcast, as that join needs no shuffle.
    """
    key = F.col(on).cast("bigint")
    match_col = make_unique_column_name(df, "possible")
    keys = table.select(key.alias(on))
    if fits_broadcast(keys):
        return df
    return mark_possible(df, key, keys, match_col).filter(match_col).drop(match_col)


def _hash_to_word_and_mask(key: Column, num_words: int) -> tuple[Column, Column]:
    key_hash = F.xxhash64(key)
    positions = (
        F.shiftrightunsigned(key_hash, shift).bitwiseAND(63) for shift in (40, 46, 52)
    )
    one = F.lit(1).cast("long")
    masks = (
        F.call_function("shiftleft", one, position.cast("int"))
        for position in positions
    )
    return F.pmod(key_hash, num_words), reduce(lambda a, b: a.bitwiseOR(b), masks)
