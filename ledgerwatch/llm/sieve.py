"""A Bloom filter built from DataFrame operations, used to avoid shuffling wide rows.

Most operations affect only a small part of a corpus. The filter identifies rows that cannot match
at scan time. It has no false negatives, so running an exact step on the remaining rows gives the
same result as on all rows. It sets three bits per key in `FILTER_WORDS` 64-bit words. The false
positive rate is about 5% at ten million keys and approaches 100% beyond a hundred million.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from ledgerwatch.operators import bloom
from ledgerwatch.operators.joins import make_unique_column_name

FILTER_WORDS = bloom.DEFAULT_NUM_WORDS


def mark_possible_matches(
    rows: DataFrame, key: Column, keys: DataFrame, name: str
) -> DataFrame:
    """Add a boolean column `name` that is false only if `key` is definitely not in `keys`.

    `keys` must have a single column of the same type as `key`. The broadcast table has at most
    `FILTER_WORDS` rows.
    """
    return bloom.mark_possible(rows, key, keys, name, FILTER_WORDS)


def split_by_possible_match(
    rows: DataFrame, key: Column, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose `key` may be in `keys` and those whose key definitely is not."""
    flag_col = make_unique_column_name(rows, "possible")
    marked = mark_possible_matches(rows, key, keys, flag_col)
    return marked.filter(flag_col).drop(flag_col), marked.filter(
        f"NOT {flag_col}"
    ).drop(flag_col)
