"""Tests that salted lookups match a plain join and distribute hot keys across salt values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerwatch.operators import joins
from ledgerwatch.operators.joins import (
    SALT,
    Salting,
    lookup,
    repeat_rows,
    repeated_lookup,
)
from ledgerwatch.sources.staging import stage
from tests.compare import assert_same_rows

HOT_KEY = -(2**40)


@pytest.fixture(scope="module")
def rows(spark):
    key_expr = f"CASE WHEN id < 2000 THEN {HOT_KEY} WHEN id < 3000 THEN NULL ELSE id DIV 3 END AS key"
    return spark.range(6000).selectExpr("id", key_expr)


@pytest.fixture(scope="module")
def table(spark):
    return spark.range(1500).selectExpr(
        f"if(id = 0, {HOT_KEY}, id) AS key", "id * 2 AS value"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(rows, table, no_broadcast, how):
    assert_same_rows(
        lookup(rows, table, "key", how, spread_by="id"), rows.join(table, "key", how)
    )


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_lookup_in_table_too_large_to_broadcast(spark, rows, how):
    large_df = spark.range(0, 4_000_000, 2).selectExpr("id AS key", "id + 1 AS value")
    assert not joins.fits_broadcast(large_df)
    assert_same_rows(
        lookup(rows, large_df, "key", how, spread_by="id"),
        rows.join(large_df, "key", how),
    )


def test_salts_composite_join_keys_of_mixed_types(rows, table, no_broadcast, capsys):
    join_keys = {"text": F.col("key").cast("string"), "nested": F.struct("key")}
    rows, table = (df.withColumns(join_keys).drop("key") for df in (rows, table))
    salted_df = lookup(rows, table, list(join_keys), spread_by="id")
    salted_df.explain()
    assert SALT in capsys.readouterr().out
    assert_same_rows(
        salted_df.drop("nested"),
        rows.join(table, list(join_keys), "left").drop("nested"),
    )


def test_only_hot_keys_are_salted_and_replicated(rows, table):
    salting = Salting.measure(rows, "key")
    assert set(salting.hot) == {HOT_KEY, None}
    max_group_size = (
        salting.spread(rows, "id")
        .groupBy("key", SALT)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_group_size < 6000 / 16
    assert salting.replicate(table).count() == 1500 + salting.width - 1


def test_hot_key_detection_does_not_recount_staged_table(rows, monkeypatch):
    staged_df = stage(rows)
    monkeypatch.setattr(
        type(staged_df), "count", lambda _: pytest.fail("counted again")
    )
    assert set(Salting.measure(staged_df, "key").hot) == {HOT_KEY, None}


def test_repeated_lookup_matches_plain_join(rows, table, no_broadcast):
    with repeated_lookup(rows, "key", spread_by="id") as join_with:
        for lookup_df in (table, table.filter("value < 2500")):
            assert_same_rows(join_with(lookup_df), rows.join(lookup_df, "key"))


def test_repeat_rows_gives_exact_counts_across_block_boundaries(spark, monkeypatch):
    monkeypatch.setattr(joins, "_REPEAT_BLOCK", 4)
    counts = [(1, 1), (2, 4), (3, 5), (4, 16), (5, 17), (6, 203)]
    repeated_df = repeat_rows(
        spark.createDataFrame(counts, "id long, times long"), "times"
    )
    assert_same_rows(repeated_df.groupBy("id").count(), counts)
    assert (
        repeated_df.filter("id = 6").select(F.spark_partition_id()).distinct().count()
        > 4
    )
