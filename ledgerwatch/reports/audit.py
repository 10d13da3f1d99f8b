"""Data quality checks on the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.constraints import empty_text_as_null, row_checks
from ledgerwatch.ledger import Ledger
from ledgerwatch.operators.joins import repartition_by_size, lookup
from ledgerwatch.schema import INSERT_FEEDS, LEDGER_TABLES, Table
from ledgerwatch.sources.books import LedgerSource, open_ledger
from ledgerwatch.sources.staging import row_count, stage
from ledgerwatch.sources.tables import read_table


def scan_tables(spark: SparkSession, source: LedgerSource) -> DataFrame:
    """Return row and null counts for every column of the five ledger tables."""
    ledger = open_ledger(spark, source)

    def profile_table(table: Table) -> DataFrame:
        counts = ledger.table(table).selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            *(f"count(*) - count({name}) AS {name}" for name in table.columns),
        )
        per_column = counts.unpivot(
            ["table_name", "row_count"], None, "column_name", "null_count"
        )
        return per_column.select("table_name", "column_name", "row_count", "null_count")

    return reduce(DataFrame.unionByName, map(profile_table, LEDGER_TABLES))


def constraint_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the violations the ledger would have if pending inserts were applied unvalidated."""
    ledger = open_ledger(spark, input_dir)

    def with_pending_inserts(table: Table) -> DataFrame:
        if table not in INSERT_FEEDS:
            return ledger.table(table)
        incoming = read_table(spark, input_dir, INSERT_FEEDS[table])
        return ledger.table(table).unionByName(incoming.select(*table.columns))

    return ledger_violations(spark, Ledger(with_pending_inserts))


def ledger_violations(spark: SparkSession, source: LedgerSource) -> DataFrame:
    """Report key, not-null, length and balance constraint violations. A valid ledger has none.

    Returns one row per table, constraint and primary key, with the number of violating rows.
    """
    ledger = open_ledger(spark, source)
    dangling_keys = stage(_find_dangling_foreign_keys(ledger))
    violation_dfs = (
        violations.selectExpr(
            f"'{table.name}' AS table_name", "constraint_name", "row_key", "row_count"
        )
        for table in LEDGER_TABLES
        for violations in (
            _find_key_violations(ledger.table(table), table),
            _find_row_violations(ledger.table(table), table, dangling_keys),
        )
    )
    return reduce(DataFrame.unionByName, violation_dfs)


def _find_dangling_foreign_keys(ledger: Ledger) -> DataFrame:
    """Return `(parent, id)` for foreign key values with no match in the parent table.

    The result is usually small, so finding the referencing rows needs no extra shuffle. Each
    foreign key column is deduplicated separately, so an ID appears at most once per column,
    before being matched against the primary keys in partitions of bounded size.
    """

    def tag_ids(ids: DataFrame, parent: Table, is_primary_key: bool) -> DataFrame:
        non_null_ids = ids.toDF("id").dropna()
        return non_null_ids.withColumns(
            {"parent": F.lit(parent.name), "is_key": F.lit(is_primary_key)}
        )

    id_dfs, estimated_rows = [], 0
    for table in LEDGER_TABLES:
        df, foreign_keys = ledger.table(table), table.foreign_keys.items()
        table_id_dfs = [
            tag_ids(df.select(name).distinct(), parent, False)
            for name, parent in foreign_keys
        ]
        if any(table in child.foreign_keys.values() for child in LEDGER_TABLES):
            table_id_dfs.append(tag_ids(df.select(table.key), table, True))
        id_dfs += table_id_dfs
        estimated_rows += len(table_id_dfs) * row_count(df)

    return (
        repartition_by_size(
            reduce(DataFrame.unionByName, id_dfs), estimated_rows, "parent", "id"
        )
        .groupBy("parent", "id")
        .agg(F.bool_or("is_key").alias("resolves"))
        .filter("NOT resolves")
    )


def _find_key_violations(df: DataFrame, table: Table) -> DataFrame:
    return (
        repartition_by_size(
            df.select(F.col(table.key).alias("row_key")), row_count(df), "row_key"
        )
        .groupBy("row_key")
        .agg(F.count("*").alias("row_count"))
        .filter("row_key IS NULL OR row_count > 1")
        .withColumn("constraint_name", F.lit(f"primary_key:{table.key}"))
    )


def _find_row_violations(
    df: DataFrame, table: Table, dangling_keys: DataFrame
) -> DataFrame:
    checked_df = df.withColumns(empty_text_as_null(table))
    violation_columns = [
        F.when(check.broken, check.name) for check in row_checks(table)
    ]
    for name, parent in table.foreign_keys.items():
        missing_keys = dangling_keys.filter(F.col("parent") == parent.name).selectExpr(
            f"id AS {name}", f"'foreign_key:{name}' AS dangling_{name}"
        )
        checked_df = lookup(
            checked_df, missing_keys, name, spread_by=", ".join(table.columns), like=df
        )
        violation_columns.append(F.col(f"dangling_{name}"))
    return (
        checked_df.filter(F.coalesce(*violation_columns).isNotNull())
        .select(
            table.key,
            F.explode(F.array_compact(F.array(*violation_columns))).alias(
                "constraint_name"
            ),
        )
        .groupBy("constraint_name", F.col(table.key).alias("row_key"))
        .agg(F.count("*").alias("row_count"))
    )
