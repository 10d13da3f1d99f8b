"""Assertions that compare Spark results with independently computed expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerwatch.plain_sql import load_sql_statements

STATEMENTS = load_sql_statements()


def collect_rows(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Collect rows as tuples. Timestamps are timezone-aware, so they compare as instants."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row.values() if isinstance(row, dict) else row) for row in result]


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates, with a small float tolerance."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def run_sql(input_dir: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with the tables in `input_dir` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, query_name: str, input_dir: str) -> int:
    """Assert that the result matches its reference SQL query, and return the row count."""
    expected = run_sql(input_dir, STATEMENTS[query_name])
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)
    return expected.num_rows


def _sort_key(row: tuple) -> list:
    return [(value is None, 0 if value is None else value) for value in row]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-13)
    return got == wanted
