"""Fixtures for edge-case documents and an empty corpus."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    make_df,
    with_clashing_columns,
)


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    """Edge cases: nulls in every column, empty and long texts, duplicates, column name clashes."""
    return with_clashing_columns(make_df(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA))


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return make_df(spark, [], DOCUMENT_SCHEMA)
