"""Read Parquet tables and enforce their declared schemas."""

from __future__ import annotations

import operator
import re
from functools import lru_cache, reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ledgerwatch.schema import ID, MONEY, TEXT, TIME, Table
from ledgerwatch.sources.bucketed import read_bucketed
from ledgerwatch.sources.files import Location, short_hash

# A sentinel for each type, chosen to fall outside the range of almost all real data.
_MISSING_COLUMN_SENTINELS = {
    ID: "-9223372036854775807L",
    MONEY: "-9999999999.99BD",
    TEXT: "'\U0010ffff'",
    TIME: "TIMESTAMP'9999-12-30 00:00:00Z'",
}


class SchemaMismatchError(ValueError):
    """Raised when a table is missing a declared column or stores it with a different type."""


def table_path(input_dir: str, table: Table) -> str:
    """Return the path of a table's Parquet file or directory within an input directory."""
    return f"{input_dir}/{table.name}.parquet"


def fingerprint(spark: SparkSession, input_dir: str, *tables: Table) -> str:
    """Hash file metadata to cheaply detect possible changes. Use only to skip idempotent work."""
    return short_hash(
        *(Location(spark, table_path(input_dir, table)).version() for table in tables)
    )


def digest(*dfs: DataFrame) -> str:
    """Return a content hash that ignores row order, file layout, path and modification time.

    Jobs that must not apply a delivery twice use this as the idempotency key when no ID is given.
    """
    row_hashes = (
        df.select(
            F.xxhash64(F.lit(index), "*", *map(F.isnull, df.columns)).alias("hash")
        )
        for index, df in enumerate(dfs)
    )
    totals_df = reduce(DataFrame.union, row_hashes).selectExpr(
        "count(*)", "sum(hash::decimal(38, 0))"
    )
    return short_hash(*totals_df.collect()[0])


def read_table(
    spark: SparkSession, input_dir: str, table: Table, *, dated: bool = False
) -> DataFrame:
    """Read a table's declared columns, raising if any file does not match the schema.

    If `dated` is set and the table is partitioned by its `date_column`, include that column too.
    """
    path = table_path(input_dir, table)
    _validate_file_schemas(spark, path, table, fingerprint(spark, input_dir, table))
    if (
        table.bucket_column
        and (bucketed_df := read_bucketed(spark, path, table.schema)) is not None
    ):
        return bucketed_df
    df = spark.read.schema(table.schema).parquet(path)
    partition_cols = (
        [table.date_column]
        if dated and (table.date_column, "date") in df.dtypes
        else []
    )
    output_cols = [*table.columns, *partition_cols]
    return df if df.columns == output_cols else df.select(*output_cols)


def drop_date_column(df: DataFrame, table: Table) -> DataFrame:
    """Drop the table's date partition column, if present."""
    return df.drop(table.date_column) if table.date_column in df.columns else df


@lru_cache(maxsize=256)
def _validate_file_schemas(
    spark: SparkSession, path: str, table: Table, version: str
) -> None:
    """Validate file schemas once per table version, since Spark reads missing columns as nulls."""
    df = spark.read.parquet(path)
    _validate_schema(df.schema, path, table)
    if len(df.inputFiles()) > 1:
        _validate_consistent_types(spark, path, table)
        for (file_path,) in _find_suspect_files(spark, path, table).toLocalIterator():
            file_df = spark.read.option("basePath", path).parquet(unquote(file_path))
            _validate_schema(file_df.schema, file_path, table)


def _validate_consistent_types(spark: SparkSession, path: str, table: Table) -> None:
    """Merge all Parquet footer schemas on the executors and report a column whose types conflict."""
    try:
        spark.read.parquet(path, mergeSchema=True)
    except Py4JJavaError as exc:
        for name, expected_type in table.columns.items():
            for actual_type in re.findall(
                rf"[< ]{name}: (\w+(?:\(.*?\))?)", str(exc).lower()
            ):
                if actual_type != expected_type.simpleString():
                    message = f"column {table.name}.{name} is {actual_type} in a file of {path}"
                    raise SchemaMismatchError(message) from exc
        raise


def _find_suspect_files(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Find files that may be missing a column, using a distributed scan.

    Missing columns default to a sentinel value, and the scan filters on that value. Most files that
    do contain the column are then skipped based on their Parquet footer statistics.
    """
    sentinels = {
        name: _MISSING_COLUMN_SENTINELS[dtype]
        for name, dtype in table.columns.items()
        if dtype in _MISSING_COLUMN_SENTINELS
    }
    defaults = {
        name: {"EXISTS_DEFAULT": sentinel} for name, sentinel in sentinels.items()
    }
    fields = [
        StructField(name, dtype, metadata=defaults.get(name))
        for name, dtype in table.columns.items()
    ]
    missing_conditions = (
        F.expr(f"{name} <=> {sentinels.get(name, 'NULL')}") for name in table.columns
    )
    df = spark.read.schema(StructType(fields)).parquet(path)
    return (
        df.filter(reduce(operator.or_, missing_conditions))
        .select("_metadata.file_path")
        .distinct()
    )


def _validate_schema(schema: StructType, path: str, table: Table) -> None:
    actual_types = {field.name.lower(): field.dataType for field in schema}
    for name, expected_type in table.columns.items():
        if name not in actual_types:
            raise SchemaMismatchError(
                f"column {table.name}.{name} is missing from {path}"
            )
        if actual_types[name] != expected_type:
            raise SchemaMismatchError(
                f"column {table.name}.{name} is {actual_types[name].simpleString()} in {path}, "
                f"not {expected_type.simpleString()}"
            )


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast the declared columns. Missing optional ones get defaults; nulls are kept."""
    input_cols = set(df.columns)
    if missing_cols := [
        name for name in (table.key, *table.required) if name not in input_cols
    ]:
        raise SchemaMismatchError(
            f"rows for {table.name} lack {', '.join(missing_cols)}"
        )
    return df.select(
        *(
            (F.col(name) if name in input_cols else F.lit(table.defaults.get(name)))
            .cast(dtype)
            .alias(name)
            for name, dtype in table.columns.items()
        )
    )
