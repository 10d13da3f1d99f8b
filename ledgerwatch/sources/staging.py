"""Materialize intermediate results in the cluster's shared checkpoint directory.

A staged table survives executor loss, is computed once no matter how often it is read, and has
accurate size statistics that Spark can use to choose a join strategy.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.session import get_checkpoint_dir
from ledgerwatch.sources.files import TemporaryFolder

log = logging.getLogger(__name__)

# Parquet v2 pages delta-encode IDs, timestamps and amounts instead of using eight bytes per value.
_COMPACT_FORMAT = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.writer.version": "v2",
}

_current_scope: ContextVar[StagingScope | None] = ContextVar(
    "staging_scope", default=None
)
_staged_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()
_sizes: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def output_folder(spark: SparkSession, chosen: str | None) -> str:
    """Return the given output directory, or default to a new path under the checkpoint directory."""
    if chosen:
        return str(chosen)
    output_dir = f"{get_checkpoint_dir(spark)}/output-{uuid.uuid4().hex}"
    log.info("no output folder given; writing to %s", output_dir)
    return output_dir


def create_staging_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a checkpoint subdirectory that is deleted when the enclosing `staging_scope` exits."""
    staging_dir = TemporaryFolder(spark, get_checkpoint_dir(spark))
    if scope := _current_scope.get():
        scope.folders.append(staging_dir)
    return staging_dir


def write_measured(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    *,
    compact: bool = False,
    **measures: Column,
) -> dict[str, Any]:
    """Write to a new directory and return the row count (key `rows`) and the given aggregates.

    The `compact` format works best for large, mostly numeric tables.
    """
    observation = Observation()
    metric_exprs = (expr.alias(name) for name, expr in measures.items())
    observed_df = rows.observe(observation, F.count("*").alias("rows"), *metric_exprs)
    if sort_by:
        observed_df = observed_df.sortWithinPartitions(*partition_by, *sort_by)
    # Nothing reads the directory before this returns, so no _SUCCESS marker is needed.
    writer = observed_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    if compact:
        writer = writer.options(**_COMPACT_FORMAT)
    writer.parquet(folder, partitionBy=list(partition_by) or None)
    return observation.get


def stage(rows: DataFrame, *, compact: bool = False) -> DataFrame:
    """Eagerly materialize `rows` and return a DataFrame that reads the staged files."""
    return stage_with_metrics(rows, compact=compact)[0]


def stage_with_metrics(
    rows: DataFrame, *, compact: bool = False, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `stage`, but also return the row count and aggregates observed during the write."""
    spark = rows.sparkSession
    staging_dir = create_staging_folder(spark)
    path = f"{staging_dir}/rows"
    metrics = write_measured(rows, path, compact=compact, **measures)
    staged_df = spark.read.schema(rows.schema).parquet(path)
    _staged_folders[staged_df], _sizes[staged_df] = staging_dir, metrics["rows"]
    return staged_df, metrics


def row_count(rows: DataFrame) -> int:
    """Return the row count and cache it. Staged tables reuse the count recorded at write time."""
    if rows not in _sizes:
        _sizes[rows] = rows.count()
    return _sizes[rows]


def release_staged(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `stage`. They must no longer be in use.

    Other DataFrames are ignored, including those derived from a staged table.
    """
    for df in dfs:
        if staging_dir := _staged_folders.pop(df, None):
            staging_dir.remove()


class StagingScope:
    """Tracks the tables staged inside a `staging_scope` block."""

    def __init__(self, outer: StagingScope | None):
        self.outer = outer
        self.folders: list[TemporaryFolder] = []

    def keep(self, table: DataFrame) -> DataFrame:
        """Exclude a staged table from this scope's cleanup, moving it to the outer scope if any."""
        self.folders.remove(_staged_folders[table])
        if self.outer:
            self.outer.folders.append(_staged_folders[table])
        return table


@contextmanager
def staging_scope() -> Iterator[StagingScope]:
    """Delete everything staged in the block on exit, so long runs do not accumulate files."""
    scope = StagingScope(_current_scope.get())
    token = _current_scope.set(scope)
    try:
        yield scope
    finally:
        _current_scope.reset(token)
        for staging_dir in scope.folders:
            staging_dir.remove()
