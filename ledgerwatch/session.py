"""Spark session setup and job submission helpers."""

from __future__ import annotations

import sys
import tempfile
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Use a shuffled hash join to skip the sort when AQE finds that one side fits in memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Every batch runs the same few hundred generated classes, so cache and share the compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the jobs. Results do not depend on these settings."""
    builder = SparkSession.builder.appName("ledgerwatch")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory from `spark.checkpoint.dir` or the SparkContext.

    On a cluster, it must be set and accessible to every executor. Local mode falls back to a
    temporary directory without modifying the session.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return checkpoint_dir or _create_local_temp_dir()


@cache
def _create_local_temp_dir() -> str:
    return f"file://{tempfile.mkdtemp(prefix='ledgerwatch-')}"


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently so straggler tasks don't leave executors idle.

    Returns results in input order. On failure, actions that have not started are cancelled.
    """
    pool = ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS)
    try:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def runs_on_executors(function: T) -> T:
    """Register the function's module for pickling by value so executors don't need this package."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
