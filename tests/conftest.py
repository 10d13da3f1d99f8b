"""Shared fixtures: a local Spark session, the sample data and small test ledgers."""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ledgerwatch import get_session
from tests.builders import write_tables
from tests.messy import generate_messy_tables

pytest.register_assert_rewrite("tests.compare")

_RESULTS = pytest.StashKey[dict]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """A local session with a half-hour time zone offset, to catch timezone-dependent results."""
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def no_broadcast(spark) -> Iterator[None]:
    """Disable automatic broadcast joins to simulate cluster-scale tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """The sample ledger of 40,000 transfers."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """A small ledger with many nulls, ties and boundary values, skewed toward one hot account."""
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """An input directory in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_input(tmp_path_factory):
    """Return a function that writes the given rows to a new input directory."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("input"), **tables)


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def side_by_side(request):
    """Return a function that gets the result of `run_case(name)` in a test parametrized by `name`.

    Small Spark jobs leave most cores idle, so the first case runs all selected cases of the test
    concurrently. Each case still gets its own result or exception.
    """

    def get_result(run_case):
        futures = request.session.stash.setdefault(_RESULTS, {})
        if request.function not in futures:
            cases = (
                item
                for item in request.session.items
                if item.function is request.function
            )
            names = [case.callspec.params["name"] for case in cases]
            with ThreadPoolExecutor(6) as pool:
                futures[request.function] = {
                    name: pool.submit(run_case, name) for name in names
                }
        return futures[request.function][request.node.callspec.params["name"]].result()

    return get_result
