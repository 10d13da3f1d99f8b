"""Many-to-one joins that stay balanced when join keys are skewed.

Adaptive query execution cannot split a skewed join whose other side is an aggregate, which is the
common case here, so hot keys are detected by sampling and salted. The sample affects only
partitioning, never the join result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.sources.staging import row_count

SALT = "_salt"

MAX_SAMPLE_ROWS = 1_000_000
ROWS_PER_TASK = 250_000
_SAMPLE_ROWS_PER_PARTITION = 200
_SALTS_PER_PARTITION = 4
_REPEAT_BLOCK = 50_000

_salting_cache: WeakKeyDictionary[DataFrame, dict[str, Salting]] = WeakKeyDictionary()


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_size(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """Repartition at most `size` rows by `keys`, targeting up to `ROWS_PER_TASK` rows per task.

    Aggregations and windows on these keys then need no further shuffle. Larger inputs get more
    tasks rather than larger ones, regardless of the session's partition count. No key is split.
    """
    if size <= ROWS_PER_TASK:
        return rows.repartition(*keys)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(math.ceil(size / ROWS_PER_TASK), parallelism), *keys)


def make_unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to the lower-case `name` until it matches no existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def sample_keys(rows: DataFrame, size: int, sample_size: int) -> list[tuple]:
    """Collect about `sample_size` of the `size` rows, capped at roughly `MAX_SAMPLE_ROWS`."""
    fraction = min(1.0, min(sample_size, MAX_SAMPLE_ROWS) / max(size, 1))
    return [tuple(row) for row in rows.sample(fraction=fraction, seed=0).collect()]


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast threshold."""
    estimate = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return int(str(estimate)) <= threshold


@dataclass(frozen=True)
class Salting:
    """The hot keys of an integer column or expression, and the number of salt buckets for each."""

    key: str
    hot: tuple[int | None, ...]
    width: int

    @classmethod
    def measure(cls, rows: DataFrame, key: str) -> Salting:
        """Detect hot keys by sampling. A hot key fills over half a partition, so few qualify."""
        num_partitions = get_shuffle_partitions(rows)
        keys = rows.selectExpr(key)
        sample = sample_keys(
            keys, row_count(rows), num_partitions * _SAMPLE_ROWS_PER_PARTITION
        )
        loads = {
            value: n * num_partitions / len(sample)
            for (value,), n in Counter(sample).items()
        }
        hot_keys = {value: load for value, load in loads.items() if load > 0.5}
        num_salts = math.ceil(max(hot_keys.values(), default=0) * _SALTS_PER_PARTITION)
        return cls(key, tuple(hot_keys), max(num_salts, 1))

    def spread(self, rows: DataFrame, spread_by: str, name: str = SALT) -> DataFrame:
        """Add a salt column by hashing `spread_by`, so it is deterministic across task retries."""
        return rows.withColumn(
            name, F.expr(f"int(pmod(xxhash64({spread_by}), {self._salts()}))")
        )

    def replicate(self, table: DataFrame, name: str = SALT) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        return table.withColumn(
            name, F.expr(f"explode(sequence(0, {self._salts()} - 1))")
        )

    def _salts(self) -> str:
        hot_keys = (
            ", ".join(f"{value}L" for value in self.hot if value is not None) or "NULL"
        )
        return f"if({self.key} IS NULL OR {self.key} IN ({hot_keys}), {self.width}, 1)"


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    spread_by: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to a lookup table that has at most one row per join key `on`.

    If either side is within the broadcast threshold, Spark is left to broadcast it. Otherwise this
    is a shuffle join with hot keys salted.

    Args:
        how: "left", "inner", "left_semi" or "left_anti".
        spread_by: the column, or comma-separated columns, that distinguish rows with the same key.
        like: a DataFrame that contains the keys of `rows` and is cheaper to read, such as their
            source table. It is sampled for skew instead of `rows`, and the result is cached.
    """
    on = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(table):
        return rows.join(table, on, how)
    like = rows if like is None else like
    keys = like.select(*on)
    if fits_broadcast(keys):
        return rows.join(table.join(keys, on, "left_semi"), on, how)
    cache = _salting_cache.setdefault(like, {})
    key = f"xxhash64({', '.join(on)})"
    salting = cache[key] = cache.get(key) or Salting.measure(like, key)
    if not salting.hot:
        return rows.join(table, on, how)
    # Join key types must match so that equal keys hash identically on both sides.
    table = table.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in keys.dtypes}
    )
    salt_col = make_unique_column_name(rows, SALT)
    salted = salting.spread(rows, spread_by, salt_col)
    return salted.join(salting.replicate(table, salt_col), [*on, salt_col], how).drop(
        salt_col
    )


@contextmanager
def repeated_lookup(
    rows: DataFrame, on: str, *, spread_by: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that runs an inner `lookup` of the same rows against successive tables.

    The rows, which should be staged, are salted, partitioned and cached once, so that each join
    shuffles only its lookup table.
    """
    salting = Salting.measure(rows, on)
    salted = salting.spread(rows, spread_by)
    num_partitions = max(rows.rdd.getNumPartitions(), 1)
    cached = (
        salted.repartition(num_partitions, on, SALT)
        .sortWithinPartitions(on, SALT)
        .persist()
    )
    try:
        yield lambda table: cached.join(salting.replicate(table), [on, SALT]).drop(SALT)
    finally:
        cached.unpersist()


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in `count_col`, which must be at least 1.

    Large counts are split into blocks that are distributed across all tasks before being exploded.
    """
    columns = [name for name in rows.columns if name != count_col]
    blocks = rows.withColumn("_first", F.lit(0))
    for size in (_REPEAT_BLOCK**2, _REPEAT_BLOCK):
        starts = blocks.withColumn(
            "_start", F.expr(f"explode(sequence(0L, {count_col} - 1, {size}))")
        )
        blocks = starts.selectExpr(
            *columns,
            "_first + _start AS _first",
            f"least({count_col} - _start, {size}) AS {count_col}",
        )
    shuffled = blocks.repartition(get_shuffle_partitions(rows), *columns, "_first")
    return shuffled.withColumn(
        "_copy", F.expr(f"explode(sequence(1, {count_col}))")
    ).select(*columns)
