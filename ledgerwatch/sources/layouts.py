"""Table partitioning by date or by the hash of a key."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.times import utc_date
from ledgerwatch.operators.joins import fits_broadcast

BUCKET = "bucket"
MIN_BUCKETS = 8
MAX_BUCKETS = 65_536

_SMALL_WRITE_TASKS = 8
# Spark's placeholder for a null value in a partition directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def compute_bucket_count(df: DataFrame, bucket_bytes: int) -> int:
    """Compute a bucket count from file sizes, rounded up to a power of two so it rarely changes."""
    scans = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    total_bytes = sum(
        int(str(scans.apply(i).stats().sizeInBytes())) for i in range(scans.size())
    )
    required_buckets = min(
        max(-(-total_bytes // bucket_bytes), MIN_BUCKETS), MAX_BUCKETS
    )
    return 1 << (required_buckets - 1).bit_length()


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning by `column`, which is the UTC date of `source` or its hash modulo `buckets`.

    A `monthly` layout truncates dates to the first of the month. Rows within each file are sorted
    by `order`, so filters on that column can skip most Parquet pages.
    """

    column: str
    source: str
    order: str
    buckets: int | None = None
    monthly: bool = False

    @classmethod
    def hashed(cls, key: str, num_buckets: int) -> PartitionLayout:
        return cls(BUCKET, key, key, num_buckets)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add the partition column and repartition by it, splitting large partitions across tasks.

        Each partition's file count then depends on its size rather than on the input partitioning.
        """
        with_partition_df = df.withColumn(self.column, self._value(self.source))
        if fits_broadcast(df):
            # No partition needs splitting, and a rebalance would leave one task writing every file.
            return with_partition_df.repartition(_SMALL_WRITE_TASKS, self.column)
        return with_partition_df.hint("rebalance", self.column)

    def partitions_of(self, *source_cols: str) -> Column:
        """Return an aggregate that collects the partition directory names these columns map to."""

        def collect_partition_values(value: Column) -> Column:
            null_partition = F.when(F.bool_or(value.isNull()), _NULL_PARTITION)
            return F.array_append(
                F.collect_set(value).cast("array<string>"), null_partition
            )

        values = F.concat(
            *(
                collect_partition_values(self._value(source_col))
                for source_col in source_cols
            )
        )
        distinct_values = F.array_distinct(F.array_compact(values))
        return F.transform(
            distinct_values, lambda value: F.concat(F.lit(f"{self.column}="), value)
        )

    def _value(self, source_col: str) -> Column:
        if self.buckets is None:
            return (
                F.trunc(utc_date(source_col), "month")
                if self.monthly
                else utc_date(source_col)
            )
        return F.pmod(
            F.xxhash64(F.col(source_col).cast("bigint")), F.lit(self.buckets)
        ).cast("int")
