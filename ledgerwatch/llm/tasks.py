"""Helpers for running Python text processing in Spark tasks on size-bounded Arrow batches."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

SLICE_SIZE = 1 << 18
ARROW_BATCH_BYTES = 1 << 22

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(text: str | Column) -> Column:
    """Prepare text for Python workers: replace null with "" and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so the last column holds about `size` bytes or elements."""
    for batch in batches:
        values = batch.columns[-1]
        length_func = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        slice_ids = np.cumsum(length_func(values).fill_null(0).to_numpy()) // size
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Run `mapInArrow` on wide rows, setting the session's Arrow batch byte limit if it is unset.

    Spark defaults to 64 MB per batch, and each task holds several copies off-heap.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, ARROW_BATCH_BYTES)
    return df.mapInArrow(func, schema)


def map_column(
    df: DataFrame,
    keep_cols: Sequence[str | Column],
    input_col: Column,
    func: Callable[[pa.Array], Iterable],
    output_ddl: str,
) -> DataFrame:
    """Apply `func` to a column and return `keep_cols` followed by the columns in `output_ddl`.

    `func` takes a slice of `input_col` and returns one array or sequence per declared column.
    """
    input_df = df.select(*keep_cols, input_col.alias("_values"))
    result_schema = StructType.fromDDL(output_ddl)
    schema = StructType([*input_df.schema.fields[:-1], *result_schema.fields])
    names = schema.names
    result_types = to_arrow_schema(result_schema).types

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            *passthrough, values = batch.columns
            results = (
                pa.array(column, dtype)
                for column, dtype in zip(func(values), result_types)
            )
            yield pa.record_batch([*passthrough, *results], names)

    return map_batches(input_df, process_batches, schema)


def broadcast_model(spark: SparkSession, model: T) -> Broadcast[T]:
    """Broadcast a bounded-size model, including its class definition, once per Python worker."""
    return spark.sparkContext.broadcast(_PickleByValueWrapper(model))


class _PickleByValueWrapper:
    """Wrapper that serializes with cloudpickle and unpickles as the model itself.

    Spark would otherwise pickle a broadcast's classes by reference only.
    """

    def __init__(self, model: object):
        self._model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._model),)
