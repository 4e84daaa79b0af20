"""Helpers for running Python UDFs on text in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Sized

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from feedhouse.workers import prepare_workers


def apply_batch_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: Column,
) -> Column:
    """Apply a pure function to a column, one Arrow array at a time.

    The UDF is marked non-deterministic only to stop the optimizer from duplicating it in a filter.
    """
    prepare_workers(spark)

    def apply(batch: pa.Array) -> pa.Array:
        return func(batch)

    return arrow_udf(apply, return_type).asNondeterministic()(column)


def apply_text_udf(
    spark: SparkSession, func: Callable[[bytes], object], return_type: str, text: Column
) -> Column:
    """Apply a pure function to the UTF-8 bytes of each text. Nulls are passed as empty bytes."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([func(data or b"") for data in texts.to_pylist()], arrow_type)

    return apply_batch_udf(spark, apply, return_type, text.cast("binary"))


class BoundedCache(dict):
    """A size-limited memoization cache for a single-argument function.

    The whole cache is cleared when full. Keys longer than ``LONGEST_KEY`` are never cached.
    """

    LONGEST_KEY = 64

    def __init__(self, func: Callable, capacity: int = 250_000):
        super().__init__()
        self._function, self._capacity = func, capacity

    def __missing__(self, key: Hashable | Sized):
        value = self._function(key)
        if len(key) <= self.LONGEST_KEY:
            if len(self) >= self._capacity:
                self.clear()
            self[key] = value
        return value
