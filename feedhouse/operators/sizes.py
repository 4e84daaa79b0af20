"""Broadcast and partitioning decisions based on Spark's size estimates, which need no job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from feedhouse.storage import materialize

# Below this many input bytes per core, there are too few files and row groups to distribute evenly.
SMALL_INPUT_PER_CORE = 32 * 1024 * 1024
MIN_INPUT_PER_TASK = 32 * 1024

# Narrow rows take ten to twenty times their compressed size in a hash table or a sort.
TASK_BYTES = 8 * 1024 * 1024
# Skewed join partitions are split above this size. Spark's default threshold is 256 MB.
SKEWED_TASK_BYTES = 2 * TASK_BYTES
ROW_GROUP_BYTES = 2 * 1024 * 1024
# Every row group dictionary-encodes each column until the dictionary reaches this size. With
# Parquet's 1 MB default, small row groups would hash nearly all values of unique columns.
DICTIONARY_BYTES = ROW_GROUP_BYTES // 128
MAX_PARTITIONS = 100_000
# Approximate ratio of shuffle size to Parquet size for the same rows.
SHUFFLE_EXPANSION_FACTOR = 3

_UNKNOWN_BYTES = 2**63 - 1


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of the source files and tables of ``rows``.

    A source of unknown size is treated as very large.
    """
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(sources.apply(i).stats().sizeInBytes() for i in range(sources.size()))


def fits_broadcast(rows: DataFrame, max_bytes: int | None = None) -> bool:
    """Check if the estimated size is within ``max_bytes`` (default: the broadcast threshold)."""
    if max_bytes is None:
        max_bytes = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= max_bytes


@contextmanager
def small_tasks(spark: SparkSession, shuffle_bytes: int = 0) -> Iterator[None]:
    """Limit each task run within this context to about ``TASK_BYTES`` of compressed input.

    More data then results in more tasks instead of larger ones. ``shuffle_bytes`` is the estimated
    size of the largest shuffle. Tables are written with row groups small enough for such tasks to
    read. Stricter session settings are preserved, and all settings are restored on exit.
    """
    session_conf = spark._jconf
    sql_conf_class = getattr(spark._jvm, "org.apache.spark.sql.internal.SQLConf")
    overrides = {
        "parquet.block.size": ROW_GROUP_BYTES,
        "parquet.dictionary.page.size": DICTIONARY_BYTES,
    }
    for entry, max_bytes in (
        (sql_conf_class.FILES_MAX_PARTITION_BYTES(), TASK_BYTES),
        (sql_conf_class.ADVISORY_PARTITION_SIZE_IN_BYTES(), TASK_BYTES),
        (sql_conf_class.SKEW_JOIN_SKEWED_PARTITION_THRESHOLD(), SKEWED_TASK_BYTES),
    ):
        overrides[entry.key()] = min(session_conf.getConf(entry), max_bytes)
    if shuffle_bytes < _UNKNOWN_BYTES:
        num_partitions = min(shuffle_bytes // TASK_BYTES, MAX_PARTITIONS)
        overrides["spark.sql.shuffle.partitions"] = max(
            session_conf.defaultNumShufflePartitions(), num_partitions
        )
    original_settings = {name: spark.conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def sort_with_bounded_partitions(rows: DataFrame, *order: str) -> DataFrame:
    """Sort like ``orderBy``, bounding the size of the tasks that compute and sort ``rows``.

    The result is evaluated lazily, with the session's fixed partition count. So unless the input
    fits in one small task per core, it is materialized eagerly and its size determines the number
    of range partitions.
    """
    spark = rows.sparkSession
    shuffle_bytes = SHUFFLE_EXPANSION_FACTOR * input_bytes(rows)
    num_cores = spark.sparkContext.defaultParallelism
    if shuffle_bytes <= num_cores * TASK_BYTES:
        return rows.orderBy(*order)
    with small_tasks(spark, shuffle_bytes):
        materialized = materialize(rows)
    num_partitions = min(
        SHUFFLE_EXPANSION_FACTOR * input_bytes(materialized) // TASK_BYTES,
        MAX_PARTITIONS,
    )
    return materialized.repartitionByRange(
        max(num_cores, num_partitions), *order
    ).sortWithinPartitions(*order)


def repartition_if_small(rows: DataFrame, *partition_columns: str) -> DataFrame:
    """Repartition a small input across cores before expensive work. Large inputs are not shuffled.

    ``partition_columns`` should have high cardinality.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = input_bytes(rows)
    if size_bytes >= num_cores * SMALL_INPUT_PER_CORE:
        return rows
    return rows.repartition(
        min(num_cores, 1 + size_bytes // MIN_INPUT_PER_TASK), *partition_columns
    )
