"""Corpus table schemas and document helpers shared by all operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    isnull,
    lit,
    regexp_count,
    struct,
    transform,
    xxhash64,
)

from feedhouse.storage import Staging

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
}

# Words are delimited by ASCII whitespace, consistent with bytes.split().
WORD = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_HASH_JOIN_THRESHOLD_CONF = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
_PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def read_corpus(
    spark: SparkSession, corpus_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(f"{corpus_dir}/{table}.parquet")


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD)).cast("long")


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the holdout fold, one of ``num_folds`` folds.

    The fold depends only on the ID, so it is stable across runs. Null IDs are held out.
    """
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == 0, lit(True))


def document_key() -> Column:
    """Return the key that identifies and sorts documents: ID (nulls last), then text hash."""
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    ).alias("document")


def pack(docs: DataFrame, *columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with internal columns."""
    return docs.select(struct("*").alias("row"), *columns)


def unpack(packed: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Restore the input columns from ``row``, adding or replacing the columns in ``results``."""
    names = packed.schema["row"].dataType.names
    columns = {name.lower(): col("row")[name].alias(name) for name in names}
    columns |= {name.lower(): column.alias(name) for name, column in results.items()}
    return packed.select(*columns.values())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, even if ``body`` uses it for each element of an array."""
    return transform(array(value), body)[0]


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Staging]:
    """Yield a staging area for intermediate tables that is cleaned up on exit.

    A materialized table no longer needs its upstream shuffles, so their files are deleted after
    each step. Peak disk usage is then that of the largest step rather than the sum of all steps.
    """
    with _override_conf(spark, _SHUFFLE_CLEANUP_CONF, "true"), Staging(
        spark
    ) as staging:
        yield staging


def prefer_hash_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily prefer shuffled hash joins when every partition of one side is small.

    AQE decides from runtime sizes and falls back to a sort-merge join if a partition is too large.
    """
    return _override_conf(
        spark, _HASH_JOIN_THRESHOLD_CONF, spark.conf.get(_PARTITION_SIZE_CONF, "64m")
    )


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)
