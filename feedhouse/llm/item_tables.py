"""Count items in texts, such as words or byte n-grams, and sum their values per document.

The item table grows with the corpus and is too large to broadcast, while a join on every item
occurrence would be huge and heavily skewed. Instead, a bounded set of the most frequent items is
broadcast for a map-side lookup. Only the remaining items are joined, so the join has no hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from feedhouse.storage import Staging
from feedhouse.workers import prepare_workers

# Worker memory overhead per broadcast item, excluding the item's own bytes.
BYTES_PER_ENTRY = 48
MAX_BROADCAST_BYTES = 32 * 1024 * 1024


@dataclass(frozen=True)
class ItemExtractor:
    """A tokenizer that splits texts into items of type ``data_type``.

    Given a batch of texts, ``cut`` yields arrays of items and the index of each item's text.
    """

    cut: Callable[[list[bytes]], Iterator[tuple[np.ndarray, np.ndarray]]]
    data_type: DataType


def count_items(
    docs: DataFrame, extractor: ItemExtractor, is_training: Column
) -> DataFrame:
    """Count each ``item`` in all texts (``uses``) and in the training texts (``count``)."""
    item_type = to_arrow_type(extractor.data_type)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            training_mask = batch["training"].to_numpy(zero_copy_only=False)
            for items, text_indices in extractor.cut(batch["text"].to_pylist()):
                codes, uniques = pd.factorize(items, size_hint=2**16)
                yield pa.record_batch(
                    {
                        "item": pa.array(uniques, item_type),
                        "uses": np.bincount(codes),
                        "count": np.bincount(
                            codes[training_mask[text_indices]], minlength=len(uniques)
                        ),
                    }
                )

    prepare_workers(docs.sparkSession)
    texts = docs.select(
        _text_bytes(), coalesce(is_training, lit(False)).alias("training")
    )
    schema = f"item {extractor.data_type.simpleString()}, uses long, count long"
    counts = texts.mapInArrow(count_partition, schema)
    return counts.groupBy("item").agg(
        F.sum("uses").alias("uses"), F.sum("count").alias("count")
    )


def sum_item_values(
    staging: Staging,
    docs: DataFrame,
    extractor: ItemExtractor,
    item_table: DataFrame,
    value_cols: Sequence[str],
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id`` and the sum of each of ``value_cols`` over its items.

    ``item_table`` must have a row for every ``item`` in the texts, with its ``uses``. The sums are
    exact regardless of ``broadcast_bytes``.
    """
    spark = docs.sparkSession
    item_type = to_arrow_type(extractor.data_type)
    frequent_items = (
        _most_frequent_items(item_table, broadcast_bytes)
        .select("item", *value_cols)
        .toArrow()
    )
    # Lookup misses get index -1, so append a zero that leaves the sums unchanged.
    columns = {
        name: np.append(frequent_items[name].to_numpy(), 0.0) for name in value_cols
    }
    broadcast_lookup = spark.sparkContext.broadcast(
        (pd.Index(frequent_items["item"].to_numpy()), columns)
    )

    def look_up_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, value_arrays = broadcast_lookup.value
        for batch in batches:
            sums = {name: np.zeros(len(batch)) for name in value_arrays}
            rare_items = [pa.array([], item_type)]
            rare_counts = np.zeros(len(batch), np.int32)
            for items, text_indices in extractor.cut(batch["text"].to_pylist()):
                positions = index.get_indexer(items)
                for name, column in value_arrays.items():
                    sums[name] += np.bincount(
                        text_indices, column[positions], len(batch)
                    )
                missing = np.flatnonzero(positions < 0)
                rare_items.append(pa.array(items[missing], item_type))
                rare_counts += np.bincount(text_indices[missing], minlength=len(batch))
            offsets = np.append(0, np.cumsum(rare_counts)).astype(np.int32)
            rare_lists = pa.ListArray.from_arrays(offsets, pa.concat_arrays(rare_items))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "rare": rare_lists, **sums}
            )

    prepare_workers(spark)
    schema = ", ".join(
        [
            f"doc_id {docs.select('doc_id').dtypes[0][1]}",
            f"rare array<{extractor.data_type.simpleString()}>",
            *(f"{name} double" for name in value_cols),
        ]
    )
    lookup_results = docs.select("doc_id", _text_bytes()).mapInArrow(
        look_up_items, schema
    )
    # Materialize the row IDs so they no longer depend on task scheduling or retries.
    partial_sums = staging.keep(
        lookup_results.withColumn("row", monotonically_increasing_id())
    )
    rare_sums = (
        partial_sums.select("row", explode("rare").alias("item"))
        .join(item_table, "item")
        .groupBy("row")
    )
    rare_sums = rare_sums.agg(
        *(F.sum(name).alias(f"rare_{name}") for name in value_cols)
    )
    return partial_sums.join(rare_sums, "row", "left").selectExpr(
        "doc_id",
        *(f"{name} + coalesce(rare_{name}, 0) AS {name}" for name in value_cols),
    )


def _text_bytes() -> Column:
    return coalesce("text", lit("")).cast("binary").alias("text")


def _most_frequent_items(item_table: DataFrame, max_bytes: int) -> DataFrame:
    """Return the most frequent items that fit in ``max_bytes``. A histogram avoids a full sort."""
    bucket = floor(8 * log2("uses"))
    size = F.sum(BYTES_PER_ENTRY + octet_length("item"))
    histogram = sorted(item_table.groupBy(bucket).agg(size).collect(), reverse=True)
    over_limit = np.cumsum([size for _, size in histogram]) > max_bytes
    return (
        item_table.where(bucket > histogram[over_limit.argmax()][0])
        if over_limit.any()
        else item_table
    )
