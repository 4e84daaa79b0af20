"""Exactly-once micro-batch processing from a stream into a warehouse."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.sinks.warehouse import Transaction, Warehouse


def process_available_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Pass all available input to ``process_batch`` in micro-batches, then stop.

    The checkpoint is stored inside the warehouse, so the two are moved or restored together. A
    batch that was in progress when a run failed is replayed.
    """
    (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{warehouse.root}/checkpoints/{stream_name}")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def process_batches_exactly_once(
    stream: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    write_batch: Callable[[DataFrame, Transaction], None],
) -> None:
    """Like :func:`process_available_batches`, but commit each batch's writes and ID atomically."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if warehouse.has_batch(stream_name, batch_id):
            # Already committed, but the replayed rows must still be consumed to update stream state.
            batch_df.write.format("noop").mode("append").save()
            return
        with warehouse.transaction() as transaction:
            write_batch(batch_df, transaction)
            transaction.record_batch(stream_name, batch_id)

    process_available_batches(stream, warehouse, stream_name, process_batch)


def accumulate_totals(
    warehouse: Warehouse,
    table: str,
    increments_df: DataFrame,
    group_columns: Sequence[str],
) -> DataFrame:
    """Return the totals in ``table`` plus ``increments_df``, summing every non-grouping column."""
    if table in warehouse:
        increments_df = warehouse.read(table).unionByName(increments_df)
    sums = [
        F.sum(column).alias(column)
        for column in increments_df.columns
        if column not in group_columns
    ]
    return increments_df.groupBy(*group_columns).agg(*sums)
