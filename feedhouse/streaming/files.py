"""Streaming ingestion and validation of feed files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, to_date

from feedhouse.functions.records import ReadOptions
from feedhouse.loading.loader import LoadPolicy, load_waiting
from feedhouse.loading.validation import validate_uploads
from feedhouse.operators.sizes import repartition_if_small
from feedhouse.sinks.warehouse import Transaction, Warehouse
from feedhouse.sources.feed import FeedOpener
from feedhouse.sources.uploads import open_uploads
from feedhouse.storage import Staging
from feedhouse.streaming.batches import (
    accumulate_totals,
    process_available_batches,
    process_batches_exactly_once,
)

UPLOAD_TOTALS_TABLE = "upload-totals"
UPLOAD_QUARANTINE_TABLE = "upload-quarantine"


def load_arrivals(
    manifest_stream: DataFrame,
    open_feed: FeedOpener,
    warehouse: Warehouse,
    policy: LoadPolicy = LoadPolicy(),
) -> None:
    """Load the files listed in a stream of manifest rows.

    Replaying a batch is a no-op because its files are already recorded in the ledger.
    """

    def process_batch(manifest_df: DataFrame, _: int) -> None:
        load_waiting(manifest_df, open_feed, warehouse, policy)

    process_available_batches(manifest_stream, warehouse, "arrivals", process_batch)


def check_uploads(
    upload_stream: DataFrame, warehouse: Warehouse, options: ReadOptions = ReadOptions()
) -> None:
    """Validate a stream of small files, quarantine invalid ones and maintain daily totals.

    Totals are stored in a table rather than windowed state, so late files are never dropped.
    """

    def write_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        feed = open_uploads(repartition_if_small(batch_df, "file_id"), options=options)
        validation_df = validate_uploads(feed, "dialect", "content")
        with Staging(warehouse.spark) as staging:
            results_df = staging.keep(
                validation_df.selectExpr(
                    "file_id",
                    "file_name",
                    "dialect",
                    "arrived_at",
                    "coalesce(reason, 'sound') AS verdict",
                    "bigint(octet_length(content)) AS byte_count",
                    "if(reason IS NULL, NULL, content) AS content",
                )
            )
            transaction.append(
                UPLOAD_QUARANTINE_TABLE, results_df.where("verdict != 'sound'")
            )
            increments_df = results_df.select(
                to_date("arrived_at").alias("arrival_day"),
                "verdict",
                lit(1).alias("file_count"),
                "byte_count",
            )
            totals_df = accumulate_totals(
                warehouse,
                UPLOAD_TOTALS_TABLE,
                increments_df,
                ["arrival_day", "verdict"],
            )
            transaction.replace(UPLOAD_TOTALS_TABLE, totals_df)

    process_batches_exactly_once(upload_stream, warehouse, "upload-checks", write_batch)
