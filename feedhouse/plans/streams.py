"""Jobs that read a table in the data directory as a stream.

When rerun with the same ``warehouse``, a job processes only the files added since its last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedhouse.sinks.warehouse import Warehouse
from feedhouse.sources.tables import PRIMARY_KEYS, read_table, stream_table
from feedhouse.streaming.files import UPLOAD_TOTALS_TABLE, check_uploads
from feedhouse.streaming.tables import (
    ARTISTS_PER_GENRE_TABLE,
    append_new_keys,
    count_artists_per_genre,
    upsert_stream,
)


def stream_upload_checks(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate uploads as they arrive, and return the daily totals per validation result."""
    warehouse = warehouse or Warehouse.scratch(spark)
    uploads = stream_table(spark, data_dir, "upload_files")
    check_uploads(uploads.withColumnRenamed("upload_id", "file_id"), warehouse)
    return warehouse.read(UPLOAD_TOTALS_TABLE)


def stream_artist_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert streamed changes into ``artist``, handling late, duplicate and out-of-order rows."""
    warehouse = warehouse or Warehouse.scratch(spark)
    changes = stream_table(spark, data_dir, "artist_delta")
    artist = read_table(spark, data_dir, "artist")
    upsert_stream(
        changes,
        artist,
        warehouse,
        "artist",
        PRIMARY_KEYS["artist"],
        ["delivery_id", "row_id"],
    )
    return warehouse.read("artist").drop("row_id")


def stream_insert_new_links(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Deduplicate streamed links and append those not already in the catalog."""
    warehouse = warehouse or Warehouse.scratch(spark)
    existing_links = read_table(spark, data_dir, "genre_artist")
    links = stream_table(spark, data_dir, "genre_artist_delta").select(
        existing_links.columns
    )
    append_new_keys(
        links, existing_links, warehouse, "new_links", PRIMARY_KEYS["genre_artist"]
    )
    return warehouse.read("new_links")


def stream_artists_per_genre(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain exact distinct artist counts per genre name from a stream of links."""
    warehouse = warehouse or Warehouse.scratch(spark)
    links = stream_table(spark, data_dir, "genre_artist")
    count_artists_per_genre(links, read_table(spark, data_dir, "genre"), warehouse)
    return warehouse.read(ARTISTS_PER_GENRE_TABLE)
