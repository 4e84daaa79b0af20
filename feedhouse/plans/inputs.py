"""Helpers for loading the archive and upload feeds of a catalog data directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedhouse.functions.records import ReadOptions
from feedhouse.operators.sizes import repartition_if_small
from feedhouse.sources.archive import open_archive
from feedhouse.sources.feed import Feed, FeedOpener
from feedhouse.sources.tables import read_table, read_tables
from feedhouse.sources.uploads import UploadFeed, open_uploads


def load_archive(
    spark: SparkSession, data_dir: str, options: ReadOptions = ReadOptions()
) -> tuple[DataFrame, FeedOpener]:
    """Return the manifest of the large feed files and a function that opens any subset of it."""
    manifest, records = read_tables(spark, data_dir, "feed_files", "feed_records")
    return manifest, partial(open_archive, records=records, options=options)


def load_archive_feed(
    spark: SparkSession, data_dir: str, table_name: str | None = None
) -> Feed:
    """Load the large feed files, optionally filtered to one table."""
    manifest, open_feed = load_archive(spark, data_dir)
    return open_feed(
        manifest.where(col("file_name") == table_name) if table_name else manifest
    )


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the small uploaded files, renaming ``upload_id`` to ``file_id``."""
    uploads = repartition_if_small(
        read_table(spark, data_dir, "upload_files"), "upload_id"
    )
    return uploads.withColumnRenamed("upload_id", "file_id")


def load_upload_feed(spark: SparkSession, data_dir: str) -> UploadFeed:
    return open_uploads(read_uploads(spark, data_dir))


def rename_file_id_to_upload_id(df: DataFrame) -> DataFrame:
    """Rename the file id columns to match the naming of the uploads table."""
    return df.withColumnsRenamed({"file_id": "upload_id", "base_id": "base_upload_id"})
