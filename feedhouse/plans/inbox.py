"""Jobs for an inbox directory with files at ``<delivery_id>/<table name>``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedhouse.catalog.reports import artists_by_parent_genre
from feedhouse.loading.loader import TABLES_ONLY, load_waiting
from feedhouse.loading.stored import read_columns
from feedhouse.plans.reports import CATALOG_TABLES
from feedhouse.sinks.warehouse import Warehouse
from feedhouse.sources.inbox import list_inbox, open_inbox
from feedhouse.sources.tables import SCHEMAS
from feedhouse.storage import tidy


@tidy
def parent_genre_report(
    spark: SparkSession, inbox_dir: str, warehouse: Warehouse
) -> DataFrame:
    """Load the three catalog tables from raw files, then list real artists by genre and parent."""
    manifest = list_inbox(spark, inbox_dir).where(
        col("file_name").isin(*CATALOG_TABLES)
    )
    load_waiting(
        manifest, lambda files: open_inbox(files, inbox_dir), warehouse, TABLES_ONLY
    )
    return artists_by_parent_genre(
        *(read_columns(warehouse, t, SCHEMAS[t]) for t in CATALOG_TABLES)
    )


@tidy
def replace_artists(
    spark: SparkSession, inbox_dir: str, warehouse: Warehouse
) -> DataFrame:
    """Load ``artist`` from full exports only, and return it with each row's ``file_id``."""
    manifest = list_inbox(spark, inbox_dir).where("file_name = 'artist'")
    load_waiting(
        manifest, lambda files: open_inbox(files, inbox_dir).where("is_full"), warehouse
    )
    return read_columns(warehouse, "artist", SCHEMAS["artist"], "last.file_id")
