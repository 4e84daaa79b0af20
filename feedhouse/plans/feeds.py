"""Jobs that profile and validate the large feed files in ``feed_files`` and ``feed_records``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedhouse.functions.records import COMMON_NULL_WORDS
from feedhouse.loading.validation import key_violations, rejected_records, typed_rows
from feedhouse.plans.inputs import load_archive_feed
from feedhouse.profiling import columns, exports, records
from feedhouse.sinks.warehouse import Warehouse
from feedhouse.storage import tidy

RECORD_QUARANTINE_TABLE = "record-quarantine"
PRICE_QUARANTINE_TABLE = "release_price-quarantine"

PRICE_COLUMNS = {
    "release_id": "bigint",
    "storefront_code": "string",
    "retail_price": "decimal(9,3)",
    "is_preorder": "boolean",
    "available_on": "date",
    "changed_at": "timestamp_ntz",
    "catalog_no": "bigint",
    "popularity": "double",
}


@tidy
def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's records by type: header, blank, comment, wide or row."""
    return records.count_records(load_archive_feed(spark, data_dir))


@tidy
def feed_skip_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the data records with their field count and declared column count."""
    return records.get_data_records(load_archive_feed(spark, data_dir))


@tidy
def feed_drop_wide_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the data records, excluding those with too many fields."""
    return (
        load_archive_feed(spark, data_dir)
        .rows()
        .select("record_id", "file_id", "record_text")
    )


@tidy
def feed_pad_short_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows with too few fields and the columns that are padded with nulls."""
    return records.find_padded_rows(load_archive_feed(spark, data_dir))


@tidy
def feed_inline_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show what each record would lose if it were truncated at an inline comment marker."""
    return records.preview_inline_comment_truncation(load_archive_feed(spark, data_dir))


@tidy
def feed_null_tokens(
    spark: SparkSession, data_dir: str, null_words: Sequence[str] = COMMON_NULL_WORDS
) -> DataFrame:
    """Count the values that each column would lose if tokens like ``NA`` were parsed as null."""
    return columns.count_null_tokens(load_archive_feed(spark, data_dir), null_words)


@tidy
def feed_rejects(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine the records with too many fields or with values invalid for their type."""
    warehouse = warehouse or Warehouse.scratch(spark)
    quarantined = warehouse.publish(
        RECORD_QUARANTINE_TABLE, rejected_records(load_archive_feed(spark, data_dir))
    )
    return quarantined.select(
        "record_id", "file_id", "reason", "column_name", "bad_columns", "record_text"
    )


@tidy
def feed_typed_rows(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Cast the price records to their declared types, quarantining invalid records."""
    feed = load_archive_feed(spark, data_dir, "release_price")
    (warehouse or Warehouse.scratch(spark)).publish(
        PRICE_QUARANTINE_TABLE, rejected_records(feed)
    )
    return typed_rows(feed, PRICE_COLUMNS)


@tidy
def load_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate values of each file's declared key that would fail its load."""
    return key_violations(load_archive_feed(spark, data_dir))


@tidy
def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed column: nulls, invalid values, lengths and the most frequent value."""
    return columns.profile_columns(load_archive_feed(spark, data_dir))


@tidy
def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each feed column."""
    return columns.estimate_cardinality(load_archive_feed(spark, data_dir))


@tidy
def approx_field_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute field length quantiles for sizing database columns."""
    return columns.compute_length_quantiles(load_archive_feed(spark, data_dir))


@tidy
def approx_heavy_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feed column's heavy hitters: all values above 2% frequency and none below 1%."""
    return columns.estimate_heavy_hitters(load_archive_feed(spark, data_dir))


@tidy
def feed_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the artists added, removed and changed between consecutive full exports."""
    return exports.diff_full_exports(
        load_archive_feed(spark, data_dir, "artist"),
        key={"artist_id": "bigint"},
        values={"name": "string", "is_actual_artist": "int", "view_url": "string"},
    )


@tidy
def feed_full_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift between each merged table and its next full export."""
    return exports.compute_export_drift(load_archive_feed(spark, data_dir))
