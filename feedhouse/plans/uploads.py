"""Jobs that process the large number of small files in ``upload_files``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from feedhouse.loading.loader import (
    TABLES_ONLY,
    LoadPolicy,
    check_waiting,
    load_waiting,
)
from feedhouse.loading.routing import route_by_headers
from feedhouse.loading.stored import read_with_lineage
from feedhouse.operators.duplicates import rank_duplicates
from feedhouse.plans.inputs import (
    rename_file_id_to_upload_id,
    load_upload_feed,
    read_uploads,
)
from feedhouse.profiling import columns, headers
from feedhouse.sinks.warehouse import Warehouse
from feedhouse.sources.tables import empty_table, read_table
from feedhouse.sources.uploads import (
    open_uploads,
    extract_raw_records,
    find_undecodable_records,
)
from feedhouse.storage import materialize, tidy


@tidy
def feed_record_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each upload into records using its dialect, preserving line breaks inside values."""
    return rename_file_id_to_upload_id(
        extract_raw_records(read_uploads(spark, data_dir))
    )


@tidy
def feed_encoding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the records in each upload that are not valid UTF-8."""
    return rename_file_id_to_upload_id(
        find_undecodable_records(read_uploads(spark, data_dir))
    )


@tidy
def feed_header_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog the columns, key, types and export mode that each upload declares."""
    return rename_file_id_to_upload_id(
        headers.build_header_catalog(load_upload_feed(spark, data_dir))
    )


@tidy
def feed_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all validation errors in each upload's file name and header."""
    return rename_file_id_to_upload_id(
        headers.audit_headers(load_upload_feed(spark, data_dir))
    )


@tidy
def feed_column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each upload's columns with their declared types and corresponding Spark types."""
    return rename_file_id_to_upload_id(
        headers.build_column_catalog(load_upload_feed(spark, data_dir))
    )


@tidy
def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each upload's columns, types and key differ from its table's last full export."""
    return rename_file_id_to_upload_id(
        headers.detect_schema_drift(load_upload_feed(spark, data_dir))
    )


@tidy
def feed_field_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the rows of all uploads into named fields, padding short rows with nulls."""
    cells = load_upload_feed(spark, data_dir).cells()
    return cells.selectExpr(
        "file_id AS upload_id", "record_id AS record_no", "column_name", "field_text"
    )


@tidy
def feed_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type from its values and flag columns where inference is lossy."""
    return rename_file_id_to_upload_id(
        columns.infer_column_types(load_upload_feed(spark, data_dir))
    )


@tidy
def feed_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates of earlier uploads, matching on file name and SHA-256 content hash."""
    digests = read_table(spark, data_dir, "upload_files").selectExpr(
        "upload_id", "arrived_at", "file_name", "unhex(sha2(content, 256)) AS digest"
    )
    order_by = ["arrived_at", "upload_id"]
    ranked = rank_duplicates(
        materialize(digests), ["digest", "file_name"], order_by, "upload_id"
    )
    return ranked.where("copy_no > 1").selectExpr(
        "upload_id", "first_id AS first_upload_id", "copy_no"
    )


@tidy
def load_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan each upload's target table, action, load order and base export from headers only."""
    return route_by_headers(load_upload_feed(spark, data_dir)).selectExpr(
        "file_id AS upload_id",
        "file_name AS table_name",
        "if(is_full, 'replace', 'merge') AS load_action",
        "turn",
        "base_id AS base_upload_id",
        "superseded",
    )


@tidy
def load_ledger(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    processed_at: str = "arrived_at",
) -> DataFrame:
    """Record each new upload as finished or failed, and return the full ledger."""
    ledger = check_waiting(
        read_uploads(spark, data_dir),
        open_uploads,
        warehouse or Warehouse.scratch(spark),
        LoadPolicy(processed_at=processed_at),
    )
    return ledger.entries().selectExpr(
        "file_id AS upload_id",
        "status",
        "reason",
        "if(reason IS NULL, rows_parsed, 0) AS rows_loaded",
        "archive_path",
    )


@tidy
def ingest_small_files(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load all new uploads and return the source record lineage of every row in every table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    load_waiting(read_uploads(spark, data_dir), open_uploads, warehouse, TABLES_ONLY)
    lineage_dfs = (
        read_with_lineage(warehouse, name, layout).selectExpr(
            f"'{name}'",
            "first.*",
            "last.*",
            f"size(filter(array({', '.join(f'{c} IS NULL' for c in layout.aliases)}), n -> n))",
        )
        for name, layout in warehouse.layouts().items()
    )
    schema = """table_name string, first_upload_id bigint, first_record_no bigint,
                last_upload_id bigint, last_record_no bigint, null_columns int"""
    return reduce(DataFrame.union, lineage_dfs, empty_table(spark, schema))
