"""Catalog and audit feed headers, and detect schema drift between files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedhouse.functions.evaluation import with_columns
from feedhouse.functions.types import spark_type_name
from feedhouse.loading.routing import route_by_headers
from feedhouse.sources.feed import Feed


def build_header_catalog(feed: Feed) -> DataFrame:
    """Return the declared columns, key, types and export mode of each file with a valid header."""
    return feed.readable.selectExpr(
        "file_id",
        "file_name",
        "size(column_names) AS column_count",
        "array_join(column_names, '|') AS column_names",
        "array_join(key_columns, '|') AS key_columns",
        "array_join(declared_types, '|') AS declared_types",
        "export_mode",
    )


def audit_headers(feed: Feed) -> DataFrame:
    """Report whether each file's name and header are valid, listing all validation errors."""
    return feed.files.selectExpr(
        "file_id",
        "size(faults) = 0 AS is_valid",
        "nullif(array_join(faults, ','), '') AS faults",
    )


def build_column_catalog(feed: Feed) -> DataFrame:
    """Return one row per file and column with its Spark type, which is null for unknown types."""
    files = feed.files.where("size(array_remove(faults, 'unknown_type')) = 0")
    columns = files.selectExpr(
        "*", "posexplode_outer(column_names) AS (position, column_name)"
    )
    return with_columns(columns, resolved="types[position]").selectExpr(
        "file_id",
        "position + 1 AS ordinal",
        "column_name",
        "declared_types[position] AS declared_type",
        f"{spark_type_name('resolved')} AS spark_type",
        "if(resolved.kind = 'string', resolved.size, NULL) AS max_length",
        "int(nullif(array_position(key_columns, column_name), 0)) AS key_position",
    )


def detect_schema_drift(feed: Feed) -> DataFrame:
    """Return the columns that differ between each file and its table's previous full export."""
    drifted_files = route_by_headers(feed).where("layout != prior_layout")
    column_names_expr = "array_union(layout.columns.name, prior_layout.columns.name)"

    def build_declared_type_expr(layout: str) -> str:
        return (
            f"get(filter({layout}.columns, c -> c.name = column_name), 0).declared_type"
        )

    columns = with_columns(
        drifted_files.selectExpr("*", f"explode({column_names_expr}) AS column_name"),
        old_type=build_declared_type_expr("prior_layout"),
        new_type=build_declared_type_expr("layout"),
    )
    difference_expr = """CASE
        WHEN old_type IS NULL THEN 'added'
        WHEN new_type IS NULL THEN 'omitted'
        WHEN old_type != new_type THEN 'retyped'
        WHEN array_contains(layout.key, column_name)
             != array_contains(prior_layout.key, column_name) THEN 'rekeyed'
    END AS difference"""
    return columns.selectExpr(
        "file_id",
        "column_name",
        "prior_id AS base_id",
        difference_expr,
        "old_type",
        "new_type",
    ).where("difference IS NOT NULL")
