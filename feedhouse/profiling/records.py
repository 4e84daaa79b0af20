"""Profile how feed records are handled: skipped, truncated, padded or parsed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from feedhouse.functions.evaluation import with_columns
from feedhouse.functions.records import HEADER_RECORDS, field_count, is_data
from feedhouse.sources.feed import Feed


def count_records(feed: Feed) -> DataFrame:
    """Count records by category for each file with a valid header. Short rows count as rows."""
    records = with_columns(
        feed.records(),
        surplus=f"""if({is_data("record_text")},
                       {field_count("record_text")} - size(column_names), NULL)""",
    )
    conditions = {
        "blank_count": "record_text = ''",
        "comment_count": "startswith(record_text, comment_mark)",
        "wide_count": "surplus > 0",
        "row_count": "surplus <= 0",
        "short_count": "surplus < 0",
    }
    counts = records.groupBy("file_id").agg(
        *(
            expr(f"count_if({condition}) AS {name}")
            for name, condition in conditions.items()
        )
    )
    return (
        feed.readable.select("file_id")
        .join(counts, "file_id", "left")
        .fillna(0)
        .selectExpr(
            "file_id",
            f"{HEADER_RECORDS} + blank_count + comment_count + wide_count + row_count AS record_count",
            *conditions,
            "row_count = 0 AS is_empty",
        )
    )


def get_data_records(feed: Feed) -> DataFrame:
    """Return data records with their field counts, skipping headers, comments and blanks."""
    return (
        feed.records()
        .where(is_data("record_text"))
        .selectExpr(
            "record_id",
            "file_id",
            f"{field_count('record_text')} AS field_count",
            "size(column_names) AS column_count",
            "record_text",
        )
    )


def find_padded_rows(feed: Feed) -> DataFrame:
    """Return rows with missing trailing fields and the names of the null-padded columns."""
    missing_columns_expr = "slice(column_names, size(fields) + 1, size(column_names))"
    return (
        feed.rows()
        .where("size(fields) < size(column_names)")
        .selectExpr(
            "record_id",
            "file_id",
            "size(fields) AS field_count",
            f"array_join({missing_columns_expr}, '|') AS padded_columns",
        )
    )


def preview_inline_comment_truncation(feed: Feed) -> DataFrame:
    """Preview how ``ReadOptions(inline_comments=True)`` would truncate the affected records."""
    records = feed.records().where(
        "contains(record_text, comment_mark) AND NOT startswith(record_text, comment_mark)"
    )
    truncated = with_columns(
        records, kept_text="substring_index(record_text, comment_mark, 1)"
    )
    return with_columns(truncated, fields_kept=field_count("kept_text")).selectExpr(
        "record_id",
        "file_id",
        "kept_text",
        "get(column_names, fields_kept - 1) AS column_name",
        f"{field_count('record_text')} - fields_kept AS fields_lost",
    )
