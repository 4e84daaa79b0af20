"""Merge any number of files into one row per key, for all tables in a single shuffle.

Rows are shuffled as string arrays aligned to their table's columns, and are cast to their target
types only when each table is written.
"""

from __future__ import annotations

from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_list, min_by, sort_array, xxhash64

from feedhouse.functions.evaluation import with_columns
from feedhouse.functions.values import row_key
from feedhouse.sources.feed import Feed


class OnMatch(StrEnum):
    """How an incremental file handles a row whose key already exists."""

    UPDATE = "update"
    KEEP = "keep"


def with_source_positions(files: DataFrame) -> DataFrame:
    """Add ``sources``: each ``wanted`` column's zero-based index in the file, or -1 if missing."""
    return with_columns(
        files,
        sources="transform(wanted, c -> int(array_position(column_names, c)) - 1)",
    )


def fold_files(
    feed: Feed, selected_files: DataFrame, on_match: OnMatch = OnMatch.UPDATE
) -> DataFrame:
    """Merge valid files by key in load order, separately for each ``series``.

    ``selected_files`` has ``file_id``, ``series``, ``turn`` (the file's position in the series) and
    ``wanted`` (the target column names, constant within a series). The cost of a row is
    proportional to the column count of its own series.

    The result has one row per series and ``key``. ``cells`` holds the target columns' final string
    values: empty for a null value, and null if no file contained the column. ``first`` and ``last``
    hold the ``file_id`` and ``record_id`` of the first and last records applied to the key.
    """
    files = with_columns(
        with_source_positions(feed.narrowed(selected_files)),
        shape="array_join(transform(sources, s -> int(s >= 0)), '')",
        is_aligned="wanted = slice(column_names, 1, size(wanted))",
    )
    cells_expr = """CASE
        WHEN is_aligned AND size(fields) = size(sources) THEN fields
        WHEN is_aligned AND size(fields) > size(sources) THEN slice(fields, 1, size(sources))
        ELSE transform(sources, s -> if(s >= 0, coalesce(get(fields, s), ''), NULL))
    END"""
    rows = feed.rows(files).selectExpr(
        "series",
        f"{row_key('fields')} AS key",
        "shape",
        "struct(turn, file_id, record_id) AS first",
        f"struct(turn, file_id, record_id, {cells_expr} AS cells) AS version",
    )
    # String aggregates use sort-based aggregation. A leading hash reduces nearly every comparison
    # in that sort to a single numeric one.
    group_keys = [xxhash64("key", "series").alias("sort_prefix"), "series", "key"]
    if on_match == OnMatch.KEEP:
        versions = array(F.min("version"))
    else:
        # A key has at most one version per file, and among files with the same columns only the
        # latest matters. With many files, pre-aggregate to that version to reduce hot keys early.
        if not feed.has_few_files:
            rows = rows.groupBy(*group_keys, "shape").agg(
                F.min("first").alias("first"), F.max("version").alias("version")
            )
        versions = sort_array(collect_list("version"), asc=False)
    grouped = rows.groupBy(*group_keys).agg(
        F.min("first").alias("first"), versions.alias("versions")
    )
    return grouped.selectExpr(
        "series",
        "key",
        """if(size(versions) = 1, versions[0].cells, aggregate(
            versions, versions[0].cells,
            (cells, older) -> zip_with(cells, older.cells, (a, b) -> coalesce(a, b)))) AS cells""",
        "struct(first.file_id AS file_id, first.record_id AS record_id) AS first",
        "struct(versions[0].file_id AS file_id, versions[0].record_id AS record_id) AS last",
    )


def first_files(feed: Feed, selected_files: DataFrame) -> DataFrame:
    """Return the earliest ``file_id`` per ``series`` and ``key``, without shuffling row values."""
    rows = with_columns(feed.rows(feed.narrowed(selected_files)), key=row_key("fields"))
    return rows.groupBy("series", "key").agg(min_by("file_id", "turn").alias("file_id"))
