"""Compare each full export with the previous export or table state."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lag, lead, struct

from feedhouse.functions.evaluation import with_columns
from feedhouse.functions.records import field_at
from feedhouse.functions.values import canonicalize, row_key
from feedhouse.loading.folding import fold_files, with_source_positions
from feedhouse.loading.routing import plan_load
from feedhouse.loading.validation import inspect, prevalidated_rows
from feedhouse.sources.feed import Feed
from feedhouse.storage import Staging, materialize


def diff_full_exports(
    feed: Feed, key: Mapping[str, str], values: Mapping[str, str]
) -> DataFrame:
    """Return the keys added, removed or changed between consecutive valid full exports.

    ``key`` and ``values`` map the key columns and compared columns to their Spark types. A key
    has at most one row per export, so a single shuffle by key aligns all exports.
    """
    feed = feed.where("is_full")
    exports = _get_loadable_files(feed)
    next_exports = exports.selectExpr("prior_id AS file_id", "file_id AS next_id")
    export_sequence = exports.select("file_id", "turn", "prior_id").join(
        next_exports, "file_id", "left"
    )
    rows = prevalidated_rows(
        feed,
        {**key, **values},
        feed.narrowed(export_sequence),
        *("file_name", "file_id", "turn", "prior_id", "next_id"),
    )
    key_window = Window.partitionBy("file_name", *key).orderBy("turn")
    aligned_rows = rows.withColumns(
        {
            "before": lag(struct("file_id", *values)).over(key_window),
            "next_seen_in": lead("file_id").over(key_window),
        }
    )
    change_exprs = ", ".join(
        f"if({name} <=> before.{name}, NULL, '{name}')" for name in values
    )
    compared = with_columns(
        aligned_rows,
        changed_columns=f"if(before.file_id = prior_id, concat_ws(',', {change_exprs}), NULL)",
    )
    events_expr = """stack(2,
        file_id,
        CASE WHEN changed_columns != '' THEN 'changed'
             WHEN changed_columns IS NULL AND prior_id IS NOT NULL THEN 'added' END,
        changed_columns,
        next_id,
        if(next_seen_in <=> next_id, NULL, 'removed'),
        NULL
    ) AS (file_id, difference, changed_columns)"""
    return (
        compared.selectExpr(*key, events_expr)
        .where("difference IS NOT NULL")
        .select("file_id", *key, "difference", "changed_columns")
    )


def compute_export_drift(feed: Feed) -> DataFrame:
    """Measure the drift between each incrementally merged table and its next full export.

    Returns one row per valid full export whose table already existed with the same key. Rows
    are compared as typed values on the columns declared identically on both sides. All tables
    and exports are compared in a single join on their unique keys.
    """
    loadable_files = _get_loadable_files(feed)

    def build_key_expr(layout: str) -> str:
        return f"sort_array(filter({layout}.columns, c -> array_contains({layout}.key, c.name)))"

    exports = loadable_files.where(
        f"is_full AND {build_key_expr('layout')} = {build_key_expr('prior_layout')}"
    )
    exports = exports.selectExpr(
        "file_id AS series",
        "prior_id AS base_id",
        "array_intersect(layout.columns, prior_layout.columns).name AS wanted",
    )
    history = loadable_files.join(exports, "base_id").select(
        "file_id", "turn", "series", "wanted"
    )
    merged = fold_files(feed, history).select("series", "key", "cells")

    files = with_source_positions(
        feed.narrowed(exports.selectExpr("series AS file_id", "wanted"))
    )
    exported = feed.rows(files).selectExpr(
        "file_id",
        f"{row_key('fields')} AS key",
        "transform(sources, s -> coalesce(get(fields, s), '')) AS exported",
    )
    joined = merged.toDF("file_id", "key", "cells").join(
        exported, ["file_id", "key"], "full"
    )
    joined_with_types = feed.attach(
        with_columns(files, types="transform(sources, s -> types[s])"), joined
    )
    old, new = (
        canonicalize(field_at(side, "i"), "t") for side in ("cells", "exported")
    )
    is_equal = (
        f"cells = exported OR size(filter(types, (t, i) -> NOT {old} <=> {new})) = 0"
    )
    compared = with_columns(
        joined_with_types,
        agree=f"if(cells IS NULL OR exported IS NULL, NULL, {is_equal})",
    )
    return compared.groupBy("file_id", "file_name").agg(
        expr("count_if(exported IS NULL) AS only_in_table"),
        expr("count_if(cells IS NULL) AS only_in_file"),
        expr("count_if(NOT agree) AS rows_different"),
        expr("count_if(agree) AS rows_equal"),
    )


def _get_loadable_files(feed: Feed) -> DataFrame:
    """Return the files that would load into an empty warehouse, with load order and base export."""
    with Staging(feed.files.sparkSession) as staging:
        plan = plan_load(inspect(feed, staging).verdicts, feed.order)
        return materialize(plan.where("reason IS NULL"))
