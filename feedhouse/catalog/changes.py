"""Compute how staged deliveries change the reports. Inputs contain only accepted deliveries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, expr

from feedhouse.catalog.reports import named_genre_walks
from feedhouse.operators.deliveries import latest_rows, version_history
from feedhouse.operators.joins import join_summary
from feedhouse.operators.merge import upsert
from feedhouse.parallel import run_concurrently


def artist_count_changes(
    genre: DataFrame,
    links: DataFrame,
    genre_changes: DataFrame,
    link_changes: DataFrame,
) -> DataFrame:
    """Return every change to the artists-per-genre report as ``old_count`` and ``new_count``.

    Rows with a null ``delivery_id`` are the baseline before any delivery.

    Counts are computed incrementally rather than rebuilt per delivery. A link counts toward a
    genre name from the first delivery in which both exist until the genre is renamed. An artist
    is counted while it has at least one such active link. Both running totals have at most one
    row per delivery in each window partition.
    """
    name_history = version_history(
        genre.select("genre_id", "name"), genre_changes, ["genre_id"]
    )
    link_keys = ["genre_id", "artist_id"]
    all_links = links.select(*link_keys).unionByName(
        link_changes.select(*link_keys, "delivery_id"), allowMissingColumns=True
    )
    intervals = join_summary(all_links, name_history, ["genre_id"]).selectExpr(
        "name AS genre_name",
        "artist_id",
        "greatest(delivery_id, from_delivery_id) AS opened",
        "to_delivery_id AS closed",
    )
    link_deltas = (
        intervals.where("(closed <= opened) IS NOT TRUE")
        .selectExpr("*", "stack(2, opened, 1, closed, -1) AS (delivery_id, step)")
        .where("step = 1 OR delivery_id IS NOT NULL")
    )
    artist_deltas = _running_total(link_deltas, "genre_name", "artist_id").selectExpr(
        "genre_name", "delivery_id", "int(new_count > 0) - int(old_count > 0) AS step"
    )
    return _running_total(artist_deltas, "genre_name")


def final_artist_counts(changes: DataFrame) -> DataFrame:
    """Aggregate :func:`artist_count_changes` into the final artists-per-genre report."""
    totals = changes.groupBy("genre_name").agg(
        expr("sum(new_count - old_count) AS artist_count")
    )
    return totals.where("artist_count > 0")


def parentage_changes(genre: DataFrame, genre_changes: DataFrame) -> DataFrame:
    """Return the genres whose ancestor path differs after the changes are upserted.

    ``cause`` says whether the genre is new, changed itself, or inherited an ancestor's change.
    """
    latest_changes = latest_rows(genre_changes, ["genre_id"], ["parent_id", "name"])
    merged = upsert(genre, latest_changes.drop("times_delivered"), ["genre_id"])
    ancestor_paths = run_concurrently(
        genre.sparkSession,
        [partial(named_genre_walks, table) for table in (genre, merged)],
    )
    genre_struct = (
        "struct(labels[0] AS name, coalesce(get(path, 1), next) AS parent_id)"
    )
    old_paths, new_paths = (
        df.selectExpr(
            "node AS genre_id",
            f"parentage AS {version}_parentage",
            f"{genre_struct} AS {version}",
        )
        for version, df in zip(("old", "new"), ancestor_paths)
    )
    cause_sql = "CASE WHEN old IS NULL THEN 'new' WHEN old = new THEN 'inherited' ELSE 'own' END"
    return (
        new_paths.join(old_paths, "genre_id", "left")
        .where("NOT old_parentage <=> new_parentage")
        .selectExpr(
            "genre_id", "old_parentage", "new_parentage", f"{cause_sql} AS cause"
        )
    )


def _running_total(deltas: DataFrame, *group_cols: str) -> DataFrame:
    net_deltas = (
        deltas.groupBy(*group_cols, "delivery_id")
        .agg(F.sum("step").alias("step"))
        .where("step != 0")
    )
    total = F.sum("step").over(
        Window.partitionBy(*group_cols).orderBy(asc_nulls_first("delivery_id"))
    )
    return net_deltas.withColumn("new_count", total).selectExpr(
        "delivery_id", *group_cols, "new_count - step AS old_count", "new_count"
    )
