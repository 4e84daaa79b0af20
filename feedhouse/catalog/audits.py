"""Referential integrity checks for the catalog tables. Loads do not enforce foreign keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from feedhouse.catalog.reports import primary_links, real_artists


def orphans(artist: DataFrame, links: DataFrame, genre: DataFrame) -> DataFrame:
    """Return ids that are referenced but missing, and artists and genres with no links."""
    parents = genre.where("parent_id IS NOT NULL").selectExpr("parent_id AS genre_id")
    missing_parents = (
        parents.groupBy("genre_id").count().join(genre, "genre_id", "left_anti")
    )
    return (
        _count_unmatched(links, artist, "artist")
        .union(_count_unmatched(links, genre, "genre"))
        .union(missing_parents.selectExpr("'missing_parent'", "genre_id", "count"))
    )


def _count_unmatched(links: DataFrame, entity_df: DataFrame, entity: str) -> DataFrame:
    join_key = f"{entity}_id"
    known_ids = entity_df.selectExpr(join_key, "true AS is_known")
    return (
        links.groupBy(join_key)
        .count()
        .join(known_ids, join_key, "full")
        .where("is_known IS NULL OR count IS NULL")
        .selectExpr(
            f"if(is_known, 'unlinked_{entity}', 'missing_{entity}') AS problem",
            f"{join_key} AS subject_id",
            "coalesce(count, 0) AS reference_count",
        )
    )


def main_genre_problems(
    artist: DataFrame, links: DataFrame, genre: DataFrame
) -> DataFrame:
    """Return real artists missing from or duplicated in the parent-genre report, with the cause."""
    parents = genre.selectExpr("genre_id AS parent_id", "true AS has_parent")
    genre_flags = genre.join(parents, "parent_id", "left").selectExpr(
        "genre_id", "has_parent", "true AS is_known"
    )
    primary_genre_counts = (
        primary_links(links)
        .groupBy("artist_id", "genre_id")
        .count()
        .join(genre_flags, "genre_id", "left")
        .groupBy("artist_id")
        .agg(
            expr("sum(if(has_parent, count, 0)) AS report_rows"),
            count("*").alias("main_genres"),
            count("is_known").alias("known_genres"),
            count("has_parent").alias("reported_genres"),
        )
    )
    linked_artists = links.selectExpr("artist_id", "true AS is_linked").distinct()
    cause_sql = """CASE WHEN reported_genres > 1 THEN 'several_primaries'
                    WHEN report_rows > 1 THEN 'repeated_link'
                    WHEN is_linked IS NULL THEN 'no_links'
                    WHEN main_genres = 0 THEN 'no_primary'
                    WHEN known_genres = 0 THEN 'missing_genre'
                    ELSE 'no_parent' END AS cause"""
    return (
        real_artists(artist)
        .select("artist_id")
        .join(primary_genre_counts, "artist_id", "left")
        .join(linked_artists, "artist_id", "left")
        .fillna(0)
        .where("report_rows != 1")
        .selectExpr("artist_id", "report_rows", "main_genres", cause_sql)
    )
