"""Jobs that find and remove duplicate records in the loaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from feedhouse.catalog.identity import identity_groups, merge_duplicates
from feedhouse.operators.duplicates import collapse_duplicates, rank_duplicates
from feedhouse.sinks.warehouse import Warehouse
from feedhouse.sources.tables import PRIMARY_KEYS, read_table, read_tables
from feedhouse.storage import tidy


@tidy
def dedup_genre_artist(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write links deduplicated by genre and artist, with duplicate counts and conflict flags."""
    links = read_table(spark, data_dir, "genre_artist")
    deduplicated = collapse_duplicates(
        links, PRIMARY_KEYS["genre_artist"], "is_primary"
    )
    return (warehouse or Warehouse.scratch(spark)).publish("genre_artist", deduplicated)


@tidy
def duplicate_artist_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the artists that share a name, tolerating skew from very common names."""
    artist = read_table(spark, data_dir, "artist").select("artist_id", "name")
    return rank_duplicates(artist, ["name"], ["artist_id"], "artist_id").selectExpr(
        "artist_id",
        "name",
        "copy_no",
        "copies AS number_of_duplicates",
        "first_id AS first_artist_id",
    )


@tidy
def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ids that may refer to the same artist because they share a name or URL."""
    return identity_groups(read_table(spark, data_dir, "artist"))


@tidy
def merge_duplicate_artists(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the catalog with one record per artist, plus an alias table of the merged ids.

    Returns the surviving artists, each with its source record count and genre count.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    merged = merge_duplicates(*read_tables(spark, data_dir, "artist", "genre_artist"))
    with warehouse.transaction() as transaction:
        transaction.replace_all(
            {
                "artist": merged.artist,
                "genre_artist": merged.links,
                "artist_alias": merged.aliases,
            }
        )
    aliases_by_artist = warehouse.read("artist_alias").groupBy(
        col("kept_artist_id").alias("artist_id")
    )
    genres_by_artist = warehouse.read("genre_artist").groupBy("artist_id")
    return (
        warehouse.read("artist")
        .join(
            aliases_by_artist.agg(expr("count(*) + 1 AS record_count")),
            "artist_id",
            "left",
        )
        .join(
            genres_by_artist.agg(count("*").alias("genre_count")), "artist_id", "left"
        )
        .fillna({"record_count": 1, "genre_count": 0})
    )
