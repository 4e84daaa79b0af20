"""Reports and audits on the loaded ``artist``, ``genre`` and ``genre_artist`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedhouse.catalog import affinity, audits, reports
from feedhouse.operators.hierarchy import resolve_roots, build_closure_table
from feedhouse.sources.tables import read_table, read_tables
from feedhouse.storage import tidy

CATALOG_TABLES = ("artist", "genre_artist", "genre")
ARTIST_TABLES = ("artist", "genre_artist")
GENRE_TABLES = ("genre", "genre_artist")


@tidy
def report_placeholder_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the artist records that are placeholders rather than real artists."""
    return reports.placeholder_artists(read_table(spark, data_dir, "artist"))


@tidy
def report_artists_by_parent_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """List real artists with their primary genre and that genre's parent."""
    return reports.artists_by_parent_genre(
        *read_tables(spark, data_dir, *CATALOG_TABLES)
    )


@tidy
def report_artists_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct artists per genre name, omitting names with no artists."""
    return reports.artists_per_genre(*read_tables(spark, data_dir, *GENRE_TABLES))


@tidy
def report_artists_per_genre_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct artists per genre name, ignoring case and accents."""
    return reports.artists_per_normalized_genre(
        *read_tables(spark, data_dir, *GENRE_TABLES)
    )


@tidy
def report_artists_per_genre_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct artists per fully qualified genre."""
    return reports.artists_per_genre_path(*read_tables(spark, data_dir, *GENRE_TABLES))


@tidy
def approx_artists_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct artist counts per genre name and for the whole catalog."""
    return reports.estimate_artists_per_genre(
        *read_tables(spark, data_dir, *GENRE_TABLES)
    )


@tidy
def report_avg_genres_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average number of genre links per artist, excluding artists with none."""
    return reports.average_genres_per_artist(
        *read_tables(spark, data_dir, *ARTIST_TABLES)
    )


@tidy
def genres_per_artist_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of genres per artist, separately for real artists and placeholders."""
    return reports.genres_per_artist_histogram(
        *read_tables(spark, data_dir, *ARTIST_TABLES)
    )


@tidy
def report_duplicate_genre_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the genre names used by more than one id."""
    return reports.duplicate_genre_names(read_table(spark, data_dir, "genre"))


@tidy
def report_duplicate_genre_names_folded(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Find duplicate genre names, ignoring case and accents."""
    return reports.duplicate_normalized_genre_names(
        read_table(spark, data_dir, "genre")
    )


@tidy
def report_genre_parentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's full ancestor path."""
    return reports.genre_parentage(read_table(spark, data_dir, "genre"))


@tidy
def hierarchy_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the genre tree into a closure table with one row per genre and ancestor."""
    paths = reports.genre_ancestor_paths(read_table(spark, data_dir, "genre"))
    return build_closure_table(paths).toDF("genre_id", "ancestor_id", "lvl")


@tidy
def hierarchy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each genre's root and depth, flagging paths that reach a missing parent or cycle."""
    genre = read_table(spark, data_dir, "genre")
    return resolve_roots(genre, "genre_id", "parent_id").withColumnRenamed(
        "node", "genre_id"
    )


@tidy
def genre_subtree_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct artists per genre, including all of its descendants."""
    return reports.subtree_artists(*read_tables(spark, data_dir, *GENRE_TABLES))


@tidy
def artist_common_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest common ancestor of each artist's genres."""
    return affinity.lowest_common_genres(*read_tables(spark, data_dir, *GENRE_TABLES))


@tidy
def related_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each genre, find the five genres that share the most real artists with it."""
    return affinity.related_genres(*read_tables(spark, data_dir, *CATALOG_TABLES))


@tidy
def catalog_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity across the three catalog tables."""
    return audits.orphans(*read_tables(spark, data_dir, *CATALOG_TABLES))


@tidy
def primary_genre_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain why real artists are missing from or duplicated in the parent-genre report."""
    return audits.main_genre_problems(*read_tables(spark, data_dir, *CATALOG_TABLES))
