"""Standard catalog reports. ``links`` is the ``genre_artist`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, expr, hll_sketch_agg

from feedhouse.functions.names import normalize_name
from feedhouse.operators.duplicates import list_duplicates
from feedhouse.operators.hierarchy import (
    build_closure_table,
    build_ancestor_paths,
    with_parentage,
)
from feedhouse.operators.joins import join_summary
from feedhouse.operators.sizes import (
    input_bytes,
    small_tasks,
    sort_with_bounded_partitions,
)
from feedhouse.storage import materialize

# 2^13 HyperLogLog registers give a standard error of about 1.1%.
HLL_PRECISION = 13

# Approximate shuffle bytes per stored byte of links after exploding to one row per ancestor.
ANCESTOR_GROWTH = 16


def real_artists(artist: DataFrame) -> DataFrame:
    return artist.where("int(is_actual_artist) = 1")


def primary_links(links: DataFrame) -> DataFrame:
    return links.where("int(is_primary) = 1")


def genre_ancestor_paths(genre: DataFrame) -> DataFrame:
    return build_ancestor_paths(genre, "genre_id", "parent_id")


def named_genre_walks(genre: DataFrame) -> DataFrame:
    return with_parentage(
        build_ancestor_paths(genre, "genre_id", "parent_id", label="name")
    )


def placeholder_artists(artist: DataFrame) -> DataFrame:
    """Return the records that do not represent a real artist, such as "Various Artists"."""
    return artist.where("int(is_actual_artist) = 0").select("name", "artist_id")


def artists_by_parent_genre(
    artist: DataFrame, links: DataFrame, genre: DataFrame
) -> DataFrame:
    """List real artists with their primary genre and its parent, sorted. Excludes root genres."""
    parents = genre.selectExpr("genre_id AS parent_id", "name AS parent_genre")
    genres_with_parent = genre.join(parents, "parent_id").selectExpr(
        "genre_id", "parent_genre", "name AS primary_genre"
    )
    artist_details = real_artists(artist).selectExpr(
        "artist_id", "name AS artist_name", "view_url AS url"
    )
    report = (
        primary_links(links)
        .select("genre_id", "artist_id")
        .join(artist_details, "artist_id")
        .join(genres_with_parent, "genre_id")
        .select("parent_genre", "primary_genre", "artist_name", "url")
    )
    return sort_with_bounded_partitions(report, *report.columns)


def artists_per_genre(genre: DataFrame, links: DataFrame) -> DataFrame:
    """Count distinct artists per genre name, sorted. Genres with the same name are combined."""
    return (
        links.join(genre.selectExpr("genre_id", "name AS genre_name"), "genre_id")
        .groupBy("genre_name")
        .agg(count_distinct("artist_id").alias("artist_count"))
        .orderBy("genre_name")
    )


def artists_per_normalized_genre(genre: DataFrame, links: DataFrame) -> DataFrame:
    """Count distinct artists per genre name, ignoring case and accents, keyed by the lowest id."""
    counts = (
        links.join(
            genre.select("genre_id", normalize_name("name").alias("folded")), "genre_id"
        )
        .groupBy("folded")
        .agg(
            F.min("genre_id").alias("genre_id"),
            count_distinct("artist_id").alias("artists"),
        )
    )
    return counts.join(genre, "genre_id").selectExpr(
        "genre_id AS first_genre_id", "name AS genre_name", "artists AS artist_count"
    )


def artists_per_genre_path(genre: DataFrame, links: DataFrame) -> DataFrame:
    """Count distinct artists per ancestor path, separating same-name genres in different branches.

    Links are shuffled with a hash of the path; the long path string is joined back at the end.
    """
    paths = named_genre_walks(genre).selectExpr("node AS genre_id", "parentage")
    digests = paths.selectExpr("genre_id", "unhex(sha2(parentage, 256)) AS digest")
    counts = (
        links.join(digests, "genre_id")
        .groupBy("digest")
        .agg(
            expr("min(DISTINCT genre_id) AS genre_id"),
            count_distinct("genre_id").alias("genre_count"),
            count_distinct("artist_id").alias("artist_count"),
        )
    )
    return counts.join(paths, "genre_id").select(
        "parentage", "genre_count", "artist_count"
    )


def estimate_artists_per_genre(genre: DataFrame, links: DataFrame) -> DataFrame:
    """Estimate distinct artists per genre name, plus a grand total row flagged by ``is_total``.

    Each task shuffles one small HyperLogLog sketch per name instead of its distinct artists. The
    total is the union of the per-name sketches.
    """
    named_links = links.join(
        genre.selectExpr("genre_id", "name AS genre_name"), "genre_id"
    )
    sketch = hll_sketch_agg("artist_id", HLL_PRECISION).alias("sketch")
    sketches = named_links.groupBy("genre_name").agg(sketch)
    return sketches.selectExpr(
        "false AS is_total",
        "genre_name",
        "hll_sketch_estimate(sketch) AS artist_estimate",
    ).union(
        sketches.selectExpr(
            "true", "NULL", "hll_sketch_estimate(hll_union_agg(sketch))"
        )
    )


def average_genres_per_artist(artist: DataFrame, links: DataFrame) -> DataFrame:
    """Return the mean link count of artists with at least one link, rounded to four decimals."""
    counts = links.groupBy("artist_id").count().join(artist, "artist_id", "left_semi")
    return counts.agg(F.round(avg("count"), 4).alias("avg_number_of_genres"))


def genres_per_artist_histogram(artist: DataFrame, links: DataFrame) -> DataFrame:
    """Count artists by ``is_actual_artist`` and number of distinct genres, including zero."""
    counts = links.groupBy("artist_id").agg(
        count_distinct("genre_id").alias("genre_count")
    )
    return (
        artist.join(counts, "artist_id", "left")
        .fillna(0, ["genre_count"])
        .groupBy("is_actual_artist", "genre_count")
        .agg(count("*").alias("artist_count"))
    )


def duplicate_genre_names(genre: DataFrame) -> DataFrame:
    """Return the genre names shared by multiple ids, with those ids, sorted by name."""
    return (
        list_duplicates(genre, "name", "genre_id")
        .selectExpr(
            "name AS genre_name",
            "copies AS number_of_duplicates",
            "id_list AS genre_id_list",
        )
        .orderBy("genre_name")
    )


def duplicate_normalized_genre_names(genre: DataFrame) -> DataFrame:
    """Return duplicate genre names, ignoring case and accents, with their number of spellings."""
    normalized = genre.withColumn("folded", normalize_name("name"))
    spellings = (
        normalized.select("folded", "name")
        .distinct()
        .groupBy("folded")
        .agg(F.min("name").alias("genre_name"), count("name").alias("spellings"))
    )
    duplicates = join_summary(
        list_duplicates(normalized, "folded", "genre_id"), spellings, ["folded"]
    )
    return duplicates.selectExpr(
        "first_id AS first_genre_id",
        "genre_name",
        "copies AS number_of_duplicates",
        "spellings",
        "id_list AS genre_id_list",
    )


def genre_parentage(genre: DataFrame) -> DataFrame:
    """Return the path of names from each genre to its root, sorted by genre name.

    A missing parent, or the edge that closes a cycle, counts as a parent but adds no name.
    """
    return (
        named_genre_walks(genre)
        .where("parentage IS NOT NULL")
        .selectExpr(
            "node AS genre_id",
            "labels[0] AS genre_name",
            "size(path) - bigint(ending = 'root') AS number_of_parents",
            "parentage",
            "ending = 'cycle' AS hits_cycle",
        )
        .orderBy("genre_name", "genre_id")
    )


def subtree_artists(genre: DataFrame, links: DataFrame) -> DataFrame:
    """Return each genre's subtree size and its direct and subtree-wide distinct artist counts."""
    with small_tasks(
        links.sparkSession, ANCESTOR_GROWTH * sum(map(input_bytes, (genre, links)))
    ):
        return materialize(_count_subtrees(genre_ancestor_paths(genre), links))


def _count_subtrees(ancestor_paths: DataFrame, links: DataFrame) -> DataFrame:
    """Count the genres and distinct artists in each subtree.

    Paths are rebalanced by size before being exploded, regardless of how the links are stored.
    An artist's paths mostly land in one partition, where common ancestors are pre-aggregated. No
    later step depends on the hash used to partition them, so AQE can split a skewed artist.
    """
    ancestor_artists = (
        links.join(ancestor_paths.selectExpr("node AS genre_id", "path"), "genre_id")
        .selectExpr("artist_id", "path", "hash(artist_id) AS lot")
        .hint("rebalance", "lot")
        .selectExpr("artist_id", "posexplode(path) AS (step, ancestor)")
        .groupBy("ancestor", "artist_id")
        .agg(F.min("step").alias("step"))
        .selectExpr(
            "ancestor", "0 AS genres", "int(step = 0) AS direct", "1 AS artists"
        )
    )
    subtree_genres = build_closure_table(ancestor_paths).selectExpr(
        "ancestor", "1", "0", "0"
    )
    return (
        ancestor_artists.union(subtree_genres)
        .groupBy(col("ancestor").alias("genre_id"))
        .agg(
            F.sum("genres").alias("subtree_genres"),
            F.sum("direct").alias("direct_artists"),
            F.sum("artists").alias("subtree_artists"),
        )
    )
