"""Entity resolution: find and merge duplicate artist records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, count, expr, regexp_replace, trim, when

from feedhouse.catalog.reports import real_artists
from feedhouse.functions.names import normalize_name
from feedhouse.functions.records import COMMON_NULL_WORDS
from feedhouse.operators.components import connected_components, star_edges
from feedhouse.operators.joins import join_summary
from feedhouse.operators.sizes import repartition_if_small
from feedhouse.storage import materialize

# Sentinel values for a missing name. Sharing one is not evidence that two records are duplicates.
UNKNOWN_NAMES = sorted({"none", "unknown", *map(str.lower, COMMON_NULL_WORDS)})

# A name shared by more records than this is too common to match on by itself.
RARE_NAME_RECORDS = 5
# Same-name records match on a genre if fewer pairs than this are expected to share it by chance.
MAX_CHANCE_PAIRS = 0.05
# Lower bound on the catalog size used for genre frequencies, which are noisy in small catalogs.
MIN_CATALOG_ARTISTS = 1000


@dataclass(frozen=True)
class MergedCatalog:
    """``aliases`` maps the ``artist_id`` of every removed record to its ``kept_artist_id``."""

    artist: DataFrame
    links: DataFrame
    aliases: DataFrame


def identity_groups(artist: DataFrame) -> DataFrame:
    """Group real artists that are connected, directly or transitively, by a shared URL or name.

    Name matching ignores case and accents. ``group_id`` is the lowest id in the group.
    """
    normalized = real_artists(artist).withColumn("spelling", normalize_name("name"))
    return _group_by_match_keys(_build_match_keys(normalized, "spelling", "view_url"))


def merge_duplicates(artist: DataFrame, links: DataFrame) -> MergedCatalog:
    """Deduplicate artists and remap their genre links to the surviving records.

    Records match if they share a URL. Records with the same name, ignoring case, accents and extra
    whitespace, match if the name is rare and they have no conflicting URLs, or if they share a
    genre small enough that a coincidence is unlikely given how common the name is.

    Merging is destructive, so placeholders are never merged, and placeholder names and
    ``UNKNOWN_NAMES`` are not used for matching. The most complete record survives, with ties
    broken by lowest id. A remapped link is primary if any of its duplicates was.
    """
    normalized = repartition_if_small(artist, "artist_id").withColumn(
        "spelling", _normalize_name("name")
    )
    placeholder_names = normalized.where("is_actual_artist = 0").selectExpr(
        "spelling", "true AS is_generic"
    )
    candidates = join_summary(
        normalized.where("NOT is_actual_artist <=> 0"),
        placeholder_names.distinct(),
        ["spelling"],
        "left",
    ).withColumn("spelling", expr("if(is_generic, NULL, spelling)"))
    match_keys = _strong_match_keys(
        materialize(candidates.select("artist_id", "spelling", "view_url")), links
    )
    members = _group_by_match_keys(materialize(match_keys)).join(artist, "artist_id")
    survivor_order = (
        "struct(name IS NULL, NOT is_actual_artist <=> 1, view_url IS NULL, artist_id)"
    )
    survivors = members.groupBy("group_id").agg(
        expr(f"min_by(artist_id, {survivor_order}) AS kept_artist_id")
    )
    aliases = materialize(
        join_summary(members, survivors, ["group_id"])
        .where("artist_id != kept_artist_id")
        .select("artist_id", "kept_artist_id")
    )
    remapped_links = (
        links.join(aliases, "artist_id", "left")
        .groupBy("genre_id", coalesce("kept_artist_id", "artist_id").alias("artist_id"))
        .agg(expr("if(any(is_primary = 1), 1, min(is_primary)) AS is_primary"))
    )
    return MergedCatalog(
        artist.join(aliases, "artist_id", "left_anti"), remapped_links, aliases
    )


def _normalize_name(name_col: str) -> Column:
    normalized = trim(regexp_replace(normalize_name(name_col), r"(?U)\s+", " "))
    return when(~normalized.isin(UNKNOWN_NAMES), normalized)


def _strong_match_keys(records: DataFrame, links: DataFrame) -> DataFrame:
    """Return the match keys for ``records`` that are reliable enough to merge on."""
    name_stats = (
        records.where("spelling != ''")
        .groupBy("spelling")
        .agg(
            count("*").alias("bearers"),
            expr("min(view_url) <=> max(view_url) AS one_address"),
        )
    )
    with_name_stats = join_summary(
        records, name_stats.where("bearers > 1"), ["spelling"], "left"
    )
    rare_name_sql = (
        f"if(bearers <= {RARE_NAME_RECORDS} AND one_address, spelling, NULL)"
    )

    pairs = links.select("artist_id", "genre_id").distinct()
    same_name_links = with_name_stats.where("bearers > 1").join(pairs, "artist_id")
    with_genre_counts = join_summary(
        same_name_links, pairs.groupBy("genre_id").count(), ["genre_id"]
    )
    catalog_size = max(records.count(), MIN_CATALOG_ARTISTS)
    expected_pairs = f"count / {catalog_size} * bearers * (bearers - 1) / 2"
    genre_keys = with_genre_counts.where(
        f"{expected_pairs} < {MAX_CHANCE_PAIRS}"
    ).selectExpr("artist_id", "concat('genre ', genre_id, ' ', spelling)")
    return _build_match_keys(with_name_stats, rare_name_sql, "view_url").union(
        genre_keys
    )


def _build_match_keys(artists: DataFrame, *key_exprs: str) -> DataFrame:
    return (
        artists.selectExpr(
            "artist_id", f"posexplode(array({', '.join(key_exprs)})) AS (kind, text)"
        )
        .where("text != ''")
        .selectExpr("artist_id AS node", "concat(kind, text) AS tie")
    )


def _group_by_match_keys(match_keys: DataFrame) -> DataFrame:
    return connected_components(star_edges(match_keys)).toDF(
        "artist_id", "group_id", "group_size"
    )
