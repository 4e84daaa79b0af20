"""Relationships between genres based on shared artists."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedhouse.catalog.reports import genre_ancestor_paths, real_artists
from feedhouse.operators.cooccurrence import top_cooccurring
from feedhouse.operators.hierarchy import find_lowest_common_ancestors
from feedhouse.storage import materialize


def get_valid_links(
    links: DataFrame, genre: DataFrame, artist: DataFrame | None = None
) -> DataFrame:
    """Return the distinct (artist_id, genre_id) pairs whose genre exists.

    If ``artist`` is given, keep only the pairs that reference a real artist.
    """
    pairs = (
        links.select("artist_id", "genre_id")
        .distinct()
        .join(genre, "genre_id", "left_semi")
    )
    if artist is not None:
        pairs = pairs.join(real_artists(artist), "artist_id", "left_semi")
    return pairs.select("artist_id", "genre_id")


def related_genres(
    artist: DataFrame, links: DataFrame, genre: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each genre's top related genres by shared real artists, with Jaccard similarity."""
    pairs = materialize(get_valid_links(links, genre, artist)).toDF("owner", "item")
    return top_cooccurring(pairs, top_n).selectExpr(
        "item AS genre_id",
        "place",
        "other AS related_genre_id",
        "shared AS shared_artists",
        "shared / (owners + other_owners - shared) AS overlap",
    )


def lowest_common_genres(genre: DataFrame, links: DataFrame) -> DataFrame:
    """Return the lowest common ancestor of each artist's genres, ignoring those with no root."""
    artist_genres = links.selectExpr("artist_id", "genre_id AS node").distinct()
    return find_lowest_common_ancestors(
        artist_genres, genre_ancestor_paths(genre), "artist_id"
    ).toDF("artist_id", "genre_count", "common_genre_id", "depth")
