"""Genre suggestions for artists, using item-to-item collaborative filtering."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from feedhouse.operators.cooccurrence import top_cooccurring
from feedhouse.operators.ordering import with_ordered_group_stats, top_per_group
from feedhouse.operators.sizes import input_bytes, small_tasks
from feedhouse.storage import materialize

# Initial number of neighbours per genre, and the factor by which it grows on each iteration.
NEIGHBOURS = 10
DEPTH_FACTOR = 8
# Fixed-point scale: votes are counted in millionths.
VOTE_SCALE = 1_000_000
# Artists with many genres need many candidates, so these are generated in blocks of this size.
CANDIDATES_PER_BLOCK = 10_000
# Approximate bytes of votes shuffled per stored byte of links.
VOTE_GROWTH = 4 * NEIGHBOURS


def suggest_genres(links: DataFrame, genre: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` genres that each artist is not linked to, ranked by ``place``.

    ``links`` must hold distinct, materialized (artist_id, genre_id) rows for existing genres. Each
    of an artist's genres votes for its neighbours, weighted by the fraction of its artists they
    share. The nearest neighbours are used first, and the search expands up to the full neighbour
    lists for artists with too few suggestions. Any remaining slots are backfilled with the most
    linked genres, so an artist gets fewer than ``count`` only if no more genres exist.
    """
    with small_tasks(links.sparkSession, VOTE_GROWTH * input_bytes(links)):
        return materialize(
            _backfill_with_popular(_suggest_by_votes(links, count), links, genre, count)
        )


def _backfill_with_popular(
    suggestions: DataFrame, links: DataFrame, genre: DataFrame, count: int
) -> DataFrame:
    """Append popular genres for artists with fewer than ``count`` suggestions."""
    excluded = links.union(suggestions.select(*links.columns))
    candidates = _popular_candidates(links, suggestions, genre, count).join(
        excluded, links.columns, "left_anti"
    )
    return suggestions.select("artist_id", "place", "genre_id").union(
        _best(candidates, count)
        .where(f"found + place <= {count}")
        .selectExpr("artist_id", "int(found + place)", "genre_id")
    )


def _suggest_by_votes(links: DataFrame, count: int) -> DataFrame:
    """Return each artist's top ``count`` genres by votes, searching more neighbours as needed."""
    results = []
    pending_links = links
    depth = NEIGHBOURS
    while True:
        neighbours = materialize(
            top_cooccurring(links.toDF("owner", "item"), depth).selectExpr(
                "item AS genre_id",
                "other",
                "place",
                f"shared * {VOTE_SCALE} div owners AS score",
            )
        )
        votes = pending_links.join(neighbours, "genre_id").select(
            "artist_id", "other", "score"
        )
        # The join fans each link out into many votes, so repartition before aggregating.
        candidates = (
            pending_links.selectExpr("artist_id", "genre_id", "NULL AS score")
            .union(votes)
            .repartition("artist_id", "genre_id")
            .groupBy("artist_id", "genre_id")
            .agg(F.sum("score").alias("score"), expr("any(score IS NULL) AS is_linked"))
        )
        top_genres = materialize(_best(candidates.where("NOT is_linked"), count))
        expandable_links = pending_links.join(
            neighbours.where(f"place = {depth}"), "genre_id", "left_semi"
        )
        completed_artists = top_genres.where(f"place = {count}")
        pending_artists = materialize(
            expandable_links.select("artist_id")
            .distinct()
            .join(completed_artists, "artist_id", "left_anti")
        )
        if pending_artists.isEmpty():
            return reduce(DataFrame.unionByName, results, top_genres)
        results.append(top_genres.join(pending_artists, "artist_id", "left_anti"))
        pending_links = links.join(pending_artists, "artist_id", "left_semi")
        depth = depth * DEPTH_FACTOR


def _best(candidates: DataFrame, count: int) -> DataFrame:
    return top_per_group(candidates, ["artist_id"], [desc("score"), "genre_id"], count)


def _popular_candidates(
    links: DataFrame, suggestions: DataFrame, genre: DataFrame, count: int
) -> DataFrame:
    """Return the most linked genres as candidates for artists with too few suggestions.

    Each artist gets up to its link count plus ``count``, so enough remain after excluding its own.
    """
    counts = links.selectExpr("artist_id", "1 AS linked", "0 AS found").union(
        suggestions.selectExpr("artist_id", "0", "1")
    )
    positions = f"sequence(block, least(block + {CANDIDATES_PER_BLOCK - 1}, depth))"
    candidate_positions = (
        counts.groupBy("artist_id")
        .agg(F.sum("linked").alias("linked"), F.sum("found").alias("found"))
        .where(f"found < {count}")
        .withColumn("depth", col("linked") + count)
        .selectExpr(
            "*", f"explode(sequence(1L, depth, {CANDIDATES_PER_BLOCK})) AS block"
        )
        .repartition("artist_id", "block")
        .selectExpr("artist_id", "found", f"explode({positions}) AS position")
    )
    popularity = genre.join(
        links.groupBy("genre_id").count(), "genre_id", "left"
    ).selectExpr("genre_id", "-coalesce(count, 0) AS rarity", "'all' AS chart")
    ranking = with_ordered_group_stats(popularity, ["chart"], ["rarity", "genre_id"])
    return candidate_positions.join(
        ranking.selectExpr("position", "genre_id", "-position AS score"), "position"
    )
