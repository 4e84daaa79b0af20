"""Prediction of an artist's main genre from its linked genres."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from feedhouse.operators.joins import join_summary

# Pseudocount added to the observed and expected counts to keep the lift of rare genres near 1.
PRIOR_WINS = 1


def predict_main_genres(links: DataFrame) -> DataFrame:
    """Return each artist's ``genre_count`` and ``predicted_genre_id``.

    A genre's lift (``strength``) is how often it is the main genre divided by how often it would
    be by chance, among artists with both primary and non-primary genres. The prediction is the
    artist's genre with the highest lift.
    """
    artist_genres = links.groupBy("artist_id", "genre_id").agg(
        expr("max(int(is_primary <=> 1)) AS is_main")
    )
    base_rates = (
        artist_genres.groupBy("artist_id")
        .agg(expr("CAST(avg(is_main) AS decimal(8, 7)) AS chance"))
        .where("chance > 0 AND chance < 1")
    )
    genre_lift = (
        join_summary(artist_genres, base_rates, ["artist_id"])
        .groupBy("genre_id")
        .agg(
            expr(
                f"(sum(is_main) + {PRIOR_WINS}) / double(sum(chance) + {PRIOR_WINS}) AS strength"
            )
        )
    )
    return (
        join_summary(artist_genres, genre_lift, ["genre_id"], "left")
        .groupBy("artist_id")
        .agg(
            count("*").alias("genre_count"),
            expr(
                "min_by(genre_id, struct(-coalesce(strength, 1), genre_id)) AS predicted_genre_id"
            ),
        )
    )
