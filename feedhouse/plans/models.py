"""Machine learning jobs on the loaded tables. Supervised jobs hold out 20% of the artists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedhouse.catalog.affinity import get_valid_links
from feedhouse.learning.genre_groups import group_genres
from feedhouse.learning.holdout import (
    IS_HELD_OUT,
    mark_hidden_links,
    mask_holdout_labels,
)
from feedhouse.learning.main_genres import predict_main_genres
from feedhouse.learning.placeholders import placeholder_scores
from feedhouse.learning.suggestions import suggest_genres
from feedhouse.operators.sizes import SHUFFLE_EXPANSION_FACTOR, input_bytes, small_tasks
from feedhouse.sources.tables import read_table, read_tables
from feedhouse.storage import materialize, tidy


@tidy
def learn_placeholder_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each artist is to be a placeholder, for imputing and auditing flags."""
    artist, links = read_tables(spark, data_dir, "artist", "genre_artist")
    scores = placeholder_scores(mask_holdout_labels(artist, "is_actual_artist"), links)
    return scores.selectExpr(
        "artist_id", f"{IS_HELD_OUT} AS held_out", "placeholder_score"
    )


@tidy
def learn_primary_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which of each artist's genres is the primary one."""
    links = mask_holdout_labels(
        read_table(spark, data_dir, "genre_artist"), "is_primary"
    )
    return predict_main_genres(links).selectExpr(
        "artist_id", f"{IS_HELD_OUT} AS held_out", "genre_count", "predicted_genre_id"
    )


@tidy
def learn_genre_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest five additional genres for each real artist."""
    links, genre, artist = read_tables(
        spark, data_dir, "genre_artist", "genre", "artist"
    )
    with small_tasks(spark, SHUFFLE_EXPANSION_FACTOR * input_bytes(links)):
        flagged_links = mark_hidden_links(
            materialize(get_valid_links(links, genre, artist))
        )
        training_links = materialize(
            flagged_links.where("NOT is_hidden").drop("is_hidden")
        )
    return suggest_genres(training_links, genre)


@tidy
def learn_genre_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster genres by their artists, and flag duplicate and misplaced genres."""
    return group_genres(*read_tables(spark, data_dir, "genre", "genre_artist"))
