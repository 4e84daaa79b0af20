"""Naive Bayes classifier for detecting placeholder artists."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_remove,
    coalesce,
    explode,
    expr,
    split,
)

from feedhouse.functions.evaluation import with_columns
from feedhouse.functions.names import normalize_name
from feedhouse.operators.joins import join_summary
from feedhouse.operators.sizes import repartition_if_small

# Pseudocount, in artists, that smooths each feature's placeholder rate toward the overall rate.
PRIOR_WEIGHT = 10


def placeholder_scores(artist: DataFrame, links: DataFrame) -> DataFrame:
    """Return each artist's ``placeholder_score`` in [0, 1], trained on artists labelled 0 or 1.

    The features are the name tokens and the bucketed genre link count. Counts are leave-one-out,
    so an incorrect label cannot reinforce itself.
    """
    labelled = with_columns(
        artist,
        is_labelled="if(is_actual_artist IN (0, 1), 1, 0)",
        is_placeholder="int(is_actual_artist <=> 0)",
    )
    aggregations = [
        F.sum("is_labelled").alias("seen"),
        F.sum("is_placeholder").alias("placeholders"),
    ]
    labelled_count, placeholder_count = (
        total or 0 for total in labelled.agg(*aggregations).first()
    )
    base_rate = (placeholder_count + 1) / (labelled_count + 2)
    prior_log_odds = math.log(base_rate / (1 - base_rate))

    features = _extract_features(repartition_if_small(labelled, "artist_id"), links)
    feature_counts = features.groupBy("feature").agg(*aggregations)
    feature_rates = with_columns(
        join_summary(features, feature_counts, ["feature"]),
        rate=f"""(placeholders - is_placeholder + {PRIOR_WEIGHT * base_rate}d)
                 / (seen - is_labelled + {PRIOR_WEIGHT})""",
    )
    log_likelihood_ratio = (
        f"sum(CAST(ln(rate / (1 - rate)) - ({prior_log_odds}d) AS decimal(8, 5)))"
    )
    return feature_rates.groupBy("artist_id").agg(
        expr(
            f"1 / (1 + exp(-({prior_log_odds}d) - {log_likelihood_ratio})) AS placeholder_score"
        )
    )


def _extract_features(labelled: DataFrame, links: DataFrame) -> DataFrame:
    """Return one row per artist and feature. Every artist has at least the link count feature."""
    name_tokens = array_remove(split(normalize_name("name"), r"[^\p{L}\p{N}]+"), "")
    link_bucket = expr("concat('links:', int(2 * log2(1 + coalesce(count, 0))))")
    features = array_append(array_distinct(coalesce(name_tokens, array())), link_bucket)
    return labelled.join(
        links.groupBy("artist_id").count(), "artist_id", "left"
    ).select(
        "artist_id", "is_labelled", "is_placeholder", explode(features).alias("feature")
    )
