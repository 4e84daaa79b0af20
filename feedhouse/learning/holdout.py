"""Holdout split that reserves one fifth of the artists for model evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from feedhouse.operators.ordering import with_ordered_group_stats

FOLDS = 5
IS_HELD_OUT = f"artist_id % {FOLDS} = 0"


def mask_holdout_labels(df: DataFrame, label_column: str) -> DataFrame:
    """Set the label to null for held-out artists to prevent label leakage."""
    return df.withColumn(label_column, expr(f"if({IS_HELD_OUT}, NULL, {label_column})"))


def mark_hidden_links(links: DataFrame) -> DataFrame:
    """Add ``is_hidden`` to distinct links, flagging one per held-out artist with two or more."""
    numbered = with_ordered_group_stats(
        links.where(IS_HELD_OUT), ["artist_id"], ["artist_id", "genre_id"]
    )
    is_hidden = (
        f"group_size > 1 AND position - 1 = pmod(artist_id div {FOLDS}, group_size)"
    )
    return numbered.selectExpr(*links.columns, f"{is_hidden} AS is_hidden").union(
        links.where(f"NOT {IS_HELD_OUT}").selectExpr("*", "false")
    )
