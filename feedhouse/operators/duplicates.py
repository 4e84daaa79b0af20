"""Find, rank and collapse duplicate rows, in groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from feedhouse.operators.ordering import (
    ROWS_PER_SLICE,
    with_ordered_group_stats,
    build_slice_id_expr,
)


def rank_duplicates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    id_column: str,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Return the rows in groups of two or more, with ``copy_no``, ``copies`` and ``first_id``."""
    ranked_df = with_ordered_group_stats(
        df, group_by, order_by, col(id_column), rows_per_slice
    )
    return ranked_df.where("group_size > 1").selectExpr(
        *df.columns,
        "position AS copy_no",
        "group_size AS copies",
        "first_mark AS first_id",
    )


def list_duplicates(
    df: DataFrame,
    group_column: str,
    id_column: str,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Return one row per duplicate group with its ``copies``, ``first_id`` and sorted ``id_list``.

    IDs are sorted and concatenated within each slice. Only the resulting strings, which make up
    the group's output row, are combined in a single task.
    """
    slice_id = build_slice_id_expr(df, [id_column], rows_per_slice)
    group_keys = [group_column] if slice_id is None else [group_column, slice_id]
    sorted_ids = f"CAST(sort_array(collect_list({id_column})) AS array<string>)"
    groups = df.groupBy(*group_keys).agg(
        count("*").alias("copies"),
        F.min(id_column).alias("first_id"),
        expr(f"array_join({sorted_ids}, ',') AS id_list"),
    )
    if slice_id is not None:
        partial_id_lists = "sort_array(collect_list(struct(first_id, id_list))).id_list"
        groups = groups.groupBy(group_column).agg(
            F.sum("copies").alias("copies"),
            F.min("first_id").alias("first_id"),
            expr(f"array_join({partial_id_lists}, ',') AS id_list"),
        )
    return groups.where("copies > 1")


def collapse_duplicates(
    df: DataFrame, key_columns: Sequence[str], value_column: str
) -> DataFrame:
    """Deduplicate by key, keeping the maximum value and adding ``copies`` and ``conflicting``."""
    has_conflict = f"NOT min({value_column}) <=> max({value_column}) OR count({value_column}) NOT IN (0, count(*))"
    return df.groupBy(*key_columns).agg(
        F.max(value_column).alias(value_column),
        count("*").alias("copies"),
        expr(f"{has_conflict} AS conflicting"),
    )
