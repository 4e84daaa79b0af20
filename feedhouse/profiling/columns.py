"""Exact and approximate column statistics for a feed.

Most group the rows of all files by table and column name. This yields a few very large groups,
so every statistic either uses partial aggregation before the shuffle or shuffles by value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    length,
)

from feedhouse.functions.evaluation import with_columns
from feedhouse.functions.values import is_floating, is_integer, is_valid
from feedhouse.sources.feed import Feed

PROFILE_GROUP_COLUMNS = ("file_name", "column_name")

# Beyond this magnitude a double cannot represent every integer exactly.
MAX_EXACT_DOUBLE_INT = 2**53

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION = 14
# A frequent-items sketch of this size has a count error below 0.2% of the group size.
MAX_TRACKED_VALUES = 1000


def count_null_tokens(feed: Feed, null_tokens: Sequence[str]) -> DataFrame:
    """Count empty fields, null tokens and other values per file and column."""
    is_null_token = col("field_text").isin(*null_tokens)
    return (
        _get_cells_with_column_placeholders(feed)
        .groupBy("file_id", "column_name")
        .agg(
            expr("count_if(is_cell AND field_text IS NULL) AS empty_count"),
            count_if(is_null_token).alias("token_count"),
            (count("field_text") - count_if(is_null_token)).alias("value_count"),
        )
    )


def infer_column_types(feed: Feed) -> DataFrame:
    """Infer a type per file and column, and flag columns where inference could be lossy.

    Text inferred as numeric can lose its zeros, and nullable integers stored as doubles can
    lose precision.
    """
    type_rank_expr = f"""CASE WHEN field_text IS NULL THEN NULL
                         WHEN {is_integer("field_text", "bigint")} THEN 1
                         WHEN {is_floating("field_text", "double")} THEN 2 ELSE 3 END"""
    exceeds_precision = f"""if(breadth = 1 AND octet_length(field_text) >= {len(str(MAX_EXACT_DOUBLE_INT))},
                     abs(try_cast(field_text AS decimal(20))) > {MAX_EXACT_DOUBLE_INT}, false)"""
    column_stats = (
        with_columns(_get_cells_with_column_placeholders(feed), breadth=type_rank_expr)
        .groupBy("file_id", "column_name", "declared_type", "is_text")
        .agg(
            F.max("breadth").alias("breadth"),
            expr(
                f"any(is_cell AND field_text IS NULL) AND any({exceeds_precision}) AS loses_digits"
            ),
        )
    )
    return column_stats.selectExpr(
        "file_id",
        "column_name",
        "declared_type",
        "elt(breadth, 'bigint', 'double', 'string') AS inferred_type",
        "((is_text AND breadth < 3) OR (breadth = 1 AND loses_digits)) IS TRUE AS at_risk",
    )


def profile_columns(feed: Feed) -> DataFrame:
    """Compute row, null and invalid counts, min/max length and the mode per table and column."""
    is_invalid = (
        f"field_text IS NOT NULL AND NOT ({is_valid('field_text', 'types[position]')})"
    )
    value_counts = (
        feed.cells()
        .groupBy(*PROFILE_GROUP_COLUMNS, "field_text")
        .agg(
            count("*").alias("times"), expr(f"sum(int({is_invalid})) AS times_invalid")
        )
    )
    column_stats = value_counts.groupBy(*PROFILE_GROUP_COLUMNS).agg(
        F.sum("times").alias("row_count"),
        expr("sum(if(field_text IS NULL, times, 0)) AS null_count"),
        F.sum("times_invalid").alias("invalid_count"),
        expr("min(length(field_text)) AS min_length"),
        expr("max(length(field_text)) AS max_length"),
        expr(
            "min(if(field_text IS NULL, NULL, struct(-times AS rarity, field_text))) AS top"
        ),
    )
    return with_columns(
        column_stats, top_value="top.field_text", top_count="-top.rarity"
    ).drop("top")


def estimate_cardinality(feed: Feed) -> DataFrame:
    """Compute the non-null count and approximate distinct count per table and column."""
    sketch = hll_sketch_agg("field_text", HLL_PRECISION)
    return (
        _values(feed)
        .groupBy(*PROFILE_GROUP_COLUMNS)
        .agg(
            count("*").alias("value_count"),
            hll_sketch_estimate(sketch).alias("distinct_estimate"),
        )
    )


def compute_length_quantiles(
    feed: Feed, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute the maximum and percentiles of non-null field lengths per table and column.

    Field lengths have low cardinality, so a histogram is as small as a quantile sketch, cheaper
    to build, and exact.
    """
    histogram = (
        _values(feed)
        .groupBy(*PROFILE_GROUP_COLUMNS, length("field_text").alias("length"))
        .count()
    )
    column_window = Window.partitionBy(*PROFILE_GROUP_COLUMNS)
    cumulative_counts = histogram.withColumns(
        {
            "up_to": F.sum("count").over(column_window.orderBy("length")),
            "value_count": F.sum("count").over(column_window),
        }
    )
    quantiles = (
        f"min(if(100 * up_to >= {p} * value_count, length, NULL)) p{p}"
        for p in percentiles
    )
    return cumulative_counts.groupBy(*PROFILE_GROUP_COLUMNS, "value_count").agg(
        F.max("length").alias("max_length"), *map(expr, quantiles)
    )


def estimate_heavy_hitters(feed: Feed, min_share: float = 0.015) -> DataFrame:
    """Find values estimated to make up at least ``min_share`` of a column's non-null fields."""
    top_k = int(2 / min_share)
    column_stats = (
        _values(feed)
        .groupBy(*PROFILE_GROUP_COLUMNS)
        .agg(
            count("*").alias("value_count"),
            expr(
                f"approx_top_k(field_text, {top_k}, {max(top_k, MAX_TRACKED_VALUES)}) AS frequent"
            ),
        )
    )
    return (
        column_stats.selectExpr("*", "inline(frequent) AS (field_text, count_estimate)")
        .where(col("count_estimate") >= col("value_count") * min_share)
        .select(*PROFILE_GROUP_COLUMNS, "field_text", "count_estimate")
    )


def _values(feed: Feed) -> DataFrame:
    return feed.cells().where("field_text IS NOT NULL")


def _get_cells_with_column_placeholders(feed: Feed) -> DataFrame:
    """Return all cells plus a placeholder per declared column, so files without rows appear."""
    metadata_exprs = (
        "file_id",
        "column_name",
        "declared_types[position] AS declared_type",
        "types[position].kind = 'string' AS is_text",
    )
    columns = feed.readable.selectExpr(
        "*", "posexplode_outer(column_names) AS (position, column_name)"
    )
    return (
        feed.cells()
        .selectExpr(*metadata_exprs, "field_text", "true AS is_cell")
        .union(columns.selectExpr(*metadata_exprs, "NULL", "false"))
    )
