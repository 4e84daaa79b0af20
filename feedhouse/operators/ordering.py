"""Row numbering and ordered window calculations for groups of any size.

A window function processes an entire group in one task. To avoid that, rows are first
range-partitioned by sort key into slices of similar size. Each slice is processed independently,
and only one summary row per slice goes through a window over the entire group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    first,
    from_json,
    get,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from feedhouse.operators.sizes import input_bytes

ROWS_PER_SLICE = 10_000
MAX_SLICE_BOUNDARIES = 20_000
MIN_STORED_ROW_BYTES = 4

# JSON defaults to millisecond precision, and a rounded boundary could not split timestamp ties.
_MICROSECOND_FORMAT_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def build_slice_id_expr(
    df: DataFrame, order_by: Sequence[str], rows_per_slice: int = ROWS_PER_SLICE
) -> Column | None:
    """Return a slice id expression, non-decreasing in ``order_by``, or None if one slice is enough.

    Slice boundaries are a bounded sample of the sort keys and only affect load balancing. They are
    embedded as literals, so a retried task computes the same slices.
    """
    if input_bytes(df) < rows_per_slice * MIN_STORED_ROW_BYTES:
        return None
    sort_key = struct(*order_by)
    sample = df.select(sort_key.alias("place")).sample(1 / rows_per_slice, seed=0)
    bounded_sample = sample.orderBy(xxhash64("place")).limit(MAX_SLICE_BOUNDARIES)
    boundary_rows = bounded_sample.select(
        to_json("place", _MICROSECOND_FORMAT_OPTIONS)
    ).collect()
    if not boundary_rows:
        return None
    boundaries_json = lit(f"[{','.join(boundary for (boundary,) in boundary_rows)}]")
    boundaries = sort_array(from_json(boundaries_json, f"array<{sample.dtypes[0][1]}>"))
    binary_search_steps = lit(
        [2**bit for bit in reversed(range(len(boundary_rows).bit_length()))]
    )
    return aggregate(
        binary_search_steps,
        lit(0),
        lambda low, step: when(
            get(boundaries, low + step - 1) <= sort_key, low + step
        ).otherwise(low),
    )


def with_ordered_group_stats(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value: Column | None = None,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group and the ``group_size``.

    Also adds four columns computed from ``value`` in sort order, ignoring nulls: ``first_mark``
    (first in the group), ``prior_mark`` (last before the current row), ``latest_mark`` (last up to
    and including the current row) and ``final_mark`` (last in the group).
    ``order_by`` must be unique within a group. A null group key is treated like any other key.
    """
    slice_id = build_slice_id_expr(df, order_by, rows_per_slice)
    with_value = df.withColumn("mark", lit(0) if value is None else value)
    if slice_id is None:
        running_window, full_window, preceding_window = _build_window_frames(
            group_by, order_by
        )
        return with_value.withColumns(
            {
                "position": count("*").over(running_window),
                "group_size": count("*").over(full_window),
                "first_mark": first("mark", ignorenulls=True).over(full_window),
                "prior_mark": last("mark", ignorenulls=True).over(preceding_window),
                "latest_mark": last("mark", ignorenulls=True).over(running_window),
                "final_mark": last("mark", ignorenulls=True).over(full_window),
            }
        ).drop("mark")

    sliced = with_value.withColumn("slice", slice_id)
    slice_key = struct(*group_by, "slice").alias("cell")
    value_sort_key = when(
        isnotnull("mark"), struct(*order_by) if order_by[1:] else col(order_by[0])
    )
    slice_summaries = sliced.groupBy(*group_by, "slice").agg(
        count("*").alias("size"),
        min_by("mark", value_sort_key).alias("opening"),
        max_by("mark", value_sort_key).alias("closing"),
    )
    _, full_window, preceding_window = _build_window_frames(group_by, ["slice"])
    cross_slice_stats = slice_summaries.select(
        slice_key,
        coalesce(F.sum("size").over(preceding_window), lit(0)).alias("rows_before"),
        last("closing", ignorenulls=True).over(preceding_window).alias("mark_before"),
        F.sum("size").over(full_window).alias("group_size"),
        first("opening", ignorenulls=True).over(full_window).alias("first_mark"),
        last("closing", ignorenulls=True).over(full_window).alias("final_mark"),
    )
    running_window, _, preceding_window = _build_window_frames(["cell"], order_by)
    return (
        sliced.select("*", slice_key)
        .join(cross_slice_stats, "cell")
        .withColumns(
            {
                "position": col("rows_before") + count("*").over(running_window),
                "prior_mark": coalesce(
                    last("mark", ignorenulls=True).over(preceding_window), "mark_before"
                ),
                "latest_mark": coalesce(
                    last("mark", ignorenulls=True).over(running_window), "mark_before"
                ),
            }
        )
        .drop("mark", "slice", "cell", "rows_before", "mark_before")
    )


def _build_window_frames(group_by: Sequence[str], order_by: Sequence[str]):
    """Return window specs for rows up to the current one, all rows, and strictly preceding rows."""
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    frame_ends = (Window.currentRow, Window.unboundedFollowing, -1)
    return [window.rowsBetween(Window.unboundedPreceding, end) for end in frame_ends]


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based row number as ``place``.

    Spark applies the limit to each input partition before the shuffle, so large groups stay cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).where(f"place <= {limit}")
