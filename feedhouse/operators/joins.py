"""Joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, struct

from feedhouse.operators.sizes import fits_broadcast

NUM_SALTS = 32


def join_summary(
    df: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame to its per-key aggregate with a null-safe, skew-tolerant join.

    Adaptive execution splits a skewed partition only if both sides come directly from a shuffle.
    An aggregate joined on its own grouping columns would reuse their partitioning and send the hot
    key to one task. Joining on a struct of those columns forces a separate shuffle.
    """
    join_key = struct(*on).alias("summary_key")
    keyed_summary = summary.select("*", join_key).drop(*on)
    return (
        df.select("*", join_key)
        .join(keyed_summary, "summary_key", how)
        .drop("summary_key")
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str,
    spread_by: str,
    num_salts: int = NUM_SALTS,
) -> DataFrame:
    """Inner join on a skewed key where adaptive execution is disabled, such as in streaming.

    ``lookup`` is broadcast if it is small enough. Otherwise its rows are replicated ``num_salts``
    times, and ``df`` is salted with a hash of its ``spread_by`` column.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), on)
    salted = df.selectExpr("*", f"pmod(hash({spread_by}), {num_salts}) AS salt")
    replicated_lookup = lookup.selectExpr(
        "*", f"explode(sequence(0, {num_salts - 1})) AS salt"
    )
    return salted.join(replicated_lookup, [on, "salt"]).drop("salt")
