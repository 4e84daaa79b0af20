"""Mix corpus sources to target weights by upsampling and downsampling documents.

Uses only built-in functions. Sizes are summed per source to compute sampling rates, which are
joined back to the documents. Sources stay in a DataFrame because there may be millions of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from feedhouse.llm.documents import pack, unpack, text_or_empty, word_count, workspace
from feedhouse.operators.joins import salted_join
from feedhouse.operators.ordering import with_ordered_group_stats
from feedhouse.storage import materialize

MAX_REPEATS = 3.0


def mix_sources(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Resample ``docs``, emitting each row as many times as ``allocate_copies`` specifies.

    The added ``copy`` column numbers the copies of each row, starting at 1.
    """
    size = options.pop("size", word_count(text_or_empty()))
    packed = pack(docs, col("doc_id"), col("source"), size.alias("size"))
    copies = explode_copies(
        allocate_copies(packed, weights, size=col("size"), **options)
    )
    return unpack(copies, {"copy": col("copy")})


def allocate_copies(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    share: float = 1.0,
    max_repeats: float = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Add per-row ``size`` and ``copies``, and per-source ``source_size``, ``target`` and ``rate``.

    ``size`` is a document's token count and defaults to its word count. The token budget, ``share``
    of all tokens, is split across sources by ``weights`` (``source``, ``weight``). Each target is
    capped at ``max_repeats`` times the source size, and the excess is redistributed to the other
    sources. A document gets ``floor(rate)`` copies, plus one with probability equal to the rate's
    fractional part. Sampling hashes ``seed`` and ``doc_id``, so it is deterministic across reruns
    and task retries.

    A null source is treated as its own source, and a null size as 0. A source with no positive
    weight or no tokens gets rate 0, and multiple weights for one source are summed. Duplicate rows
    are all counted. Rows with the same id, including null, get the same random value.
    """
    size = word_count(text_or_empty()) if size is None else size
    sized_docs = pack(
        docs,
        struct("source").alias("origin"),
        coalesce(size.cast("long"), lit(0)).alias("size"),
        (shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 11) / 2.0**53).alias("draw"),
    )
    rates = _source_rates(sized_docs, weights, share, max_repeats)
    docs_with_rates = salted_join(sized_docs, rates, "origin", spread_by="draw, size")
    base_copies = floor("rate")
    copies = base_copies + (col("draw") < col("rate") - base_copies).cast("long")
    output_columns = {
        name: col(name) for name in ("size", "source_size", "target", "rate")
    }
    return unpack(docs_with_rates, output_columns | {"copies": copies})


def explode_copies(allocations: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times and add a one-based ``copy`` number."""
    copy_numbers = when(col("copies") > 0, sequence(lit(1), col("copies").cast("int")))
    return allocations.withColumn("copy", explode(copy_numbers))


def cycling_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to the sources in code point order, nulls last."""
    with workspace(docs.sparkSession) as staging:
        sources = docs.select("source", isnull("source").alias("unnamed")).distinct()
        ranked = with_ordered_group_stats(
            staging.keep(sources), [], ["unnamed", "source"]
        )
        cycle_index = ((col("position") - 1) % len(cycle)).cast("int")
        weight = get(lit([float(weight) for weight in cycle]), cycle_index)
        return materialize(ranked.select("source", weight.alias("weight")))


def _source_rates(
    sized_docs: DataFrame, weights: DataFrame, share: float, max_repeats: float
) -> DataFrame:
    source_sizes = sized_docs.groupBy("origin").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy(struct("source").alias("origin")).agg(
        F.sum("weight").alias("weight")
    )
    with workspace(sized_docs.sparkSession) as staging:
        sources = staging.keep(
            source_sizes.join(source_weights, "origin", "left").withColumns(
                {
                    "weight": greatest(col("weight").cast("double"), lit(0.0)),
                    "ceiling": col("source_size") * float(max_repeats),
                }
            )
        )
        target = least("ceiling", col("weight") * _tokens_per_weight(sources, share))
        rate = coalesce(try_divide(target, "source_size"), lit(0.0))
        return materialize(
            sources.select(
                "origin", "source_size", target.alias("target"), rate.alias("rate")
            )
        )


def _tokens_per_weight(sources: DataFrame, share: float) -> float:
    """Compute the tokens per unit of weight by water-filling.

    The level is raised until the uncapped sources absorb the remaining token budget.
    """
    level, prev_n_capped = 0.0, -1
    while True:
        is_capped = col("weight") * level >= col("ceiling")
        total_tokens, n_capped, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, col("ceiling")).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return level
        level = (share * total_tokens - capped_tokens) / uncapped_weight
        prev_n_capped = n_capped
