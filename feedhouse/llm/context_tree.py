"""Score texts with context-tree weighting (CTW; Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions. Each decision is identified by its bit prefix
within the byte and has a context tree over the preceding bytes. A node stores the
Krichevsky-Trofimov (KT) probability ``Pe`` of its training bits and the weighted probability
``Pw = (Pe + product of the children's Pw) / 2``. The probability of a new bit is the factor by
which it would change the root's ``Pw``. This is a mixture of the estimates at every depth of its
context, each weighted by how well it fits the training data.

``Pe`` depends only on counts, not on the order of the data. The model is therefore built from
n-gram counts (a byte and its context packed into one integer) and kept as a distributed table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, shiftright, xxhash64
from pyspark.sql.types import LongType

from feedhouse.llm.documents import workspace
from feedhouse.llm.item_tables import (
    MAX_BROADCAST_BYTES,
    ItemExtractor,
    count_items,
    sum_item_values,
)
from feedhouse.storage import Staging, materialize

DEPTH = 4
MAX_DEPTH = 6

# This byte never occurs in UTF-8. It pads the initial context and marks the end of a text.
BOUNDARY_BYTE = b"\xff"

_GRAMS_AT_ONCE = 2**21
_GRAMS_PER_SHARD = 100_000
_BITS = range(8)
_PER_BIT_COLUMNS = ("chance", "rest", "below")
_log_gamma = np.vectorize(math.lgamma, otypes=[float])


def score_texts(
    docs: DataFrame,
    is_training: Column,
    depth: int = DEPTH,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``score`` and ``bits_per_byte`` for each row.

    The model uses contexts of up to ``depth`` bytes and is trained on all rows where
    ``is_training`` is true, including duplicates. It is not updated during scoring. ``score`` is
    the log10 probability of the ASCII-lowercased text and its end marker, which counts as a byte
    in ``bits_per_byte``. A null or empty text consists of only that marker. Without training data,
    every byte costs 8 bits.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"a gram holds contexts of 0 to {MAX_DEPTH} bytes")
    extractor = ItemExtractor(partial(_extract_ngrams, depth=depth), LongType())
    with workspace(docs.sparkSession) as staging:
        with workspace(docs.sparkSession) as training_staging:
            counts = training_staging.keep(count_items(docs, extractor, is_training))
            model = staging.keep(_score_ngrams(training_staging, counts, depth))
        lookup = model.withColumn("symbols", lit(1.0))
        sums = sum_item_values(
            staging, docs, extractor, lookup, ["symbols", "score"], broadcast_bytes
        )
        return materialize(
            sums.selectExpr(
                "doc_id",
                "CAST(symbols AS BIGINT) - 1 AS n_bytes",
                "score",
                "-score / log10(2) / symbols AS bits_per_byte",
            )
        )


def _extract_ngrams(
    texts: list[bytes], depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of packed n-grams and the index of the text each came from.

    The low 8 bits hold the current byte and the higher bits hold the ``depth`` preceding bytes.
    """
    padding = BOUNDARY_BYTE * (depth + 1)
    data = padding[1:] + padding.join(texts).lower() + padding + bytes(7)
    sizes = np.array([len(text) + len(padding) for text in texts])
    starts = np.cumsum(sizes) - sizes
    windows = np.ndarray(sizes.sum(), ">u8", data, strides=1)
    for offset in range(0, len(windows), _GRAMS_AT_ONCE):
        chunk = windows[offset : offset + _GRAMS_AT_ONCE]
        # Spans alternate between a text's own n-grams and n-grams that end in the padding after it.
        boundaries = np.column_stack([starts, starts + sizes - depth]).ravel() - offset
        span_lengths = np.diff(np.clip(boundaries, 0, len(chunk)), append=len(chunk))
        is_valid = np.repeat(np.arange(len(span_lengths)) % 2 == 0, span_lengths)
        ngrams = (chunk >> np.uint64(56 - 8 * depth))[is_valid].view(np.int64)
        yield ngrams, np.repeat(np.arange(len(texts)), span_lengths[::2])


def _score_ngrams(staging: Staging, counts: DataFrame, depth: int) -> DataFrame:
    """Return each n-gram's ``item``, ``uses`` and ``score`` (log10 probability of its last byte).

    Weights are computed bottom-up in tiers of two depths. N-grams that share a context at a tier's
    shallower depth differ in only two bytes, so no group exceeds 65,536 rows. Each tier drops the
    two oldest bytes before passing its n-grams up. A top-down pass then mixes the tiers' estimates.
    """
    child_columns = {f"below{bit}": lit(0.0) for bit in _BITS}
    tiers = []
    ngrams = counts.withColumns(child_columns)
    for max_depth in range(depth, -1, -2):
        tiers.append(
            staging.keep(
                _compute_tier_weights(ngrams, max_depth, is_leaf=max_depth == depth)
            )
        )
        if max_depth >= 2:
            sums = (
                F.sum(name).alias(name) for name in ("uses", "count", *child_columns)
            )
            ngrams = staging.keep(
                tiers[-1].groupBy(col("shorter").alias("item")).agg(*sums)
            )
    mixture = tiers.pop()
    for tier in reversed(tiers):
        mixture = (
            tier.alias("t")
            .join(mixture.alias("up"), expr("t.shorter = up.item"))
            .selectExpr(
                "t.item",
                "t.uses",
                *(
                    f"up.chance{bit} + up.rest{bit} * t.chance{bit} AS chance{bit}"
                    for bit in _BITS
                ),
                *(f"up.rest{bit} * t.rest{bit} AS rest{bit}" for bit in _BITS),
            )
        )
    score_sql = " + ".join(f"log10(chance{bit})" for bit in _BITS)
    return mixture.selectExpr("item", "uses", f"{score_sql} AS score")


def _compute_tier_weights(
    ngrams: DataFrame, max_depth: int, is_leaf: bool
) -> DataFrame:
    depths = range(max_depth, max(max_depth - 2, -1), -1)

    def compute_weights(shard: pa.Table) -> pa.Table:
        items = shard["item"].to_numpy()
        counts = shard["count"].to_numpy()
        columns = {"item": items, "shorter": items % 256 ** depths[-1]}
        columns |= {"uses": shard["uses"], "count": counts}
        for bit in _BITS:
            child_log_pw = None if is_leaf else shard[f"below{bit}"].to_numpy()
            results = _compute_bit_weights(items, counts, bit, depths, child_log_pw)
            columns |= {
                f"{name}{bit}": result
                for name, result in zip(_PER_BIT_COLUMNS, results)
            }
        return pa.table(columns)

    parallelism = ngrams.sparkSession.sparkContext.defaultParallelism
    num_shards = max(4 * parallelism, ngrams.count() // _GRAMS_PER_SHARD)
    context = shiftright("item", 8) % 256 ** depths[-1]
    bit_schema = ", ".join(
        f"{name}{bit} double" for bit in _BITS for name in _PER_BIT_COLUMNS
    )
    return (
        ngrams.withColumn("shard", pmod(xxhash64(context), lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(
            compute_weights,
            f"item long, shorter long, uses long, count long, {bit_schema}",
        )
    )


def _compute_bit_weights(
    ngrams: np.ndarray,
    counts: np.ndarray,
    bit: int,
    depths: range,
    child_log_pw: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute weights for the nodes at ``depths`` that predict one bit of each n-gram's last byte.

    Returns the columns ``chance`` (these depths' contribution to the bit's probability), ``rest``
    (the weight remaining for deeper nodes) and ``below`` (the next tier's ``child_log_pw``). The
    last stores each node's log ``Pw`` in one of its rows and zero in the others, so summing the
    rows gives the log of the product over children.
    """
    bit_values = ngrams >> (7 - bit) & 1
    prob = np.zeros(len(ngrams))
    remaining_weight = np.ones(len(ngrams))
    for depth in depths:
        node_ids, _ = pd.factorize(ngrams % 256 ** (depth + 1) >> (8 - bit))
        totals = np.bincount(node_ids, counts)
        ones = np.bincount(node_ids, counts * bit_values)
        log_pe = (
            _log_gamma(ones + 0.5)
            + _log_gamma(totals - ones + 0.5)
            - _log_gamma(totals + 1)
        )
        log_pe -= math.log(math.pi)
        if child_log_pw is None:
            log_pw, weight = log_pe, 1.0
        else:
            log_sum = np.logaddexp(log_pe, np.bincount(node_ids, child_log_pw))
            log_pw = log_sum - math.log(2)
            weight = np.exp(log_pe - log_sum)[node_ids]
        estimate = (
            np.where(bit_values, ones[node_ids], (totals - ones)[node_ids]) + 0.5
        ) / (totals[node_ids] + 1)
        prob = weight * estimate + (1 - weight) * prob
        remaining_weight = (1 - weight) * remaining_weight
        representative_rows = np.empty(len(totals), np.int64)
        representative_rows[node_ids] = np.arange(len(ngrams))
        child_log_pw = np.zeros(len(ngrams))
        child_log_pw[representative_rows] = log_pw
    return prob, remaining_weight, child_log_pw
