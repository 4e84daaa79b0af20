"""A smoothed word unigram model, used as a baseline for evaluating other language models."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, log10
from pyspark.sql.types import BinaryType

from feedhouse.llm.documents import workspace
from feedhouse.llm.item_tables import (
    MAX_BROADCAST_BYTES,
    ItemExtractor,
    count_items,
    sum_item_values,
)
from feedhouse.storage import materialize

SMOOTHING = 0.1

# Words are never empty, so this sentinel cannot collide with one.
_END_TOKEN = b""


def score_unigrams(
    docs: DataFrame,
    is_training: Column,
    smoothing: float = SMOOTHING,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens`` and log10 ``score`` per row.

    Tokens are the ASCII-lowercased words plus one end token; null and empty texts have only the
    end token. Counts come from the rows where ``is_training`` is true, including duplicates.
    ``smoothing`` is added to every count, including that of one shared out-of-vocabulary token.
    """
    tokenizer = ItemExtractor(_tokenize, BinaryType())
    with workspace(docs.sparkSession) as staging:
        counts = staging.keep(count_items(docs, tokenizer, is_training))
        totals = counts.selectExpr("coalesce(sum(count), 0)", "count_if(count > 0)")
        total, vocab_size = totals.first()
        token_stats = counts.withColumns(
            {
                "n_tokens": lit(1.0),
                "n_known": (col("count") > 0).cast("double"),
                "score": log10(
                    (col("count") + smoothing) / (total + smoothing * (vocab_size + 1))
                ),
            }
        )
        value_cols = ["n_tokens", "n_known", "score"]
        sums = sum_item_values(
            staging, docs, tokenizer, token_stats, value_cols, broadcast_bytes
        )
        return materialize(
            sums.select(
                "doc_id",
                col("n_tokens").cast("long"),
                col("n_known").cast("long"),
                lit(total).cast("long").alias("train_tokens"),
                "score",
            )
        )


def _tokenize(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    tokens, offsets = [], [0]
    for text in texts:
        tokens += text.lower().split()
        tokens.append(_END_TOKEN)
        offsets.append(len(tokens))
    yield np.fromiter(tokens, object, len(tokens)), np.repeat(
        np.arange(len(texts)), np.diff(offsets)
    )
