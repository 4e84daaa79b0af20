"""Document quality scoring by weak supervision: rules vote instead of acting as hard filters."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr

from feedhouse.llm.batches import apply_text_udf
from feedhouse.llm.weak_supervision import LabelModel, fit_label_model, vote
from feedhouse.storage import materialize

METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_exclamations",
    "n_stutters",
    "n_finished_lines",
)

# Hard filter: texts this short or this repetitive are rejected regardless of the votes.
BASE_FAILED = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Each rule's conditions for a (bad, good) vote. The rule abstains if neither holds.
RULES = {
    "length": ("n_words < 50", "n_words >= 100"),
    "word_length": (
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        "word_chars <= 7 * n_words",
    ),
    "symbols": ("n_symbols > 0.1 * n_words", "n_symbols <= 0.02 * n_words"),
    "letters": ("n_letters < 0.75 * word_chars", "n_letters >= 0.9 * word_chars"),
    "capitals": ("n_capitals > 0.5 * n_letters", "n_capitals <= 0.15 * n_letters"),
    "exclamations": (
        "n_exclamations > 0.1 * n_words",
        "n_exclamations <= 0.02 * n_words",
    ),
    "repeated_lines": (
        "n_dup_lines > greatest(0.3 * n_lines, 1)",
        "n_dup_lines <= 0.1 * n_lines",
    ),
    "repeated_phrases": (
        "n_repeat_words > 0.4 * n_words",
        "n_repeat_words <= 0.2 * n_words",
    ),
    "stutters": ("n_stutters > 0.2 * n_words", "n_stutters <= 0.05 * n_words"),
    "finished_lines": (
        "n_finished_lines < 0.3 * n_lines",
        "n_finished_lines >= 0.7 * n_lines",
    ),
}

_SYMBOLS = list(b"#*$%&|<>")
_LINE_ENDS = tuple(end.encode() for end in ".!?\"')”»…。！？")


def score_quality(
    docs: DataFrame,
    rules: Mapping[str, tuple[str, str]] = RULES,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``METRICS``, ``votes``, ``base_failed``, ``quality`` and ``kept`` per row.

    ``quality`` is the posterior probability that the text is good, given the votes and each rule's
    accuracy as estimated from the corpus. A text is kept if its quality is at least ``threshold``
    and it passes the base filter. A null or empty text has 0 for every metric, gets no good votes
    and fails the base filter.
    """
    docs_with_votes = materialize(apply_rules(docs, rules))
    quality = fit_rule_model(docs_with_votes, rules).posterior(col("votes"))
    scored = docs_with_votes.withColumns(
        {"base_failed": expr(BASE_FAILED), "quality": quality}
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= threshold)
    )


def apply_rules(
    docs: DataFrame, rules: Mapping[str, tuple[str, str]] = RULES
) -> DataFrame:
    """Return each row's ``doc_id``, its ``METRICS`` and its ``votes`` in rule order."""
    schema = ", ".join(f"{name} bigint" for name in METRICS)
    metrics = apply_text_udf(docs.sparkSession, measure, schema, col("text"))
    has_words = col("n_words") > 0
    votes = array(
        *(vote(expr(bad), has_words & expr(good)) for bad, good in rules.values())
    )
    doc_metrics = docs.select("doc_id", metrics.alias("measures")).select(
        "doc_id", "measures.*"
    )
    return doc_metrics.withColumn("votes", votes)


def fit_rule_model(
    docs_with_votes: DataFrame, rules: Mapping[str, tuple[str, str]] = RULES
) -> LabelModel:
    """Fit a label model to the output of ``apply_rules``, estimating per-rule ``accuracies``."""
    return fit_label_model(docs_with_votes, col("votes"), len(rules))


def measure(data: bytes) -> tuple[int, ...]:
    """Compute a text's ``METRICS``, ignoring blank lines. Non-ASCII characters count as letters."""
    words = data.split()
    word_ids = np.fromiter(map({}.setdefault, words, count()), np.int64, len(words))
    lines = list(filter(bytes.strip, data.split(b"\n")))
    byte_counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256).tolist()
    n_capitals = sum(byte_counts[0x41:0x5B])
    return (
        len(words),
        len(data)
        - sum(byte_counts[0x80:0xC0])
        - sum(byte_counts[0x09:0x0E])
        - byte_counts[0x20],
        sum(byte_counts[symbol] for symbol in _SYMBOLS),
        len(lines) - len(set(lines)),
        _count_repeated_trigram_words(word_ids),
        len(lines),
        n_capitals + sum(byte_counts[0x61:0x7B]) + sum(byte_counts[0xC0:]),
        n_capitals,
        byte_counts[ord("!")],
        np.count_nonzero(word_ids[1:] == word_ids[:-1]),
        sum(line.rstrip().endswith(_LINE_ENDS) for line in lines),
    )


def _count_repeated_trigram_words(word_ids: np.ndarray) -> int:
    """Count the words covered by a trigram that occurs more than once."""
    if len(word_ids) < 3:
        return 0
    _, bigram_ids = np.unique(
        word_ids[:-2] * len(word_ids) + word_ids[1:-1], return_inverse=True
    )
    _, trigram_ids, trigram_counts = np.unique(
        bigram_ids * len(word_ids) + word_ids[2:],
        return_inverse=True,
        return_counts=True,
    )
    return np.count_nonzero(np.convolve(trigram_counts[trigram_ids] > 1, [1, 1, 1]))
