"""Lexicon-based toxicity scoring with fuzzy matching and context features.

A word that matches the lexicon is a hit. Its weight decays with edit distance, and its context
window gives the probability that it is abusive rather than quoted or merely mentioned. Logistic
regression maps a document's hits to a probability. The lexicon and the regression coefficients
are learned from labels.
"""

from __future__ import annotations

import math
import re
from bisect import bisect
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property
from itertools import compress, count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    exp,
    greatest,
    lit,
    log1p,
    xxhash64,
)
from xxhash import xxh64_digest

from feedhouse.llm.batches import BoundedCache, apply_text_udf
from feedhouse.llm.documents import pack, unpack, workspace
from feedhouse.llm.lexicon import STEM_MARK, Lexicon
from feedhouse.operators.components import connected_components, star_edges
from feedhouse.operators.sizes import fits_broadcast
from feedhouse.storage import Staging

# Initial lexicon of English insults. Training adds terms and allowlists those used harmlessly.
SEED_TERMS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "dumbass",
    "fuck-",
    "idiot",
    "imbecile",
    "jackass",
    "moron",
    "scumbag",
    "stupid",
)
SEED_WEIGHT = 0.9
WEIGHT_PER_EDIT = 0.75

# Context words that indicate reported speech, negation or direct address.
REPORTING_WORDS = frozenset(
    "called definition insult means phrase quote quoted said says slur term word wrote".split()
)
NEGATION_WORDS = frozenset("aren isn never no not wasn".split())
SECOND_PERSON_WORDS = frozenset("du eres toi tu u ur vous you your yourself".split())
WINDOW = 4

# Baseline log odds that a hit is abusive, followed by the adjustment for each context feature.
BARE = 2.0
QUOTED = -3.0
REPORTED = -2.5
DENIED = -2.5
ADDRESSED = 1.5

STEM_LENGTHS = range(4, 9)
MIN_STEM_FORMS = 3
MIN_PRECISION = 0.8

# MinHash LSH: texts are near-duplicates if any band matches. This links 95% of the pairs that
# share 80% of their word trigrams, and 0.1% of those that share 30%.
BANDS, BAND_HASHES = 16, 8

# Cap the allowlist because the model is broadcast to every executor.
MAX_ALLOWLIST_SIZE = 200_000

# Broadcast up to a few million labels. Larger label sets use a shuffle join.
MAX_BROADCAST_LABEL_BYTES = 16 * 1024 * 1024

_WORD = re.compile(r"[^\W_]+(?:[@$*!][^\W_]+)*")
_QUOTE_START = re.compile(r'"|“|„|«|\n>')
# Quoted text pattern for each opening mark. The group captures the closing mark, if on that line.
_QUOTED = {
    '"': re.compile(r'[^"\n]*(")?'),
    "“": re.compile(r"[^“”\n]*([“”])?"),
    "„": re.compile(r"[^“”\n]*([“”])?"),
    "«": re.compile(r"[^»\n]*(»)?"),
    "\n>": re.compile(r"[^\n]*()"),
}
_SENTENCE_END = re.compile(r"\n|[.!?] ")
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
_MINHASH_MULTIPLIERS = np.frombuffer(
    b"".join(xxh64_digest(b"", seed) for seed in range(BANDS * BAND_HASHES)), "<u8"
) | np.uint64(1)


@dataclass(frozen=True)
class ToxicityModel:
    """Weighted lexicon ``terms``, an allowlist of ``harmless`` words, and a logistic ``curve``.

    ``curve`` holds the intercept and the coefficients for a document's evidence and evidence
    density. The defaults give a model that works without training.
    """

    terms: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(SEED_TERMS, SEED_WEIGHT)
    )
    harmless: frozenset[str] = frozenset()
    curve: tuple[float, float, float] = (-3.5, 1.5, 2.5)

    def read(self, data: bytes) -> tuple[int, list[tuple]]:
        """Return a text's word count and lexicon hits."""
        text = _decode_lowercase(data)
        words = _WORD.findall(text)
        matches = list(map(self._matches.__getitem__, words))
        hits = []
        positions = list(compress(count(), matches))
        for pos, abuse_prob in zip(
            positions, _abuse_probabilities(text, words, positions)
        ):
            edits, term = matches[pos]
            weight = self.terms[term] * WEIGHT_PER_EDIT**edits
            hits.append((pos, words[pos], term, edits, weight, abuse_prob))
        return len(words), hits

    def match(self, word: str) -> tuple[int, str] | None:
        if word in self.harmless or word.isdigit():
            return None
        if word in self.terms:
            return 0, word
        return self._lexicon.match(word.translate(_LEETSPEAK_TABLE))

    @cached_property
    def _lexicon(self) -> Lexicon:
        return Lexicon(self.terms)

    @cached_property
    def _matches(self) -> BoundedCache:
        return BoundedCache(self.match)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add each text's ``hits``, a ``score`` from 0 to 1, and a ``toxic`` flag (score >= 0.5).

    Each hit has the word's ``position``, the ``word``, its ``term``, ``edits`` and ``weight``, and
    the probability of ``abuse`` in context. Scores depend only on the text. All texts without hits,
    including null and empty ones, get the same low score. No shuffle is required.
    """
    hits_df = _extract_hits(docs, model)
    intercept, *coefs = model.curve
    log_odds = sum((x * coef for x, coef in zip(_features(), coefs)), lit(intercept))
    score = 1 / (1 + exp(-log_odds))
    return unpack(hits_df, {"hits": col("hits"), "score": score, "toxic": score >= 0.5})


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` flags as toxic, leaving the rest unchanged."""
    return unpack(score_toxicity(pack(docs, col("text")), model).where("NOT toxic"), {})


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, seed_terms: Iterable[str] = SEED_TERMS
) -> ToxicityModel:
    """Train a model on all documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Other labels are ignored. Texts are deduplicated, and a text is toxic if any of its labels is 1.
    Each word is counted once per cluster of near-duplicates with the same label.
    Without labels, the model has only ``seed_terms`` and the default coefficients.
    """
    doc_labels = (
        labels.where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    with workspace(docs.sparkSession) as staging:
        texts = docs.select("doc_id", "text").dropna()
        doc_labels = staging.keep(doc_labels)
        if fits_broadcast(doc_labels, MAX_BROADCAST_LABEL_BYTES):
            doc_labels = broadcast(doc_labels)
        labelled = staging.keep(texts.join(doc_labels, "doc_id"))
        examples = staging.keep(
            labelled.groupBy("text").agg(F.max("toxic").alias("toxic"))
        )
        counts = F.count("*").alias("uses"), F.sum("toxic").alias("toxic_uses")
        vocabulary = staging.keep(
            _word_occurrences(staging, examples).groupBy("word").agg(*counts)
        )
        learned_terms = _learn_terms(vocabulary)
        model = ToxicityModel(dict.fromkeys(seed_terms, SEED_WEIGHT) | learned_terms)
        model = replace(model, harmless=_learn_allowlist(vocabulary, model))
        return replace(model, curve=_fit_logistic_regression(examples, model))


def _decode_lowercase(data: bytes) -> str:
    return "\n" + data.decode("utf-8", "replace").lower()


def _quote_boundaries(text: str) -> list[int]:
    """Return each quotation's start and end offsets. Marks are paired per line in linear time."""
    boundaries, unclosed_until, offset = [], {}, 0
    while opening := _QUOTE_START.search(text, offset):
        mark, offset = opening[0], opening.end()
        if offset > unclosed_until.get(mark, 0):
            quoted = _QUOTED[mark].match(text, offset)
            if quoted[1] is None:
                unclosed_until[mark] = quoted.end()
            else:
                offset = quoted.end()
                boundaries += opening.start(), offset
    return boundaries


def _minhash_bands(data: bytes) -> list[int]:
    """Return the MinHash LSH band hashes of a text's word trigrams, or of all of a shorter text."""
    words = data.lower().split()
    shingles = set(map(b" ".join, zip(words, words[1:], words[2:]))) or {
        b" ".join(words)
    }
    hashes = np.frombuffer(b"".join(map(xxh64_digest, shingles)), "<u8")
    blocks = (
        hashes[i : i + 1024, None] * _MINHASH_MULTIPLIERS
        for i in range(0, len(hashes), 1024)
    )
    signature = np.min([block.min(axis=0) for block in blocks], axis=0).reshape(
        BANDS, BAND_HASHES
    )
    return np.frombuffer(
        b"".join(xxh64_digest(band.tobytes()) for band in signature), "<i8"
    ).tolist()


def _word_occurrences(staging: Staging, examples: DataFrame) -> DataFrame:
    """Return each unquoted ``word`` once per near-duplicate cluster and ``toxic`` label."""

    def extract_unquoted_words(data: bytes) -> list[str]:
        lowered = _decode_lowercase(data)
        bounds = [0, *_quote_boundaries(lowered), len(lowered)]
        unquoted = " ".join(
            lowered[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        return list(dict.fromkeys(_WORD.findall(unquoted)))

    spark, text = examples.sparkSession, col("text")
    examples = examples.withColumn("node", xxhash64(text))
    banded = examples.select(
        "node",
        apply_text_udf(spark, _minhash_bands, "array<bigint>", text).alias("bands"),
    )
    buckets = staging.keep(banded).selectExpr("node", "explode(bands) AS tie")
    clusters = staging.keep(
        connected_components(star_edges(buckets).distinct())["node", "component"]
    )
    if fits_broadcast(clusters, MAX_BROADCAST_LABEL_BYTES):
        clusters = broadcast(clusters)
    clustered = examples.join(clusters, "node", "left")
    words = apply_text_udf(spark, extract_unquoted_words, "array<string>", text).alias(
        "words"
    )
    singleton_words, cluster_words = (
        clustered.where(condition)
        .select("component", "toxic", words)
        .selectExpr("component", "toxic", "explode(words) AS word")
        for condition in ("component IS NULL", "component IS NOT NULL")
    )
    return singleton_words.union(cluster_words.distinct())


def _abuse_probabilities(
    text: str, words: list[str], positions: list[int]
) -> Iterator[float]:
    """Yield the abuse probability at each position. Context windows stop at sentence boundaries."""
    starts = [match.start() for match in _WORD.finditer(text)]
    quote_bounds = _quote_boundaries(text)
    breaks = [
        *(bisect(starts, end.start()) for end in _SENTENCE_END.finditer(text)),
        len(words),
    ]
    for pos in positions:
        sentence_idx = bisect(breaks, pos)
        preceding = words[max(breaks[sentence_idx - 1], pos - WINDOW) : pos]
        window = preceding + words[pos : min(breaks[sentence_idx], pos + WINDOW + 1)]
        quoted = bisect(quote_bounds, starts[pos]) % 2
        negated = not NEGATION_WORDS.isdisjoint(preceding[-3:])
        log_odds = (
            BARE
            + QUOTED * quoted
            + REPORTED * (not REPORTING_WORDS.isdisjoint(window))
            + DENIED * negated
            + ADDRESSED
            * (not (quoted or negated or SECOND_PERSON_WORDS.isdisjoint(window)))
        )
        yield 1 / (1 + math.exp(-log_odds))


def _extract_hits(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    spark = docs.sparkSession
    model_bc = spark.sparkContext.broadcast(replace(model))
    hit_fields = "position: int, word: string, term: string, edits: int, weight: double, abuse: double"
    schema = f"n_words int, hits array<struct<{hit_fields}>>"
    result = apply_text_udf(
        spark, lambda data: model_bc.value.read(data), schema, col("text")
    )
    evidence = "aggregate(reading.hits, 0D, (sum, hit) -> sum + hit.weight * hit.abuse) AS evidence"
    return pack(docs, result.alias("reading")).selectExpr("row", "reading.*", evidence)


def _features() -> list[Column]:
    """Return log-scaled evidence and evidence per 100 words, with the word count floored at 25."""
    density = 100 * col("evidence") / greatest("n_words", lit(25))
    return [log1p("evidence"), log1p(density)]


def _learn_terms(vocabulary: DataFrame) -> dict:
    """Select the words and stems that predict toxicity, weighted by their smoothed precision.

    A term must have high precision and be statistically significant given the vocabulary size.
    Rare words in a heavily duplicated toxic text do not qualify, since its duplicates count once.
    """
    vocab_size, n_total, n_toxic = vocabulary.agg(
        F.count("*"), F.sum("uses"), F.sum("toxic_uses")
    ).first()
    if not n_toxic or n_toxic == n_total:
        return {}
    stems = [
        f"if(length(word) > {n}, left(word, {n}) || '{STEM_MARK}', NULL)"
        for n in STEM_LENGTHS
    ]
    term_expr = f"explode(array_compact(array(word, {', '.join(stems)}))) AS term"
    counts = (
        vocabulary.selectExpr("*", term_expr)
        .groupBy("term")
        .agg(
            F.count("*").alias("forms"),
            F.sum("uses").alias("n"),
            F.sum("toxic_uses").alias("t"),
        )
    )
    base_rate = n_toxic / n_total
    log_likelihood_ratio = f"t * ln(t / n / {base_rate}D) + (n - t) * coalesce(ln((1 - t / n) / {1 - base_rate}D), 0)"
    terms = (
        counts.where(f"forms >= {MIN_STEM_FORMS} OR NOT endswith(term, '{STEM_MARK}')")
        .where(
            f"t >= {MIN_PRECISION} * n AND {log_likelihood_ratio} > {math.log(vocab_size)}D"
        )
        .selectExpr("term", "t / (n + 1) AS weight")
    )
    return dict(sorted(terms.collect()))


def _learn_allowlist(vocabulary: DataFrame, model: ToxicityModel) -> frozenset[str]:
    """Return the words that match the lexicon but occur mostly in non-toxic texts."""
    spark = vocabulary.sparkSession
    model_bc = spark.sparkContext.broadcast(model)
    is_match = apply_text_udf(
        spark,
        lambda word: bool(model_bc.value.match(word.decode())),
        "boolean",
        col("word"),
    )
    false_positives = (
        vocabulary.where("2 * toxic_uses < uses")
        .where(is_match)
        .orderBy(desc("uses"), "word")
    )
    return frozenset(
        row.word for row in false_positives.limit(MAX_ALLOWLIST_SIZE).collect()
    )


def _fit_logistic_regression(
    examples: DataFrame, model: ToxicityModel
) -> tuple[float, ...]:
    """Fit logistic regression on binned features, with a weak L2 penalty towards ``model.curve``.

    Both features are log-scaled and rounded to the nearest 0.05, so the histogram stays small.
    """
    bins = [F.round(x * 20) / 20 for x in _features()]
    bin_counts = (
        _extract_hits(examples, model)
        .groupBy(*bins)
        .agg(F.count("*"), F.sum("row.toxic"))
        .collect()
    )
    histogram = np.array(
        [(1, *row) for row in sorted(bin_counts)], dtype=float
    ).reshape(-1, 5)
    x = histogram[:, :3]
    n_texts = histogram[:, 3]
    n_toxic = histogram[:, 4]
    coefs = prior = np.array(model.curve)

    def loss(weights: np.ndarray) -> float:
        logits = x @ weights
        return (
            n_texts @ np.logaddexp(0, logits)
            - n_toxic @ logits
            + np.sum((weights - prior) ** 2) / 2
        )

    for _ in range(50):
        p = (1 + np.tanh(x @ coefs / 2)) / 2
        gradient = x.T @ (n_texts * p - n_toxic) + coefs - prior
        step = np.linalg.solve(
            (x.T * (n_texts * p * (1 - p))) @ x + np.eye(3), gradient
        )
        coefs = min((coefs - step / 2**halvings for halvings in range(20)), key=loss)
    return tuple(coefs.tolist())
