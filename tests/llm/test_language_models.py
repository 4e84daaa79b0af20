import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from feedhouse.llm import context_tree
from feedhouse.llm.context_tree import score_texts
from feedhouse.llm.unigrams import score_unigrams
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df


def iter_bit_contexts(text, depth):
    """Yield (tree key, context, bit) per bit. The tree key is the preceding bits of the same byte."""
    data = b"\xff" * depth + (text or "").encode().lower() + b"\xff"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        yield from (
            (bits[:i], data[pos - depth : pos][::-1], int(bits[i])) for i in range(8)
        )


def ctw_log_probability(observations, level, depth):
    """Run the textbook CTW recursion over (context, bit) pairs, updating the estimator per bit."""
    counts = [0, 0]
    node_log_prob = 0.0
    children = defaultdict(list)
    for context, bit in observations:
        node_log_prob += math.log((counts[bit] + 0.5) / (sum(counts) + 1))
        counts[bit] += 1
        children[context[level : level + 1]].append((context, bit))
    if level == depth:
        return node_log_prob
    split_log_prob = sum(
        ctw_log_probability(child, level + 1, depth) for child in children.values()
    )
    return max(node_log_prob, split_log_prob) + math.log(
        (1 + math.exp(-abs(node_log_prob - split_log_prob))) / 2
    )


def reference_ctw_score(text, training_texts, depth):
    trees = defaultdict(list)
    for tree_key, context, bit in (
        entry for sample in training_texts for entry in iter_bit_contexts(sample, depth)
    ):
        trees[tree_key].append((context, bit))
    return sum(
        ctw_log_probability([*trees[tree_key], (context, bit)], 0, depth)
        - ctw_log_probability(trees[tree_key], 0, depth)
        for tree_key, context, bit in iter_bit_contexts(text, depth)
    ) / math.log(10)


def reference_unigram_scores(rows, is_training):
    tokenized = [
        (doc_id, [*(text or "").encode().lower().split(), None])
        for doc_id, text in rows
    ]
    counts = Counter(
        token for doc_id, tokens in tokenized if is_training(doc_id) for token in tokens
    )
    total = counts.total()
    smoothed_total = total + 0.1 * (len(counts) + 1)
    for doc_id, tokens in tokenized:
        score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        yield doc_id, len(tokens), sum(
            token in counts for token in tokens
        ), total, score


def assert_close(actual_df, expected):
    def sort_rows(rows):
        return sorted((str(doc_id), values) for doc_id, *values in rows)

    approx_rows = [
        (doc_id, pytest.approx(values, rel=1e-9))
        for doc_id, values in sort_rows(expected)
    ]
    assert sort_rows(actual_df.collect()) == approx_rows


@pytest.mark.parametrize(("depth", "broadcast_bytes"), [(4, 2000), (1, 0)])
def test_ctw_scores_match_reference(spark, depth, broadcast_bytes):
    training_texts = [
        "abab abab abab",
        "the cat, the hat",
        "the cat, the hat",
        "",
        "aaaaaaaaaaab é",
    ]
    texts = [*training_texts, "The bat", "zq😀", None]
    docs_df = make_documents_df(spark, enumerate(texts))
    scored_df = score_texts(docs_df, col("doc_id") < 5, depth, broadcast_bytes)
    expected = [
        (len((text or "").encode()), reference_ctw_score(text, training_texts, depth))
        for text in texts
    ]
    assert_close(
        scored_df,
        [
            (i, n, score, -score * math.log2(10) / (n + 1))
            for i, (n, score) in enumerate(expected)
        ],
    )


@pytest.mark.parametrize("depth", [0, 3, 6])
def test_ngrams_are_independent_of_chunk_boundaries(monkeypatch, depth):
    monkeypatch.setattr(context_tree, "_GRAMS_AT_ONCE", 5)
    texts = [b"", b"Hello, wide world", b"", b"", b"x"]
    actual = [
        pair
        for chunk in context_tree._extract_ngrams(texts, depth)
        for pair in zip(*chunk)
    ]
    assert actual == [
        (
            int.from_bytes(
                (b"\xff" * depth + text.lower() + b"\xff")[pos : pos + depth + 1]
            ),
            text_index,
        )
        for text_index, text in enumerate(texts)
        for pos in range(len(text) + 1)
    ]


def test_untrained_model_scores_edge_cases_at_eight_bits_per_byte(odd_docs):
    scored_df = score_texts(odd_docs, lit(None).cast("boolean"), depth=1)
    assert_close(
        scored_df.drop("score"),
        [(doc_id, len((text or "").encode()), 8) for doc_id, text, _ in EDGE_CASE_ROWS],
    )


def test_edge_case_unigram_scores_are_independent_of_broadcast_limit(odd_docs):
    scored_df = score_unigrams(odd_docs, col("doc_id") < 9, broadcast_bytes=20_000)
    rows = [row[:2] for row in EDGE_CASE_ROWS]
    assert_close(
        scored_df,
        reference_unigram_scores(
            rows, lambda doc_id: doc_id is not None and doc_id < 9
        ),
    )


def test_empty_input_returns_no_scores(no_docs):
    assert score_texts(no_docs, lit(True)).isEmpty()
    assert score_unigrams(no_docs, lit(True)).isEmpty()
