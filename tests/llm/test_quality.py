import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from feedhouse.llm.documents import WORD
from feedhouse.llm.quality import METRICS, score_quality, measure
from feedhouse.llm.weak_supervision import fit_label_model
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_prose
from tests.support.checks import assert_rows


def reference_quality_metrics(text):
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.text("ab \n", max_size=40) | st.text("a😀é#| \t\r\n\x0b\x1c\xa0", max_size=40)
)
def test_metrics_match_reference(text):
    assert measure(text.encode())[:5] == reference_quality_metrics(text)


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = random.Random(0)
    accuracies = [0.97, 0.9, 0.85, 0.75, 0.55]

    def simulate_vote(label, accuracy):
        return 0 if rng.random() < 0.2 else label if rng.random() < accuracy else -label

    true_labels = rng.choices([-1, 1], [0.35, 0.65], k=5000)
    rows = [
        (label, [simulate_vote(label, accuracy) for accuracy in accuracies])
        for label in true_labels
    ]
    votes_df = spark.createDataFrame(rows, "truth int, votes array<int>")
    model = fit_label_model(votes_df, col("votes"), len(accuracies))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.05)
    model_correct = votes_df.where(
        (model.posterior(col("votes")) >= 0.5) == (col("truth") == 1)
    ).count()
    veto_correct = sum((-1 not in votes) == (label == 1) for label, votes in rows)
    majority_correct = sum((sum(votes) >= 0) == (label == 1) for label, votes in rows)
    assert model_correct > majority_correct > veto_correct


def test_base_filter_overrides_votes(spark):
    texts = [
        generate_prose(1, 49),
        generate_prose(2, 50),
        " ".join([generate_prose(3, 60)] * 2),
    ]
    scored_df = score_quality(
        make_documents_df(spark, enumerate(texts)), {"lenient": ("false", "true")}
    )
    assert_rows(
        scored_df.select("doc_id", "base_failed", "kept"),
        [(0, True, False), (1, False, True), (2, True, False)],
    )


def test_score_quality_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    scored_df = score_quality(odd_docs)
    assert_rows(
        scored_df.select("doc_id", *METRICS[:5], "kept"),
        [
            (
                doc_id,
                *(metrics := reference_quality_metrics(text or "")),
                metrics[0] >= 50,
            )
            for doc_id, text, _ in EDGE_CASE_ROWS
        ],
    )
    assert scored_df.where("n_words = 0 AND array_max(votes) > 0").isEmpty()
    assert score_quality(no_docs).isEmpty()
