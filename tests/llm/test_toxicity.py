"""The abusive sentences and invented insults in this module are synthetic test data."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from feedhouse.llm.lexicon import Lexicon, allowed_edits
from feedhouse.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    edit_distance,
    generate_prose,
)
from tests.support.checks import assert_rows


def collect_toxicity_scores(spark, model, *texts):
    return (
        score_toxicity(make_documents_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.sets(st.text("ab", min_size=1, max_size=11)),
    st.lists(st.text("abé", max_size=12)),
)
def test_lexicon_matches_nearest_term_by_edit_distance(terms, words):
    lexicon = Lexicon(terms)
    for word in [*words, *(term[1:] + "a" for term in terms)]:
        distances = [(edit_distance(word, term), term) for term in terms]
        candidates = [
            (edits, term) for edits, term in distances if edits <= allowed_edits(term)
        ]
        ranked = sorted(
            candidates, key=lambda match: (match[0], -len(match[1]), match[1])
        )
        assert lexicon.match(word) == next(iter(ranked), None)


def test_stems_require_exact_prefix_match():
    lexicon = Lexicon(["grub-", "grubworm"])
    matches = [
        lexicon.match(word)
        for word in ("grub", "grubbiest", "grab", "agrub", "grabworm")
    ]
    assert matches == [(0, "grub-"), (0, "grub-"), None, None, (1, "grubworm")]


def test_flags_misspelled_abuse_but_not_quotations(spark):
    abusive = [
        "You stupid idiot.",
        "you stuupid idoot",
        "Such a M0R0N, an id!ot and an imb*cile",
    ]
    harmless = [
        'The post said "you stupid idiot", and was removed.',
        "> you stupid idiot\nPlease keep it civil.",
        "The word idiot comes from Greek.",
        "You are not stupid.",
        "A fine day for a walk.",
    ]
    scored = collect_toxicity_scores(spark, ToxicityModel(), *abusive, *harmless)
    assert [row.toxic for row in scored] == [True] * len(abusive) + [False] * len(
        harmless
    )
    hits = [hit[:4] for hit in scored[1].hits]
    assert hits == [(1, "stuupid", "stupid", 1), (2, "idoot", "idiot", 1)]


def test_quotation_marks_are_paired_across_entire_line(spark):
    long_line = f"{generate_prose(1, 300, per_line=300)} Stupid idiot moron."
    quoted = [
        f"{opening}{long_line}{closing}"
        for opening, closing in ('""', "“”", "„“", "«»")
    ]
    quoted += [
        f'"" and "{long_line}"',
        f'{"«" * 200_000} "{long_line}"',
        f"« open\n«{long_line}»",
    ]
    unquoted = [
        f'"{long_line}\n"',
        f'"{generate_prose(2, 300, per_line=300)}" Stupid idiot moron. "Fine"',
    ]
    scored = collect_toxicity_scores(spark, ToxicityModel(), *quoted, *unquoted)
    abuse_scores = [[round(hit.abuse, 2) for hit in row.hits] for row in scored]
    assert abuse_scores == [[0.27] * 3] * len(quoted) + [[0.88] * 3] * len(unquoted)


def test_fit_learns_terms_stems_and_harmless_words(spark):
    insults = [
        "snorkwit",
        "blathog",
        *(f"grux{suffix}" for suffix in "al en ix or ut ys".split()),
    ]
    rows, labels = [], [(0, None), (1, 7), (None, 1)]
    for doc_id in range(400):
        is_toxic = doc_id % 8 == 0
        injected_words = (
            [insults[doc_id // 8 % 2], insults[2 + doc_id // 8 % 6]]
            if is_toxic
            else ["idiom"]
        )
        rows.append((doc_id, " ".join([generate_prose(doc_id, 60), *injected_words])))
        labels.append((doc_id, int(is_toxic)))
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = fit_toxicity(make_documents_df(spark, [*rows, (400, None)]), labels_df)
    assert {"snorkwit", "blathog", "grux-"} <= set(
        model.terms
    ) and "idiom" in model.harmless
    suffixes = ["snorkwitt blatthog", "gruxing gruxed", "idiom idiom idiom", ""]
    scored = collect_toxicity_scores(
        spark, model, *(f"{generate_prose(999, 60)} {suffix}" for suffix in suffixes)
    )
    assert [row.toxic for row in scored] == [True, True, False, False]


def test_fit_learns_weaker_cooccurring_term_but_not_words_from_near_duplicates(spark):
    strong_terms = "snorkwit blathog gruxal"
    toxic_texts = [
        f"{generate_prose(n, 60)} {strong_terms} {'plonkert' * (n < 15)}"
        for n in range(40)
    ]
    toxic_texts += [
        f"{generate_prose(500, 150)} lighthouse snorkwit {generate_prose(n, 2)}"
        for n in range(30)
    ]
    texts = [*toxic_texts, *(generate_prose(n, 60) for n in range(40, 400))]
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))]
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = fit_toxicity(
        make_documents_df(spark, enumerate(texts)), labels_df, seed_terms=[]
    )
    assert set(model.terms) == {*strong_terms.split(), "plonkert"}
    scored = collect_toxicity_scores(
        spark, model, "What a plonkert.", "What a lighthouse."
    )
    assert [len(row.hits) for row in scored] == [1, 0]


def test_scores_and_retains_edge_case_rows(spark, odd_docs, no_docs):
    empty_labels_df = spark.createDataFrame([], "doc_id long, toxic int")
    assert fit_toxicity(no_docs, empty_labels_df) == ToxicityModel()
    model = fit_toxicity(odd_docs, odd_docs.select("doc_id", lit(0).alias("toxic")))
    (score,) = {row.score for row in score_toxicity(odd_docs, model).collect()}
    assert 0 < score < 0.5
    filtered_df = drop_toxic(odd_docs, model)
    assert_rows(
        filtered_df["doc_id", "text", "source", "toxic"],
        [(*row, "mine") for row in EDGE_CASE_ROWS],
    )
    assert drop_toxic(no_docs, model).isEmpty()
