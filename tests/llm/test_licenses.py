import random
import re
import textwrap
from itertools import combinations_with_replacement

import pytest
from feedhouse.llm.license_templates import LICENSE_TEXTS
from feedhouse.llm.licenses import scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_prose,
    with_clashing_columns,
)
from tests.support.checks import assert_rows


def dice(a, b):
    bigrams_a, bigrams_b = (
        set(zip(words, words[1:])) for words in (a.split(), b.split())
    )
    return 2 * len(bigrams_a & bigrams_b) / max(len(bigrams_a) + len(bigrams_b), 1)


def find_additional_license_spans(text, templates, min_dice):
    """Yield the best disjoint multiline spans whose license no enclosing passage matches."""

    def match_template(passage):
        def mismatch_cost(template):
            a, b = (
                set(zip(words, words[1:]))
                for words in (passage.split(), template.split())
            )
            return len(a ^ b) - len(a & b)

        neg_dice, name, cost = min(
            (-dice(passage, t), name, mismatch_cost(t)) for name, t in templates
        )
        return (name if -neg_dice >= min_dice else None), cost

    lines = text.split("\n")
    spans = combinations_with_replacement(
        [i for i, line in enumerate(lines) if line], 2
    )
    span_texts = {(a, b): "\n".join(lines[a : b + 1]) for a, b in spans}
    covered_lines = set()
    for a, b in sorted(
        span_texts,
        key=lambda span: (match_template(span_texts[span])[1], span[1] - span[0], span),
    ):
        name, _ = match_template(span_texts[a, b])
        if name and covered_lines.isdisjoint(range(a, b + 1)):
            covered_lines.update(range(a, b + 1))
            enclosing = [
                passage
                for (x, y), passage in span_texts.items()
                if x <= a <= b <= y and "\n\n" not in passage
            ]
            paragraph = max(enclosing, key=len, default="")
            if a < b and name not in (
                match_template(paragraph)[0],
                match_template(text)[0],
            ):
                yield span_texts[a, b]


@pytest.mark.parametrize("min_dice", [0.5, 0.8])
def test_size_pruning_preserves_all_matches(spark, min_dice):
    rng = random.Random(0)

    def random_text():
        return " ".join(rng.choices("abcd", k=rng.randint(0, 12)))

    templates = [(f"L{i}", random_text()) for i in range(20)]
    texts = [
        "\n".join(random_text() for _ in range(rng.randint(1, 4))) for _ in range(200)
    ]

    def find_best_match(text):
        passages = [*text.split("\n"), *re.split("\n\n+", text), text]
        passages += find_additional_license_spans(text, templates, min_dice)
        neg_dice, name = min(
            (-dice(p, t), name) for p in passages for name, t in templates
        )
        return (name, -neg_dice) if -neg_dice >= min_dice else (None, None)

    result_df = scan_licenses(
        make_documents_df(spark, enumerate(texts)), templates, min_dice
    )
    assert_rows(
        result_df.drop("matches"),
        [(doc_id, *find_best_match(text)) for doc_id, text in enumerate(texts)],
    )


def test_detects_licenses_regardless_of_formatting(spark):
    license_comment = textwrap.indent(
        textwrap.fill(LICENSE_TEXTS["GPL-2.0"].upper(), 40), "# "
    )
    cases = [
        (
            "MIT",
            "text",
            f"Copyright (c) 2020 A. Person\n\n{LICENSE_TEXTS['MIT'].replace(', ', ',\n\n')}",
        ),
        (
            "BSD-3-Clause",
            "paragraph",
            f"{generate_prose(1, 900)}\n\n{LICENSE_TEXTS['BSD-3-Clause']}",
        ),
        (
            "GPL-2.0",
            "paragraph",
            f"#!/bin/sh\n#\n{license_comment}\n#\n{generate_prose(2, 200)}",
        ),
        (
            "Apache-2.0",
            "line",
            f"{generate_prose(3, 50)}\r\nLicenced under the Apache Licence version 2.0",
        ),
        (
            "MIT",
            "sentence",
            f"{generate_prose(4, 20)} Released under the MIT License. {generate_prose(5, 20)}",
        ),
        (
            "CC-BY-NC-4.0",
            "sentence",
            "Home | About us | Licensed under CC BY-NC 4.0 | Contact",
        ),
        (
            "LicenseRef-All-Rights-Reserved",
            "sentence",
            "© 2020 A. Person. All rights reserved.",
        ),
        (None, None, "She drove under the bridge without a license."),
    ]
    result_df = scan_licenses(
        make_documents_df(spark, enumerate(text for *_, text in cases))
    )
    assert_rows(
        result_df.selectExpr("doc_id", "license", "get(matches, 0).scope"),
        [(doc_id, name, scope) for doc_id, (name, scope, _) in enumerate(cases)],
    )


def test_detects_license_spanning_paragraphs_or_lines_in_long_text(spark):
    bsd2, bsd3 = (
        re.sub(r"\n(?=\d\.)", "\n\n", LICENSE_TEXTS[f"BSD-{n}-Clause"]) for n in (2, 3)
    )
    cases = [
        (f"\n{bsd2}\n", [("BSD-2-Clause", 37)]),
        (f"\n{bsd3}\n", [("BSD-3-Clause", 37)]),
        (bsd3, [("BSD-3-Clause", 36)]),
        (
            bsd3.replace("the copyright holder nor", "the project nor"),
            [("BSD-3-Clause", 36)],
        ),
        (
            f"Released under\nthe MIT\nLicense.\n{bsd2}",
            [("BSD-2-Clause", 39), ("MIT", 36)],
        ),
        (bsd2.replace("\n\n", f"\n{generate_prose(3, 400)}\n"), []),
    ]
    texts = (
        f"{generate_prose(1, 900)}\n{snippet}\n{generate_prose(2, 900)}"
        for snippet, _ in cases
    )
    results = (
        scan_licenses(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [[(m.license, m.number) for m in row.matches] for row in results] == [
        m for _, m in cases
    ]
    assert [row.dice for row in results[:3]] == [1, 1, 1]
    assert {m.scope for row in results for m in row.matches} == {"run"}


def test_scan_licenses_handles_edge_cases_ties_and_empty_input(spark, no_docs):
    tied_text = "Released under the MIT License.\nReleased under the ISC License."
    rows = [(1, tied_text, "a"), (1, tied_text, "a"), (None, tied_text, None)]
    result_df = scan_licenses(
        with_clashing_columns(make_documents_df(spark, [*EDGE_CASE_ROWS, *rows]))
    )
    assert_rows(
        result_df.selectExpr("doc_id", "license", "dice", "size(matches)"),
        [
            *((row[0], None, None, 0) for row in EDGE_CASE_ROWS),
            *((row[0], "ISC", 1, 2) for row in rows),
        ],
    )
    assert scan_licenses(no_docs).isEmpty()
