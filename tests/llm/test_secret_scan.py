"""All credentials in this module are fake test data."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from feedhouse.llm.secret_scan import find_candidates, scan_secrets
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, with_clashing_columns
from tests.support.checks import assert_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
FRAGMENTS = [
    "Secret",
    "ſecret",
    "token",
    "API_KEY",
    *'=: "',
    "AKIA",
    "Q7R2M9XW",
    "0123abcd",
    "é😀\n",
]


def reference_spans(text, full_match=False):
    spans = sorted(
        (match.start(0 if full_match else group), rule_index, kind, match.end(group))
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    return [(kind, start, end) for start, _, kind, end in spans]


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_base_rule_candidates_match_reference(text):
    candidates = sorted(find_candidates(text.encode()))
    assert [
        (kind, start, end) for start, _, end, kind, *_ in candidates
    ] == reference_spans(text)


def test_candidates_shared_across_owners_are_classified_as_examples(spark):
    example_key = "AKIA" + "Q7R2M9XW4T1B6ZKD"
    live_key = "AKIA" + "H3N8V5C0J2L7P4YS"
    example_token = "ghp_" + "k3Jd8Qm1Zx7Lp0Vb5Nc2Rt9"
    live_token = "ghp_" + "Wy6Hs4Fg1Ua8Eo3Ik7Mq2Tz"
    rows = [
        *(
            (doc_id, f"{example_key} {example_token}", owner)
            for doc_id, owner in enumerate(["a", "b", None])
        ),
        *((doc_id, f"😀 {live_key} {live_token}", "a") for doc_id in range(10, 70)),
        (10, f"😀 {live_key} {live_token}", "a"),
        (70, "password = changeme, at db://app:changeme@host", "b"),
        (71, "db://app:t7Kq2mZx9@host", "b"),
    ]
    findings_by_doc = {
        row.doc_id: [
            (f.kind, f.start, f.repositories, f.owners, f.verdict) for f in row.findings
        ]
        for row in scan_secrets(make_documents_df(spark, rows)).collect()
    }
    assert findings_by_doc[2] == [("access", 0, 3, 3, "example")]
    assert findings_by_doc[10] == [
        ("access", 2, 60, 1, "live"),
        ("vendor", 23, 60, 1, "live"),
    ]
    assert findings_by_doc[70] == [("assign", 11, 1, 1, "placeholder")]
    assert findings_by_doc[71] == [("url_password", 9, 1, 1, "live")]


def test_scans_full_text_of_edge_case_rows(spark, no_docs):
    rows = [
        (doc_id, text and f"{text} token=x7Kq2mZ", source)
        for doc_id, text, source in EDGE_CASE_ROWS
    ]
    findings_df = scan_secrets(with_clashing_columns(make_documents_df(spark, rows)))
    assert_rows(
        findings_df.selectExpr("doc_id", "size(findings)", "get(findings, 0).end"),
        [
            (doc_id, 1, len(text)) if text else (doc_id, 0, None)
            for doc_id, text, _ in rows
        ],
    )
    assert scan_secrets(no_docs).isEmpty()
