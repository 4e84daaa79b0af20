import random
from itertools import combinations

from pyspark.sql.functions import col, lit

from feedhouse.llm import fingerprints
from feedhouse.llm.fingerprints import (
    add_fingerprints,
    difference,
    digest,
    fingerprint_similarity,
)
from tests.llm.corpora import EDGE_CASE_ROWS, generate_prose
from tests.support.checks import assert_rows


def reference_counts(data):
    counts, padded = [0] * 128, bytes(4) + data
    for pos in range(4, len(padded)):
        for salt, (first, second) in enumerate(combinations(range(1, 5), 2), start=1):
            triplet = bytes(
                [salt, padded[pos], padded[pos - first], padded[pos - second]]
            )
            hashed = int.from_bytes(triplet, "big") * 0x9E3779B1 % 2**32
            counts[(hashed ^ hashed >> 15) * 0x85EBCA77 % 2**32 >> 25] += 1
    return counts


def extract_bucket_codes(fingerprint):
    return [int(fingerprint[6:], 16) >> shift & 3 for shift in range(254, -1, -2)]


def reference_distance(a, b):
    deltas = [
        abs(int(a[i:j], 16) - int(b[i:j], 16)) for i, j in ((2, 4), (4, 5), (5, 6))
    ]
    header_distance = (a[:2] != b[:2]) + sum(
        delta and 1 + 12 * (delta - 1) for delta in deltas
    )
    body_distance = sum(
        (0, 1, 2, 6)[abs(x - y)]
        for x, y in zip(extract_bucket_codes(a), extract_bucket_codes(b))
    )
    return min(300, header_distance + body_distance)


def test_digest_encodes_triplet_count_quartiles(monkeypatch):
    monkeypatch.setattr(fingerprints, "_BYTES_AT_ONCE", 100)
    for data in (
        b"",
        b"a",
        "é😀".encode(),
        b"a" * 300,
        generate_prose(1, 400).encode(),
    ):
        counts = reference_counts(data)
        assert fingerprints.bucket_counts(data).tolist() == counts
        quartiles = [sorted(counts)[rank] for rank in (31, 63, 95)]
        assert extract_bucket_codes(digest(data)) == [
            sum(n > q for q in quartiles) for n in counts
        ]


def test_difference_matches_reference(spark):
    rng = random.Random(0)
    digests = [
        digest(generate_prose(n % 5, rng.randint(0, 300)).encode()) for n in range(30)
    ]
    pairs = [(a, b) for a in [*digests, "f" * 70] for b in digests]
    pairs_df = spark.createDataFrame([*pairs, (None, digests[0])], "a string, b string")
    assert_rows(
        pairs_df.withColumn("difference", difference(col("a"), col("b"))),
        [
            *((a, b, reference_distance(a, b)) for a, b in pairs),
            (None, digests[0], None),
        ],
    )


def test_similarity_decreases_with_more_edits(spark):
    text = generate_prose(1, 600)
    other_text = generate_prose(2, 600)
    variants = [
        text[: len(text) - num_chars] + other_text[:num_chars]
        for num_chars in (0, 100, 1200, len(text))
    ]
    digests_df = spark.createDataFrame(
        [(digest(variant.encode()),) for variant in variants], "b string"
    )
    similarity_df = digests_df.select(
        fingerprint_similarity(lit(digest(text.encode())), col("b"))
    )
    identical, small_edit, large_edit, rewritten = (
        value for (value,) in similarity_df.collect()
    )
    assert 1 == identical > small_edit > large_edit > rewritten >= 0


def test_add_fingerprints_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert digest(b"") == "0" * 70
    assert_rows(
        add_fingerprints(odd_docs).select("doc_id", "fingerprint", "row"),
        [
            (doc_id, digest((text or "").encode()), "mine")
            for doc_id, text, _ in EDGE_CASE_ROWS
        ],
    )
    assert add_fingerprints(no_docs).isEmpty()
