import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest
from feedhouse.llm.documents import WORD, workspace
from feedhouse.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    near_duplicate_groups,
    spanning_edges,
)
from tests.llm.corpora import EDGE_CASE_ROWS
from tests.support.checks import assert_rows


def reference_simhash(text):
    words = re.findall(
        WORD, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def find_pairs_within_hamming_distance(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def expected_groups(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = reference_connected_components(
        fingerprints, find_pairs_within_hamming_distance(fingerprints, 2)
    )
    for doc_id, fingerprint in doc_fingerprints:
        ids = [
            other_id
            for other_id, other_fingerprint in doc_fingerprints
            if other_fingerprint in components[fingerprint]
        ]
        yield doc_id, f"{fingerprint:016x}", min(set(ids) - {None}, default=None), len(
            ids
        )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_radius(radius):
    masks = covering_masks(radius)
    for bits in combinations(range(64), radius):
        assert any(mask & sum(1 << bit for bit in bits) == 0 for mask in masks)
    assert min((mask % 2**64).bit_count() for mask in masks) >= 32


@pytest.mark.parametrize(
    ("radius", "crowd"), [(2, 1000), (2, 4), (1, 1), (2, 1), (3, 1)]
)
def test_spanning_edges_preserve_connected_components(spark, radius, crowd):
    rng, fingerprints = random.Random(radius), set()
    for centre in (0, -1, rng.getrandbits(63)):
        bits = [-(2**63), *(1 << bit for bit in rng.sample(range(63), 13))]
        fingerprints |= {
            centre ^ sum(rng.sample(bits, rng.randint(0, 7))) for _ in range(70)
        }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    ).coalesce(2)
    with workspace(spark) as staging:
        edges = spanning_edges(staging, fingerprints_df, radius, crowd).collect()
    assert all(find_pairs_within_hamming_distance(edge, radius) for edge in edges)
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, find_pairs_within_hamming_distance(fingerprints, radius)
    )


def test_groups_edge_case_rows(odd_docs, no_docs):
    assert_rows(
        near_duplicate_groups(odd_docs),
        expected_groups(row[:2] for row in EDGE_CASE_ROWS),
    )
    assert near_duplicate_groups(no_docs).isEmpty()


def test_deduplication_keeps_one_row_per_group(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    duplicates = {
        (None, None, None),
        *(row for row in EDGE_CASE_ROWS if row[0] in (4, 5, 8)),
    }
    assert_rows(
        deduplicated_df.select("doc_id", "text", "source"),
        set(EDGE_CASE_ROWS) - duplicates,
    )
