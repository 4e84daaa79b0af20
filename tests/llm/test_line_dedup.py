import random
from itertools import combinations

import pytest
from pyspark.sql.functions import least, levenshtein, lit, size

from feedhouse.llm import edit_join
from feedhouse.llm.documents import workspace
from feedhouse.llm.edit_join import banded_distance, find_similar_lines, with_probe_keys
from feedhouse.llm.line_dedup import dedup_lines
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, edit_distance
from tests.support.checks import assert_rows, get_final_plan


def apply_random_edits(rng, text, num_edits, alphabet="ab😀 "):
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


def generate_near_duplicates(seed, lengths, cluster_size):
    rng = random.Random(seed)
    bases = ["".join(rng.choices("abc😀", k=length)) for length in lengths]
    return [
        apply_random_edits(rng, base, rng.randint(0, 3))
        for base in bases
        for _ in range(cluster_size)
    ]


def find_pairs_within_edit_distance(lines, max_edits):
    pairs = combinations(enumerate(lines), 2)
    candidates = (
        (i, j, edit_distance(a, b))
        for (i, a), (j, b) in pairs
        if abs(len(a) - len(b)) <= max_edits
    )
    return [pair for pair in candidates if pair[2] <= max_edits]


@pytest.mark.parametrize("band", [0, 1, 2, 5, 30])
def test_banded_distance_is_exact_within_band(spark, band):
    rng = random.Random(band)
    texts = [
        "".join(rng.choices("ab😀", k=rng.randint(0, max_length)))
        for max_length in [6, 90] * 400
    ]
    pairs = [
        (text, apply_random_edits(rng, text, rng.randint(0, 2 * band + 2)))
        for text in texts
    ]
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    result_df = pairs_df.withColumn("d", banded_distance("a", "b", band))
    cap = lit(band + 1)
    assert result_df.where(
        least("d", cap) != least(levenshtein("a", "b"), cap)
    ).isEmpty()


@pytest.mark.parametrize("max_edits", [1, 3])
def test_edit_join_finds_all_pairs_within_max_edits(spark, max_edits):
    lines = sorted(
        set(generate_near_duplicates(max_edits, [0, 3, 8, 31, 33, 40, 64, 80], 14))
    )
    with workspace(spark) as staging:
        lines_df = spark.createDataFrame(
            list(enumerate(lines)), "line_id int, line string"
        ).coalesce(2)
        assert_rows(
            find_similar_lines(staging, lines_df, max_edits),
            find_pairs_within_edit_distance(lines, max_edits),
        )


@pytest.mark.parametrize("max_edits", [1, 2, 4])
def test_similar_lines_share_probe_key_regardless_of_multibyte_characters(
    spark, max_edits
):
    rng = random.Random(max_edits)
    alphabets = ["abcdef", "abcdé", "aé語😀"] * 700
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(0, 120))) for alphabet in alphabets
    ]
    pairs = [
        (text, apply_random_edits(rng, text, max_edits, "aé語😀")) for text in texts
    ]
    lines = [(line, len(line)) for pair in pairs for line in pair]
    keyed_df = with_probe_keys(
        spark.createDataFrame(lines, "line string, length int"), max_edits
    )
    keys_by_line = {row.line: set(row["keys"]) for row in keyed_df.collect()}
    assert [
        pair
        for pair in pairs
        if keys_by_line[pair[0]].isdisjoint(keys_by_line[pair[1]])
    ] == []


def test_oversized_buckets_are_split_without_losing_pairs(spark, monkeypatch):
    rng, trim_calls = random.Random(0), []
    fields = {
        apply_random_edits(rng, field, 1)
        for field in generate_near_duplicates(0, [12] * 30, 4)
    }
    templated = [
        f"Posted by {field} in the forum, all rights reserved"
        for field in sorted(fields)
    ]
    lines = sorted(
        {*templated, *(apply_random_edits(rng, line, 2) for line in templated[::10])}
    )
    original_trim = edit_join._without_shared_ends
    monkeypatch.setattr(
        edit_join,
        "_without_shared_ends",
        lambda *args: trim_calls.append(1) or original_trim(*args),
    )
    with workspace(spark) as staging:
        lines_df = spark.createDataFrame(
            list(enumerate(lines)), "line_id int, line string"
        ).coalesce(2)
        assert_rows(
            find_similar_lines(staging, lines_df, 2, crowd=40),
            find_pairs_within_edit_distance(lines, 2),
        )
    assert len(trim_calls) > 1


def test_removes_near_duplicates_of_earlier_lines(spark):
    lines = [
        *generate_near_duplicates(7, [5, 19, 21, 47, 48, 60], 12),
        "",
        "",
        " \t",
        " \t",
    ]
    random.Random(7).shuffle(lines)

    def is_duplicate(line, earlier):
        is_similar = (
            min(len(line), len(earlier)) >= 20 and edit_distance(line, earlier) <= 2
        )
        return bool(line.strip()) and (line == earlier or is_similar)

    keep_mask = [
        not any(is_duplicate(line, earlier) for earlier in lines[:i])
        for i, line in enumerate(lines)
    ]
    starts = range(0, len(lines), 4)
    deduped_df = dedup_lines(
        make_documents_df(
            spark, [(start, "\n".join(lines[start : start + 4])) for start in starts]
        )
    )
    assert "Python" not in get_final_plan(deduped_df)
    rows = deduped_df.collect()
    assert {row.doc_id: row.text for row in rows} == {
        start: "\n".join(lines[i] for i in range(start, start + 4) if keep_mask[i])
        for start in starts
    }
    for row in rows:
        for removed in row.removed:
            index = row.doc_id + removed.line_no
            origin_index = removed.origin_id + removed.origin_line_no
            assert (
                origin_index < index
                and edit_distance(lines[index], lines[origin_index]) == removed.edits
            )


def test_dedup_lines_retains_all_edge_case_rows(odd_docs, no_docs):
    assert_rows(
        dedup_lines(odd_docs).select("doc_id", "text", "lines", size("removed")),
        [
            (8, "", "mine", 5),
            *((i, text, "mine", 0) for i, text, _ in EDGE_CASE_ROWS if i != 8),
        ],
    )
    assert dedup_lines(no_docs).isEmpty()
