"""Test generic operators against brute-force results, including large-data code paths."""

from collections import Counter
from itertools import permutations
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, collect_list, expr, lit

from feedhouse.functions.names import (
    normalize_name,
    add_timestamp_suffix,
    strip_timestamp_suffix,
)
from feedhouse.operators.components import connected_components
from feedhouse.operators.cooccurrence import top_cooccurring
from feedhouse.operators.duplicates import list_duplicates, rank_duplicates
from feedhouse.operators.hierarchy import resolve_roots, build_ancestor_paths
from feedhouse.operators.joins import salted_join
from feedhouse.operators.merge import insert_new, update_matched, upsert
from feedhouse.operators.ordering import with_ordered_group_stats, build_slice_id_expr
from tests.support.checks import NO_BROADCAST, assert_rows, collect_rows, settings


def make_df(spark, columns: str, rows):
    return spark.createDataFrame(
        pa.table(dict(zip(columns.split(), map(list, zip(*rows)))))
    )


@pytest.fixture(scope="module")
def events():
    """Return (group, time, id, mark) rows skewed toward one group and one time value."""
    rng = Random(1)
    return [
        (
            rng.choice(["hot", "hot", "hot", None, f"g{rng.randrange(60)}"]),
            rng.choice([5, 5, 5, None, rng.randrange(10)]),
            event_id,
            rng.choice([event_id, *[None] * 25]),
        )
        for event_id in rng.sample(range(-900, 900), 600)
    ]


@pytest.mark.parametrize("rows_per_slice", [3, 40, 10**9])
def test_ordered_group_stats_match_brute_force(spark, events, rows_per_slice):
    df = make_df(spark, "g t id m", events)
    slice_id_expr = build_slice_id_expr(df, ["t", "id"], rows_per_slice)
    assert (slice_id_expr is None) == (rows_per_slice > len(events))
    expected = []
    for group in {event[0] for event in events}:
        group_events = [event for event in events if event[0] == group]
        group_events.sort(key=lambda event: (event[1] is not None, event[1], event[2]))
        marks = [mark for *_, mark in group_events if mark is not None] or [None]
        latest = None
        for position, event in enumerate(group_events, 1):
            prior = latest
            latest = latest if event[3] is None else event[3]
            expected.append(
                (
                    event[2],
                    position,
                    len(group_events),
                    marks[0],
                    prior,
                    latest,
                    marks[-1],
                )
            )
    stats_df = with_ordered_group_stats(
        df, ["g"], ["t", "id"], col("m"), rows_per_slice
    )
    columns = "id position group_size first_mark prior_mark latest_mark final_mark"
    assert_rows(stats_df.select(columns.split()), expected)


def test_slicing_splits_skewed_group_with_equal_timestamps(spark, events):
    timestamp = expr("TIMESTAMP_NTZ '2024-03-10 02:30:00.123456'")
    df = make_df(spark, "g t id m", events).withColumn("t", timestamp)
    slice_sizes_df = df.groupBy("g", build_slice_id_expr(df, ["t", "id"], 10)).count()
    assert max(size for *_, size in collect_rows(slice_sizes_df)) < len(events) / 10


def test_duplicate_detection_is_independent_of_slice_size(spark, events):
    df = make_df(spark, "g t id m", events)
    assert_rows(
        list_duplicates(df, "g", "id", 20), collect_rows(list_duplicates(df, "g", "id"))
    )
    assert_rows(
        rank_duplicates(df, ["g"], ["id"], "id", 20),
        collect_rows(rank_duplicates(df, ["g"], ["id"], "id")),
    )


@pytest.mark.parametrize("config", [{}, NO_BROADCAST], ids=["small", "large"])
def test_update_insert_and_upsert(spark, config):
    target_df = make_df(spark, "id v w", [(1, "a", 1), (2, "b", 2), (3, "c", 3)])
    changes_df = make_df(spark, "v id", [("B", 2), (None, 3), ("d", 4)])
    updated = [(1, "a", 1), (2, "B", 2), (3, None, 3)]
    inserted = [(4, "d", None)]
    with settings(spark, config):
        assert_rows(update_matched(target_df, changes_df, ["id"]), updated)
        assert_rows(
            insert_new(target_df, changes_df, ["id"]),
            collect_rows(target_df) + inserted,
        )
        assert_rows(
            upsert(upsert(target_df, changes_df, ["id"]), changes_df, ["id"]),
            updated + inserted,
        )
        assert_rows(
            upsert(target_df, changes_df, ["id"], only_if={"v": "old.w = 2"}),
            [(1, "a", 1), (2, "B", 2), (3, "c", 3), *inserted],
        )
        with pytest.raises(ValueError, match="lacks"):
            upsert(changes_df, target_df, ["id"])


def test_salted_join_matches_unsalted_join(spark):
    df = spark.range(200).selectExpr("id", "id % 3 AS k")
    lookup_df = spark.range(2).selectExpr("id AS k", "-id AS v")
    with settings(spark, NO_BROADCAST):
        assert_rows(
            salted_join(df, lookup_df, "k", "id"), collect_rows(df.join(lookup_df, "k"))
        )


def test_hierarchy_traversal_has_no_depth_limit(spark):
    chain_df = spark.range(1200).selectExpr("id", "if(id = 0, 299, id - 1) AS parent")
    expected = [
        (node, "on_cycle" if node < 300 else "below_cycle", 0, max(node + 1, 300))
        for node in range(1200)
    ]
    assert_rows(resolve_roots(chain_df, "id", "parent"), expected)
    paths_df = build_ancestor_paths(chain_df, "id", "parent").selectExpr(
        "node", "ending", "size(path)"
    )
    assert_rows(paths_df, [(node, "cycle", depth) for node, *_, depth in expected])


def test_resolve_roots_handles_chain_too_deep_to_build_paths(spark):
    chain_df = spark.range(100_000).selectExpr("id", "id - 1 AS parent")
    expected = ((node, "dangling", -1, node + 1) for node in range(100_000))
    assert_rows(resolve_roots(chain_df, "id", "parent"), expected)


def test_connected_components_of_long_chains_and_stars(spark):
    shuffled = Random(2).sample(range(1000, 1200), 200)
    edges = [
        *zip(range(300), range(1, 301)),
        *zip(shuffled, shuffled[1:]),
        *((2100, leaf) for leaf in range(2000, 2100)),
    ]
    components = [range(301), range(1000, 1200), range(2000, 2101)]
    expected = [(node, nodes[0], len(nodes)) for nodes in components for node in nodes]
    assert_rows(connected_components(make_df(spark, "a b", edges)), expected)


@pytest.mark.parametrize(
    "hub_items", [1, 12, 10**6], ids=["many hubs", "few hubs", "no hubs"]
)
def test_top_cooccurring_matches_brute_force(spark, hub_items):
    rng = Random(3)
    sizes = [90, 80, 50, 30, 14, *(rng.randint(1, 6) for _ in range(90))]
    items_by_owner = {
        owner - 3: rng.sample(range(100), size) for owner, size in enumerate(sizes)
    }
    owner_counts = Counter(item for items in items_by_owner.values() for item in items)
    pair_counts = Counter(
        pair for items in items_by_owner.values() for pair in permutations(items, 2)
    )
    expected = []
    for item in owner_counts:
        ranked = sorted(
            (-count, other)
            for (first, other), count in pair_counts.items()
            if first == item
        )
        for rank, (count, other) in enumerate(ranked[:5], 1):
            expected.append(
                (item, rank, other, -count, owner_counts[item], owner_counts[other])
            )
    links_df = make_df(
        spark,
        "owner item",
        [(o, item) for o, items in items_by_owner.items() for item in items],
    )
    assert_rows(top_cooccurring(links_df, 5, hub_items), expected)


def test_normalize_name_ignores_only_case_and_accents(spark):
    groups = [
        ["Rock", "RÖCK", "Ro\u0308ck"],
        ["Rock "],
        ["Ro ck"],
        ["Ro\u00a0ck"],
        ["Ro-ck"],
        ["Ro\x07ck"],
        ["ΟΔΟΣ", "οδός"],
        ["Việt", "viet"],
        ["İz", "iz"],
        ["कुल"],
        ["कल"],
    ]
    names_df = make_df(spark, "name", [(name,) for group in groups for name in group])
    grouped_df = names_df.groupBy(normalize_name("name")).agg(collect_list("name"))
    assert sorted(sorted(group) for _, group in grouped_df.collect()) == sorted(
        map(sorted, groups)
    )


def test_strip_timestamp_suffix_removes_only_one_suffix(spark):
    timestamp = expr("TIMESTAMP_NTZ '2024-03-10 02:30:00.25'")
    suffixed_twice = add_timestamp_suffix(
        add_timestamp_suffix(lit("t"), timestamp), timestamp
    )
    assert_rows(
        spark.range(1).select(strip_timestamp_suffix(suffixed_twice)),
        [("t_20240310023000.250000",)],
    )
