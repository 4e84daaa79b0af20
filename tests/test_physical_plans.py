"""Test the physical plan properties that jobs rely on at scale."""

import re

import pytest

from feedhouse.catalog import affinity, audits, reports
from feedhouse.learning import suggestions
from feedhouse.loading import tables
from feedhouse.loading.folding import fold_files
from feedhouse.loading.validation import validate_uploads, rejected_records
from feedhouse.operators import sizes
from feedhouse.operators.joins import join_summary
from feedhouse.operators.merge import upsert
from feedhouse.operators.ordering import top_per_group
from feedhouse.plans import feeds
from feedhouse.plans.inputs import load_archive_feed, load_upload_feed
from feedhouse.plans.reports import related_genres, report_placeholder_artists
from feedhouse.sources import archive, feed
from feedhouse.sources.tables import read_tables
from feedhouse.storage import materialize
from tests.support import expected_deliveries
from tests.support.checks import (
    NO_BROADCAST,
    assert_rows,
    get_final_plan,
    collect_rows,
    settings,
)
from tests.support.sequential import read_delivered_files

# AQE skew join thresholds, scaled down for test-sized data.
LOW_SKEW_THRESHOLDS = NO_BROADCAST | {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def as_if_large(monkeypatch):
    monkeypatch.setattr(sizes, "SMALL_INPUT_PER_CORE", 0)


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed catalog where one genre and one artist each have a third of the links."""
    ids_df = spark.range(30_000, numPartitions=8)
    return (
        ids_df.selectExpr(
            "id AS artist_id",
            "md5(string(id)) AS name",
            "1 AS is_actual_artist",
            "'' AS view_url",
        ),
        ids_df.selectExpr(
            "if(id % 3 = 0, 0, id) AS genre_id",
            "if(id % 3 = 1, 1, id) artist_id",
            "1 is_primary",
        ),
        ids_df.selectExpr(
            "id AS genre_id", "id div 2 AS parent_id", "string(id) AS name"
        ),
    )


def test_report_pushes_down_filter_and_prunes_columns(spark, sample_data):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "500"}):
        plan = get_final_plan(report_placeholder_artists(spark, sample_data))
    assert "EqualTo(is_actual_artist,0)" in plan
    assert "view_url" not in plan


@pytest.mark.usefixtures("as_if_large")
def test_validation_avoids_shuffles_and_python_udfs(spark, sample_data):
    for result_df in (
        rejected_records(load_archive_feed(spark, sample_data)),
        validate_uploads(load_upload_feed(spark, sample_data)),
    ):
        plan = get_final_plan(result_df)
        assert "ShuffleQueryStage" not in plan
        assert "Python" not in plan and "Arrow" not in plan


def test_large_file_list_is_not_broadcast(spark, awkward_data, monkeypatch):
    monkeypatch.setattr(feed, "FILE_LIST_BROADCAST_BYTES", 0)
    with settings(spark, NO_BROADCAST):
        result_df = feeds.load_key_audit(spark, awkward_data)
        assert "SortMergeJoin" in get_final_plan(result_df)
        assert_rows(
            result_df,
            expected_deliveries.load_key_audit(read_delivered_files(awkward_data)),
        )


def test_small_upsert_does_not_shuffle_target_table(spark):
    target_df = materialize(spark.range(100_000).selectExpr("id", "string(id) AS v"))
    changes_df = materialize(
        spark.range(-1, 1, numPartitions=1).selectExpr("id", "'new' AS v")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        plan = get_final_plan(upsert(target_df, changes_df, ["id"]))
    assert "FullOuter" not in plan
    assert "LeftOuter, BuildRight" in plan and "LeftSemi, BuildRight" in plan


def test_top_per_group_applies_limit_before_shuffle(lopsided):
    plan = get_final_plan(top_per_group(lopsided[1], ["genre_id"], ["artist_id"], 4))
    assert "4, Partial" in plan


@pytest.mark.parametrize(
    ("job", "hot_joins"),
    [
        (reports.artists_by_parent_genre, 2),
        (audits.main_genre_problems, 1),
        (
            lambda artist_df, links_df, genre_df: reports.artists_per_genre(
                genre_df, links_df
            ),
            1,
        ),
        (
            lambda artist_df, links_df, genre_df: affinity.get_valid_links(
                links_df, genre_df, artist_df
            ),
            2,
        ),
        (
            lambda _, df, __: join_summary(
                df, df.groupBy("genre_id").max(), ["genre_id"]
            ),
            1,
        ),
    ],
)
def test_aqe_splits_skewed_join_partitions(spark, lopsided, job, hot_joins):
    with settings(spark, LOW_SKEW_THRESHOLDS):
        assert get_final_plan(job(*lopsided)).count("skew=true") >= hot_joins


def test_large_report_is_joined_and_sorted_in_small_partitions(
    spark, lopsided, monkeypatch
):
    def get_max_partition_fraction(df):
        partition_sizes = (
            df.selectExpr("spark_partition_id()").toArrow()[0].value_counts()
        )
        return max(partition_sizes.field("counts").to_pylist()) / len(expected)

    def spy_materialize(df):
        join_plans.append(get_final_plan(df))
        return materialize(df)

    expected = collect_rows(reports.artists_by_parent_genre(*lopsided))
    join_plans = []
    monkeypatch.setattr(
        sizes, "TASK_BYTES", 128 * 1024 // spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(sizes, "SKEWED_TASK_BYTES", 1024, raising=False)
    monkeypatch.setattr(sizes, "materialize", spy_materialize, raising=False)
    with settings(spark, NO_BROADCAST | {"spark.sql.shuffle.partitions": "1"}):
        report_df = reports.artists_by_parent_genre(*lopsided)
        assert collect_rows(report_df) == expected
        assert get_max_partition_fraction(report_df) < 0.2
    assert "skew=true" in join_plans[0]


def test_paths_are_rebalanced_before_explode(spark, lopsided, monkeypatch):
    monkeypatch.setattr(reports, "materialize", lambda df: df, raising=False)
    _, links_df, genre_df = lopsided
    with settings(spark, LOW_SKEW_THRESHOLDS):
        plan = get_final_plan(
            reports.subtree_artists(genre_df.where("genre_id < 3000"), links_df)
        )
    assert re.search(
        r"Generate posexplode.*AQEShuffleRead skewed.*REBALANCE", plan, re.DOTALL
    )


def test_hub_artists_do_not_cause_cross_join(spark, awkward_data):
    plan = get_final_plan(related_genres(spark, awkward_data))
    assert "bit_count" in plan
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_single_table_load_pushes_down_file_id_filter(spark, sample_data):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "500"}):
        plan = get_final_plan(load_archive_feed(spark, sample_data, "artist").records())
    assert re.search(r"PushedFilters: \[In\(file_id.*record_text", plan)


def test_header_lookup_does_not_sort_record_text(spark, sample_data):
    records_df, manifest_df = read_tables(
        spark, sample_data, "feed_records", "feed_files"
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "500"}):
        plan = get_final_plan(archive._get_header_records(records_df, manifest_df))
    assert (
        "WindowGroupLimit" in plan and "record_text" not in plan.partition("Window ")[2]
    )


def test_fold_files_aggregates_are_independent_of_column_count(spark, sample_data):
    def get_partial_aggregates(num_extra_columns):
        columns_expr = f"concat(column_names, array_repeat('other', {num_extra_columns})) AS wanted"
        files_df = genre_feed.readable.selectExpr(
            "file_id", "file_id AS series", "1 AS turn", columns_expr
        )
        plan = (
            fold_files(genre_feed, files_df)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
        return re.findall(r"partial_\w+", plan)

    genre_feed = load_archive_feed(spark, sample_data, "genre")
    assert (
        get_partial_aggregates(0)
        == get_partial_aggregates(600)
        == ["partial_min", "partial_collect_list"]
    )


def test_suggestion_scores_are_repartitioned_before_aggregation(spark, monkeypatch):
    plans, original_best = [], suggestions._best

    def spy_best(candidates_df, limit):
        plans.append(get_final_plan(candidates_df))
        return original_best(candidates_df, limit)

    monkeypatch.setattr(suggestions, "_best", spy_best)
    links_df = materialize(
        spark.range(40).selectExpr("id div 2 AS artist_id", "id % 7 AS genre_id")
    )
    assert (
        suggestions.suggest_genres(links_df, spark.range(7).toDF("genre_id")).count()
        == 100
    )
    assert re.search(
        r"partial_sum\(score.*ShuffleQueryStage.*Union", plans[0], re.DOTALL
    )
