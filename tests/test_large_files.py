"""Test that every load mode splits large files across tasks. The input files are synthetic."""

from random import Random
from typing import NamedTuple

import pytest
from pyspark.sql.functions import spark_partition_id

import feedhouse
from feedhouse.loading import loader
from feedhouse.plans.inbox import parent_genre_report
from feedhouse.sources import inbox as inbox_source
from feedhouse.sources.inbox import watch_inbox
from feedhouse.streaming.files import load_arrivals
from tests.support.checks import get_final_plan, settings
from tests.support.feed_files import write_inbox_files, make_feed_content, outcomes


class Scan(NamedTuple):
    largest_share: float
    is_shuffled: bool


@pytest.fixture(scope="module")
def row_count(spark):
    return 1200 * max(8, spark.sparkContext.defaultParallelism)


@pytest.fixture(scope="module")
def artists(row_count):
    rng = Random(0)
    return make_feed_content(
        *(f"{n}|a{n}|1|{rng.randbytes(1000).hex()}" for n in range(row_count)),
        columns="artist_id|name|is_actual_artist|view_url",
        types="BIGINT|VARCHAR(20)|INTEGER|VARCHAR(2000)",
        key="artist_id",
    )


@pytest.fixture
def scans(monkeypatch):
    """Capture each validation scan's largest partition fraction and whether it shuffles."""
    captured_scans = []
    original_inspect = loader.inspect

    def spy_inspect(feed, staging):
        partition_sizes = [
            size
            for _, size in feed.pieces.groupBy(spark_partition_id()).count().collect()
        ]
        plan = get_final_plan(feed.records().select("record_id"))
        captured_scans.append(
            Scan(
                max(partition_sizes) / sum(partition_sizes), "ShuffleQueryStage" in plan
            )
        )
        return original_inspect(feed, staging)

    monkeypatch.setattr(loader, "inspect", spy_inspect)
    return captured_scans


def test_large_file_is_split_across_tasks(
    spark, tmp_path, warehouse, artists, row_count, scans
):
    config_keys = (
        "files.maxPartitionBytes",
        "adaptive.advisoryPartitionSizeInBytes",
        "shuffle.partitions",
    )
    original_values = [spark.conf.get(f"spark.sql.{key}") for key in config_keys]
    feedhouse.ingest_inbox(
        spark, write_inbox_files(tmp_path / "in", {"1/artist": artists}), warehouse
    )
    assert outcomes(warehouse) == {"1/artist": (None, row_count, 0)}
    assert scans[0].largest_share < 0.5
    assert [
        spark.conf.get(f"spark.sql.{key}") for key in config_keys
    ] == original_values


def test_stream_validates_records_without_shuffle(
    spark, tmp_path, warehouse, artists, row_count, scans
):
    inbox = write_inbox_files(tmp_path / "in", {"1/artist": artists})
    arrivals = watch_inbox(spark, inbox, f"{tmp_path}/notices")
    load_arrivals(
        arrivals,
        lambda manifest_df: feedhouse.open_inbox(manifest_df, inbox),
        warehouse,
    )
    assert outcomes(warehouse) == {"1/artist": (None, row_count, 0)}
    assert [scan.is_shuffled for scan in scans] == [False]


def test_each_backlog_batch_is_split_across_tasks(
    spark, tmp_path, warehouse, artists, scans
):
    inbox = write_inbox_files(
        tmp_path / "in", {"1/artist": artists, "2/artist": artists}
    )
    policy = feedhouse.LoadPolicy(deliveries_per_commit=1)
    feedhouse.ingest_inbox(spark, inbox, warehouse, policy=policy)
    assert [scan.largest_share < 0.5 and not scan.is_shuffled for scan in scans] == [
        True,
        True,
    ]


def test_header_extraction_avoids_redundant_sort_of_splits(
    spark, tmp_path, artists, monkeypatch
):
    plans = []
    original_parse_headers = inbox_source.parse_headers

    def spy_parse_headers(files_df):
        plans.append(get_final_plan(files_df))
        return original_parse_headers(files_df)

    monkeypatch.setattr(inbox_source, "parse_headers", spy_parse_headers)
    inbox = write_inbox_files(tmp_path / "in", {"1/artist": artists})
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        with feedhouse.open_inbox(feedhouse.list_inbox(spark, inbox), inbox) as feed:
            assert feed.readable.select("key_columns").collect() == [(["artist_id"],)]
    assert "Window" not in plans[0] and plans[0].count("SortMergeJoin") <= 1


def test_report_splits_large_file_across_tasks(
    spark, tmp_path, warehouse, artists, scans
):
    genres = make_feed_content(
        "1||Music",
        "2|1|Rock",
        columns="genre_id|parent_id|name",
        types="BIGINT|BIGINT|VARCHAR(9)",
        key="genre_id",
    )
    genre_artists = make_feed_content(
        "2|7|1",
        columns="genre_id|artist_id|is_primary",
        types="BIGINT|BIGINT|INTEGER",
        key="artist_id",
    )
    files = {"1/artist": artists, "1/genre": genres, "1/genre_artist": genre_artists}
    report_df = parent_genre_report(
        spark, write_inbox_files(tmp_path / "in", files), warehouse
    )
    assert report_df.drop("url").collect() == [("Music", "Rock", "a7")]
    assert scans[0].largest_share < 0.5
