"""Test streaming jobs across restarts, including replay of the last micro-batch."""

import shutil
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feedhouse import Warehouse, open_inbox, watch_inbox
from feedhouse.plans import sql, streams
from feedhouse.sources.feed import ARRIVAL_ORDER
from feedhouse.sources.tables import SCHEMAS
from feedhouse.streaming.files import UPLOAD_QUARANTINE_TABLE, load_arrivals
from feedhouse.streaming.tables import (
    MIN_BUCKETS,
    get_quarantine_table_name,
    upsert_stream,
)
from tests.support import expected_uploads
from tests.support.awkward import write_table
from tests.support.checks import assert_rows, collect_rows, run_sql
from tests.support.feed_files import (
    write_inbox_files,
    write_deliveries,
    make_feed_content,
    make_incremental_content,
    outcomes,
)
from tests.support.sequential import (
    ReferenceLoader,
    read_delivered_files,
    sort_by_arrival,
    read_uploaded_files,
)


def simulate_crash_before_checkpoint(warehouse: Warehouse) -> None:
    """Delete each stream's last commit marker to simulate a crash between write and checkpoint."""
    assert (commit_dirs := list(Path(warehouse.root).glob("checkpoints/*/commits")))
    for commit_dir in commit_dirs:
        last_batch_id = max(int(file.name) for file in commit_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commit_dir / name).unlink(missing_ok=True)


@pytest.fixture
def run_in_parts(spark, tmp_path, warehouse, awkward_data):
    """Return a runner that streams half a table, replays that batch, then streams the rest."""

    def run(job, table_name):
        data_dir = tmp_path / "data"
        shutil.copytree(
            awkward_data,
            data_dir,
            ignore=shutil.ignore_patterns(f"{table_name}.parquet"),
        )
        (data_dir / f"{table_name}.parquet").mkdir()
        rows = pq.read_table(f"{awkward_data}/{table_name}.parquet")
        pq.write_table(
            rows[: len(rows) // 2], data_dir / f"{table_name}.parquet/early.parquet"
        )
        first_run_df = job(spark, str(data_dir), warehouse)
        simulate_crash_before_checkpoint(warehouse)
        pq.write_table(
            rows[len(rows) // 2 :], data_dir / f"{table_name}.parquet/late.parquet"
        )
        reopened_warehouse = Warehouse(spark, warehouse.root)
        final_df = job(spark, str(data_dir), reopened_warehouse)
        assert reopened_warehouse.version == 2
        return first_run_df, final_df, reopened_warehouse

    return run


def test_artist_upsert(run_in_parts, awkward_data):
    _, final_df, warehouse = run_in_parts(streams.stream_artist_upsert, "artist_delta")
    assert_rows(
        final_df, run_sql(awkward_data, sql.load_sql("stream_artist_upsert"))[1]
    )
    _, null_key_rows = run_sql(
        awkward_data, "FROM artist_delta WHERE artist_id IS NULL"
    )
    assert_rows(warehouse.read(get_quarantine_table_name("artist")), null_key_rows)


def test_single_key_batch_rewrites_one_bucket(spark, tmp_path, warehouse):
    initial_df = spark.range(200).selectExpr("id", "'old' AS v")
    files_per_run = []
    for version in (1, 2):
        change_df = spark.sql(
            f"SELECT {version}L AS id, 'new' AS v, {version} AS version"
        )
        change_df.write.mode("append").parquet(f"{tmp_path}/changes")
        stream_df = spark.readStream.schema(change_df.schema).parquet(
            f"{tmp_path}/changes"
        )
        upsert_stream(stream_df, initial_df, warehouse, "t", ["id"], ["version"])
        files_per_run.append(set(warehouse.read("t").inputFiles()))
    assert (
        len(files_per_run[1]) == MIN_BUCKETS
        and len(files_per_run[1] - files_per_run[0]) == 1
    )
    expected = [
        (key, "new", key) if key in (1, 2) else (key, "old", None) for key in range(200)
    ]
    assert_rows(warehouse.read("t"), expected)
    assert warehouse.unused_folders() == []


def test_artists_per_genre(run_in_parts, awkward_data):
    _, final_df, _ = run_in_parts(streams.stream_artists_per_genre, "genre_artist")
    assert_rows(
        final_df, run_sql(awkward_data, sql.load_sql("stream_artists_per_genre"))[1]
    )


def test_new_links_are_inserted_once_and_never_updated(run_in_parts, awkward_data):
    first_run_df, final_df, _ = run_in_parts(
        streams.stream_insert_new_links, "genre_artist_delta"
    )
    _, new_links = run_sql(
        awkward_data,
        """SELECT genre_id, artist_id, is_primary
           FROM genre_artist_delta ANTI JOIN genre_artist USING (genre_id, artist_id)
           WHERE genre_id IS NOT NULL AND artist_id IS NOT NULL""",
    )
    assert_rows(final_df.drop("is_primary"), {row[:2] for row in new_links})
    assert (
        set(collect_rows(first_run_df)) < set(collect_rows(final_df)) <= set(new_links)
    )


def test_upload_validation(run_in_parts, awkward_data):
    files = read_uploaded_files(awkward_data)
    _, final_df, warehouse = run_in_parts(streams.stream_upload_checks, "upload_files")
    assert_rows(final_df, expected_uploads.stream_upload_checks(files))
    assert_rows(
        warehouse.read(UPLOAD_QUARANTINE_TABLE).select("file_id", "verdict", "content"),
        [(file.file_id, file.flaw, file.content) for file in files if file.flaw],
    )


def test_file_notifications_load_in_arrival_order(
    spark, tmp_path, warehouse, awkward_data
):
    files = sort_by_arrival(read_delivered_files(awkward_data))
    reference = ReferenceLoader(refuse_stale=True)
    expected = {
        f"{file.delivery_id}/{file.name}": reference.apply(file)[1:] for file in files
    }
    assert ("stale_delivery", 0, 0) in expected.values()
    inbox = str(tmp_path / "in")
    for batch_id, batch in enumerate((files[:60], files[60:])):
        write_deliveries(tmp_path / "in", batch)
        notifications = [
            (file.file_id, file.delivery_id, file.name, file.arrived_at)
            for file in batch
        ]
        write_table(
            tmp_path / f"notices/{batch_id}.parquet",
            SCHEMAS["feed_files"],
            notifications,
        )
        stream_df = spark.readStream.schema(SCHEMAS["feed_files"]).parquet(
            str(tmp_path / "notices")
        )
        load_arrivals(
            stream_df.selectExpr("*", "concat(delivery_id, '/', file_name) AS path"),
            lambda manifest_df: open_inbox(manifest_df, inbox).in_order(ARRIVAL_ORDER),
            warehouse,
        )
        simulate_crash_before_checkpoint(warehouse)
    assert warehouse.version == 2
    assert outcomes(warehouse) == expected
    for name in reference.tables:
        assert_rows(
            warehouse.read(name), (row.values.values() for row in reference.rows(name))
        )


def test_watched_inbox_loads_new_files_and_rejects_stale_deliveries(
    spark, tmp_path, warehouse
):
    for files in (
        {"2/t": make_feed_content("1|a")},
        {"1/t": make_feed_content("9|stale"), "3/t": make_incremental_content("2|b")},
    ):
        inbox = write_inbox_files(tmp_path / "in box", files)
        arrivals_df = watch_inbox(spark, inbox, str(tmp_path / "notices"))
        load_arrivals(arrivals_df, partial(open_inbox, root=inbox), warehouse)
    assert outcomes(warehouse)["1/t"] == ("stale_delivery", 0, 0)
    assert_rows(warehouse.read("t"), [(1, "a"), (2, "b")])
