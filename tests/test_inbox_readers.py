"""Test that no file is skipped, partially read or able to abort a run. Malformed files are synthetic."""

import os
from functools import partial

import pytest

from feedhouse import (
    Ledger,
    Warehouse,
    ingest_inbox,
    list_inbox,
    load,
    load_waiting,
    open_archive,
    open_inbox,
    open_small_files,
    refeed_failed,
)
from feedhouse.cli import main
from feedhouse.loading.ledger import REJECTS
from feedhouse.sources.folders import MAX_FOLDERS_PER_TASK
from feedhouse.sources.tables import read_tables
from tests.support.awkward import START_TIME, write_tables
from tests.support.checks import assert_rows, collect_rows, settings
from tests.support.feed_files import (
    write_inbox_files,
    make_feed_content,
    make_incremental_content,
)

BASE_EXPORT = make_feed_content("1|old")
TINY_SPLITS = {"spark.sql.files.maxPartitionBytes": "23"}


def test_all_modes_record_the_same_files(spark, tmp_path):
    files = {
        "1/t": BASE_EXPORT,
        "1/empty": b"",
        "1/_u": BASE_EXPORT,
        "1/.v": BASE_EXPORT + b"\xff",
        "_batch/w": BASE_EXPORT,
    }
    inbox = write_inbox_files(tmp_path / "in", files)
    ledger_dfs = []
    for index, mode in enumerate((["ingest"], ["ingest", "--small-files"], ["watch"])):
        assert main([*mode, inbox, root := f"{tmp_path}/{index}"], spark) == 1
        ledger_dfs.append(
            Ledger(Warehouse(spark, root)).entries()["path", "reason", "checksum"]
        )
    assert_rows(
        ledger_dfs[0].drop("checksum"),
        zip(files, [None, "bad_header", "bad_header", "bad_encoding", None]),
    )
    for ledger_df in ledger_dfs[1:]:
        assert_rows(ledger_df, collect_rows(ledger_dfs[0]))


def test_lists_all_files_when_folder_count_exceeds_task_limit(spark, tmp_path):
    files = {f"{index}/deep/t": b"" for index in range(MAX_FOLDERS_PER_TASK + 5)}
    assert_rows(
        list_inbox(spark, write_inbox_files(tmp_path, files)).select("path"), zip(files)
    )


def test_loads_file_with_very_long_header(spark, tmp_path, warehouse):
    ingest_inbox(
        spark,
        write_inbox_files(tmp_path / "in", {"1/t": b"#" * 17 * 2**20 + BASE_EXPORT}),
        warehouse,
    )
    assert_rows(warehouse.read("t"), [(1, "old")])


def test_records_are_numbered_across_splits(spark, tmp_path, warehouse):
    content = make_feed_content(
        "1|a", "2|too|wide", "", "#note", "3|c", "4|too|wide" + "!" * 70, "5|e"
    )
    inbox = write_inbox_files(tmp_path / "in", {"1/t": content.removesuffix(b"\x02\n")})
    manifest_df = list_inbox(spark, inbox)
    with settings(spark, TINY_SPLITS):
        feed = open_inbox(manifest_df, inbox)
    load(feed, warehouse)
    assert_rows(warehouse.read(REJECTS).select("record_id"), [(6,), (10,)])
    lineage_df = warehouse.read("t", undeclared=True).select(
        "id", "_origin.last.record_id"
    )
    assert_rows(lineage_df, [(1, 5), (3, 9), (5, 11)])
    assert (
        feed.files.first().checksum
        == open_small_files(manifest_df, inbox).files.first().checksum
    )


@pytest.mark.parametrize("opener", [open_inbox, open_small_files])
def test_unreadable_file_does_not_affect_other_files(
    spark, tmp_path, warehouse, opener
):
    inbox = write_inbox_files(
        tmp_path / "in",
        {"1/t": BASE_EXPORT, "1/gone": BASE_EXPORT, "1/swapped": BASE_EXPORT},
    )
    manifest_df = list_inbox(spark, inbox)
    open_feed = partial(opener, root=inbox)
    for name in ("gone", "swapped"):
        (tmp_path / "in/1" / name).unlink()
    (tmp_path / "in/1/swapped").mkdir()
    load_waiting(manifest_df, open_feed, warehouse)
    assert_rows(
        Ledger(warehouse)
        .entries()
        .selectExpr("path", "reason", "split(detail, ':')[0]"),
        [
            ("1/t", None, None),
            ("1/gone", "unreadable", "FileNotFoundError"),
            ("1/swapped", "unreadable", "OSError"),
        ],
    )
    assert list(warehouse.layouts()) == ["t"]
    assert not load_waiting(manifest_df, open_feed, warehouse)


@pytest.mark.parametrize("opener", [open_inbox, open_small_files, open_archive])
def test_loads_file_with_2000_columns(spark, tmp_path, warehouse, opener):
    column_names = [f"at{index}" for index in range(2000)]
    timestamp = "2024-02-29 23:59:58"
    header = {
        "columns": "|".join(column_names),
        "types": "|".join(["DATETIME"] * 2000),
        "key": "at7",
    }
    content = make_feed_content("|".join([timestamp] * 2000), **header)
    if opener is open_archive:
        records = [
            (n, 1, text) for n, text in enumerate(content.decode().split("\x02\n"))
        ]
        archive_dir = write_tables(
            tmp_path, feed_files=[(1, 1, "t", START_TIME)], feed_records=records
        )
        load(
            opener(*read_tables(spark, archive_dir, "feed_files", "feed_records")),
            warehouse,
        )
    else:
        inbox = write_inbox_files(tmp_path / "in", {"1/t": content})
        load(opener(list_inbox(spark, inbox), inbox), warehouse)
    assert warehouse.read("t").columns == column_names
    assert_rows(warehouse.read("t").selectExpr("string(at1999)"), [(timestamp,)])


def test_loaded_files_are_not_reprocessed_unless_content_changes(
    spark, tmp_path, warehouse
):
    files = {
        "2/t": BASE_EXPORT,
        "3/t": make_incremental_content("1|new", "2|b"),
        "u": make_feed_content("1|a"),
        "3/v": b"",
    }
    inbox = write_inbox_files(tmp_path / "in", files)
    ingest_inbox(spark, inbox, warehouse)
    for path in files:
        os.utime(tmp_path / "in" / path, (1e9, 1e9))
    # Add a late-arriving stale export and overwrite a file with new content of the same size.
    write_inbox_files(
        tmp_path / "in",
        {"1/t": make_feed_content("9|late"), "u": make_feed_content("1|z")},
    )
    ingest_inbox(spark, inbox, warehouse)
    new_entries_df = (
        Ledger(warehouse).entries().where("run > 1").select("path", "reason")
    )
    assert_rows(new_entries_df, [("1/t", "stale_delivery"), ("u", None)])
    assert_rows(warehouse.read("t"), [(1, "new"), (2, "b")])
    assert_rows(warehouse.read("u"), [(1, "z")])

    manifest_df = list_inbox(spark, inbox)
    open_feed = partial(open_inbox, root=inbox)
    assert not load_waiting(manifest_df, open_feed, warehouse)
    refeed_failed(manifest_df, open_feed, warehouse)
    retry_entries_df = (
        Ledger(warehouse)
        .entries()
        .where(f"run = {warehouse.version}")
        .select("path", "reason")
    )
    assert_rows(retry_entries_df, [("1/t", None), ("3/v", "bad_header")])
