"""Test ingestion of files from an inbox directory on disk. The malformed files are synthetic."""

from functools import partial
from pathlib import Path

import pytest

from feedhouse import (
    DIALECTS,
    Dialect,
    Ledger,
    LoadPolicy,
    OnMatch,
    ReadOptions,
    Warehouse,
    ingest_inbox,
    list_inbox,
    open_inbox,
    refeed_failed,
)
from feedhouse.loading.ledger import REJECTS
from feedhouse.loading.stored import read_with_lineage
from feedhouse.plans.inbox import parent_genre_report, replace_artists
from feedhouse.storage import Staging
from tests.support import expected_deliveries
from tests.support.checks import assert_rows, settings
from tests.support.feed_files import (
    write_inbox_files,
    write_deliveries,
    make_feed_content,
    make_incremental_content,
    outcomes,
)
from tests.support.sequential import ReferenceLoader, read_delivered_files

BASE_EXPORT = make_feed_content("1|a", "2|b", "3|c")
BASE_ROWS = [(1, "a"), (2, "b"), (3, "c")]


def test_listing_finds_empty_hidden_and_nested_files(spark, tmp_path):
    inbox = write_inbox_files(
        tmp_path, {"7/_READY": b"", "7/.t.crc": b"1", "t": b"12", "8/x/a b": b"123"}
    )
    (tmp_path / "6").mkdir()
    assert_rows(
        list_inbox(spark, inbox).select(
            "path", "delivery_id", "file_name", "size_bytes"
        ),
        [
            ("7/_READY", 7, "_READY", 0),
            ("7/.t.crc", 7, ".t.crc", 1),
            ("t", None, "t", 2),
            ("8/x/a b", 8, "a b", 3),
        ],
    )


@pytest.mark.parametrize(
    ("dialect", "line_break"),
    [(Dialect(), "\n"), (DIALECTS["pipe"], "\r\n"), (Dialect("¦", "¶", "§"), "")],
)
def test_parses_records_across_split_boundaries(spark, tmp_path, dialect, line_break):
    comment_char = dialect.comment_mark
    records = [
        "1|first",
        "2|a\nb",
        '3|"open',
        f"4|C{comment_char} Trio",
        "5",
        "6|wide|x",
        "7|",
        "8|NA",
    ]
    records += ["9|é😀", f"{comment_char}note", "", "10|\r\n"]
    content = make_feed_content(*records, dialect=dialect, line_break=line_break)
    inbox = write_inbox_files(tmp_path / "in [1] {a}%20", {"1/t": content})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "23"}):
        warehouse = ingest_inbox(spark, inbox, str(tmp_path / "warehouse"), dialect)
    assert_rows(
        warehouse.read("t"),
        [
            (1, "first"),
            (2, "a\nb"),
            (3, '"open'),
            (4, f"C{comment_char} Trio"),
            (5, None),
            (7, None),
            (8, "NA"),
            (9, "é😀"),
            (10, "\r\n"),
        ],
    )
    assert_rows(warehouse.read(REJECTS).select("reason"), [("too_many_fields",)])


def test_read_options_enable_null_tokens_and_inline_comments(
    spark, tmp_path, warehouse
):
    inbox = write_inbox_files(
        tmp_path / "in",
        {"1/t": make_feed_content("1|NA", "2|C# Trio", "3|it's", "4|a#|b")},
    )
    options = ReadOptions(null_words=("NA", "it's"), inline_comments=True)
    ingest_inbox(spark, inbox, warehouse, options=options)
    assert_rows(warehouse.read("t"), [(1, None), (2, "C"), (3, None), (4, "a")])


def test_failed_files_do_not_modify_table_or_abort_run(spark, tmp_path, warehouse):
    failures = {
        "0/t": ("no_base_table", make_incremental_content("4|d")),
        "2/t": ("bad_key", make_feed_content("7|x", "007|y")),
        "3/t": ("bad_key", make_incremental_content("|x")),
        "4/t": ("no_records", make_feed_content("1|too|wide")),
        "5/t": ("bad_values", make_feed_content("9|eleven long")),
        "6/t": ("bad_header", "\ufeff".encode() + BASE_EXPORT),
        "7/t": ("bad_encoding", BASE_EXPORT + b"#\xff\x02\n"),
        "8/t": ("bad_encoding", BASE_EXPORT + b"4\x01\xc3\x02\n"),
        "9/t": ("schema_mismatch", make_incremental_content("4|d", columns="id|w")),
        "10/t": (
            "schema_mismatch",
            make_incremental_content("4|d", types="INT|VARCHAR(10)"),
        ),
        "11/t": ("schema_mismatch", make_incremental_content("4|d", key="id|v")),
        "12/t": ("bad_header", b""),
        "12/t.txt": ("bad_header", BASE_EXPORT),
    }
    files = {path: content for path, (_, content) in failures.items()}
    ingest_inbox(
        spark,
        write_inbox_files(tmp_path / "in", files | {"1/t": BASE_EXPORT}),
        warehouse,
    )
    expected = {path: (reason, 0, 0) for path, (reason, _) in failures.items()}
    assert outcomes(warehouse) == expected | {"1/t": (None, 3, 0)}
    assert_rows(warehouse.read("t"), BASE_ROWS)


def test_writes_ledger_when_all_files_are_malformed(spark, tmp_path, warehouse):
    ingest_inbox(
        spark,
        write_inbox_files(tmp_path / "in", {"1/t": b"#id\x02\n#a\x02\n#b\x02\n"}),
        warehouse,
    )
    assert Ledger(warehouse).entries().first().faults == ["short_header"]
    assert warehouse.layouts() == {}


def test_run_without_pending_files_is_noop(spark, tmp_path, warehouse):
    assert ingest_inbox(spark, str(tmp_path / "in"), warehouse).version == 0
    assert not Path(warehouse.root).exists()
    inbox = write_inbox_files(tmp_path / "in", {"1/t": BASE_EXPORT})
    assert ingest_inbox(spark, inbox, warehouse.root).version == 1
    assert ingest_inbox(spark, inbox, warehouse.root).version == 1


@pytest.mark.parametrize("on_match", OnMatch)
def test_multiple_runs_match_reference_loader(
    spark, tmp_path, warehouse, awkward_data, on_match
):
    files = read_delivered_files(awkward_data)
    reference = ReferenceLoader(update=on_match == OnMatch.UPDATE)
    expected = {
        f"{file.delivery_id}/{file.name}": reference.apply(file)[1:] for file in files
    }
    for batch in (files[:50], files[50:90], files[90:]):
        inbox = write_deliveries(tmp_path / "in", batch)
        warehouse = ingest_inbox(
            spark, inbox, warehouse.root, policy=LoadPolicy(on_match)
        )
    assert outcomes(warehouse) == expected
    assert set(warehouse.layouts()) == set(reference.tables)
    for name, table in reference.tables.items():
        assert warehouse.read(name).columns == table.base.columns
        assert_rows(
            warehouse.read(name), (row.values.values() for row in reference.rows(name))
        )


def test_upsert_preserves_omitted_columns_and_insert_lineage(
    spark, tmp_path, warehouse
):
    ingest_inbox(
        spark, write_inbox_files(tmp_path / "in", {"1/t": BASE_EXPORT}), warehouse
    )
    incremental_files = {
        "2/t": make_incremental_content(
            "|3", "d|4", columns="v|id", types="VARCHAR(10)|INTEGER"
        ),
        "3/t": make_incremental_content("02", "5", columns="id", types="INTEGER"),
    }
    ingest_inbox(
        spark, write_inbox_files(tmp_path / "in", incremental_files), warehouse
    )
    file_ids = dict(
        Ledger(warehouse).entries().select("delivery_id", "file_id").collect()
    )
    lineage_df = read_with_lineage(warehouse, "t", warehouse.layouts()["t"])
    assert_rows(
        lineage_df.select("c0", "c1", "first.file_id", "last.file_id"),
        [
            (1, "a", file_ids[1], file_ids[1]),
            (2, "b", file_ids[1], file_ids[3]),
            (3, None, file_ids[1], file_ids[2]),
            (4, "d", file_ids[2], file_ids[2]),
            (5, None, file_ids[3], file_ids[3]),
        ],
    )


@pytest.mark.parametrize("stop", [KeyboardInterrupt, OSError])
def test_run_aborted_before_ledger_write_can_be_retried(
    spark, tmp_path, warehouse, monkeypatch, stop
):
    files = {
        "1/t": make_incremental_content("9|early"),
        "2/t": BASE_EXPORT,
        "3/t": make_incremental_content("3|C", "4|d"),
    }
    inbox = write_inbox_files(tmp_path / "in", files)
    staging_paths = []
    original_new_path = Staging.new_path

    def spy_new_path(staging):
        staging_paths.append(original_new_path(staging))
        return staging_paths[-1]

    def abort_run(*_):
        raise stop

    monkeypatch.setattr(Staging, "new_path", spy_new_path)
    with monkeypatch.context() as patch, pytest.raises(stop):
        patch.setattr(Ledger, "record", abort_run)
        ingest_inbox(spark, inbox, warehouse)
    assert "t" not in Warehouse(spark, warehouse.root)
    assert any(Path(warehouse.root).rglob("*.parquet")) is (stop is KeyboardInterrupt)

    warehouse = ingest_inbox(spark, inbox, warehouse.root)
    assert outcomes(warehouse) == {
        "1/t": ("no_base_table", 0, 0),
        "2/t": (None, 3, 0),
        "3/t": (None, 1, 1),
    }
    assert_rows(Ledger(warehouse).progress(), [("t", 2, 1, 3, 4)])
    assert staging_paths and not any(
        Path(path.removeprefix("file:")).exists() for path in staging_paths
    )


def test_backlog_can_be_committed_in_batches(spark, tmp_path, warehouse):
    files = {
        "t": BASE_EXPORT,
        "9/t": make_incremental_content("4|d"),
        "10/t": make_incremental_content("4|D"),
    }
    policy = LoadPolicy(deliveries_per_commit=2)
    ingest_inbox(
        spark, write_inbox_files(tmp_path / "in", files), warehouse, policy=policy
    )
    runs_df = Ledger(warehouse).entries().select("path", "run")
    assert_rows(runs_df, [("t", 1), ("9/t", 1), ("10/t", 2)])
    assert_rows(warehouse.read("t"), [*BASE_ROWS, (4, "D")])


@pytest.mark.parametrize(
    ("count_history", "counts"), [(True, (1, 1)), (False, (None, None))]
)
def test_full_export_overwrites_earlier_data(
    spark, tmp_path, warehouse, count_history, counts
):
    files = {
        "1/t": BASE_EXPORT,
        "2/t": make_incremental_content("3|C", "4|d"),
        "3/t": make_feed_content("9|z"),
    }
    policy = LoadPolicy(count_history=count_history)
    ingest_inbox(
        spark, write_inbox_files(tmp_path / "in", files), warehouse, policy=policy
    )
    assert outcomes(warehouse) == {
        "1/t": (None, 3, 0),
        "2/t": (None, *counts),
        "3/t": (None, 1, 0),
    }
    assert_rows(warehouse.read("t"), [(9, "z")])


def test_failed_files_can_be_reprocessed(spark, tmp_path, warehouse):
    timestamped_path = "3/t_20240310041500.250000"
    files = {
        "1/t": make_incremental_content("3|old"),
        "2/t": BASE_EXPORT,
        timestamped_path: make_incremental_content("4|d"),
        "4/t": b"",
    }
    inbox = write_inbox_files(tmp_path / "in", files)
    ingest_inbox(spark, inbox, warehouse)
    assert refeed_failed(
        list_inbox(spark, inbox), partial(open_inbox, root=inbox), warehouse
    )
    assert_rows(
        Ledger(warehouse).entries().select("run", "path", "reason"),
        [
            (1, "1/t", "no_base_table"),
            (2, "1/t", None),
            (1, "2/t", None),
            (1, timestamped_path, "bad_header"),
            (2, timestamped_path, None),
            (1, "4/t", "bad_header"),
            (2, "4/t", "bad_header"),
        ],
    )
    assert_rows(warehouse.read("t"), [(1, "a"), (2, "b"), (3, "old"), (4, "d")])


def test_parent_genre_report_end_to_end(spark, tmp_path, warehouse, sample_data):
    files = read_delivered_files(sample_data)
    report_df = parent_genre_report(
        spark, write_deliveries(tmp_path / "in", files), warehouse
    )
    assert_rows(report_df, expected_deliveries.feed_to_parent_genre_report(files))


def test_replace_artists_uses_only_full_exports(
    spark, tmp_path, warehouse, sample_data
):
    files = read_delivered_files(sample_data)
    artists_df = replace_artists(
        spark, write_deliveries(tmp_path / "in", files), warehouse
    )
    expected = expected_deliveries.load_full_replace(files)
    assert_rows(artists_df.drop("file_id"), (row[:-1] for row in expected))
