"""Test that a large full export is joined to incremental data instead of aggregated with it.

The input files are synthetic.
"""

import pytest

import feedhouse
from feedhouse.loading import tables
from feedhouse.loading.folding import OnMatch
from feedhouse.sinks.database import TableRejectedError
from tests.support.checks import assert_rows
from tests.support.feed_files import (
    write_inbox_files,
    make_feed_content,
    make_incremental_content,
    outcomes,
)

BACKLOG = {
    "1/t": make_feed_content("1|a", "2|b", "3|c", "4|d"),
    "2/t": make_incremental_content("02|", "5|e"),
    "3/t": make_incremental_content(
        "f|5", "g|6", columns="v|id", types="VARCHAR(10)|INTEGER"
    ),
    "4/t": make_incremental_content("3", "7", columns="id", types="INTEGER"),
}


@pytest.fixture(autouse=True)
def as_if_large(monkeypatch):
    monkeypatch.setattr(tables, "MIN_JOINED_ROWS", 0, raising=False)


@pytest.fixture
def folds(monkeypatch):
    """Capture the result of each ``fold_files`` call as a mapping of key to field values."""
    captured_results = []
    original_fold_files = tables.fold_files

    def spy_fold_files(*args):
        merged_df = original_fold_files(*args)
        captured_results.append(dict(merged_df.select("key", "cells").collect()))
        return merged_df

    monkeypatch.setattr(tables, "fold_files", spy_fold_files)
    return captured_results


@pytest.mark.parametrize(
    ("on_match", "values"),
    [
        (OnMatch.UPDATE, ["a", None, "c", "d", "f", "g", None]),
        (OnMatch.KEEP, ["a", "b", "c", "d", "e", "g", None]),
    ],
)
def test_aggregates_only_incremental_files(
    spark, tmp_path, warehouse, folds, on_match, values
):
    policy = feedhouse.LoadPolicy(on_match=on_match)
    feedhouse.ingest_inbox(
        spark, write_inbox_files(tmp_path / "in", BACKLOG), warehouse, policy=policy
    )
    assert_rows(warehouse.read("t"), enumerate(values, 1))
    assert outcomes(warehouse) == dict(
        zip(BACKLOG, [(None, 4, 0), *[(None, 1, 1)] * 3])
    )
    assert [sorted(fields_by_key) for fields_by_key in folds] == [
        ["2", "3", "5", "6", "7"]
    ]


def test_superseded_incremental_rows_are_counted_using_only_keys(
    spark, tmp_path, warehouse, folds
):
    feedhouse.ingest_inbox(
        spark, write_inbox_files(tmp_path / "in", {"1/t": BACKLOG["1/t"]}), warehouse
    )
    new_files = {
        "2/t": BACKLOG["2/t"],
        "3/t": BACKLOG["3/t"],
        "4/t": make_feed_content("9|z"),
    }
    feedhouse.ingest_inbox(
        spark, write_inbox_files(tmp_path / "in", new_files), warehouse
    )
    assert_rows(warehouse.read("t"), [(9, "z")])
    assert [outcomes(warehouse)[path] for path in new_files] == [
        *[(None, 1, 1)] * 2,
        (None, 1, 0),
    ]
    assert folds == [{"2": ["02"], "5": ["5"], "6": ["6"]}]


@pytest.mark.parametrize("key", ["a|b|c", "a|b|c|d"])
def test_composite_keys_do_not_collide(spark, tmp_path, warehouse, key):
    header = {"columns": "a|b|c|d|v", "types": "TEXT|TEXT|INT|INT|TEXT", "key": key}
    files = {
        "1/t": make_feed_content("x|y|1|1|base", **header),
        "2/t": make_incremental_content("x,|y|1|1|old", "x|,y|1|1|other", **header),
        "3/t": make_incremental_content("x,|y|+1|01|new", **header),
    }
    feedhouse.ingest_inbox(spark, write_inbox_files(tmp_path / "in", files), warehouse)
    expected = [
        ("x", "y", 1, 1, "base"),
        ("x,", "y", 1, 1, "new"),
        ("x", ",y", 1, 1, "other"),
    ]
    assert_rows(warehouse.read("t"), expected)


def test_records_write_error_when_sink_rejects_table_before_reading(
    spark, tmp_path, warehouse
):
    class RejectingDatabase:
        def replace(self, *args):
            raise TableRejectedError("no room")

    policy = feedhouse.LoadPolicy(database=RejectingDatabase())
    feedhouse.ingest_inbox(
        spark, write_inbox_files(tmp_path / "in", BACKLOG), warehouse, policy=policy
    )
    assert "t" not in warehouse
    assert outcomes(warehouse) == dict.fromkeys(BACKLOG, ("write_error", 0, 0))
