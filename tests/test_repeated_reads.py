"""A load reads its records no more often than it has to. All files are made up for the tests."""

import pytest

from feedhouse import Dialect, ingest_inbox, list_inbox, open_inbox, open_small_files
from feedhouse.loading import tables
from feedhouse.operators import sizes
from feedhouse.storage import Staging
from tests.support.checks import (
    assert_rows,
    collect_rows,
    settings,
    collect_stage_metrics,
)
from tests.support.feed_files import (
    write_inbox_files,
    make_feed_content,
    make_incremental_content,
    outcomes,
)


def count_input_records_per_stage(spark, action) -> list[int]:
    return [stage.inputRecords() for stage in collect_stage_metrics(spark, action)]


def test_opening_an_inbox_reads_no_staged_record(spark, tmp_path):
    inbox = write_inbox_files(
        tmp_path, {"1/t": make_feed_content(*(f"{n}|a" for n in range(1000)))}
    )
    manifest = list_inbox(spark, inbox)
    assert (
        0
        < sum(count_input_records_per_stage(spark, lambda: open_inbox(manifest, inbox)))
        < 10
    )


def test_parts_are_kept_apart_without_a_sort(spark):
    rows = spark.range(100).selectExpr("id", "id % 2 AS part")
    with Staging(spark) as staging:
        stages = collect_stage_metrics(
            spark, lambda: staging.keep_apart(rows, "part", 2)
        )
    assert [stage.peakExecutionMemory() for stage in stages] == [0]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


@pytest.mark.parametrize(("split_bytes", "record_end"), [("8m", "\x02"), ("19", "¶")])
def test_odd_headers_read_alike_in_splits_and_whole(
    spark, tmp_path, split_bytes, record_end
):
    dialect = Dialect(record_end=record_end)
    end = record_end.encode()
    header = make_feed_content(dialect=dialect)
    files = {
        "1/empty": b"",
        "1/line": b"\n",
        "1/endless": b"#id" * 20,
        "1/blank": end * 6,
        "1/short": header.partition(b"#exportMode")[0],
        "1/bare": header,
        "1/unended": header.removesuffix(end + b"\n"),
        "1/late": b"\n" + header,
        "1/windows": make_feed_content(
            "1|a", "", "1|a", "|b", dialect=dialect, line_break="\r\n"
        ),
    }
    inbox = write_inbox_files(tmp_path, files)
    manifest = list_inbox(spark, inbox)
    limits = {"maxPartitionBytes": split_bytes, "maxPartitionNum": "8"}
    with settings(
        spark, {f"spark.sql.files.{name}": value for name, value in limits.items()}
    ):
        split = open_inbox(manifest, inbox, dialect)
    whole = open_small_files(manifest, inbox, dialect)
    described = split.files.drop("records_before").columns
    as_text = f"to_json(struct({', '.join(described)}))"
    assert_rows(
        split.files.selectExpr(as_text), collect_rows(whole.files.selectExpr(as_text))
    )
    body = split.records().selectExpr(
        "record_id", "replace(record_text, separator, '|')"
    )
    assert_rows(body, enumerate(["1|a", "", "1|a", "|b"], 5))


def test_a_file_that_is_listed_twice_is_not_read(spark, tmp_path):
    inbox = write_inbox_files(tmp_path, {"1/t": make_feed_content("1|a")})
    manifest = list_inbox(spark, inbox)
    with open_inbox(manifest.union(manifest), inbox) as feed:
        assert_rows(feed.files.selectExpr("string(faults)"), [("[unreadable]",)] * 2)


def test_folding_and_counting_skip_the_other_files(
    spark, tmp_path, warehouse, monkeypatch
):
    def observed(step):
        def run(*arguments):
            reads.append(
                sum(count_input_records_per_stage(spark, step(*arguments).collect))
            )
            return step(*arguments)

        return run

    reads, size = [], tables.MIN_JOINED_ROWS
    monkeypatch.setattr(sizes, "ROW_GROUP_BYTES", 16 * 1024)
    for step in (tables.fold_files, tables.first_files):
        monkeypatch.setattr(tables, step.__name__, observed(step))
    files = {
        "1/t": make_feed_content("1|a", "2|b"),
        "2/t": make_incremental_content("02|", "", "3|c", "4|too|wide"),
        "3/t": make_incremental_content("4|d", "4|d"),
        "4/t": make_incremental_content("|e", "4|d"),
        "5/t": make_incremental_content("3", "4|d"),
        "6/t": make_feed_content(*(f"{n}|a" for n in range(size))),
        "7/t": make_incremental_content("-1|f", "1|g"),
    }
    ingest_inbox(spark, write_inbox_files(tmp_path / "in", files), warehouse)
    merged, refused = (None, 1, 1), ("bad_key", 0, 0)
    expected = [(None, 2, 0), merged, refused, refused, merged, (None, size, 0), merged]
    assert outcomes(warehouse) == dict(zip(files, expected))
    assert len(reads) == 2 and max(reads) < size / 4
