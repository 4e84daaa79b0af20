import pytest

from feedhouse import Warehouse
from feedhouse.plans.uploads import ingest_small_files, load_ledger
from feedhouse.sinks.warehouse import ConcurrentWriteError
from tests.support import expected_uploads
from tests.support.awkward import START_TIME, write_tables
from tests.support.checks import assert_rows
from tests.support.feed_files import make_feed_content, make_incremental_content
from tests.support.sequential import read_uploaded_files


def test_transaction_commits_atomically(spark, warehouse):
    warehouse.publish("a", spark.range(1))
    with warehouse.transaction() as transaction:
        transaction.replace("a", spark.range(5, 6))
        transaction.append("b", spark.range(1))
        transaction.append("b", spark.range(2))
        before_commit = Warehouse(spark, warehouse.root)
    assert "b" not in before_commit
    assert_rows(before_commit.read("a"), [(0,)])
    after_commit = Warehouse(spark, warehouse.root)
    assert_rows(after_commit.read("a"), [(5,)])
    assert_rows(after_commit.read("b"), [(0,), (0,), (1,)])


def test_publish_can_overwrite_its_source_table(spark, warehouse):
    published_df = warehouse.publish("a", spark.range(2))
    assert_rows(
        warehouse.publish("a", published_df.selectExpr("id + 1 AS next")), [(1,), (2,)]
    )
    (superseded_dir,) = warehouse.unused_folders()
    assert_rows(spark.read.parquet(superseded_dir), [(0,), (1,)])


def test_failed_transaction_rolls_back_without_orphan_files(spark, warehouse):
    warehouse.publish("a", spark.range(1))
    with pytest.raises(
        ValueError, match="columns"
    ), warehouse.transaction() as transaction:
        transaction.replace("a", spark.range(3))
        transaction.append("a", spark.range(1).toDF("other"))
    assert_rows(Warehouse(spark, warehouse.root).read("a"), [(0,)])
    assert warehouse.unused_folders() == []


def test_stale_writer_raises_concurrent_write_error(spark, warehouse):
    stale_writer = Warehouse(spark, warehouse.root)
    warehouse.publish("a", spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.publish("a", spark.range(2))
    assert_rows(Warehouse(spark, warehouse.root).read("a"), [(0,)])


def test_load_ledger_resumes_from_previous_run(
    spark, tmp_path, warehouse, awkward_data
):
    files = read_uploaded_files(awkward_data)
    first_batch = [
        (f.file_id, f.name, f.dialect, f.arrived_at, f.content) for f in files[:250]
    ]
    load_ledger(
        spark, write_tables(tmp_path / "early", upload_files=first_batch), warehouse
    )
    load_ledger(spark, awkward_data, warehouse)
    assert_rows(
        load_ledger(spark, awkward_data, warehouse), expected_uploads.load_ledger(files)
    )
    assert warehouse.version == 2


def test_ingests_wide_table_with_long_name(spark, tmp_path, warehouse):
    table_name = "t" * 300
    numbers = [str(number) for number in range(200)]
    header = {
        "columns": "|".join(numbers),
        "types": "|".join(["INT"] * 200),
        "key": "150",
    }
    contents = [
        make_feed_content("|".join(numbers), **header),
        make_incremental_content("|" * 150 + "0150", **header),
    ]
    uploads = [
        (file_id, table_name, None, START_TIME, content)
        for file_id, content in enumerate(contents)
    ]
    lineage_df = ingest_small_files(
        spark, write_tables(tmp_path, upload_files=uploads), warehouse
    )
    assert_rows(lineage_df, [(table_name, 0, 5, 1, 5, 199)])
