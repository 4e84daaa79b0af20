"""Test job side outputs and staging table cleanup."""

from pathlib import Path

import pytest

from feedhouse.plans import cleaning, feeds, reports
from tests.support import expected_deliveries
from tests.support.checks import assert_rows, settings
from tests.support.sequential import read_delivered_files


def test_feed_typed_rows_quarantines_rejected_records(spark, warehouse, awkward_data):
    files = [
        file
        for file in read_delivered_files(awkward_data)
        if file.name == "release_price"
    ]
    expected = [row[:3] for row in expected_deliveries.feed_rejects(files)]
    feeds.feed_typed_rows(spark, awkward_data, warehouse)
    assert expected
    assert_rows(
        warehouse.read(feeds.PRICE_QUARANTINE_TABLE)["record_id", "file_id", "reason"],
        expected,
    )


@pytest.mark.parametrize(
    "job",
    [reports.hierarchy_audit, cleaning.merge_duplicate_artists, feeds.feed_rejects],
)
def test_job_retains_only_staging_tables_used_by_result(
    spark, tmp_path, awkward_data, job
):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            result_df = job(spark, awkward_data)
    input_dirs = {Path(file).parents[1].name for file in result_df.inputFiles()}
    assert {
        staging_dir.name for staging_dir in tmp_path.glob("staging-*")
    } <= input_dirs
    assert not result_df.isEmpty()
