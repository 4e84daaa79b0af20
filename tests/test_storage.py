"""Test scratch path resolution and that cleanup removes only staging tables."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from feedhouse.storage import Staging, materialize, make_scratch_path
from tests.support.checks import assert_rows


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    sc = spark.sparkContext
    sc.master = master
    sc.getCheckpointDir.return_value = None
    sc.setCheckpointDir = lambda path: setattr(
        sc.getCheckpointDir, "return_value", path
    )
    return spark


def test_scratch_path_uses_configured_checkpoint_dir():
    spark = make_mock_session("yarn", "hdfs:///shared/")
    assert make_scratch_path(spark, "a").startswith("hdfs:///shared/a-")
    assert make_scratch_path(spark, "a") != make_scratch_path(spark, "a")
    assert spark.sparkContext.getCheckpointDir() is None


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        make_scratch_path(make_mock_session("yarn", None), "a")


def test_local_session_reuses_one_scratch_dir():
    spark = make_mock_session("local[2]", None)
    assert (
        Path(make_scratch_path(spark, "a")).parent
        == Path(make_scratch_path(spark, "b")).parent
    )


def test_staging_removes_only_its_own_tables(spark):
    materialized_df = materialize(spark.range(1))
    with Staging(spark) as staging:
        files = staging.keep(spark.range(1)).inputFiles()
    assert files and not any(
        Path(file.removeprefix("file:")).exists() for file in files
    )
    assert_rows(materialized_df, [(0,)])
