"""Test that feed file jobs match the results of the sequential reference loader."""

import pytest

from feedhouse.plans import feeds, streams, uploads
from tests.support import expected_deliveries, expected_uploads
from tests.support.checks import assert_rows
from tests.support.sequential import read_delivered_files, read_uploaded_files


@pytest.fixture(scope="session")
def small_files(data_dir):
    return read_uploaded_files(data_dir)


@pytest.fixture(scope="session")
def large_files(data_dir):
    return read_delivered_files(data_dir)


@pytest.mark.parametrize(
    "job",
    [
        uploads.feed_record_scan,
        uploads.feed_encoding_audit,
        uploads.feed_header_catalog,
        uploads.feed_header_audit,
        uploads.feed_column_catalog,
        uploads.feed_schema_drift,
        uploads.feed_field_split,
        uploads.feed_inferred_types,
        uploads.feed_resent_files,
        uploads.load_routing,
        uploads.load_ledger,
        uploads.ingest_small_files,
        streams.stream_upload_checks,
    ],
)
def test_job_on_small_files(result_of, data_dir, small_files, job):
    expected = list(getattr(expected_uploads, job.__name__)(small_files))
    assert expected, "the data gives this job nothing to find"
    assert_rows(result_of(job, data_dir), expected)


@pytest.mark.parametrize(
    "job",
    [
        feeds.load_row_counts,
        feeds.feed_skip_comments,
        feeds.feed_drop_wide_rows,
        feeds.feed_pad_short_rows,
        feeds.feed_inline_comments,
        feeds.feed_null_tokens,
        feeds.feed_rejects,
        feeds.feed_typed_rows,
        feeds.load_key_audit,
        feeds.feed_column_profile,
        feeds.feed_snapshot_diff,
        feeds.feed_full_reconcile,
    ],
)
def test_job_on_large_files(result_of, data_dir, large_files, job):
    expected = list(getattr(expected_deliveries, job.__name__)(large_files))
    assert expected, "the data gives this job nothing to find"
    assert_rows(result_of(job, data_dir), expected)
