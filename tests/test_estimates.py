"""Test that approximate aggregations stay within their documented error bounds."""

import math
from collections import Counter

import pytest

from feedhouse.plans import feeds, reports, sql
from tests.support.checks import collect_rows, run_sql
from tests.support.expected_deliveries import group_fields_by_column
from tests.support.sequential import read_delivered_files


@pytest.fixture(scope="session")
def texts(data_dir):
    """Return non-null field values grouped by file and column, omitting all-null groups."""
    grouped_fields = group_fields_by_column(read_delivered_files(data_dir)).items()
    non_null_values = {
        group_key: [text for text, _ in fields if text is not None]
        for group_key, fields in grouped_fields
    }
    return {
        group_key: values for group_key, values in non_null_values.items() if values
    }


def index_by_file_and_column(df):
    return {row[:2]: row[2:] for row in collect_rows(df)}


def test_column_cardinality(spark, data_dir, texts):
    actual = index_by_file_and_column(feeds.approx_column_cardinality(spark, data_dir))
    assert actual.keys() == texts.keys()
    for group_key, (count, estimate) in actual.items():
        assert count == len(texts[group_key])
        assert estimate == pytest.approx(len(set(texts[group_key])), rel=0.05, abs=1)


def test_length_quantiles(spark, data_dir, texts):
    actual = index_by_file_and_column(
        feeds.approx_field_length_quantiles(spark, data_dir)
    )
    assert actual.keys() == texts.keys()
    for group_key, (count, max_length, *quantiles) in actual.items():
        lengths = sorted(map(len, texts[group_key]))
        assert (count, max_length) == (len(lengths), lengths[-1])
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = math.floor((probability - 0.005) * count)
            max_rank = math.ceil((probability + 0.005) * count)
            assert quantile in lengths[max(min_rank - 1, 0) : max_rank]


def test_heavy_hitters(spark, data_dir, texts):
    actual = {
        row[:3]: row[3]
        for row in collect_rows(feeds.approx_heavy_values(spark, data_dir))
    }
    for group_key, values in texts.items():
        for text, count in Counter(values).items():
            estimate = actual.pop((*group_key, text), None)
            if estimate is None:
                assert count < 0.02 * len(values)
            else:
                assert count >= 0.01 * len(values)
                assert abs(estimate - count) <= math.ceil(0.005 * len(values))
    assert not actual


def test_artists_per_genre(spark, data_dir):
    _, genre_counts = run_sql(data_dir, sql.load_sql("report_artists_per_genre"))
    _, [(total,)] = run_sql(
        data_dir,
        "SELECT count(DISTINCT artist_id) FROM genre_artist JOIN genre USING (genre_id)",
    )
    expected = {(False, name): count for name, count in genre_counts} | {
        (True, None): total
    }
    actual = {
        row[:2]: row[2]
        for row in collect_rows(reports.approx_artists_per_genre(spark, data_dir))
    }
    assert actual == pytest.approx(expected, rel=0.05, abs=1)


def test_artists_per_genre_returns_total_row_for_empty_input(spark, empty_data):
    assert collect_rows(reports.approx_artists_per_genre(spark, empty_data)) == [
        (True, None, 0)
    ]
