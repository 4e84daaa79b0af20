"""Test that jobs with an equivalent SQL query return exactly the same results as the query."""

import pytest

from feedhouse.plans import reports, sql
from tests.support.checks import collect_rows


@pytest.mark.parametrize(
    ("job", "order"),
    [
        (
            reports.report_artists_by_parent_genre,
            ["parent_genre", "primary_genre", "artist_name"],
        ),
        (reports.report_artists_per_genre, ["genre_name"]),
        (reports.report_duplicate_genre_names, ["genre_name"]),
        (reports.report_genre_parentage, ["genre_name"]),
    ],
)
def test_reports_are_sorted_by_code_point_with_nulls_first(
    result_of, awkward_data, job, order
):
    sort_keys = collect_rows(result_of(job, awkward_data).select(order))
    assert sort_keys == sorted(
        sort_keys, key=lambda row: [(name is not None, name) for name in row]
    )
