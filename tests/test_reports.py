"""Test the standard reports against hand-computed results for a small catalog."""

import pytest

from feedhouse.catalog import reports as catalog
from feedhouse.plans import reports
from feedhouse.sources.tables import read_tables
from tests.support.awkward import write_tables
from tests.support.checks import collect_rows

EXPECTED = {
    reports.report_placeholder_artists: [("Various", 3)],
    reports.report_artists_by_parent_genre: [("Rock", "Indie", "Ada", "u1")],
    reports.report_artists_per_genre: [
        ("Indie", 1),
        ("Music", 1),
        ("Pop", 1),
        ("Rock", 1),
    ],
    reports.report_avg_genres_per_artist: [(1.3333,)],
    reports.report_duplicate_genre_names: [("Indie", 2, "3,10")],
    reports.report_genre_parentage: [
        (20, "A", 2, "A --> B", True),
        (21, "B", 2, "B --> A", True),
        (3, "Indie", 2, "Indie --> Rock --> Music", False),
        (10, "Indie", 2, "Indie --> Pop --> Music", False),
        (11, "Lost", 1, "Lost", False),
        (1, "Music", 0, "Music", False),
        (4, "Pop", 1, "Pop --> Music", False),
        (2, "Rock", 1, "Rock --> Music", False),
    ],
}


@pytest.fixture(scope="module")
def small_catalog(tmp_path_factory):
    """Write a catalog with a root, duplicate name, missing parent, cycle, nulls and unknown artist."""
    return write_tables(
        tmp_path_factory.mktemp("catalog"),
        artist=[
            (1, "Ada", 1, "u1"),
            (2, "Bo", 1, "u2"),
            (3, "Various", 0, "u3"),
            (4, "Cy", 1, "u4"),
            (5, "Di", None, "u5"),
        ],
        genre=[
            (1, None, "Music"),
            (2, 1, "Rock"),
            (3, 2, "Indie"),
            (4, 1, "Pop"),
            (10, 4, "Indie"),
            (11, 99, "Lost"),
            (12, None, None),
            (20, 21, "A"),
            (21, 20, "B"),
        ],
        genre_artist=[(3, 1, 1), (10, 1, 0), (1, 2, 1), (4, 3, 1), (2, 9, 1)],
    )


@pytest.mark.parametrize("report", EXPECTED)
def test_report_returns_expected_rows(spark, small_catalog, report):
    assert collect_rows(report(spark, small_catalog)) == EXPECTED[report]


def test_report_accepts_boolean_flag_columns(spark, small_catalog):
    artist_df, links_df, genre_df = read_tables(
        spark, small_catalog, *reports.CATALOG_TABLES
    )
    result_df = catalog.artists_by_parent_genre(
        artist_df.withColumn("is_actual_artist", artist_df.is_actual_artist == 1),
        links_df.withColumn("is_primary", links_df.is_primary == 1),
        genre_df,
    )
    assert collect_rows(result_df) == EXPECTED[reports.report_artists_by_parent_genre]
