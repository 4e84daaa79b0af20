"""Test every declared type against valid and invalid boundary values."""

from itertools import product

import pyarrow as pa
import pytest

from feedhouse import Dialect, open_uploads
from feedhouse.functions.plain_rows import is_fast_path_key, plain_key
from feedhouse.functions.records import ReadOptions, literal
from feedhouse.functions.types import resolve_types, spark_type_name
from feedhouse.functions.values import is_valid, row_key, cast_field
from tests.support.awkward import (
    DECLARED_TYPES,
    UNKNOWN_DECLARED_TYPES,
    get_boundary_values,
)
from tests.support.checks import collect_rows
from tests.support.feed_files import make_feed_content
from tests.support.sequential import INVALID, parse_value, spark_type

DATE_SAMPLES = [
    f"{y}-{m:02}-{d:02}" for y, m, d in product((2023, 2024), range(14), range(33))
]
CASES = [
    *(
        (declared, text)
        for declared in DECLARED_TYPES
        for text in get_boundary_values(declared)
    ),
    *(("DATE", day) for day in DATE_SAMPLES),
    *(("TINYINT", str(number)) for number in range(-300, 300)),
]


@pytest.fixture(scope="module")
def judged(spark):
    """Map each case to (validity, exact key, fast-path key), using it as the second key column."""
    contents = [
        make_feed_content(
            f"1|{text}", columns="a|b", types=f"INT|{declared}", key="a|b"
        )
        for declared, text in CASES
    ]
    uploads_df = spark.createDataFrame(
        pa.table({"file_id": range(len(CASES)), "content": contents})
    )
    feed = open_uploads(
        uploads_df.selectExpr("*", "'t' AS file_name", "'standard' AS dialect")
    )
    fast_path_key = plain_key("record_text", ReadOptions())
    results_df = feed.rows().selectExpr(
        "file_id",
        is_valid("fields[1]", "types[1]"),
        row_key("fields"),
        f"if({is_fast_path_key(fast_path_key)}, {fast_path_key}, NULL)",
    )
    results_by_case = {
        CASES[file_id]: result for file_id, *result in collect_rows(results_df)
    }
    assert set(results_by_case) == set(CASES)
    return results_by_case


def test_validation_matches_reference_parser(judged):
    for (declared, text), (valid, _, _) in judged.items():
        assert valid is (parse_value(text, declared) is not INVALID), (declared, text)


def test_keys_are_equal_iff_typed_values_are_equal(judged):
    for declared in DECLARED_TYPES:
        valid_inputs = [
            text for text in get_boundary_values(declared) if judged[declared, text][0]
        ]
        for left, right in product(valid_inputs, valid_inputs):
            same_key = judged[declared, left][1] == judged[declared, right][1]
            same_value = parse_value(left, declared) == parse_value(right, declared)
            assert same_key == same_value, (declared, left, right)


def test_fast_path_matches_full_validation(judged):
    fast_path_results = {
        case: result for case, result in judged.items() if result[2] is not None
    }
    assert len(fast_path_results) > len(CASES) / 3
    for case, (valid, key, fast_path_key) in fast_path_results.items():
        assert valid and fast_path_key == key, case


@pytest.mark.parametrize("declared", DECLARED_TYPES)
def test_cast_field_is_lossless(spark, declared):
    parsed_values = {
        text: parse_value(text, declared) for text in get_boundary_values(declared)
    }
    valid_values = {
        text: value for text, value in parsed_values.items() if value is not INVALID
    }
    df = spark.createDataFrame(pa.table({"text": list(valid_values)}))
    assert (
        dict(
            collect_rows(
                df.selectExpr("text", cast_field("text", spark_type(declared)))
            )
        )
        == valid_values
    )


def test_declared_types_resolve_to_spark_types(spark):
    declarations = DECLARED_TYPES + UNKNOWN_DECLARED_TYPES
    types_expr = resolve_types(f"array({', '.join(map(literal, declarations))})")
    (type_names,) = spark.sql(
        f"SELECT transform({types_expr}, t -> {spark_type_name('t')})"
    ).first()
    assert type_names == [
        *map(spark_type, DECLARED_TYPES),
        *[None] * len(UNKNOWN_DECLARED_TYPES),
    ]


@pytest.mark.parametrize("marks", [("|", "|"), ("||",), ("",), ("x",)])
def test_dialect_rejects_invalid_delimiters(marks):
    with pytest.raises(ValueError, match="dialect"):
        Dialect(*marks)
