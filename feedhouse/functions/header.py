"""Parse and validate the four header records of each file."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedhouse.functions.evaluation import with_columns, with_columns_no_pushdown
from feedhouse.functions.plain_rows import key_template, row_pattern
from feedhouse.functions.records import HEADER_RECORDS, split_at
from feedhouse.functions.types import resolve_types

TABLE_NAME = "[A-Za-z][A-Za-z0-9_]*"

# Expected labels of the second, third and fourth header records.
LABELS = ("primaryKey", "dbTypes", "exportMode")


def _header_value(index: int) -> str:
    return f"substring_index(get(head, {index}), ':', -1)"


def _has_label(index: int, label: str) -> str:
    """Return SQL checking for exactly one colon, with ``label`` (any case) anywhere before it."""
    return rf"get(head, {index}) RLIKE r'(?i)^[^:]*?{label}[^:]*+:[^:]*+\z'"


def _header_errors() -> str:
    """Return SQL listing header errors alphabetically. Structural errors mask dependent ones."""
    all_commented = " AND ".join(
        f"startswith(head[{i}], comment_mark)" for i in range(HEADER_RECORDS)
    )
    lower_names = split_at("lower(array_join(column_names, separator))", "separator")
    conditions = {
        "bad_label": "is_complete AND NOT is_labelled",
        "bad_table_name": rf"file_name NOT RLIKE r'^{TABLE_NAME}\z'",
        "duplicate_column": f"is_labelled AND array_distinct({lower_names}) != {lower_names}",
        "missing_comment_char": f"if(is_complete, NOT ({all_commented}), false)",
        "short_header": "NOT is_complete",
        "type_count_mismatch": "is_labelled AND size(declared_types) != size(column_names)",
        "unknown_key": "is_labelled AND size(array_except(key_columns, column_names)) > 0",
        "unknown_type": "is_labelled AND exists(types, t -> t.kind IS NULL)",
    }
    errors_sql = ", ".join(
        f"if({condition}, '{error}', '')" for error, condition in conditions.items()
    )
    return f"""CASE WHEN read_error IS NOT NULL THEN array('unreadable')
                    WHEN is_utf8 THEN array_remove(array({errors_sql}), '')
                    ELSE array('bad_encoding') END"""


def parse_headers(files: DataFrame) -> DataFrame:
    """Add the parsed header metadata and validation errors to each file's row.

    ``files`` needs ``file_name``, the dialect columns, ``is_utf8`` and ``head``, an array of the
    first four records. Sources that read from storage also provide ``read_error`` and ``checksum``,
    which otherwise default to null. These columns are only valid when ``faults`` is empty:

    - ``column_names``, ``key_columns`` and ``declared_types``: the lists as written in the header;
    - ``export_mode``, upper-cased, and ``is_full``;
    - ``types``: the resolved type of each column;
    - ``key_positions``: zero-based indexes of the key columns. They are ordered by column name, so
      files that list the same key columns in different orders produce the same keys;
    - ``row_pattern`` and ``key_template``: see :mod:`feedhouse.functions.plain_rows`.
    """
    label_checks = (
        _has_label(index, label) for index, label in enumerate(LABELS, start=1)
    )
    if "read_error" not in files.columns:
        files = with_columns(files, read_error="string(NULL)", checksum="bigint(NULL)")
    parsed = with_columns(
        files,
        is_complete=f"size(head) = {HEADER_RECORDS}",
        is_labelled=" AND ".join(label_checks),
        column_names=split_at("btrim(get(head, 0), comment_mark)", "separator"),
        key_columns=split_at(_header_value(1), "separator"),
        declared_types=split_at(_header_value(2), "separator"),
        export_mode=f"upper({_header_value(3)})",
    )
    resolved = with_columns(parsed, types=resolve_types("declared_types"))
    validated = with_columns_no_pushdown(
        resolved, faults=_header_errors(), is_full="export_mode = 'FULL'"
    )
    with_key_positions = with_columns(
        validated.drop("head", "is_utf8", "is_complete", "is_labelled"),
        key_positions="""transform(sort_array(array_distinct(key_columns)),
                                   name -> int(array_position(column_names, name)) - 1)""",
    )
    return with_columns(
        with_key_positions, row_pattern=row_pattern(), key_template=key_template()
    )
