"""Validate each file's encoding, header, values and key, independently of other files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from feedhouse.functions.evaluation import with_columns, with_columns_no_pushdown, let
from feedhouse.functions.plain_rows import is_fast_path_key, plain_key
from feedhouse.functions.records import (
    HEADER_RECORDS,
    field_at,
    split_fields,
    is_data,
    literal,
)
from feedhouse.functions.types import spark_type_name
from feedhouse.functions.values import (
    has_null_key,
    invalid_columns,
    is_valid,
    row_key,
    cast_field,
)
from feedhouse.layout import DECLARED_LAYOUT
from feedhouse.sources.feed import MANIFEST_COLUMNS, Feed
from feedhouse.sources.uploads import UploadFeed
from feedhouse.storage import Staging

# Why a file failed validation. The first matching reason is reported.
_FAILURE_REASON = """CASE
    WHEN read_error IS NOT NULL THEN 'unreadable'
    WHEN array_contains(faults, 'bad_encoding') OR has_bad_bytes THEN 'bad_encoding'
    WHEN size(faults) > 0 THEN 'bad_header'
    WHEN has_bad_values THEN 'bad_values'
    WHEN coalesce(row_count, 0) = 0 THEN 'no_records'
    WHEN has_bad_key THEN 'bad_key'
END"""


@dataclass(frozen=True)
class ValidationResult:
    """The outcome of validating a feed.

    ``verdicts`` has one row per file: its manifest columns, ``faults``, ``is_full``, ``layout``,
    ``rows_parsed``, ``rows_rejected`` and ``reason``, which is null for a valid file. ``rejects``
    has the columns of :func:`rejected_records` plus ``copies``, the number of identical rows.
    """

    verdicts: DataFrame
    rejects: DataFrame


def inspect(feed: Feed, staging: Staging) -> ValidationResult:
    """Validate all files and collect their rejected records, in one pass over the data."""
    if isinstance(feed, UploadFeed):
        validated_df = staging.keep(validate_uploads(feed, "rejects"))
        rejects_df = validated_df.selectExpr(
            "file_id", "inline(rejects)", "1L AS copies"
        )
        return ValidationResult(validated_df.drop("rejects"), rejects_df)
    check_results = staging.keep(_aggregate_record_checks(feed))
    file_stats = check_results.groupBy("file_id").agg(
        expr(
            "sum(if(reject IS NULL OR reject.reason = 'bad_value', records, 0)) AS row_count"
        ),
        expr("sum(if(reject IS NULL, 0, records)) AS reject_count"),
        expr("any(reject.reason = 'bad_encoding') AS has_bad_bytes"),
        expr("any(reject.reason = 'bad_value') AS has_bad_values"),
        expr("any(reject IS NULL AND has_bad_key) AS has_bad_key"),
    )
    rejects_df = check_results.where("reject IS NOT NULL").selectExpr(
        "file_id", "reject.*", "records AS copies"
    )
    return ValidationResult(
        _build_file_results(feed.files.join(file_stats, "file_id", "left")), rejects_df
    )


def validate_uploads(feed: UploadFeed, *extra_exprs: str) -> DataFrame:
    """Return each small file's validation result, plus the SQL ``extra_exprs`` over its columns.

    Each file is validated within a single row, so no shuffle or streaming state is needed.
    """
    check_expr = _validate_record(
        f"n + {HEADER_RECORDS + 1}L", "text", "quick_key", feed
    )
    checked_df = with_columns(
        feed.files,
        checks=f"""array_compact(transform(
            if(size(faults) = 0, body, array()),
            (text, n) -> if({is_data("text")},
                            {let("quick_key", plain_key("text", feed.options), check_expr)}, NULL)))""",
    )
    distinct_key_count = "size(array_distinct(array_compact(checks.key)))"
    file_stats = with_columns(
        with_columns(checked_df, rejects="array_compact(checks.reject)"),
        row_count="size(checks) - size(array_remove(rejects.reason, 'bad_value'))",
        reject_count="size(rejects)",
        has_bad_bytes="false",
        has_bad_values="array_contains(rejects.reason, 'bad_value')",
        has_bad_key=f"{distinct_key_count} + size(rejects) < size(checks)",
    )
    return _build_file_results(file_stats, *extra_exprs)


def rejected_records(feed: Feed) -> DataFrame:
    """Return the records that have too many fields, an invalid value or invalid encoding.

    The columns are ``file_id``, ``record_id``, ``reason``, the leftmost invalid ``column_name``,
    the number of ``bad_columns`` and the original ``record_text``.
    """
    return (
        _validate_records(feed)
        .where("reject IS NOT NULL")
        .select("file_id", "reject.*")
    )


def typed_rows(feed: Feed, columns: Mapping[str, str]) -> DataFrame:
    """Return the valid rows as ``record_id``, ``file_id`` and typed ``columns``.

    ``columns`` maps names to Spark types. A column is null in files that lack it or declare it
    with a different type.
    """
    valid_df = _validate_records(
        feed, _with_column_positions(columns, feed.readable)
    ).where("reject IS NULL")
    parsed_df = with_columns(valid_df, fields=split_fields("record_text", feed.options))
    return parsed_df.selectExpr(
        "record_id", "file_id", *_project_typed_columns(columns)
    )


def prevalidated_rows(
    feed: Feed, columns: Mapping[str, str], files: DataFrame, *extra_exprs: str
) -> DataFrame:
    """Like :func:`typed_rows` for already validated files, with ``extra_exprs`` selected first."""
    return feed.rows(_with_column_positions(columns, files)).selectExpr(
        *extra_exprs, *_project_typed_columns(columns)
    )


def key_violations(feed: Feed) -> DataFrame:
    """Return each null or duplicate key per file, with its row count and first and last record.

    Keys are compared as typed values, so rows with an invalid value in their key are excluded.
    """
    field = "get(fields, k)"
    is_key_valid = f"forall(key_positions, k -> if({field} != '', {is_valid(field, 'types[k]')}, true))"
    key_struct = (
        f"named_struct('key', {row_key('fields')}, 'is_null', {has_null_key('fields')})"
    )
    slow_path_expr = (
        f"if(size(fields) <= size(column_names) AND {is_key_valid}, {key_struct}, NULL)"
    )
    records = feed.records().where(is_data("record_text"))
    keyed_df = with_columns_no_pushdown(
        with_columns(records, plain_key=plain_key("record_text", feed.options)),
        found=f"""if({is_fast_path_key("plain_key")},
                     named_struct('key', plain_key, 'is_null', false),
                     {let("fields", split_fields("record_text", feed.options), slow_path_expr)})""",
    )
    return (
        keyed_df.where("found IS NOT NULL")
        .groupBy("file_id", "found.key")
        .agg(
            expr("if(any(found.is_null), 'null_key', 'repeated_key') AS problem"),
            count("*").alias("row_count"),
            F.min("record_id").alias("first_record_id"),
            F.max("record_id").alias("last_record_id"),
        )
        .where("problem = 'null_key' OR row_count > 1")
        .select("first_record_id", "file_id", "problem", "row_count", "last_record_id")
    )


def _validate_record(record_id: str, text: str, fast_path_key: str, feed: Feed) -> str:
    """Build a SQL struct with a valid row's non-null ``key`` or an invalid record's ``reject``."""
    has_extra_fields = "size(fields) > size(column_names)"
    reject_expr = f"""named_struct(
        'record_id', {record_id},
        'reason', CASE WHEN NOT is_valid_utf8({text}) THEN 'bad_encoding'
                       WHEN {has_extra_fields} THEN 'too_many_fields' ELSE 'bad_value' END,
        'column_name', get(invalid, 0),
        'bad_columns', size(invalid),
        'record_text', make_valid_utf8({text}))"""
    key_expr = f"if({has_null_key('fields')}, NULL, {row_key('fields')})"
    result_expr = f"""if({has_extra_fields} OR size(invalid) > 0 OR NOT is_valid_utf8({text}),
                     named_struct('key', NULL, 'reject', {reject_expr}),
                     named_struct('key', {key_expr}, 'reject', NULL))"""
    slow_path_expr = let(
        "invalid",
        f"if({has_extra_fields}, array(), {invalid_columns('fields')})",
        result_expr,
    )
    return f"""if({is_fast_path_key(fast_path_key)},
                  named_struct('key', {fast_path_key}, 'reject', NULL),
                  {let("fields", split_fields(text, feed.options), slow_path_expr)})"""


def _records_with_fast_path_key(
    feed: Feed, files: DataFrame | None = None
) -> DataFrame:
    records = feed.records(files).where(
        f"{is_data('record_text')} OR NOT is_valid_utf8(record_text)"
    )
    return with_columns(records, plain_key=plain_key("record_text", feed.options))


def _validate_records(feed: Feed, files: DataFrame | None = None) -> DataFrame:
    """Return data records with a ``reject`` if invalid, or with their ``key`` if they have one."""
    records = _records_with_fast_path_key(feed, files)
    checked_df = with_columns_no_pushdown(
        records, check=_validate_record("record_id", "record_text", "plain_key", feed)
    )
    return checked_df.select("*", "check.*")


def _aggregate_record_checks(feed: Feed) -> DataFrame:
    """Return one row per rejected record, and one row per file summarizing its valid rows.

    Valid rows are projected to their key and shuffled by it, so a large file is spread across all
    tasks and duplicate keys are partially aggregated before the shuffle. No filter uses the check
    here, so it can be a regular column that benefits from Spark's code generation.
    """
    check_expr = _validate_record("record_id", "record_text", "plain_key", feed)
    return (
        with_columns(_records_with_fast_path_key(feed), check=check_expr)
        .groupBy("file_id", "check.key", "check.reject")
        .agg(count("*").alias("copies"))
        .groupBy("file_id", "reject")
        .agg(
            F.sum("copies").alias("records"),
            expr("any(key IS NULL OR copies > 1) AS has_bad_key"),
        )
    )


def _build_file_results(file_stats: DataFrame, *extra_exprs: str) -> DataFrame:
    return file_stats.selectExpr(
        *MANIFEST_COLUMNS,
        "faults",
        "read_error AS detail",
        "if(read_error IS NULL, checksum, NULL) AS checksum",
        "is_full",
        f"if(size(faults) = 0, {DECLARED_LAYOUT}, NULL) AS layout",
        "coalesce(row_count, 0L) AS rows_parsed",
        "coalesce(reject_count, 0L) AS rows_rejected",
        f"{_FAILURE_REASON} AS reason",
        *extra_exprs,
    )


def _with_column_positions(columns: Mapping[str, str], files: DataFrame) -> DataFrame:
    """Add ``picks``: the index of each requested column in the file, or -1 if there is no match."""
    declared = f"zip_with(column_names, types, (name, t) -> array(name, {spark_type_name('t')}))"
    requested = ", ".join(
        f"array({literal(name)}, '{dtype}')" for name, dtype in columns.items()
    )
    return with_columns(
        files,
        picks=f"transform(array({requested}), c -> int(array_position({declared}, c)) - 1)",
    )


def _project_typed_columns(columns: Mapping[str, str]) -> list[str]:
    return [
        f"{cast_field(field_at('fields', f'picks[{i}]'), dtype)} AS `{name}`"
        for i, (name, dtype) in enumerate(columns.items())
    ]
