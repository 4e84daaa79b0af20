"""Read large numbers of small feed files stored one file per row.

A file's header and body are in the same row, so reading it requires no join or shuffle, and
each file may have its own dialect.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.functions.evaluation import with_columns
from feedhouse.functions.header import parse_headers
from feedhouse.functions.records import (
    DIALECTS,
    HEADER_RECORDS,
    DEFAULT_DIALECT,
    Dialect,
    ReadOptions,
    line_break_length,
    literal,
    split_records,
    split_at,
)
from feedhouse.sources.feed import ARRIVAL_ORDER, FOLDER_ORDER, Feed


@dataclass(frozen=True, kw_only=True)
class UploadFeed(Feed):
    """A feed whose ``files`` also has ``body``, the array of records after the header.

    ``record_id`` is the record's 1-based position in its file, including header records.
    """

    def _scan(self, files: DataFrame) -> DataFrame:
        exploded_df = files.selectExpr(
            "*", "posexplode_outer(body) AS (body_index, record_text)"
        )
        body_records = exploded_df.where("body_index IS NOT NULL")
        numbered_df = with_columns(
            body_records, record_id=f"body_index + {HEADER_RECORDS + 1}L"
        )
        return numbered_df.drop("body", "body_index", "content")


def open_uploads(
    uploads: DataFrame,
    dialect: Dialect | None = None,
    options: ReadOptions = ReadOptions(),
) -> UploadFeed:
    """Open a table or stream of (file_id, file_name, arrived_at, content).

    If ``dialect`` is not given, each file's ``dialect`` column is looked up in
    :data:`~feedhouse.functions.records.DIALECTS`; unknown or null values use the default dialect.
    Files are applied in ``delivery_id`` and ``path`` order if available, otherwise by arrival.
    """
    if "delivery_id" in uploads.columns:
        order = FOLDER_ORDER
    else:
        order = ARRIVAL_ORDER
        uploads = with_columns(uploads, path="string(NULL)", delivery_id="bigint(NULL)")
    files = with_columns(
        _split_into_records(
            uploads.withColumns(dialect.columns())
            if dialect
            else _with_dialect(uploads)
        ),
        head=f"slice(records, 1, {HEADER_RECORDS})",
        body=f"slice(records, {HEADER_RECORDS + 1}, size(records))",
    )
    return UploadFeed(
        files=parse_headers(files.drop("records")),
        order=order,
        options=options,
        has_deliveries=order == FOLDER_ORDER,
    )


def extract_raw_records(uploads: DataFrame) -> DataFrame:
    """Return all records of each valid UTF-8 upload, including the header, numbered from 1."""
    return (
        _split_into_records(_with_dialect(uploads))
        .selectExpr(
            "file_id", "posexplode_outer(records) AS (record_index, record_text)"
        )
        .where("record_index IS NOT NULL")
        .selectExpr("file_id", "record_index + 1L AS record_no", "record_text")
    )


def find_undecodable_records(uploads: DataFrame) -> DataFrame:
    """Return the record number, byte offset and byte length of each record with invalid UTF-8.

    Content is decoded as Latin-1 before splitting, so one character equals one byte. Only lengths
    are shuffled, and each window partition is bounded because the whole file fits in one row.
    """
    invalid_uploads = _with_dialect(uploads).where("NOT is_valid_utf8(string(content))")
    latin1_sql = "decode(content, 'ISO-8859-1')"
    segments = invalid_uploads.selectExpr(
        "file_id",
        f"posexplode({split_at(latin1_sql, 'record_end')}) AS (piece_index, piece)",
    ).selectExpr(
        "file_id",
        "piece_index",
        "bigint(length(piece)) AS piece_length",
        f"if(piece_index = 0, 0, {line_break_length('piece')}) AS line_break",
        "is_valid_utf8(string(encode(piece, 'ISO-8859-1'))) AS is_utf8",
    )
    file_window = Window.partitionBy("file_id").orderBy("piece_index")
    return (
        segments.withColumn("bytes_so_far", F.sum("piece_length").over(file_window))
        .where("NOT is_utf8")
        .selectExpr(
            "file_id",
            "piece_index + 1L AS record_no",
            "bytes_so_far - piece_length + piece_index + line_break AS byte_offset",
            "piece_length - line_break AS byte_length",
        )
    )


def _with_dialect(uploads: DataFrame) -> DataFrame:
    def build_case_sql(attr: str) -> str:
        cases = (
            f"WHEN '{name}' THEN {literal(getattr(d, attr))}"
            for name, d in DIALECTS.items()
        )
        return f"CASE dialect {' '.join(cases)} ELSE {literal(getattr(DEFAULT_DIALECT, attr))} END"

    return with_columns(
        uploads, **{attr: build_case_sql(attr) for attr in asdict(DEFAULT_DIALECT)}
    )


def _split_into_records(uploads: DataFrame) -> DataFrame:
    flagged_df = with_columns(uploads, is_utf8="is_valid_utf8(string(content))")
    return with_columns(
        flagged_df, records=f"if(is_utf8, {split_records('string(content)')}, array())"
    )
