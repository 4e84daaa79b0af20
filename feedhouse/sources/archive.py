"""Read large feed files stored in two tables: one row per file and one row per record."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from feedhouse.functions.evaluation import with_columns
from feedhouse.functions.header import parse_headers
from feedhouse.functions.records import (
    HEADER_RECORDS,
    DEFAULT_DIALECT,
    Dialect,
    ReadOptions,
)
from feedhouse.operators.ordering import top_per_group
from feedhouse.operators.sizes import fits_broadcast, repartition_if_small
from feedhouse.sources.feed import DELIVERY_ORDER, FILE_LIST_BROADCAST_BYTES, Feed
from feedhouse.storage import Staging

MAX_PUSHDOWN_IDS = 1000


@dataclass(frozen=True, kw_only=True)
class ArchiveFeed(Feed):
    stored_records: DataFrame

    def _scan(self, files: DataFrame) -> DataFrame:
        filtered_df = _prefilter_records(self.stored_records, self.files)
        return self.attach(files, repartition_if_small(filtered_df, "record_id")).where(
            "record_id > header_end"
        )


def open_archive(
    manifest: DataFrame,
    records: DataFrame,
    dialect: Dialect = DEFAULT_DIALECT,
    options: ReadOptions = ReadOptions(),
) -> ArchiveFeed:
    """Open the files in ``manifest`` (file_id, file_name, delivery_id, arrived_at).

    ``records`` (file_id, record_id, record_text) holds their text, in ``record_id`` order. The
    parsed headers are materialized once so that Spark knows their size. If they are small enough,
    they are broadcast to avoid shuffling the records.
    """
    records = _push_down_file_ids(records, manifest)
    headers = _get_header_records(records, manifest)
    files = with_columns(
        manifest.join(headers, "file_id", "left").withColumns(dialect.columns()),
        path="concat(delivery_id, '/', file_name)",
        head="coalesce(head, array())",
        is_utf8="true",
    )
    staging = Staging(manifest.sparkSession)
    return ArchiveFeed(
        files=staging.keep(parse_headers(files)),
        staging=staging,
        order=DELIVERY_ORDER,
        options=options,
        stored_records=records,
    )


def _prefilter_records(records: DataFrame, files: DataFrame) -> DataFrame:
    """Filter records with a semi join on ``files``, if it can be broadcast to avoid a shuffle."""
    if fits_broadcast(files, FILE_LIST_BROADCAST_BYTES):
        return records.join(broadcast(files.select("file_id")), "file_id", "left_semi")
    return records


def _push_down_file_ids(records: DataFrame, manifest: DataFrame) -> DataFrame:
    """Push a file ID predicate down to the scan: an IN list, or a range if there are many IDs."""
    file_ids = [
        row.file_id for row in manifest.select("file_id").take(MAX_PUSHDOWN_IDS + 1)
    ]
    if len(file_ids) <= MAX_PUSHDOWN_IDS:
        return records.where(col("file_id").isin(file_ids))
    min_id, max_id = manifest.agg(F.min("file_id"), F.max("file_id")).first()
    return _prefilter_records(
        records.where(col("file_id").between(min_id, max_id)), manifest
    )


def _get_header_records(records: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return each file's header records and the ID of its last header record.

    Spark applies the rank limit within each input partition before the shuffle, so even a huge
    file sends only four records per partition to the final ranking task. If the manifest is small
    enough to broadcast, only the IDs are ranked and the record text is joined back afterwards.
    """
    key_cols = ["file_id", "record_id"]
    if fits_broadcast(manifest, FILE_LIST_BROADCAST_BYTES):
        ranked_keys = top_per_group(
            records.select(key_cols), ["file_id"], ["record_id"], HEADER_RECORDS
        )
        headers = records.join(broadcast(ranked_keys), key_cols)
    else:
        headers = top_per_group(records, ["file_id"], ["record_id"], HEADER_RECORDS)
    return headers.groupBy("file_id").agg(
        expr(
            "sort_array(collect_list(struct(place, record_text))).record_text AS head"
        ),
        F.max("record_id").alias("header_end"),
    )
