"""Read feed files stored in an inbox folder at ``<delivery_id>/<table name>``.

:func:`list_inbox` lists all files, which can then be opened in two ways: :func:`open_inbox` splits
files of any size across tasks, and :func:`open_small_files` reads many whole files per task. Both
read each file once into a staging table, so validation and loading see the same data. A file that
cannot be read is marked ``unreadable`` without affecting the others.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, first

from feedhouse.functions import checksums
from feedhouse.functions.evaluation import with_columns, with_columns_no_pushdown
from feedhouse.functions.header import parse_headers
from feedhouse.functions.records import (
    HEADER_RECORDS,
    DEFAULT_DIALECT,
    Dialect,
    ReadOptions,
    line_break_length,
)
from feedhouse.operators.sizes import (
    ROW_GROUP_BYTES,
    input_bytes,
    small_tasks,
    repartition_if_small,
)
from feedhouse.sources.feed import FOLDER_ORDER, MANIFEST_COLUMNS, Feed
from feedhouse.sources.folders import list_files, read_contents, read_records
from feedhouse.sources.uploads import UploadFeed, open_uploads
from feedhouse.storage import Staging, list_names, escape_glob


@dataclass(frozen=True, kw_only=True)
class InboxFeed(Feed):
    """A feed whose ``files`` also has ``records_before``, the record count preceding each split.

    ``record_id`` is the record's 1-based position in its file, including header records.
    """

    pieces: DataFrame

    def _scan(self, files: DataFrame) -> DataFrame:
        records = self.pieces.select("file_id", "split", "number", "bytes")
        # With at least one row group per core, the scan is parallel enough without repartitioning.
        num_cores = records.sparkSession.sparkContext.defaultParallelism
        if input_bytes(records) < num_cores * ROW_GROUP_BYTES:
            records = repartition_if_small(records, "file_id", "number")
        joined_df = self.attach(files, records)
        numbered_df = with_columns(
            joined_df, record_id="records_before[split] + number"
        )
        body_records = numbered_df.where(f"record_id > {HEADER_RECORDS}")
        decoded_df = with_columns_no_pushdown(
            body_records, record_text=_build_record_text_sql("split = 0 AND number = 1")
        )
        return decoded_df.drop("split", "number", "bytes", "records_before")


def list_inbox(spark: SparkSession, root: str) -> DataFrame:
    """Return a manifest of all files under ``root``, with ``size_bytes``.

    Empty files and names starting with a dot or an underscore are included, so that they also get
    a ledger entry. A missing folder is treated as an empty inbox. A file outside a numbered folder
    has no ``delivery_id`` and is applied first.

    ``file_id`` changes with a file's size or modification time. The ledger then compares content
    to determine whether the file actually changed.
    """
    return list_files(spark, root, Staging(spark)).selectExpr(
        "xxhash64(path, size_bytes, modified) AS file_id",
        "substring_index(path, '/', -1) AS file_name",
        "path",
        "try_cast(regexp_substr(path, '^-?[0-9]+(?=/)') AS bigint) AS delivery_id",
        "TIMESTAMP_NTZ '1970-01-01' + modified * INTERVAL '0.001' SECOND AS arrived_at",
        "size_bytes",
    )


def watch_inbox(spark: SparkSession, root: str, manifest_dir: str) -> DataFrame:
    """Append new files under ``root`` to the stored manifest and return it as a stream.

    ``manifest_dir`` holds the manifest and must be retained as long as the stream's checkpoint.
    """
    new_files = list_inbox(spark, root)
    if list_names(spark, manifest_dir):
        known_files = spark.read.schema(new_files.schema).parquet(
            escape_glob(manifest_dir)
        )
        new_files = new_files.join(known_files, "file_id", "left_anti")
    new_files.write.mode("append").parquet(manifest_dir)
    return spark.readStream.schema(new_files.schema).parquet(escape_glob(manifest_dir))


def open_inbox(
    manifest: DataFrame,
    root: str,
    dialect: Dialect = DEFAULT_DIALECT,
    options: ReadOptions = ReadOptions(),
) -> InboxFeed:
    """Open the files in ``manifest``, whose paths are relative to ``root``."""
    staging = Staging(manifest.sparkSession)
    with small_tasks(manifest.sparkSession):
        raw_df = read_records(manifest, root, dialect.record_end)
        # Stage the few split summary rows separately so they can be read without scanning records.
        staged_df = staging.keep_apart(
            with_columns(raw_df, is_closing="splits IS NOT NULL"), "is_closing", 2
        )
    files = (
        manifest.select(*MANIFEST_COLUMNS)
        .join(_summarize_splits(staged_df.where("is_closing")), "file_id")
        .withColumns(dialect.columns())
    )
    return InboxFeed(
        files=staging.keep(parse_headers(files)),
        pieces=staged_df.where("NOT is_closing"),
        staging=staging,
        order=FOLDER_ORDER,
        options=options,
    )


def open_small_files(
    manifest: DataFrame,
    root: str,
    dialect: Dialect = DEFAULT_DIALECT,
    options: ReadOptions = ReadOptions(),
) -> UploadFeed:
    """Like :func:`open_inbox`, but for files small enough to validate as a single row each."""
    staging = Staging(manifest.sparkSession)
    contents = staging.keep(read_contents(manifest.select(*MANIFEST_COLUMNS), root))
    return replace(open_uploads(contents, dialect, options), staging=staging)


def _summarize_splits(split_summaries: DataFrame) -> DataFrame:
    """Aggregate split summaries into one row per file.

    A split can only be missing if a retried task found that the file had changed.
    """
    missing_split_error = "if(count(*) = max(splits), NULL, 'OSError: the file changed while it was read')"
    files = split_summaries.groupBy("file_id").agg(
        expr("sort_array(collect_list(struct(split, number))).number AS counts"),
        expr("every(is_utf8) AS is_utf8"),
        expr(f"coalesce(min(error), {missing_split_error}) AS read_error"),
        expr(f"{checksums.COMBINED_CHECKSUM_SQL} AS checksum"),
        first("head", ignorenulls=True).alias("head"),
    )
    return with_columns(
        files,
        records_before="""aggregate(
            slice(counts, 1, size(counts) - 1), array(0L),
            (sums, n) -> array_append(sums, element_at(sums, -1) + n))""",
        head=f"""transform(
            coalesce(head, array()), (bytes, n) -> make_valid_utf8({_build_record_text_sql("n = 0")}))""",
    ).drop("counts")


def _build_record_text_sql(is_first_sql: str) -> str:
    """Build SQL that decodes ``bytes``, stripping the line break after the previous terminator."""
    return f"string(substr(bytes, 1 + if({is_first_sql}, 0, {line_break_length('string(bytes)')})))"
