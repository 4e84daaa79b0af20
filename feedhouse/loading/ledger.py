"""An audit log of every attempt to load a file.

Files are never moved or deleted. A file is pending until the ledger has an entry for it. A file
that was only touched, so that it has a new id but identical content, is not treated as new.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, expr, lit

from feedhouse.functions.evaluation import with_columns
from feedhouse.functions.names import add_timestamp_suffix, strip_timestamp_suffix
from feedhouse.layout import LAYOUT_TYPE
from feedhouse.operators.sizes import fits_broadcast
from feedhouse.sinks.warehouse import Transaction, Warehouse
from feedhouse.sources.feed import Feed
from feedhouse.sources.tables import empty_table
from feedhouse.storage import Staging

# The hyphens prevent collisions with table names derived from feed files.
LOAD_LEDGER = "load-ledger"
CHECK_LEDGER = "check-ledger"
REJECTS = "load-rejects"

# ``archive_path`` is a unique path under ``finished/`` or ``failed/`` for external archiving of the
# source file. ``layout`` is stored for successful full exports to validate later incremental files.
SCHEMA = f"""
    run bigint, file_id bigint, file_name string, path string, delivery_id bigint,
    arrived_at timestamp_ntz, turn bigint, is_full boolean, status string, reason string,
    faults array<string>, rows_parsed bigint, rows_rejected bigint, rows_inserted bigint,
    rows_matched bigint, processed_at timestamp_ntz, archive_path string, layout {LAYOUT_TYPE},
    detail string, checksum bigint"""

# Fallback error message for failures where the storage layer or database did not provide one.
_DETAIL = f"""coalesce(detail, CASE reason
    WHEN 'bad_encoding' THEN 'the file is not UTF-8'
    WHEN 'bad_header' THEN 'the name or header is unusable: ' || array_join(faults, ', ')
    WHEN 'bad_values' THEN 'values do not fit their types; see {REJECTS}'
    WHEN 'no_records' THEN 'the file has no rows'
    WHEN 'bad_key' THEN 'a key is null or repeated'
    WHEN 'stale_delivery' THEN 'a newer delivery of the table has been applied'
    WHEN 'no_base_table' THEN 'the table has had no full export'
    WHEN 'schema_mismatch' THEN 'the key, a column or a type differs from those of the table'
END) AS detail"""


@dataclass(frozen=True)
class Ledger:
    warehouse: Warehouse
    table: str = LOAD_LEDGER

    @property
    def exists(self) -> bool:
        return self.table in self.warehouse

    def entries(self) -> DataFrame:
        """Return one row per attempt. ``run`` is the warehouse version that recorded it."""
        empty_df = empty_table(self.warehouse.spark, SCHEMA)
        if not self.exists:
            return empty_df
        return empty_df.unionByName(
            self.warehouse.read(self.table), allowMissingColumns=True
        )

    @property
    def touched(self) -> str:
        """Name of the table that maps a touched file's new ``file_id`` to its ``recorded_id``."""
        return f"{self.table}-touched"

    @property
    def next_run(self) -> Column:
        return lit(self.warehouse.version + 1).cast("bigint").alias("run")

    def waiting(self, manifest: DataFrame, staging: Staging) -> DataFrame:
        """Return the files in the manifest that have no ledger entry yet.

        A large manifest may hold the contents of every file ever received, so only its ids are
        compared. The few new ids can then be broadcast to avoid shuffling those contents.
        """
        if not self.exists:
            return manifest
        known_ids = self.entries().select("file_id")
        if self.touched in self.warehouse:
            known_ids = known_ids.union(
                self.warehouse.read(self.touched).select("file_id")
            )
        pending = manifest.join(known_ids, "file_id", "left_anti")
        if fits_broadcast(manifest):
            return pending
        new_ids = staging.keep(pending.select("file_id"))
        return manifest.join(new_ids, "file_id", "left_semi")

    def without_touched(self, feed: Feed, staging: Staging) -> Feed | None:
        """Exclude files whose checksum matches the latest entry for their path.

        Their new ids are recorded in a separate commit so that they are not read again.
        Return None if all files are excluded.
        """
        if not self.exists:
            return feed
        readable = feed.files.where("read_error IS NULL").select(
            "file_id", "path", "checksum"
        )
        latest = (
            self.entries()
            .groupBy("path")
            .agg(expr("max_by(struct(file_id, checksum), run) AS entry"))
        )
        recorded = latest.selectExpr(
            "path", "entry.checksum", "entry.file_id AS recorded_id"
        )
        unchanged = readable.join(recorded, ["path", "checksum"]).where(
            "file_id != recorded_id"
        )
        touched_ids = staging.keep(unchanged.select("file_id", "recorded_id"))
        if touched_ids.isEmpty():
            return feed
        with self.warehouse.transaction() as transaction:
            transaction.append(self.touched, touched_ids)
        remaining = staging.keep(feed.files.join(touched_ids, "file_id", "left_anti"))
        return None if remaining.isEmpty() else replace(feed, files=remaining)

    def to_refeed(self, manifest: DataFrame, staging: Staging) -> DataFrame:
        """Return the files whose attempts all failed, stripping timestamps from their names."""
        if self.touched in self.warehouse:
            joined = manifest.join(self.warehouse.read(self.touched), "file_id", "left")
            manifest = with_columns(
                joined, file_id="coalesce(recorded_id, file_id)"
            ).drop("recorded_id")
        attempts = (
            self.entries()
            .groupBy("file_id")
            .agg(expr("any(reason IS NULL) AS finished"))
        )
        failed = manifest.join(
            staging.keep(attempts.where("NOT finished")), "file_id", "left_semi"
        )
        return failed.withColumn("file_name", strip_timestamp_suffix("file_name"))

    def rows_parsed(self) -> tuple[int, int]:
        """Return the parsed row counts for failed attempts and for all attempts."""
        sums = "sum(if(reason IS NULL, 0, rows_parsed))", "sum(rows_parsed)"
        failed, total = self.entries().selectExpr(*sums).first()
        return failed or 0, total or 0

    def table_states(self) -> DataFrame:
        """Return the ``stored_layout`` and latest applied ``stored_delivery`` per ``file_name``."""
        return (
            self.entries()
            .where("reason IS NULL")
            .groupBy("file_name")
            .agg(
                expr(
                    "max_by(layout, if(is_full, struct(run, turn), NULL)) AS stored_layout"
                ),
                F.max("delivery_id").alias("stored_delivery"),
            )
        )

    def progress(self) -> DataFrame:
        """Return success and failure counts, latest delivery and row count per ``file_name``."""
        load_stats = (
            self.entries()
            .groupBy("file_name")
            .agg(
                expr("count_if(reason IS NULL) AS files_finished"),
                count("reason").alias("files_failed"),
                expr("max(if(reason IS NULL, delivery_id, NULL)) AS last_delivery_id"),
            )
        )
        row_counts = empty_table(
            self.warehouse.spark, "file_name string, row_count bigint"
        )
        for name in self.warehouse.layouts():
            row_counts = row_counts.union(
                self.warehouse.read(name).selectExpr(f"'{name}'", "count(*)")
            )
        return load_stats.join(row_counts, "file_name", "left")

    def record(
        self, transaction: Transaction, outcomes: DataFrame, processed_at: Column
    ) -> None:
        """Append a load plan with ``rows_inserted`` and ``rows_matched`` populated."""
        status = expr("if(reason IS NULL, 'finished', 'failed')")
        entries = outcomes.select(
            self.next_run,
            "file_id",
            "file_name",
            "path",
            "delivery_id",
            "arrived_at",
            "turn",
            "is_full",
            status.alias("status"),
            "reason",
            "faults",
            "rows_parsed",
            "rows_rejected",
            "rows_inserted",
            "rows_matched",
            processed_at.alias("processed_at"),
            concat_ws(
                "/", status, add_timestamp_suffix("file_name", processed_at)
            ).alias("archive_path"),
            expr("if(reason IS NULL AND is_full, layout, NULL) AS layout"),
            expr(_DETAIL),
            "checksum",
        )
        transaction.append(self.table, entries)
