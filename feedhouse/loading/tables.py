"""Build typed tables from a load plan.

Each table is stored with its declared columns followed by a lineage column, which links every row
to the first and last source records that contained its key.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lit,
    map_from_arrays,
    struct,
    try_element_at,
    when,
)

from feedhouse.functions.evaluation import with_columns
from feedhouse.functions.records import field_at
from feedhouse.functions.values import cast_field
from feedhouse.layout import Layout
from feedhouse.loading.extracts import StagedFeed, stage_feed, should_stage_feed
from feedhouse.loading.folding import OnMatch, first_files, fold_files
from feedhouse.loading.stored import LINEAGE_SCHEMA, read_with_lineage
from feedhouse.operators.merge import MERGE_HINT, insert_new, find_new_rows, upsert
from feedhouse.sinks.database import Database
from feedhouse.sinks.warehouse import Transaction, Warehouse
from feedhouse.sources.feed import Feed
from feedhouse.storage import Staging

# A full export is already unique by key, so it can skip the fold at the cost of a separate scan.
# This is worthwhile if its table accounts for at least this fraction of the rows being loaded.
DIRECT_SHARE = 0.1
# If increments follow, it also needs a separate join, which is worthwhile from about this row count.
MIN_JOINED_ROWS = 100_000
# Maximum number of file IDs to push down to a scan as a filter.
MAX_FILTER_IDS = 1000

_SERIES_ID = "xxhash64(file_name, base_id IS NULL)"
# An increment whose base export is superseded later in the same run. It is counted but not written.
_IS_HISTORY = "NOT is_full AND superseded AND base_id IS NOT NULL"
# A file whose rows are folded or written.
_IS_NEEDED = "base_id IS NULL OR NOT superseded"
# Increments to a stored table that the same run replaces are also only counted, so the columns
# after the last key column can be pruned.
_REQUIRED_COLUMNS = """slice(base_layout.columns.name, 1, int(if(
    superseded,
    array_max(transform(base_layout.key, k -> array_position(base_layout.columns.name, k))),
    size(base_layout.columns))))"""


@dataclass(frozen=True)
class FileSeries:
    """Files of one table that share a layout and are folded into one row per key."""

    id: int
    layout: Layout


@dataclass(frozen=True)
class TableChange:
    """The changes that one run applies to one table.

    ``increments`` apply to the table as it was stored before the run. ``replacement`` is the run's
    last full export plus any later increments. ``direct_file`` is that export's ID if it is scanned
    separately, and ``is_joined`` means the later increments are then folded and joined to it.
    ``finished_rows`` counts the rows in the table's files, ``needed_rows`` those folded or written.
    """

    name: str
    increments: FileSeries | None
    replacement: FileSeries | None
    direct_file: int | None
    is_joined: bool
    has_history: bool
    finished_rows: int
    needed_rows: int

    @property
    def layout(self) -> Layout:
        return (self.replacement or self.increments).layout

    @property
    def to_fold(self) -> list[FileSeries]:
        replacement = (
            self.replacement if self.direct_file is None or self.is_joined else None
        )
        return [series for series in (self.increments, replacement) if series]


class TableBuilder:
    """Merges a load plan's accepted files by key once, then writes and counts rows per table."""

    def __init__(
        self, feed: Feed, plan: DataFrame, warehouse: Warehouse, on_match: OnMatch
    ):
        self._feed = feed
        self._plan = plan
        self._finished = plan.where("reason IS NULL")
        self._warehouse = warehouse
        self._on_match = on_match
        self._folder: str | None = None
        self._extract: StagedFeed | None = None
        self.changes = _table_changes(self._finished)

    def fold(self, staging: Staging) -> None:
        """Stage one merged row per series and key. Call this before the other methods."""
        needs_fold = any(change.to_fold for change in self.changes)
        direct_ids = [
            change.direct_file
            for change in self.changes
            if change.direct_file is not None
        ]
        self._share_scan(direct_ids, len(direct_ids) + needs_fold, staging)
        if not needs_fold:
            return
        needed_files = self._finished.where(_IS_NEEDED)
        files_to_fold = needed_files.where(~col("file_id").isin(direct_ids)).selectExpr(
            "file_id",
            "turn",
            f"{_SERIES_ID} AS series",
            f"{_REQUIRED_COLUMNS} AS wanted",
        )
        self._folder = staging.new_path()
        feed = (
            self._extract.part(None)
            if self._extract
            else _push_down_file_filter(self._feed, files_to_fold)
        )
        folded_df = fold_files(feed, files_to_fold, self._on_match)
        folded_df.drop("key").write.partitionBy("series").parquet(self._folder)

    def write(self, transaction: Transaction, change: TableChange) -> None:
        layout = change.layout
        key_columns = change.layout.key_aliases
        if change.direct_file is not None:
            df = self._exported(change.direct_file, layout)
            if change.is_joined:
                df = self._merged(df, self._folded(change.replacement), layout)
        elif change.replacement:
            df = self._folded(change.replacement)
        elif self._on_match == OnMatch.UPDATE:
            df = self._merged(*self._stored_and_increments(change), layout)
        else:
            new_rows = find_new_rows(*self._stored_and_increments(change), key_columns)
            transaction.append(change.name, _to_storage_schema(new_rows, layout))
            return
        transaction.replace(change.name, _to_storage_schema(df, layout), layout)

    def mirror(
        self, transaction: Transaction, change: TableChange, database: Database
    ) -> None:
        """Replicate a written change to a database. Idempotent, so safe to retry after a crash."""
        layout = change.layout
        df = transaction.read(change.name).toDF(*layout.aliases)
        if change.replacement or not database.has_table(change.name):
            database.replace(change.name, df, layout)
        else:
            affected_df = df.join(
                self._folded(change.increments), layout.key_aliases, "left_semi"
            )
            database.merge(change.name, affected_df.select(*layout.aliases), layout)

    @property
    def counts_written_rows(self) -> bool:
        """Whether :meth:`outcomes` reads the new tables and so must run after they are written."""
        return any(change.is_joined for change in self.changes)

    def outcomes(
        self, transaction: Transaction, refused: Mapping[str, str], count_history: bool
    ) -> DataFrame:
        """Return the plan with ``rows_inserted`` and ``rows_matched`` added.

        ``refused`` maps table names to write errors. Those tables' files fail with that error.
        """
        if deltas := [
            *self._credits(count_history),
            *self._written_credits(transaction, refused),
        ]:
            by_file = reduce(DataFrame.union, deltas).groupBy("file_id")
            new_key_counts = by_file.agg(F.sum("credit").alias("new_keys"))
            outcomes_df = self._plan.join(new_key_counts, "file_id", "left")
        else:
            outcomes_df = with_columns(self._plan, new_keys="0L")
        if refused:
            errors_by_table = map_from_arrays(
                lit(list(refused)), lit(list(refused.values()))
            )
            error = when(isnull("reason"), try_element_at(errors_by_table, "file_name"))
            outcomes_df = outcomes_df.withColumns(
                {
                    "reason": when(error.isNotNull(), "write_error").otherwise(
                        col("reason")
                    ),
                    "detail": coalesce(error, "detail"),
                }
            )
        inserted_expr = "if(is_full, rows_parsed, coalesce(new_keys, 0))"
        if not count_history:
            inserted_expr = f"if({_IS_HISTORY}, NULL, {inserted_expr})"
        return with_columns(
            outcomes_df,
            rows_inserted=f"if(reason IS NULL, {inserted_expr}, 0)",
            rows_matched=f"if(reason IS NULL, rows_parsed - {inserted_expr}, 0)",
        )

    def _share_scan(
        self, direct_ids: list[int], scan_count: int, staging: Staging
    ) -> None:
        """Stage the records for the fold and the direct exports in one scan, if that is cheaper."""
        rows_copied = sum(change.needed_rows for change in self.changes)
        row_reads_saved = (scan_count - 1) * sum(
            change.finished_rows for change in self.changes
        )
        if should_stage_feed(self._feed, rows_copied, row_reads_saved):
            needed_files = self._finished.where(_IS_NEEDED).select("file_id")
            feed = _push_down_file_filter(self._feed, needed_files)
            self._extract = stage_feed(
                feed, feed.narrowed(needed_files), staging, direct_ids
            )

    def _credits(self, count_history: bool) -> Iterator[DataFrame]:
        """Yield insert count deltas: +1 for each key's first file, -1 if it was already stored."""
        if self._folder:
            joined_ids = [
                change.replacement.id for change in self.changes if change.is_joined
            ]
            unjoined_df = self._staged(self._folder).where(
                ~col("series").isin(joined_ids)
            )
            yield unjoined_df.selectExpr("first.file_id", "1 AS credit")
        if count_history and any(change.has_history for change in self.changes):
            history_files = (
                self._finished.where(_IS_HISTORY)
                .selectExpr(
                    "base_id AS series",
                    "stack(2, file_id, turn, base_id, 0L) AS (file_id, turn)",
                )
                .distinct()
            )
            first_seen_df = first_files(
                _push_down_file_filter(self._feed, history_files), history_files
            )
            yield first_seen_df.selectExpr("file_id", "1 AS credit")
        for change in self.changes:
            if change.increments:
                stored_df, increments_df = self._stored_and_increments(change)
                key_columns = change.increments.layout.key_aliases
                matched_df = stored_df.select(*key_columns).join(
                    increments_df, key_columns
                )
                yield matched_df.selectExpr("first.file_id", "-1 AS credit")

    def _written_credits(
        self, transaction: Transaction, refused: Mapping[str, str]
    ) -> Iterator[DataFrame]:
        """Yield insert count deltas for joined tables from the lineage of their written rows."""
        for change in self.changes:
            if change.is_joined and change.name not in refused:
                written_df = read_with_lineage(transaction, change.name, change.layout)
                yield written_df.selectExpr("first.file_id", "1 AS credit")

    def _merged(
        self, target_df: DataFrame, increments: DataFrame, layout: Layout
    ) -> DataFrame:
        if self._on_match == OnMatch.KEEP:
            return insert_new(
                target_df, increments.drop(MERGE_HINT), layout.key_aliases
            )
        update_conditions = {
            alias: f"{MERGE_HINT}[{i}]" for i, alias in enumerate(layout.aliases)
        }
        return upsert(
            target_df,
            increments,
            layout.key_aliases,
            update_conditions | {"first": "false"},
        )

    def _stored_and_increments(
        self, change: TableChange
    ) -> tuple[DataFrame, DataFrame]:
        stored_df = read_with_lineage(
            self._warehouse, change.name, change.increments.layout
        )
        return stored_df, self._folded(change.increments)

    def _exported(self, file_id: int, layout: Layout) -> DataFrame:
        feed = self._extract.part(file_id) if self._extract else self._feed
        df = feed.where(col("file_id") == file_id).rows()
        lineage_exprs = (
            f"struct(file_id, record_id) AS {name}" for name in ("first", "last")
        )
        return df.selectExpr(*_typed_columns("fields", layout), *lineage_exprs)

    def _folded(self, series: FileSeries) -> DataFrame:
        """Read a series as typed rows, with a flag per column for whether any file supplied it."""
        presence_flags = ", ".join(
            f"cells[{i}] IS NOT NULL" for i in range(len(series.layout.columns))
        )
        return self._staged(f"{self._folder}/series={series.id}").selectExpr(
            *_typed_columns("cells", series.layout),
            "first",
            "last",
            f"array({presence_flags}) AS {MERGE_HINT}",
        )

    def _staged(self, path: str) -> DataFrame:
        schema = f"cells array<string>, {LINEAGE_SCHEMA}, series bigint"
        return self._warehouse.spark.read.schema(schema).parquet(path)


def _push_down_file_filter(feed: Feed, files: DataFrame) -> Feed:
    """Push a filter on ``files`` down to the scan so that it skips other files' row groups.

    A join drops those records only after reading them. With too many files, rely on the join.
    """
    ids = [row.file_id for row in files.select("file_id").take(MAX_FILTER_IDS + 1)]
    return feed.where(col("file_id").isin(ids)) if len(ids) <= MAX_FILTER_IDS else feed


def _table_changes(accepted_files: DataFrame) -> list[TableChange]:
    series_expr = f"struct({_SERIES_ID} AS id, base_layout AS layout)"
    export_expr = "struct(file_id, rows_parsed)"
    table_stats = (
        accepted_files.groupBy("file_name")
        .agg(
            expr(
                f"max_by({series_expr}, if(base_id IS NULL, turn, NULL)) AS increments"
            ),
            expr(f"max_by({series_expr}, if(is_full, turn, NULL)) AS replacement"),
            expr(f"max_by({export_expr}, if(is_full, turn, NULL)) AS export"),
            expr("max_by(is_full, turn) AS ends_with_export"),
            expr("sum(if(superseded, 0, rows_parsed)) AS live_rows"),
            expr(f"any({_IS_HISTORY}) AS has_history"),
            expr("sum(rows_parsed) AS finished_rows"),
            expr(f"sum(if({_IS_NEEDED}, rows_parsed, 0)) AS needed_rows"),
        )
        .collect()
    )
    min_direct_rows = DIRECT_SHARE * sum(stats.live_rows for stats in table_stats)
    return [_table_change(stats, min_direct_rows) for stats in table_stats]


def _table_change(stats: Row, min_direct_rows: float) -> TableChange:
    is_direct = (
        stats.export is not None
        and stats.live_rows >= min_direct_rows
        and (stats.ends_with_export or stats.export.rows_parsed >= MIN_JOINED_ROWS)
    )
    return TableChange(
        name=stats.file_name,
        increments=_series_from_row(stats.increments),
        replacement=_series_from_row(stats.replacement),
        direct_file=stats.export.file_id if is_direct else None,
        is_joined=is_direct and not stats.ends_with_export,
        has_history=stats.has_history,
        finished_rows=stats.finished_rows,
        needed_rows=stats.needed_rows,
    )


def _series_from_row(row: Row | None) -> FileSeries | None:
    return row and FileSeries(
        row.id, Layout.from_dict(row.layout.asDict(recursive=True))
    )


def _typed_columns(fields: str, layout: Layout) -> list[str]:
    return [
        f"{cast_field(field_at(fields, i), column.spark_type)} AS {alias}"
        for i, (column, alias) in enumerate(zip(layout.columns, layout.aliases))
    ]


def _to_storage_schema(df: DataFrame, layout: Layout) -> DataFrame:
    """Restore the declared column names and store the lineage under a non-conflicting name."""
    lineage_column = "_origin"
    while lineage_column in map(str.lower, layout.names):
        lineage_column += "_"
    return df.select(*layout.aliases, struct("first", "last")).toDF(
        *layout.names, lineage_column
    )
