"""Common interface for reading a set of feed files."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from feedhouse.functions.evaluation import with_columns
from feedhouse.functions.records import (
    ReadOptions,
    field_at,
    field_count,
    split_fields,
    is_data,
)
from feedhouse.operators.joins import join_summary
from feedhouse.operators.sizes import fits_broadcast
from feedhouse.storage import Staging

# File metadata that every source provides before opening a file. A manifest has these columns.
MANIFEST_COLUMNS = ("file_id", "file_name", "path", "delivery_id", "arrived_at")

DELIVERY_ORDER = ("delivery_id", "file_id")
FOLDER_ORDER = ("delivery_id", "path")
ARRIVAL_ORDER = ("arrived_at", "file_id")

# Broadcast threshold for a file list's on-disk size, enough for tens of thousands of files.
FILE_LIST_BROADCAST_BYTES = 1024 * 1024


@dataclass(frozen=True, kw_only=True)
class Feed(ABC):
    """A set of feed files with any mix of tables and schemas, readable in one scan.

    ``files`` has one row per file: its manifest columns, its dialect and its parsed header (see
    :func:`~feedhouse.functions.header.parse_headers`). ``order`` lists the manifest columns that
    determine the order in which files are applied. ``has_deliveries`` is false if no file can have
    a ``delivery_id``.

    A source may materialize the parsed headers in ``staging``. When used as a context manager, the
    feed deletes the staged data on exit.
    """

    files: DataFrame
    order: tuple[str, ...]
    options: ReadOptions = ReadOptions()
    staging: Staging | None = None
    has_deliveries: bool = True

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        if self.staging:
            self.staging.remove()

    @abstractmethod
    def _scan(self, files: DataFrame) -> DataFrame:
        """Expand ``files`` to one row per body record, adding ``record_id`` and ``record_text``."""

    @property
    def has_few_files(self) -> bool:
        return fits_broadcast(self.files, FILE_LIST_BROADCAST_BYTES)

    def attach(
        self, files: DataFrame, records: DataFrame, join_key: str = "file_id"
    ) -> DataFrame:
        """Join records to their file metadata, broadcasting it when possible to avoid a shuffle.

        ``files`` has at most the rows of ``self.files``, whose size is known. Above the broadcast
        threshold both sides are shuffled, and AQE splits the partitions skewed by large files.
        """
        if self.has_few_files:
            return records.join(broadcast(files), join_key)
        return join_summary(records, files, [join_key])

    def where(self, condition: Column | str) -> Self:
        """Filter files by a condition on their manifest or header columns."""
        return replace(self, files=self.files.where(condition))

    def in_order(self, order: tuple[str, ...]) -> Self:
        return replace(self, order=order)

    @property
    def readable(self) -> DataFrame:
        """The files with no header errors. Only these files have their bodies parsed."""
        return self.files.where("size(faults) = 0")

    def narrowed(self, selected_files: DataFrame) -> DataFrame:
        """Inner join the readable files to ``selected_files`` on ``file_id``."""
        return self.readable.join(selected_files, "file_id")

    def records(self, files: DataFrame | None = None) -> DataFrame:
        """Return the records after the header, each with its file's columns.

        ``files`` defaults to :attr:`readable`. Pass a filtered version to scan fewer files, or add
        columns to it to compute values once per file rather than once per record.
        """
        return self._scan(self.readable if files is None else files)

    def rows(self, files: DataFrame | None = None) -> DataFrame:
        """Return the data records with their parsed ``fields``.

        Skip blank records, comments and records with too many fields. Keep those with too few.
        """
        field_count_check = (
            f"{field_count('record_text', self.options)} <= size(column_names)"
        )
        data_records = self.records(files).where(
            f"{is_data('record_text')} AND {field_count_check}"
        )
        return with_columns(
            data_records, fields=split_fields("record_text", self.options)
        )

    def cells(self, files: DataFrame | None = None) -> DataFrame:
        """Explode rows by declared column, adding ``position``, ``column_name``, ``field_text``."""
        exploded_df = self.rows(files).selectExpr(
            "*", "posexplode_outer(column_names) AS (position, column_name)"
        )
        return with_columns(exploded_df, field_text=field_at("fields", "position"))


# Opens the files in a manifest. Jobs accept an opener so that they can filter the manifest first.
FeedOpener = Callable[[DataFrame], Feed]
