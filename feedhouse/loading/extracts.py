"""Stage the records of selected files once to avoid repeated archive scans.

Archive rows may be stored in any order, so reading a single file requires a full scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from feedhouse.sources.archive import ArchiveFeed
from feedhouse.sources.feed import Feed
from feedhouse.storage import Staging

# Approximate cost of writing a row and reading it back, relative to scanning it.
COPY_COST = 4


@dataclass(frozen=True, kw_only=True)
class StagedFeed(Feed):
    """A feed whose records are read from a staged copy."""

    copied: DataFrame

    def _scan(self, files: DataFrame) -> DataFrame:
        return self.attach(files, self.copied.drop("part"))

    def part(self, file_id: int | None) -> Self:
        """Restrict the feed to one file's dedicated partition, or to all other files if None."""
        return replace(self, copied=self.copied.where(col("part").eqNullSafe(file_id)))


def should_stage_feed(feed: Feed, rows_copied: int, rows_saved: int) -> bool:
    """Return whether staging costs less than the scans it avoids.

    Only archives benefit, since other feeds are already stored per file.
    """
    return isinstance(feed, ArchiveFeed) and COPY_COST * rows_copied < rows_saved


def stage_feed(
    feed: Feed,
    files: DataFrame,
    staging: Staging,
    partition_file_ids: Sequence[int] = (),
) -> StagedFeed:
    """Stage ``files`` in one scan, with a partition for each of the few ``partition_file_ids``."""
    partition_col = when(
        col("file_id").isin(*partition_file_ids), col("file_id")
    ).alias("part")
    records = feed.records(files).select(
        "file_id", "record_id", "record_text", partition_col
    )
    return StagedFeed(
        files=feed.files,
        order=feed.order,
        options=feed.options,
        has_deliveries=feed.has_deliveries,
        copied=staging.keep_apart(records, "part", len(partition_file_ids) + 1),
    )
