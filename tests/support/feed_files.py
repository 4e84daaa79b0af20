"""Build small feed files for tests. ``|`` in input records is replaced with the field separator."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

from feedhouse import Dialect, Ledger, Warehouse
from tests.support.sequential import FeedFile


def make_feed_content(
    *records: str,
    mode: str = "FULL",
    columns: str = "id|v",
    types: str = "INTEGER|VARCHAR(10)",
    key: str = "id",
    dialect: Dialect = Dialect(),
    line_break: str = "\n",
) -> bytes:
    header = [columns, f"primaryKey:{key}", f"dbTypes:{types}", f"exportMode:{mode}"]
    lines = [*(dialect.comment_mark + line for line in header), *records]
    terminator = dialect.record_end + line_break
    return "".join(
        line.replace("|", dialect.separator) + terminator for line in lines
    ).encode()


def make_incremental_content(*records: str, **kwargs) -> bytes:
    return make_feed_content(*records, mode="INCREMENTAL", **kwargs)


def write_inbox_files(inbox: Path, files: dict[str, bytes]) -> str:
    for path, content in files.items():
        (inbox / path).parent.mkdir(parents=True, exist_ok=True)
        (inbox / path).write_bytes(content)
    return str(inbox)


def write_deliveries(inbox: Path, files: Iterable[FeedFile]) -> str:
    return write_inbox_files(
        inbox, {f"{file.delivery_id}/{file.name}": file.content for file in files}
    )


def outcomes(warehouse: Warehouse) -> dict[str, tuple]:
    """Return (reason, rows_inserted, rows_matched) from the latest load attempt for each path."""
    entries_df = Ledger(warehouse).entries().orderBy("run")
    outcomes_df = entries_df.select("path", "reason", "rows_inserted", "rows_matched")
    return {path: tuple(outcome) for path, *outcome in outcomes_df.collect()}
