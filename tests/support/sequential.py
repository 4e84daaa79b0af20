"""A pure Python reference loader that processes files, records and values sequentially.

It shares no code with the library, so the two agree only if both follow the format.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from functools import cached_property

import numpy as np
import pyarrow.parquet as pq

DIALECT_DELIMITERS = {"standard": "\x01\x02#", "pipe": "|~%", "tab": "\t\x1e;"}
INVALID = object()

_INTEGER_BIT_WIDTHS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}
_SPARK_TYPES_BY_PATTERN = {
    "TINYINT": "tinyint",
    "SMALLINT": "smallint",
    "INT|INTEGER|Integer|MEDIUMINT": "int",
    "BIGINT|BigInteger": "bigint",
    "FLOAT": "float",
    "REAL|DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DATETIME|DateTime": "timestamp_ntz",
    "TIMESTAMP": "timestamp",
    r"(CHAR|VARCHAR|NCHAR|NVARCHAR|String)(\([0-9]+\))?": "string",
    "TEXT|MEDIUMTEXT|LONGTEXT|JSON|TIME": "string",
    r"(BLOB|BINARY|VARBINARY)(\([0-9]+\))?": "binary",
}


def spark_type(declared: str) -> str | None:
    if match := re.fullmatch(
        r"(?:DECIMAL|NUMERIC)(?:\(([0-9]+)(?:,([0-9]+))?\))?", declared
    ):
        precision = int(match[1] or 10)
        scale = int(match[2] or 0)
        is_valid = 1 <= precision <= 38 and scale <= precision
        return f"decimal({precision},{scale})" if is_valid else None
    return next(
        (
            data_type
            for pattern, data_type in _SPARK_TYPES_BY_PATTERN.items()
            if re.fullmatch(pattern, declared)
        ),
        None,
    )


def max_length(declared: str) -> int | None:
    match = re.search("[0-9]+", declared)
    return int(match[0]) if match and spark_type(declared) == "string" else None


def parse_value(text: str | None, declared: str):
    """Parse a field as its declared type, returning ``INVALID`` on failure."""
    if text is None:
        return None
    data_type = spark_type(declared)
    if data_type in _INTEGER_BIT_WIDTHS:
        limit = 2 ** (_INTEGER_BIT_WIDTHS[data_type] - 1)
        is_valid = re.fullmatch("[+-]?[0-9]+", text) and -limit <= Decimal(text) < limit
        return int(Decimal(text)) if is_valid else INVALID
    if data_type.startswith("decimal"):
        precision, scale = map(int, re.findall("[0-9]+", data_type))
        if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
            return INVALID
        value = Decimal(text).quantize(
            Decimal(f"1e-{scale}"), ROUND_HALF_UP, Context(prec=999)
        )
        return value if value.copy_abs() < 10 ** (precision - scale) else INVALID
    if data_type in ("float", "double"):
        if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", text):
            return INVALID
        with np.errstate(over="ignore"):
            value = float(np.float32(text)) if data_type == "float" else float(text)
        return value if math.isfinite(value) else INVALID
    if data_type == "boolean":
        return {"0": False, "1": True}.get(text, INVALID)
    if data_type == "string":
        limit = max_length(declared)
        return text if limit is None or len(text) <= limit else INVALID
    if data_type == "binary":
        return text.encode()
    return _parse_time(text, data_type)


def _parse_time(text: str, data_type: str):
    if re.sub("[0-9]", "0", text) != (
        "0000-00-00" if data_type == "date" else "0000-00-00 00:00:00"
    ):
        return INVALID
    parts = [int(part) for part in re.findall("[0-9]+", text)]
    try:
        if data_type == "date":
            return date(*parts)
        return datetime(*parts, tzinfo=UTC if data_type == "timestamp" else None)
    except ValueError:
        return INVALID


@dataclass
class FeedFile:
    file_id: int
    name: str
    content: bytes
    arrived_at: datetime
    delivery_id: int | None = None
    dialect: str | None = None
    record_ids: list[int] | None = None

    def __post_init__(self):
        self.separator, self.end, self.mark = DIALECT_DELIMITERS.get(
            self.dialect, DIALECT_DELIMITERS["standard"]
        )

    @cached_property
    def pieces(self) -> list[tuple[int, bytes]]:
        """The byte offset and raw bytes of each record."""
        raw_records, start = [], 0
        for terminator in re.finditer(
            re.escape(self.end.encode()) + rb"(\r?\n)?", self.content
        ):
            raw_records.append((start, self.content[start : terminator.start()]))
            start = terminator.end()
        return raw_records + (
            [(start, self.content[start:])] if self.content[start:] else []
        )

    @cached_property
    def records(self) -> list[str] | None:
        try:
            return [raw_record.decode() for _, raw_record in self.pieces]
        except UnicodeDecodeError:
            return None

    @cached_property
    def columns(self) -> list[str]:
        return self.records[0].strip(self.mark).split(self.separator)

    @cached_property
    def key(self) -> list[str]:
        return self.records[1].split(":")[1].split(self.separator)

    @cached_property
    def declared(self) -> list[str]:
        return self.records[2].split(":")[1].split(self.separator)

    @cached_property
    def types(self) -> dict[str, str]:
        return dict(zip(self.columns, self.declared))

    @property
    def mode(self) -> str:
        return self.records[3].split(":")[1].upper()

    @property
    def is_full(self) -> bool:
        return self.mode == "FULL"

    @cached_property
    def faults(self) -> list[str]:
        if self.records is None:
            return ["bad_encoding"]
        fault_flags = {
            "bad_table_name": not re.fullmatch("[A-Za-z][A-Za-z0-9_]*", self.name)
        }
        fault_flags["short_header"] = len(self.records) < 4
        if not fault_flags["short_header"]:
            fault_flags["missing_comment_char"] = any(
                r[:1] != self.mark for r in self.records[:4]
            )
            fault_flags["bad_label"] = any(
                record.count(":") != 1 or label not in record.split(":")[0].lower()
                for record, label in zip(
                    self.records[1:], ["primarykey", "dbtypes", "exportmode"]
                )
            )
            if not fault_flags["bad_label"]:
                column_count = len(self.columns)
                fault_flags["type_count_mismatch"] = len(self.declared) != column_count
                fault_flags["unknown_type"] = None in map(spark_type, self.declared)
                fault_flags["unknown_key"] = not set(self.key) <= set(self.columns)
                fault_flags["duplicate_column"] = (
                    len(set(map(str.lower, self.columns))) < column_count
                )
        return sorted(fault for fault, applies in fault_flags.items() if applies)

    @cached_property
    def body(self) -> list[tuple[int, str]]:
        ids = self.record_ids or range(1, len(self.records) + 1)
        return list(zip(ids, self.records))[4:]

    @cached_property
    def data(self) -> list[tuple[int, str, list[str]]]:
        return [
            (record_id, text, text.split(self.separator))
            for record_id, text in self.body
            if text and text[0] != self.mark
        ]

    @cached_property
    def rows(self) -> dict[int, dict[str, str | None]]:
        column_count = len(self.columns)
        return {
            record_id: {
                c: text or None
                for c, text in zip(self.columns, fields + [""] * column_count)
            }
            for record_id, _, fields in self.data
            if len(fields) <= column_count
        }

    @cached_property
    def values(self) -> dict[int, dict]:
        return {
            record_id: {c: parse_value(text, self.types[c]) for c, text in row.items()}
            for record_id, row in self.rows.items()
        }

    def key_of(self, row: dict) -> tuple:
        return tuple(row[column] for column in sorted(set(self.key)))

    @cached_property
    def flaw(self) -> str | None:
        """The reason the file fails validation, or ``None`` if it is valid."""
        if self.faults:
            return "bad_encoding" if self.records is None else "bad_header"
        if any(INVALID in row.values() for row in self.values.values()):
            return "bad_values"
        keys = [self.key_of(row) for row in self.values.values()]
        if not keys:
            return "no_records"
        return (
            "bad_key"
            if len({key for key in keys if None not in key}) < len(keys)
            else None
        )

    def fits(self, base: FeedFile) -> bool:
        return (
            set(self.key) == set(base.key) and self.types.items() <= base.types.items()
        )


@dataclass
class StoredRow:
    values: dict
    first: tuple[int, int]
    last: tuple[int, int]


@dataclass
class Table:
    base: FeedFile
    rows: dict[tuple, StoredRow] = field(default_factory=dict)


@dataclass
class ReferenceLoader:
    update: bool = True
    refuse_stale: bool = False
    tables: dict[str, Table] = field(default_factory=dict)
    newest: dict[str, int] = field(default_factory=dict)

    def refusal(self, file: FeedFile) -> str | None:
        if file.flaw:
            return file.flaw
        if self.refuse_stale and file.delivery_id < self.newest.get(
            file.name, -math.inf
        ):
            return "stale_delivery"
        if file.is_full:
            return None
        if file.name not in self.tables:
            return "no_base_table"
        return None if file.fits(self.tables[file.name].base) else "schema_mismatch"

    def apply(self, file: FeedFile) -> tuple[str, str | None, int, int]:
        """Load one file and return its status, failure reason, and inserted and matched counts."""
        if reason := self.refusal(file):
            return "failed", reason, 0, 0
        self.newest[file.name] = file.delivery_id
        if file.is_full:
            self.tables[file.name] = Table(file)
        table = self.tables[file.name]
        initial_count = len(table.rows)
        for record_id, row in file.values.items():
            origin = (file.file_id, record_id)
            key = file.key_of(row)
            if key not in table.rows:
                table.rows[key] = StoredRow(
                    dict.fromkeys(table.base.columns) | row, origin, origin
                )
            elif self.update:
                table.rows[key].values.update(row)
                table.rows[key].last = origin
        inserted_count = len(table.rows) - initial_count
        return "finished", None, inserted_count, len(file.values) - inserted_count

    def apply_all(self, files: Iterable[FeedFile]) -> ReferenceLoader:
        for file in files:
            self.apply(file)
        return self

    def rows(self, name: str) -> list[StoredRow]:
        return list(self.tables[name].rows.values()) if name in self.tables else []


def read_delivered_files(data_dir: str) -> list[FeedFile]:
    """Read the large feed files from a data directory, in delivery order."""
    records_by_file: dict[int, list] = {}
    for row in (
        pq.read_table(f"{data_dir}/feed_records.parquet")
        .sort_by("record_id")
        .to_pylist()
    ):
        records_by_file.setdefault(row["file_id"], []).append(row)
    files = []
    for row in pq.read_table(f"{data_dir}/feed_files.parquet").to_pylist():
        file_records = records_by_file.get(row["file_id"], [])
        content = "".join(
            record["record_text"] + "\x02\n" for record in file_records
        ).encode()
        ids = [record["record_id"] for record in file_records]
        files.append(
            FeedFile(name=row.pop("file_name"), content=content, record_ids=ids, **row)
        )
    return sorted(files, key=lambda file: (file.delivery_id, file.file_id))


def read_uploaded_files(data_dir: str) -> list[FeedFile]:
    """Read the small uploaded files from a data directory, in arrival order."""
    return sort_by_arrival(
        FeedFile(
            r["upload_id"],
            r["file_name"],
            r["content"],
            r["arrived_at"],
            dialect=r["dialect"],
        )
        for r in pq.read_table(f"{data_dir}/upload_files.parquet").to_pylist()
    )


def sort_by_arrival(files: Iterable[FeedFile]) -> list[FeedFile]:
    return sorted(files, key=lambda file: (file.arrived_at, file.file_id))
