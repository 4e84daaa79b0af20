"""Table layouts: the columns, types and key declared by a table's latest full export."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass

from feedhouse.functions.types import spark_type_name

# Builds a struct column with the fields of ``Layout`` from a file's parsed header.
DECLARED_LAYOUT = f"""named_struct(
    'columns', transform(column_names, (name, i) -> named_struct(
        'name', name,
        'declared_type', declared_types[i],
        'spark_type', {spark_type_name("types[i]")},
        'max_length', if(types[i].kind = 'string', types[i].size, NULL))),
    'key', array_distinct(key_columns))"""

LAYOUT_TYPE = """struct<
    columns: array<struct<
        name: string, declared_type: string, spark_type: string, max_length: bigint>>,
    key: array<string>>"""


def fits(incremental_layout: str, table_layout: str) -> str:
    """Build a SQL predicate checking that an incremental export is compatible with the table.

    The export must have the same key and a subset of the table's columns, with matching types.
    """
    return f"""(sort_array({incremental_layout}.key) = sort_array({table_layout}.key)
                AND forall({incremental_layout}.columns, c -> array_contains({table_layout}.columns, c)))"""


@dataclass(frozen=True)
class TableColumn:
    name: str
    declared_type: str
    spark_type: str
    max_length: int | None = None


@dataclass(frozen=True)
class Layout:
    columns: tuple[TableColumn, ...]
    key: tuple[str, ...]

    @classmethod
    def from_dict(cls, data: Mapping) -> Layout:
        columns = tuple(TableColumn(**column) for column in data["columns"])
        return cls(columns, tuple(data["key"]))

    def to_dict(self) -> dict:
        return asdict(self)

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def aliases(self) -> list[str]:
        """SQL-safe positional aliases, since column names may be empty or contain any character."""
        return [f"c{position}" for position in range(len(self.columns))]

    @property
    def key_aliases(self) -> list[str]:
        return [self.aliases[self.names.index(name)] for name in self.key]
