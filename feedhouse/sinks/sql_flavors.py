"""SQL dialects: database-specific statements and column type mappings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from feedhouse.layout import Layout, TableColumn


class SqlFlavor:
    """Base dialect using standard ``MERGE`` and transactional DDL, with Apache Derby's limits."""

    quote_mark = '"'
    long_text = "CLOB"
    one_row_after = "OFFSET {} ROWS FETCH NEXT ROW ONLY"
    longest_varchar = 32672
    # Derby measures string length in UTF-16 code units, up to two per character.
    units_per_character = 2
    column_types = {
        "tinyint": "SMALLINT",
        "float": "REAL",
        "timestamp_ntz": "TIMESTAMP",
        "binary": "BLOB",
    }

    def quote(self, name: str) -> str:
        quote_char = self.quote_mark
        return quote_char + name.replace(quote_char, quote_char * 2) + quote_char

    def column_type(self, column: TableColumn, layout: Layout) -> str:
        if column.spark_type != "string":
            return self.column_types.get(column.spark_type, column.spark_type.upper())
        length = (column.max_length or 0) * self.units_per_character
        if 0 < length <= self.longest_varchar:
            return f"VARCHAR({length})"
        return (
            f"VARCHAR({self.longest_varchar})"
            if column.name in layout.key
            else self.long_text
        )

    def takes_rows_directly(self, layout: Layout) -> bool:
        """Return whether Spark can write directly to a table with this layout.

        Spark sends null strings to Derby as CLOBs, which VARCHAR columns reject.
        """
        nullable = (
            column for column in layout.columns if column.name not in layout.key
        )
        return not any(
            self.column_type(c, layout).startswith("VARCHAR") for c in nullable
        )

    def convert(self, value: str, column_type: str) -> str:
        """Build an expression that casts a staged value to the target column type."""
        return f"CAST({value} AS {column_type})"

    def value_at(self, table: str, column: str, offset: int) -> str:
        """Build a subquery for the column's value at zero-based ``offset`` in sort order."""
        offset_clause = self.one_row_after.format(offset)
        return f"(SELECT {column} FROM {table} ORDER BY {column} {offset_clause})"

    def swap(self, table: str, new_table: str, backup_table: str) -> list[str]:
        """Build the statements that atomically replace ``table`` with ``new_table``."""
        return [f"DROP TABLE {table}", f"RENAME TABLE {new_table} TO {table}"]

    def merge(
        self,
        table: str,
        staging_table: str,
        values: Mapping[str, str],
        key: Sequence[str],
        update: bool,
    ) -> str:
        """Build an upsert. ``values`` maps target columns to expressions over ``staging_table``."""
        join_condition = " AND ".join(
            f"{table}.{column} = {values[column]}" for column in key
        )
        updates = [
            f"{column} = {value}"
            for column, value in values.items()
            if column not in key
        ]
        matched_clause = (
            f"WHEN MATCHED THEN UPDATE SET {', '.join(updates)}"
            if update and updates
            else ""
        )
        return (
            f"MERGE INTO {table} USING {staging_table} ON {join_condition} {matched_clause} WHEN NOT MATCHED THEN "
            f"INSERT ({', '.join(values)}) VALUES ({', '.join(values.values())})"
        )


class MySqlFlavor(SqlFlavor):
    """Dialect for MySQL 8 with InnoDB."""

    quote_mark = "`"
    long_text = "LONGTEXT"
    one_row_after = "LIMIT 1 OFFSET {}"
    longest_varchar = 4000
    units_per_character = 1
    column_types = {"timestamp_ntz": "DATETIME", "binary": "LONGBLOB"}
    key_bytes = 3072
    # Maximum size of any numeric, date or time value; the largest is a 38-digit DECIMAL.
    fixed_key_bytes = 18
    bytes_per_unit = {"string": 4, "binary": 1}
    # Use a binary NO PAD collation so that 'NA', 'na' and 'NA ' are distinct keys.
    key_collation = "utf8mb4_0900_bin"

    def column_type(self, column: TableColumn, layout: Layout) -> str:
        is_text = column.spark_type == "string"
        if (length := self._key_lengths(layout).get(column.name)) is None:
            base_type = super().column_type(column, layout)
            return f"{base_type} CHARACTER SET utf8mb4" if is_text else base_type
        if is_text:
            return (
                f"VARCHAR({length}) CHARACTER SET utf8mb4 COLLATE {self.key_collation}"
            )
        return f"VARBINARY({length})"

    def _key_lengths(self, layout: Layout) -> dict[str, int]:
        """Split the key's byte limit among variable-length columns, reallocating unused bytes."""
        key_columns = [column for column in layout.columns if column.name in layout.key]
        column_sizes = sorted(
            (
                (column.max_length or self.key_bytes) * unit_bytes,
                unit_bytes,
                column.name,
            )
            for column in key_columns
            if (unit_bytes := self.bytes_per_unit.get(column.spark_type))
        )
        lengths = {}
        remaining_bytes = self.key_bytes - self.fixed_key_bytes * (
            len(key_columns) - len(column_sizes)
        )
        for max_bytes, unit_bytes, name in column_sizes:
            lengths[name] = (
                min(max_bytes, remaining_bytes // (len(column_sizes) - len(lengths)))
                // unit_bytes
            )
            remaining_bytes -= lengths[name] * unit_bytes
        return lengths

    def takes_rows_directly(self, layout: Layout) -> bool:
        return True

    def convert(self, value: str, column_type: str) -> str:
        return value

    def swap(self, table: str, new_table: str, backup_table: str) -> list[str]:
        return [
            f"RENAME TABLE {table} TO {backup_table}, {new_table} TO {table}",
            f"DROP TABLE {backup_table}",
        ]

    def merge(
        self,
        table: str,
        staging_table: str,
        values: Mapping[str, str],
        key: Sequence[str],
        update: bool,
    ) -> str:
        updates = values if update else {key[0]: f"{table}.{key[0]}"}
        assignments = ", ".join(
            f"{table}.{column} = {value}" for column, value in updates.items()
        )
        return (
            f"INSERT INTO {table} ({', '.join(values)}) SELECT {', '.join(values.values())} "
            f"FROM {staging_table} ON DUPLICATE KEY UPDATE {assignments}"
        )


class MariaDbFlavor(MySqlFlavor):
    key_collation = "utf8mb4_nopad_bin"


FLAVORS = {"derby": SqlFlavor, "mysql": MySqlFlavor, "mariadb": MariaDbFlavor}


def flavor_of(url: str) -> SqlFlavor:
    subprotocol = url.removeprefix("jdbc:").partition(":")[0]
    if subprotocol not in FLAVORS:
        raise ValueError(
            f"unsupported database {subprotocol!r}; use one of {sorted(FLAVORS)}"
        )
    return FLAVORS[subprotocol]()
