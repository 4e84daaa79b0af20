"""JDBC sink for relational tables with primary keys.

Executors write rows to a staging table in parallel batches. A single database transaction then
swaps it in or merges it, so readers never see a partial load and a failed load leaves the
target table unchanged.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, closing, contextmanager

from py4j.java_gateway import JavaObject, is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from feedhouse.layout import Layout
from feedhouse.sinks.sql_flavors import flavor_of
from feedhouse.storage import Staging

BATCH_SIZE = 1000
MAX_CONNECTIONS = 8
STAGING_ATTEMPTS = 3

# SQLSTATE classes for connection failures, authentication failures and deadlocks.
_TRANSIENT_SQLSTATE_CLASSES = ("08", "28", "40")


class TableRejectedError(RuntimeError):
    """The database is available but rejected this table's columns, key or values."""


class Database:
    """A database at a JDBC ``url``, with connection ``properties`` like ``user`` and ``password``.

    Input DataFrames must follow the column order of their :class:`~feedhouse.layout.Layout`.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        batch_size: int = BATCH_SIZE,
        max_connections: int = MAX_CONNECTIONS,
    ):
        self._spark = spark
        self._url = url
        self._properties = dict(properties or {})
        self._flavor = flavor_of(url)
        self._batch_size = batch_size
        self._max_connections = max_connections

    def replace(self, name: str, df: DataFrame, layout: Layout) -> None:
        """Create or replace a table, with the layout's column types and primary key."""
        quote = self._flavor.quote
        column_defs = [
            f"{quote(column)} {sql_type}"
            + (" NOT NULL" if column in layout.key else "")
            for column, sql_type in self._column_types(layout).items()
        ]
        key = ", ".join(map(quote, layout.key))
        schema_ddl = f"({', '.join(column_defs)})"
        with ExitStack() as stack:
            names_are_identifiers = all(map(str.isidentifier, layout.names))
            if names_are_identifiers and self._flavor.takes_rows_directly(layout):
                new_table = stack.enter_context(
                    self._staged(df, layout.names, schema_ddl)
                )
                statements = []
            else:
                new_table = stack.enter_context(self._temporary_table(schema_ddl))
                staging_table = stack.enter_context(self._staged(df, layout.aliases))
                values = ", ".join(self._values(staging_table, layout).values())
                statements = [
                    f"INSERT INTO {new_table} SELECT {values} FROM {staging_table}"
                ]
            statements.append(f"ALTER TABLE {new_table} ADD PRIMARY KEY ({key})")
            if self.has_table(name):
                statements += self._flavor.swap(
                    quote(name), new_table, quote(_generate_staging_name())
                )
            else:
                statements.append(f"RENAME TABLE {new_table} TO {quote(name)}")
            self._execute(*statements)

    def merge(
        self, name: str, df: DataFrame, layout: Layout, update: bool = True
    ) -> None:
        """Upsert rows by key. If ``update`` is false, only insert rows with new keys.

        Keys in ``df`` must be unique. ``layout`` may omit columns of the target table.
        """
        quote = self._flavor.quote
        key = [quote(column) for column in layout.key]
        with self._staged(df, layout.aliases) as staging_table:
            values = self._values(staging_table, layout)
            self._execute(
                self._flavor.merge(quote(name), staging_table, values, key, update)
            )

    def read(self, name: str, layout: Layout) -> DataFrame:
        """Read a table in parallel, partitioned into even key ranges computed by the database."""
        quote = self._flavor.quote
        select_exprs = [
            f"{quote(n)} AS {quote(alias)}"
            for n, alias in zip(layout.names, layout.aliases)
        ]
        schema_fields = [
            f"{alias} {c.spark_type}"
            for alias, c in zip(layout.aliases, layout.columns)
        ]
        row_count = self._number(f"SELECT COUNT(*) FROM {quote(name)}")
        rows_per_partition = max(
            self._batch_size, -(-row_count // self._max_connections)
        )
        boundaries = [
            self._flavor.value_at(quote(name), quote(layout.key[0]), offset)
            for offset in range(rows_per_partition, row_count, rows_per_partition)
        ]
        partition_column = quote(layout.key_aliases[0])
        lower, upper = (
            [f"{partition_column} {op} {bound}" for bound in boundaries]
            for op in (">=", "<")
        )
        options = {
            "customSchema": ", ".join(schema_fields),
            "fetchsize": str(self._batch_size),
        }
        return self._spark.read.jdbc(
            self._url,
            f"(SELECT {', '.join(select_exprs)} FROM {quote(name)}) AS picked",
            predicates=[
                " AND ".join(bounds)
                for bounds in zip(["1 = 1", *lower], [*upper, "1 = 1"])
            ],
            properties=self._properties | options,
        ).toDF(*layout.names)

    def tables(self) -> list[str]:
        with self._connection() as connection:
            result_set = connection.getMetaData().getTables(
                connection.getCatalog(), connection.getSchema(), "%", None
            )
            return [
                result_set.getString("TABLE_NAME") for _ in iter(result_set.next, False)
            ]

    def has_table(self, name: str) -> bool:
        return name in self.tables()

    def primary_key(self, name: str) -> list[str]:
        with self._connection() as connection:
            result_set = connection.getMetaData().getPrimaryKeys(
                connection.getCatalog(), connection.getSchema(), name
            )
            key_columns = [
                (result_set.getInt("KEY_SEQ"), result_set.getString("COLUMN_NAME"))
                for _ in iter(result_set.next, False)
            ]
        return [column for _, column in sorted(key_columns)]

    def _column_types(self, layout: Layout) -> dict[str, str]:
        return {c.name: self._flavor.column_type(c, layout) for c in layout.columns}

    def _values(self, staging_table: str, layout: Layout) -> dict[str, str]:
        quote = self._flavor.quote
        return {
            quote(name): self._flavor.convert(
                f"{staging_table}.{quote(alias)}", sql_type
            )
            for alias, (name, sql_type) in zip(
                layout.aliases, self._column_types(layout).items()
            )
        }

    @contextmanager
    def _staged(
        self, df: DataFrame, column_names: list[str], schema_ddl: str = ""
    ) -> Iterator[str]:
        """Yield a staging table with ``column_names`` that holds each row of ``df`` exactly once.

        If an executor is lost just after committing, its task is retried and writes duplicates.
        A row count check detects this, and the write is retried with a new table.
        """
        with Staging(self._spark) as staging:
            materialized_df = staging.keep(df.toDF(*column_names))
            expected_count = materialized_df.count()
            for _ in range(STAGING_ATTEMPTS):
                with self._temporary_table(schema_ddl) as table:
                    self._send(materialized_df, table)
                    if self._number(f"SELECT COUNT(*) FROM {table}") == expected_count:
                        yield table
                        return
        raise RuntimeError(
            f"retried tasks repeated rows in {STAGING_ATTEMPTS} attempts to stage"
        )

    def _send(self, df: DataFrame, table: str) -> None:
        writer = df.write.options(
            batchsize=self._batch_size, numPartitions=self._max_connections
        )
        with self._noticing_refusal():
            writer.jdbc(self._url, table, "append", self._properties)

    @contextmanager
    def _noticing_refusal(self) -> Iterator[None]:
        """Wrap table-specific SQL errors in ``TableRejectedError`` and re-raise all others."""
        try:
            yield
        except Py4JJavaError as error:
            gateway, cause = self._spark.sparkContext._gateway, error.java_exception
            while cause is not None and not is_instance_of(
                gateway, cause, "java.sql.SQLException"
            ):
                cause = cause.getCause()
            if cause is None or str(cause.getSQLState()).startswith(
                _TRANSIENT_SQLSTATE_CLASSES
            ):
                raise
            raise TableRejectedError(cause.getMessage()) from error

    @contextmanager
    def _temporary_table(self, schema_ddl: str = "") -> Iterator[str]:
        name = _generate_staging_name()
        try:
            if schema_ddl:
                self._execute(f"CREATE TABLE {self._flavor.quote(name)} {schema_ddl}")
            yield self._flavor.quote(name)
        finally:
            if self.has_table(name):
                self._execute(f"DROP TABLE {self._flavor.quote(name)}")

    def _connection(self) -> closing[JavaObject]:
        java = self._spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        return closing(java.sql.DriverManager.getConnection(self._url, properties))

    def _execute(self, *statements: str) -> None:
        with self._connection() as connection, self._noticing_refusal():
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            except Py4JJavaError:
                connection.rollback()
                raise

    def _number(self, query: str) -> int:
        with self._connection() as connection:
            result_set = connection.createStatement().executeQuery(query)
            result_set.next()
            return result_set.getLong(1)


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a temporary in-memory Derby database for testing a load without a server.

    The database is only visible to this JVM, so the session must run in local mode.
    """
    if not spark.sparkContext._jsc.isLocal():
        raise RuntimeError(
            "executors cannot reach an embedded database; pass a shared Database"
        )
    java = spark._jvm.java
    java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{_generate_staging_name()}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(spark, url)
    finally:
        try:
            java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as error:
            # Derby reports a successful drop as an exception with this SQLSTATE.
            if error.java_exception.getSQLState() != "08006":
                raise


def _generate_staging_name() -> str:
    return f"staging_{uuid.uuid4().hex}"
