"""Test the database sink against an embedded database in the Spark session's JVM."""

import pytest
from pyspark.sql import DataFrameWriter

from feedhouse import Database, Layout, Ledger, LoadPolicy, TableColumn, ingest_inbox
from feedhouse.sinks.database import TableRejectedError, embedded_database
from feedhouse.sinks.sql_flavors import flavor_of
from tests.support.checks import assert_rows, collect_rows
from tests.support.feed_files import (
    write_inbox_files,
    make_feed_content,
    make_incremental_content,
    outcomes,
)

ID_COLUMN = TableColumn("id", "BIGINT", "bigint")
TEXT = TableColumn('the "text"', "VARCHAR(3)", "string", 3)
LAYOUT = Layout((ID_COLUMN, TEXT), ("id",))


@pytest.fixture
def database(spark):
    with embedded_database(spark) as embedded:
        yield embedded


def table(spark, values: str):
    return spark.sql(f"SELECT bigint(col1), string(col2) FROM VALUES {values}")


def test_replace_then_merge(spark, database):
    database.replace("t", table(spark, "(9, 'old')"), LAYOUT)
    database.replace("t", table(spark, "(1, '😀😀😀'), (2, 'b  '), (3, 'c')"), LAYOUT)
    for _ in range(2):
        database.merge("t", table(spark, r"(3, NULL), (4, 'a\nb')"), LAYOUT)
    database.merge("t", table(spark, "(1, 'no'), (5, 'new')"), LAYOUT, update=False)
    database.merge("t", spark.range(5, 7), Layout((ID_COLUMN,), ("id",)))
    assert_rows(
        database.read("t", LAYOUT),
        [(1, "😀😀😀"), (2, "b  "), (3, None), (4, "a\nb"), (5, "new"), (6, None)],
    )
    assert database.tables() == ["t"]
    assert database.primary_key("t") == ["id"]


def test_rejected_replace_preserves_existing_table(spark, database):
    database.replace("t", table(spark, "(1, 'a')"), LAYOUT)
    with pytest.raises(TableRejectedError):
        database.replace("t", table(spark, "(2, 'b'), (2, 'c')"), LAYOUT)
    assert_rows(database.read("t", LAYOUT), [(1, "a")])
    assert database.tables() == ["t"]


def test_restages_rows_duplicated_by_task_retry(spark, database, monkeypatch):
    original_send = Database._send
    repeat_counts = iter([2, 1])

    def send_repeatedly(self, df, table_name):
        for _ in range(next(repeat_counts)):
            original_send(self, df, table_name)

    monkeypatch.setattr(Database, "_send", send_repeatedly)
    database.replace("t", table(spark, "(1, 'a'), (2, 'b')"), LAYOUT)
    assert_rows(database.read("t", LAYOUT), [(1, "a"), (2, "b")])
    assert database.tables() == ["t"]


def test_load_keeps_database_in_sync_with_warehouse(
    spark, tmp_path, warehouse, database
):
    header = {
        "columns": "id|code|small|price|ratio|flag|day|at|instant|blob|note",
        "types": (
            "BIGINT|CHAR(3)|TINYINT|DECIMAL(9,3)|FLOAT|BOOLEAN|DATE|DATETIME|TIMESTAMP|BLOB|TEXT"
        ),
        "key": "code|id",
    }
    timestamp = "2024-03-10 02:30:00"
    row = f"9007199254740993|007|-128|1.2345|0.1|1|2020-01-02|{timestamp}|{timestamp}|é|{'x' * 40000}"
    policy = LoadPolicy(database=database)
    # Derby's maximum decimal precision is 31.
    high_precision_content = make_feed_content("1|1", types="INT|DECIMAL(38)")
    for files in (
        {
            "1/t": make_feed_content(row, "2|NA|5", **header),
            "1/u": high_precision_content,
        },
        {"2/t": make_incremental_content("2|NA", "2|na|7", **header)},
    ):
        ingest_inbox(
            spark, write_inbox_files(tmp_path / "in", files), warehouse, policy=policy
        )
    assert outcomes(warehouse) == {
        "1/t": (None, 2, 0),
        "1/u": ("write_error", 0, 0),
        "2/t": (None, 1, 1),
    }
    assert database.tables() == list(warehouse.layouts()) == ["t"]
    assert database.primary_key("t") == ["code", "id"]
    assert_rows(
        database.read("t", warehouse.layouts()["t"]), collect_rows(warehouse.read("t"))
    )


def test_writes_rows_once_in_batches_of_1000(spark, database, monkeypatch):
    original_options = DataFrameWriter.options
    original_execute = Database._execute
    batch_sizes = []
    statements = []

    def spy_options(writer, **kwargs):
        batch_sizes.append(kwargs["batchsize"])
        return original_options(writer, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "options", spy_options)
    monkeypatch.setattr(
        Database,
        "_execute",
        lambda *args: statements.extend(args[1:]) or original_execute(*args),
    )
    database.replace("t", spark.range(2500), Layout((ID_COLUMN,), ("id",)))
    assert batch_sizes == [1000]
    assert not any(statement.startswith("INSERT") for statement in statements)
    assert database.read("t", Layout((ID_COLUMN,), ("id",))).count() == 2500


def test_write_failure_is_isolated_to_its_table(
    spark, tmp_path, warehouse, database, monkeypatch
):
    original_send = Database._send

    def send_with_null_key(self, df, table_name):
        if "cursed" in df.columns:
            df = df.withColumn("id", df.id + None)
        original_send(self, df, table_name)

    monkeypatch.setattr(Database, "_send", send_with_null_key)
    files = {
        "1/t": make_feed_content("1|a"),
        "1/u": make_feed_content("1|1", columns="id|cursed", types="INT|INT"),
    }
    inbox = write_inbox_files(tmp_path / "in", files)
    ingest_inbox(spark, inbox, warehouse, policy=LoadPolicy(database=database))
    assert outcomes(warehouse) == {"1/t": (None, 1, 0), "1/u": ("write_error", 0, 0)}
    assert "NULL" in Ledger(warehouse).entries().where("file_name = 'u'").first().detail
    assert database.tables() == ["t"]


def test_mysql_key_columns_fit_index_limit_and_use_no_pad_collation():
    a, b = (TableColumn(name, "TEXT", "string") for name in "ab")
    layout = Layout((ID_COLUMN, TEXT, a, b), ("id", TEXT.name, "a", "b"))
    mysql = flavor_of("jdbc:mysql:catalog")
    mariadb = flavor_of("jdbc:mariadb:catalog")
    assert [mysql.column_type(column, layout) for column in layout.columns] == [
        "BIGINT",
        *(
            f"VARCHAR({n}) CHARACTER SET utf8mb4 COLLATE utf8mb4_0900_bin"
            for n in (3, 380, 380)
        ),
    ]
    assert mariadb.column_type(a, Layout((a, b), ("a",))) == (
        "VARCHAR(768) CHARACTER SET utf8mb4 COLLATE utf8mb4_nopad_bin"
    )


def test_mysql_statements():
    mysql = flavor_of("jdbc:mysql://db.example/catalog")
    assert mysql.quote("a`b") == "`a``b`"
    assert mysql.column_type(TEXT, LAYOUT) == "VARCHAR(3) CHARACTER SET utf8mb4"
    assert mysql.swap("t", "new", "old") == [
        "RENAME TABLE t TO old, new TO t",
        "DROP TABLE old",
    ]
    assert mysql.merge("t", "s", {"id": "s.c0", "v": "s.c1"}, ["id"], update=True) == (
        "INSERT INTO t (id, v) SELECT s.c0, s.c1 FROM s "
        "ON DUPLICATE KEY UPDATE t.id = s.c0, t.v = s.c1"
    )
    with pytest.raises(ValueError, match="unsupported"):
        flavor_of("jdbc:other:catalog")
