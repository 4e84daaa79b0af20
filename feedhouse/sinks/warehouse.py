"""Parquet tables with atomic multi-table commits.

Overwriting a Parquet folder deletes it first, so every write goes to a new folder. A small
commit file then lists the folders that make up each table::

    tables/<name>/<unique id>/*.parquet
    commits/0000000007.json

A table may be bucketed by key, with one folder per bucket. An update then rewrites only the
affected buckets.

Readers use the latest commit. They never see a partial write, and a run that fails before
committing has no visible effect. Superseded folders are retained for active readers;
:meth:`Warehouse.unused_folders` lists them so that the storage owner can expire them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from feedhouse.layout import Layout
from feedhouse.parallel import run_concurrently
from feedhouse.storage import (
    list_names,
    resolve_hadoop_path,
    make_scratch_path,
    escape_glob,
)

MAX_FOLDER_NAME_LENGTH = 100


class ConcurrentWriteError(RuntimeError):
    """Another run committed first. No changes were applied; retry from the latest version."""


class Warehouse:
    """A snapshot of the tables under ``root``, as of the last commit this instance read or wrote."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        commits = list_names(spark, f"{self.root}/commits")
        versions = [
            int(name.removesuffix(".json"))
            for name in commits
            if name.endswith(".json")
        ]
        self.version = max(versions, default=0)
        self._state = {"tables": {}, "batches": {}}
        if self.version:
            file_system, commit_path = resolve_hadoop_path(
                spark, self._commit_file(self.version)
            )
            with closing(file_system.open(commit_path)) as stream:
                self._state = json.loads(stream.readAllBytes())

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared checkpoint folder."""
        return cls(spark, make_scratch_path(spark, "warehouse"))

    def __contains__(self, name: str) -> bool:
        return name in self._state["tables"]

    def layouts(self) -> dict[str, Layout]:
        """Return the layout of each table loaded from feed files."""
        return {
            name: Layout.from_dict(table["layout"])
            for name, table in self._state["tables"].items()
            if table["layout"]
        }

    def read(self, name: str, undeclared: bool = False) -> DataFrame:
        """Read a table. Set ``undeclared`` to include trailing columns not in its layout."""
        return _read_table_files(self, self._state["tables"][name], undeclared)

    def bucket_count(self, name: str) -> int:
        """Return a table's bucket count, or 0 if it is not bucketed or does not exist."""
        return self._state["tables"].get(name, {}).get("buckets", 0)

    def read_buckets(self, name: str, bucket_ids: Collection[int]) -> DataFrame:
        table = self._state["tables"][name]
        folders = [
            folder
            for folder in table["folders"]
            if _parse_bucket_id(folder) in bucket_ids
        ]
        return _read_table_files(self, {**table, "folders": folders}, undeclared=False)

    def register_views(self) -> None:
        """Register each table as a temporary view, replacing ``-`` with ``_`` in its name."""
        for name in self._state["tables"]:
            if "-" not in name or name.replace("-", "_") not in self:
                self.read(name).createOrReplaceTempView(name.replace("-", "_"))

    def unused_folders(self) -> list[str]:
        """List unreferenced folders from superseded versions, failed runs and in-progress runs."""
        tables = self._state["tables"].values()
        in_use = {
            folder.partition("/bucket=")[0] for t in tables for folder in t["folders"]
        }
        all_folders = (
            f"tables/{table}/{version}"
            for table in list_names(self.spark, f"{self.root}/tables")
            for version in list_names(self.spark, f"{self.root}/tables/{table}")
        )
        return [
            f"{self.root}/{folder}" for folder in all_folders if folder not in in_use
        ]

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table in its own transaction and return the committed table."""
        with self.transaction() as transaction:
            transaction.replace(name, df)
        return self.read(name)

    def has_batch(self, stream: str, batch_id: int) -> bool:
        """Check whether a stream's micro-batch is already committed, so replays can be skipped."""
        return batch_id <= self._state["batches"].get(stream, -1)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all writes when the ``with`` block exits, or roll them back on error."""
        transaction = Transaction(self, self._state)
        try:
            yield transaction
        except Exception:
            transaction.discard()
            raise
        if transaction.state != self._state:
            self._commit(transaction)

    def _commit_file(self, version: int) -> str:
        return f"{self.root}/commits/{version:010d}.json"

    def _commit(self, transaction: Transaction) -> None:
        file_system, temp_path = resolve_hadoop_path(
            self.spark, f"{self.root}/commits/{uuid.uuid4().hex}.draft"
        )
        with closing(file_system.create(temp_path, False)) as stream:
            stream.write(json.dumps(transaction.state).encode())
        _, commit_path = resolve_hadoop_path(
            self.spark, self._commit_file(self.version + 1)
        )
        if file_system.exists(commit_path) or not file_system.rename(
            temp_path, commit_path
        ):
            file_system.delete(temp_path, False)
            transaction.discard()
            raise ConcurrentWriteError(
                f"{self.root} has moved past version {self.version}"
            )
        self.version += 1
        self._state = transaction.state


class Transaction:
    """A set of writes committed atomically. Threads may write different tables concurrently."""

    def __init__(self, warehouse: Warehouse, state: dict):
        self.state = {section: dict(entries) for section, entries in state.items()}
        self._warehouse = warehouse
        self._tables_before = state["tables"]
        self._written: dict[str, list[str]] = {}

    def replace(self, name: str, df: DataFrame, layout: Layout | None = None) -> None:
        """Overwrite a table's data, schema and layout."""
        self.state["tables"][name] = {
            "folders": [self._write(name, df)],
            "schema": df.schema.jsonValue(),
            "layout": layout and layout.to_dict(),
        }

    def replace_buckets(
        self, name: str, df: DataFrame, key_cols: Sequence[str], num_buckets: int
    ) -> None:
        """Overwrite only the buckets that have rows in ``df``.

        If the table's bucket count differs from ``num_buckets``, overwrite the whole table.
        """
        bucketed_df = df.withColumn(
            "bucket", build_bucket_expr(key_cols, num_buckets)
        ).hint("rebalance", "bucket")
        version_dir = self._write(name, bucketed_df, "bucket")
        entries = list_names(
            self._warehouse.spark, f"{self._warehouse.root}/{version_dir}"
        )
        table = self.state["tables"].get(name, {})
        folders = table["folders"] if table.get("buckets") == num_buckets else []
        folders = [
            *folders,
            *(
                f"{version_dir}/{entry}"
                for entry in entries
                if entry.startswith("bucket=")
            ),
        ]
        self.state["tables"][name] = {
            "folders": list(
                {_parse_bucket_id(folder): folder for folder in folders}.values()
            ),
            "schema": df.schema.jsonValue(),
            "layout": None,
            "buckets": num_buckets,
        }

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite multiple tables concurrently."""
        writes = [partial(self.replace, name, df) for name, df in tables.items()]
        run_concurrently(self._warehouse.spark, writes)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows without rewriting existing data, creating the table if needed."""
        table = self.state["tables"].get(name)
        if table is None:
            self.replace(name, df)
        elif (
            df.schema.simpleString()
            != StructType.fromJson(table["schema"]).simpleString()
        ):
            raise ValueError(f"the rows do not have the columns of table {name}")
        else:
            folders = [*table["folders"], self._write(name, df)]
            self.state["tables"][name] = {**table, "folders": folders}

    def read(self, name: str, undeclared: bool = False) -> DataFrame:
        """Read a table, including this transaction's uncommitted writes."""
        return _read_table_files(
            self._warehouse, self.state["tables"][name], undeclared
        )

    def revert(self, name: str) -> None:
        """Roll back this transaction's changes to one table."""
        del self.state["tables"][name]
        if name in self._tables_before:
            self.state["tables"][name] = self._tables_before[name]
        self._remove_folders(name)

    def record_batch(self, stream: str, batch_id: int) -> None:
        self.state["batches"][stream] = batch_id

    def discard(self) -> None:
        """Delete the folders written by this transaction."""
        for name in list(self._written):
            self._remove_folders(name)

    def _remove_folders(self, name: str) -> None:
        for folder in self._written.pop(name):
            file_system, path = resolve_hadoop_path(self._warehouse.spark, folder)
            file_system.delete(path, True)

    def _write(self, name: str, df: DataFrame, *partition_by: str) -> str:
        folder = f"tables/{name[:MAX_FOLDER_NAME_LENGTH]}/{uuid.uuid4().hex}"
        self._written.setdefault(name, []).append(f"{self._warehouse.root}/{folder}")
        df.write.partitionBy(*partition_by).parquet(f"{self._warehouse.root}/{folder}")
        return folder


def build_bucket_expr(key_cols: Sequence[str], num_buckets: int) -> Column:
    return pmod(xxhash64(*key_cols), lit(num_buckets))


def _parse_bucket_id(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _read_table_files(warehouse: Warehouse, table: dict, undeclared: bool) -> DataFrame:
    fields = StructType.fromJson(table["schema"]).fields
    if table["layout"] and not undeclared:
        fields = fields[: len(table["layout"]["columns"])]
    paths = [escape_glob(f"{warehouse.root}/{folder}") for folder in table["folders"]]
    reader = warehouse.spark.read.schema(StructType(fields))
    return reader.parquet(*paths, recursiveFileLookup="buckets" in table)
