"""Entry points for loading feed files into a warehouse."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit

from feedhouse.functions.evaluation import with_columns
from feedhouse.functions.records import DEFAULT_DIALECT, Dialect, ReadOptions
from feedhouse.loading.extracts import stage_feed, should_stage_feed
from feedhouse.loading.folding import OnMatch
from feedhouse.loading.ledger import CHECK_LEDGER, REJECTS, Ledger
from feedhouse.loading.routing import plan_load
from feedhouse.loading.tables import TableBuilder
from feedhouse.loading.validation import inspect
from feedhouse.operators.sizes import SHUFFLE_EXPANSION_FACTOR, input_bytes, small_tasks
from feedhouse.parallel import run_concurrently
from feedhouse.sinks.database import Database, TableRejectedError
from feedhouse.sinks.warehouse import Transaction, Warehouse
from feedhouse.sources.feed import Feed, FeedOpener
from feedhouse.sources.inbox import list_inbox, open_inbox
from feedhouse.storage import Staging, tidy

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadPolicy:
    """Options that control how files are applied and recorded.

    - ``on_match``: whether incremental files upsert rows or only insert new keys.
    - ``refuse_stale``: fail a file if a newer delivery of its table has already been loaded.
    - ``processed_at``: SQL for the ledger's ``timestamp_ntz``; it may reference manifest columns.
    - ``database``: a relational database to replicate every change to. If it rejects a table,
      that table's files fail with ``write_error``, with the error message as their ``detail``.
    - ``deliveries_per_commit``: process a backlog in batches, oldest deliveries first, so that
      a restart repeats only the batch in progress.
    - ``count_history``: also count inserted and matched rows for incremental files superseded by a
      full export in the same run. If disabled, those counts are null and the files are read once.
    """

    on_match: OnMatch = OnMatch.UPDATE
    refuse_stale: bool = True
    processed_at: str = "convert_timezone('UTC', localtimestamp())"
    database: Database | None = None
    deliveries_per_commit: int | None = None
    count_history: bool = True


# For jobs that need only the final tables.
TABLES_ONLY = LoadPolicy(count_history=False)


def load(feed: Feed, warehouse: Warehouse, policy: LoadPolicy = LoadPolicy()) -> None:
    """Load all files in feed order, each into the table identified by its file name.

    A full export overwrites its table and any other file is merged into it. A failed file changes
    nothing and does not block the rest. Tables, rejected records and the ledger are committed
    atomically, so a run interrupted at any point can safely be retried.
    """
    spark = warehouse.spark
    ledger = Ledger(warehouse)
    with (
        _size_partitions_for(feed, warehouse),
        Staging(spark) as staging,
        warehouse.transaction() as transaction,
    ):
        validation = inspect(feed, staging)
        plan = staging.keep(_plan(feed, validation.verdicts, ledger, staging, policy))
        builder = TableBuilder(feed, plan, warehouse, policy.on_match)
        builder.fold(staging)
        writes = [
            partial(builder.write, transaction, change) for change in builder.changes
        ]
        rejects = validation.rejects.select(ledger.next_run, "*")
        writes.append(partial(transaction.append, REJECTS, rejects))

        def record_outcomes(write_errors: Mapping[str, str]) -> None:
            outcomes = builder.outcomes(transaction, write_errors, policy.count_history)
            ledger.record(transaction, outcomes, expr(policy.processed_at))

        if policy.database is None and not builder.counts_written_rows:
            run_concurrently(
                spark, [partial(record_outcomes, write_errors={}), *writes]
            )
        else:
            run_concurrently(spark, writes)
            record_outcomes(
                _replicate_to_database(builder, transaction, policy.database)
                if policy.database
                else {}
            )
    log.info("committed version %d of %s", warehouse.version, warehouse.root)


def load_waiting(
    manifest: DataFrame,
    open_feed: FeedOpener,
    warehouse: Warehouse,
    policy: LoadPolicy = LoadPolicy(),
) -> bool:
    """Load the files that the ledger has not recorded. Return whether there were any."""
    with Staging(warehouse.spark) as staging:
        pending = Ledger(warehouse).waiting(manifest, staging)
        return _load_if_nonempty(pending, open_feed, warehouse, policy, load)


def refeed_failed(
    manifest: DataFrame,
    open_feed: FeedOpener,
    warehouse: Warehouse,
    policy: LoadPolicy = LoadPolicy(),
) -> bool:
    """Retry failed files against the current tables, stripping timestamps from their names.

    The staleness check is skipped and the ledger retains every attempt. Return whether there were
    any files to retry.
    """
    with Staging(warehouse.spark) as staging:
        failed = Ledger(warehouse).to_refeed(manifest, staging)
        return _load_if_nonempty(
            failed, open_feed, warehouse, replace(policy, refuse_stale=False), _reload
        )


@tidy
def ingest_inbox(
    spark: SparkSession,
    inbox: str,
    warehouse: Warehouse | str,
    dialect: Dialect = DEFAULT_DIALECT,
    options: ReadOptions = ReadOptions(),
    policy: LoadPolicy = LoadPolicy(),
) -> Warehouse:
    """Load all pending files from an inbox directory. This is a no-op if none are pending."""
    if isinstance(warehouse, str):
        warehouse = Warehouse(spark, warehouse)
    open_feed = partial(open_inbox, root=inbox, dialect=dialect, options=options)
    load_waiting(list_inbox(spark, inbox), open_feed, warehouse, policy)
    return warehouse


def check_waiting(
    manifest: DataFrame,
    open_feed: FeedOpener,
    warehouse: Warehouse,
    policy: LoadPolicy = LoadPolicy(),
) -> Ledger:
    """Dry-run a load, recording each pending file's outcome without building any table.

    Outcomes are written to a separate ledger, from which later checks resume.
    """
    ledger = Ledger(warehouse, CHECK_LEDGER)
    with Staging(warehouse.spark) as staging:
        pending = ledger.waiting(manifest, staging)
        if pending.isEmpty():
            return ledger
        with (
            open_feed(pending) as source_feed,
            _size_partitions_for(source_feed, warehouse),
        ):
            if feed := ledger.without_touched(source_feed, staging):
                plan = _plan(
                    feed, inspect(feed, staging).verdicts, ledger, staging, policy
                )
                outcomes = with_columns(
                    plan, rows_inserted="bigint(NULL)", rows_matched="bigint(NULL)"
                )
                with warehouse.transaction() as transaction:
                    ledger.record(transaction, outcomes, expr(policy.processed_at))
    return ledger


@contextmanager
def _size_partitions_for(feed: Feed, warehouse: Warehouse) -> Iterator[None]:
    """Limit the keys per task in both Spark sessions, since a streaming feed has its own."""
    shuffle_bytes = SHUFFLE_EXPANSION_FACTOR * input_bytes(feed.records())
    with (
        small_tasks(warehouse.spark, shuffle_bytes),
        small_tasks(feed.files.sparkSession, shuffle_bytes),
    ):
        yield


def _plan(
    feed: Feed,
    validation_results: DataFrame,
    ledger: Ledger,
    staging: Staging,
    policy: LoadPolicy,
) -> DataFrame:
    table_states = staging.keep(ledger.table_states()) if ledger.exists else None
    return plan_load(
        validation_results,
        feed.order,
        table_states,
        policy.refuse_stale and feed.has_deliveries,
    )


def _replicate_to_database(
    builder: TableBuilder, transaction: Transaction, database: Database
) -> dict[str, str]:
    """Replicate changes to a database, roll back rejected ones, and return the errors by table."""
    write_errors = {}
    for change in builder.changes:
        try:
            builder.mirror(transaction, change, database)
        except TableRejectedError as error:
            log.error("the database refused table %s: %s", change.name, error)
            transaction.revert(change.name)
            write_errors[change.name] = str(error)
    return write_errors


def _reload(feed: Feed, warehouse: Warehouse, policy: LoadPolicy) -> None:
    """Reload failed files. A small subset of an archive is staged once for validation and loading.

    Tasks are still sized for the whole feed, since the merge targets may be that large.
    """
    with _size_partitions_for(feed, warehouse), Staging(warehouse.spark) as staging:
        if should_stage_feed(feed, *Ledger(warehouse).rows_parsed()):
            feed = stage_feed(feed, feed.readable, staging)
        load(feed, warehouse, policy)


def _load_if_nonempty(
    manifest: DataFrame,
    open_feed: FeedOpener,
    warehouse: Warehouse,
    policy: LoadPolicy,
    load_fn: Callable[[Feed, Warehouse, LoadPolicy], None],
) -> bool:
    if manifest.isEmpty():
        log.info("no files to load into %s", warehouse.root)
        return False
    for batch in _batch_manifest(manifest, policy.deliveries_per_commit):
        with open_feed(batch) as source_feed, Staging(warehouse.spark) as staging:
            if feed := Ledger(warehouse).without_touched(source_feed, staging):
                load_fn(feed, warehouse, policy)
    return True


def _batch_manifest(manifest: DataFrame, size: int | None) -> Iterator[DataFrame]:
    """Yield batches of ``size`` deliveries. A null ``delivery_id`` counts as the first delivery."""
    if size is None:
        yield manifest
        return
    deliveries = (
        manifest.select("delivery_id").distinct().orderBy("delivery_id").collect()
    )
    for start in range(0, len(deliveries), size):
        delivery_ids = [row.delivery_id for row in deliveries[start : start + size]]
        matches_null_id = isnull("delivery_id") & lit(None in delivery_ids)
        yield manifest.where(col("delivery_id").isin(delivery_ids) | matches_null_id)
