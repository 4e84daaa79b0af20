"""Command-line interface. Run with ``python -m feedhouse <command>`` or ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedhouse.catalog import audits, reports
from feedhouse.functions.records import COMMON_NULL_WORDS, DIALECTS, ReadOptions
from feedhouse.loading.folding import OnMatch
from feedhouse.loading.ledger import CHECK_LEDGER, LOAD_LEDGER, Ledger
from feedhouse.loading.loader import (
    LoadPolicy,
    check_waiting,
    load_waiting,
    refeed_failed,
)
from feedhouse.session import build_session
from feedhouse.sinks.database import Database
from feedhouse.sinks.warehouse import Warehouse
from feedhouse.sources.inbox import (
    list_inbox,
    open_inbox,
    open_small_files,
    watch_inbox,
)
from feedhouse.storage import tidy
from feedhouse.streaming.files import load_arrivals

# Credentials come from the environment so that they stay out of process lists and job logs.
CREDENTIALS = {"user": "FEEDHOUSE_DB_USER", "password": "FEEDHOUSE_DB_PASSWORD"}

# Maps each report name to its function and input tables.
REPORTS = {
    "placeholder-artists": (reports.placeholder_artists, ["artist"]),
    "artists-by-parent-genre": (
        reports.artists_by_parent_genre,
        ["artist", "genre_artist", "genre"],
    ),
    "artists-per-genre": (reports.artists_per_genre, ["genre", "genre_artist"]),
    "average-genres-per-artist": (
        reports.average_genres_per_artist,
        ["artist", "genre_artist"],
    ),
    "duplicate-genre-names": (reports.duplicate_genre_names, ["genre"]),
    "genre-parentage": (reports.genre_parentage, ["genre"]),
    "orphans": (audits.orphans, ["artist", "genre_artist", "genre"]),
}

MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. Return exit code 1 if any file failed in this run, otherwise 0."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("feedhouse").setLevel(logging.INFO)
    return options.run(options, Warehouse(spark or build_session(), options.warehouse))


@tidy
def _run_load(options: argparse.Namespace, warehouse: Warehouse) -> int:
    spark = warehouse.spark
    inbox = options.inbox
    version_before = warehouse.version
    overrides = {
        name: getattr(options, name)
        for name in ("separator", "record_end", "comment_mark")
    }
    dialect = replace(
        DIALECTS[options.dialect], **{k: v for k, v in overrides.items() if v}
    )
    read_options = ReadOptions(
        COMMON_NULL_WORDS if options.null_words else (), options.inline_comments
    )
    opener = open_small_files if options.small_files else open_inbox
    open_feed = partial(opener, root=inbox, dialect=dialect, options=read_options)
    credentials = {
        key: os.environ[name] for key, name in CREDENTIALS.items() if name in os.environ
    }
    policy = LoadPolicy(
        on_match=options.on_match,
        refuse_stale=not options.accept_stale,
        database=(
            Database(spark, options.database, credentials) if options.database else None
        ),
        deliveries_per_commit=options.deliveries_per_commit,
    )

    if options.command == "watch":
        file_stream = watch_inbox(spark, inbox, f"{warehouse.root}/notices")
        load_arrivals(file_stream, open_feed, warehouse, policy)
    else:
        options.job(list_inbox(spark, inbox), open_feed, warehouse, policy)

    ledger = Ledger(
        warehouse, CHECK_LEDGER if options.command == "check" else LOAD_LEDGER
    )
    outcomes = ledger.entries().where(f"run > {version_before}")
    outcomes.groupBy("status", "reason").count().orderBy("status", "reason").show(
        truncate=False
    )
    return 0 if outcomes.where("reason IS NOT NULL").isEmpty() else 1


def _run_report(options: argparse.Namespace, warehouse: Warehouse) -> int:
    report, tables = REPORTS[options.name]
    if missing := [table for table in tables if table not in warehouse]:
        raise SystemExit(f"{warehouse.root} has no table {', '.join(missing)}")
    return _output_result(report(*map(warehouse.read, tables)), options.output)


def _run_sql(options: argparse.Namespace, warehouse: Warehouse) -> int:
    warehouse.register_views()
    return _output_result(warehouse.spark.sql(options.query), options.output)


def _run_ledger(options: argparse.Namespace, warehouse: Warehouse) -> int:
    entries = Ledger(warehouse).entries().drop("layout", "checksum")
    return _output_result(entries.orderBy(entries.run.desc(), "path"), options.output)


def _output_result(result: DataFrame, output_path: str | None) -> int:
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    load_parser = argparse.ArgumentParser(add_help=False)
    add_arg = load_parser.add_argument
    add_arg("inbox", help="folder of feed files, at <delivery number>/<table name>")
    add_arg("warehouse", help="folder of the tables and the ledger")
    add_arg("--dialect", choices=DIALECTS, default="standard")
    add_arg("--separator", help="character between fields, if not the dialect's")
    add_arg("--record-end", help="character after each record, if not the dialect's")
    add_arg(
        "--comment-mark", help="character that starts a comment, if not the dialect's"
    )
    add_arg(
        "--null-words",
        action="store_true",
        help="read NA, null, NaN and the like as null",
    )
    add_arg(
        "--inline-comments",
        action="store_true",
        help="let a comment start inside a record",
    )
    add_arg("--on-match", type=OnMatch, choices=list(OnMatch), default=OnMatch.UPDATE)
    add_arg(
        "--accept-stale",
        action="store_true",
        help="apply files older than their table too",
    )
    add_arg("--small-files", action="store_true", help="read many whole files per task")
    add_arg(
        "--deliveries-per-commit",
        type=int,
        metavar="N",
        help="commit a backlog in steps",
    )
    add_arg(
        "--database", metavar="JDBC_URL", help="also keep the tables in this database"
    )

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument("warehouse", help="folder of the tables and the ledger")
    output_parser.add_argument(
        "--output", help="new Parquet folder for the whole result"
    )

    parser = argparse.ArgumentParser(
        prog="feedhouse",
        description="Load feed files into tables. @FILE reads arguments from FILE, one per line.",
        fromfile_prefix_chars="@",
    )
    add_command = parser.add_subparsers(dest="command", required=True).add_parser
    for name, job, help_text in (
        ("ingest", load_waiting, "load every file that is not in the ledger"),
        ("refeed", refeed_failed, "try the failed files again"),
        (
            "check",
            check_waiting,
            "judge new files in a ledger of their own, and load nothing",
        ),
    ):
        add_command(name, parents=[load_parser], help=help_text).set_defaults(
            run=_run_load, job=job
        )
    watch = add_command(
        "watch", parents=[load_parser], help="load the files new since the last watch"
    )
    watch.set_defaults(run=_run_load)
    add_command(
        "ledger", parents=[output_parser], help="show each file's outcome"
    ).set_defaults(run=_run_ledger)
    report = add_command(
        "report", parents=[output_parser], help="run a report on the loaded catalog"
    )
    report.add_argument("name", choices=REPORTS)
    report.set_defaults(run=_run_report)
    sql = add_command(
        "sql",
        parents=[output_parser],
        help="run a Spark SQL query on the loaded tables",
    )
    sql.add_argument("query")
    sql.set_defaults(run=_run_sql)
    return parser
