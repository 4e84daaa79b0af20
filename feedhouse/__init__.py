"""Load self-describing delimited feed files into keyed tables on Spark, and report on them."""

from feedhouse.functions.records import (
    COMMON_NULL_WORDS,
    DIALECTS,
    Dialect,
    ReadOptions,
)
from feedhouse.layout import Layout, TableColumn
from feedhouse.loading.folding import OnMatch
from feedhouse.loading.ledger import Ledger
from feedhouse.loading.loader import (
    LoadPolicy,
    check_waiting,
    ingest_inbox,
    load,
    load_waiting,
    refeed_failed,
)
from feedhouse.session import build_session
from feedhouse.sinks.database import Database
from feedhouse.sinks.warehouse import Warehouse
from feedhouse.sources.archive import open_archive
from feedhouse.sources.inbox import (
    list_inbox,
    open_inbox,
    open_small_files,
    watch_inbox,
)
from feedhouse.sources.uploads import open_uploads
from feedhouse.streaming.files import load_arrivals

__all__ = [
    "COMMON_NULL_WORDS",
    "DIALECTS",
    "Database",
    "Dialect",
    "Layout",
    "Ledger",
    "LoadPolicy",
    "OnMatch",
    "ReadOptions",
    "TableColumn",
    "Warehouse",
    "build_session",
    "check_waiting",
    "ingest_inbox",
    "list_inbox",
    "load",
    "load_arrivals",
    "load_waiting",
    "open_archive",
    "open_inbox",
    "open_small_files",
    "open_uploads",
    "refeed_failed",
    "watch_inbox",
]
