"""Plan how each file is applied to its table, for all files at once.

Whether an incremental file can be applied depends only on the last valid full export before it,
its *base*. One ordered scan per table name therefore gives the same result as applying the files
sequentially.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from feedhouse.functions.evaluation import with_columns
from feedhouse.layout import DECLARED_LAYOUT, LAYOUT_TYPE, fits
from feedhouse.operators.ordering import with_ordered_group_stats
from feedhouse.sources.feed import MANIFEST_COLUMNS, Feed
from feedhouse.storage import materialize


def sequence_files(
    files: DataFrame, order_by: Sequence[str], is_base: str
) -> DataFrame:
    """Add each file's per-table position (``turn``), base, and whether a later base supersedes it.

    ``base_id`` and ``base_layout`` come from the latest file, up to and including this one, that
    meets the SQL condition ``is_base``, or are null if none does. ``prior_id`` and ``prior_layout``
    are defined the same way but exclude the current file.
    """
    base = expr(f"if({is_base}, struct(file_id, layout), NULL)")
    sequenced = with_ordered_group_stats(files, ["file_name"], order_by, base)
    return sequenced.selectExpr(
        *files.columns,
        "position AS turn",
        "latest_mark.file_id AS base_id",
        "latest_mark.layout AS base_layout",
        "prior_mark.file_id AS prior_id",
        "prior_mark.layout AS prior_layout",
        "NOT latest_mark.file_id <=> final_mark.file_id AS superseded",
    )


def route_by_headers(feed: Feed) -> DataFrame:
    """Apply :func:`sequence_files` to the files with valid headers, before row validation."""
    headers = feed.readable.selectExpr(
        *MANIFEST_COLUMNS, "is_full", f"{DECLARED_LAYOUT} AS layout"
    )
    return sequence_files(materialize(headers), feed.order, "is_full")


def plan_load(
    validation_results: DataFrame,
    order_by: Sequence[str],
    table_states: DataFrame | None = None,
    reject_stale: bool = False,
) -> DataFrame:
    """Extend the validation results with the failure reasons that depend on earlier files.

    ``table_states`` describes the existing tables (see
    :meth:`~feedhouse.loading.ledger.Ledger.table_states`). The result has the columns of
    :func:`sequence_files`. An incremental file that targets an existing table has a null
    ``base_id`` and that table's layout as its ``base_layout``.
    """
    if table_states is None:
        files = with_columns(
            validation_results,
            stored_layout=f"CAST(NULL AS {LAYOUT_TYPE})",
            stored_delivery="bigint(NULL)",
        )
    else:
        files = validation_results.join(table_states, "file_name", "left")
    if reject_stale and order_by[0] == "delivery_id":
        stale_reason = "if(delivery_id < stored_delivery, 'stale_delivery', NULL)"
        files = with_columns(files, reason=f"coalesce(reason, {stale_reason})")
    elif reject_stale:
        files = _reject_stale_files(files, order_by)
    routed = with_columns(
        sequence_files(files, order_by, "reason IS NULL AND is_full"),
        base_layout="coalesce(base_layout, stored_layout)",
    )
    return with_columns(
        routed,
        reason=f"""CASE WHEN reason IS NOT NULL THEN reason
                        WHEN base_layout IS NULL THEN 'no_base_table'
                        WHEN NOT {fits("layout", "base_layout")} THEN 'schema_mismatch' END""",
    ).drop("stored_layout", "stored_delivery")


def _reject_stale_files(files: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Reject files that follow a newer successful delivery, when not ordering by delivery.

    A file's success depends on which earlier files were stale, so this needs a sequential fold
    rather than a scan. Each fold covers one table's headers, at most one per delivery.
    """
    merge_expr = f"""CASE
        WHEN f.delivery_id < state.newest THEN named_struct(
            'newest', state.newest, 'layout', state.layout,
            'stale', array_append(state.stale, f.file_id))
        WHEN f.is_full OR {fits("f.layout", "state.layout")} THEN named_struct(
            'newest', f.delivery_id, 'layout', if(f.is_full, f.layout, state.layout),
            'stale', state.stale)
        ELSE state
    END"""
    initial_state = """named_struct(
        'newest', stored_delivery, 'layout', stored_layout, 'stale', array(bigint(NULL)))"""
    entry = f"struct(struct({', '.join(order_by)}) AS place, file_id, delivery_id, is_full, layout)"
    stale_files = (
        files.where("reason IS NULL AND delivery_id IS NOT NULL")
        .groupBy("file_name", "stored_layout", "stored_delivery")
        .agg(expr(f"sort_array(collect_list({entry})) AS queue"))
        .selectExpr(
            f"explode(aggregate(queue, {initial_state}, (state, f) -> {merge_expr}).stale) AS file_id",
            "'stale_delivery' AS staleness",
        )
    )
    flagged = files.join(stale_files, "file_id", "left")
    return with_columns(flagged, reason="coalesce(reason, staleness)").drop("staleness")
