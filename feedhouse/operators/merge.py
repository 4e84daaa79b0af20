"""Insert, update and upsert operations for keyed tables.

``changes`` must have a unique, non-null key. Columns are matched by name. A column missing from
``changes`` keeps its existing value, or is null in an inserted row. A column missing from the
target table raises an error.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from feedhouse.operators.sizes import fits_broadcast

# Optional column of ``changes`` that is only used in ``only_if`` conditions and is never stored.
MERGE_HINT = "merge_hint"


def find_new_rows(
    target: DataFrame, changes: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the changes whose key is not in the target.

    The target is not shuffled if the changes are small enough to broadcast. An anti join cannot
    split skewed partitions on its right side, so the target keys are deduplicated first.
    """
    existing_keys = target.select(*key_columns)
    if fits_broadcast(changes):
        existing_keys = existing_keys.join(changes, list(key_columns), "left_semi")
    return changes.join(
        existing_keys.distinct(), list(key_columns), "left_anti"
    ).select(*changes.columns)


def insert_new(
    target: DataFrame, changes: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Append the changes with new keys, leaving existing rows unchanged."""
    _require_known_columns(target, changes)
    return target.unionByName(
        find_new_rows(target, changes, key_columns), allowMissingColumns=True
    )


def update_matched(
    target: DataFrame,
    changes: DataFrame,
    key_columns: Sequence[str],
    only_if: Mapping[str, str] | None = None,
) -> DataFrame:
    """Update the target rows whose key matches a change, without inserting new rows.

    Nulls in ``changes`` also overwrite existing values. ``only_if`` maps a column to the SQL
    condition under which it is updated. The condition can reference the target row as ``old`` and
    the change as ``new``.
    """
    return _merge_changes(target, changes, key_columns, only_if or {}, "left")


def upsert(
    target: DataFrame,
    changes: DataFrame,
    key_columns: Sequence[str],
    only_if: Mapping[str, str] | None = None,
) -> DataFrame:
    """Update matching rows as in :func:`update_matched` and add new ones as in :func:`insert_new`.

    Changes small enough to broadcast are applied without shuffling the target. Larger ones use a
    single full outer join, which cannot be skewed because the keys are unique.
    """
    only_if = only_if or {}
    if not fits_broadcast(changes):
        return _merge_changes(target, changes, key_columns, only_if, "full")
    inserted = find_new_rows(target, changes, key_columns).drop(MERGE_HINT)
    updated = update_matched(target, changes, key_columns, only_if)
    return updated.unionByName(inserted, allowMissingColumns=True)


def _merge_changes(
    target: DataFrame,
    changes: DataFrame,
    key_columns: Sequence[str],
    only_if: Mapping[str, str],
    how: str,
) -> DataFrame:
    _require_known_columns(target, changes.drop(MERGE_HINT))
    old = target.selectExpr("*", "true AS is_stored").alias("old")
    new = changes.selectExpr("*", "true AS is_changed").alias("new")

    def build_merge_expr(column: str) -> str:
        if column in key_columns or column not in changes.columns:
            return f"`{column}`"
        use_new_value = (
            f"is_stored IS NULL OR (is_changed AND {only_if.get(column, 'true')})"
        )
        return f"if({use_new_value}, new.`{column}`, old.`{column}`) AS `{column}`"

    return old.join(new, list(key_columns), how).selectExpr(
        *map(build_merge_expr, target.columns)
    )


def _require_known_columns(target: DataFrame, changes: DataFrame) -> None:
    unknown_columns = sorted(set(changes.columns) - set(target.columns))
    if unknown_columns:
        raise ValueError(
            f"the changes have columns that the table lacks: {unknown_columns}"
        )
