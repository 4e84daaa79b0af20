"""Helpers for adding columns from SQL expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns. Expressions can only reference existing columns of ``df``."""
    return df.withColumns({name: expr(sql) for name, sql in expressions.items()})


def with_columns_no_pushdown(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add expensive columns that are evaluated once per row, regardless of downstream filters.

    Predicate pushdown through a projection inlines the column's whole expression at every
    reference. Spark never pushes a filter below the generator that produces the column.
    """
    struct_fields = ", ".join(f"'{name}', {sql}" for name, sql in expressions.items())
    return df.selectExpr("*", f"inline(array(named_struct({struct_fields})))")


def let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"
