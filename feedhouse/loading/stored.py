"""Read and profile loaded tables, whose schemas are known only at run time."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedhouse.functions.records import literal
from feedhouse.layout import Layout
from feedhouse.sinks.warehouse import Transaction, Warehouse
from feedhouse.sources.tables import empty_table

LINEAGE_SCHEMA = """first struct<file_id: bigint, record_id: bigint>,
             last struct<file_id: bigint, record_id: bigint>"""
_PROFILE_SCHEMA = """table_name string, column_name string, ordinal int, spark_type string,
                  is_key boolean, row_count bigint, null_count bigint, distinct_count bigint"""


def read_with_lineage(
    warehouse: Warehouse | Transaction, name: str, layout: Layout
) -> DataFrame:
    """Read a table with its layout's column aliases and ``first``/``last`` lineage columns."""
    stored_df = warehouse.read(name, undeclared=True).toDF(*layout.aliases, "origin")
    return stored_df.select(*layout.aliases, "origin.*")


def read_columns(
    warehouse: Warehouse, name: str, schema: str, *lineage_exprs: str
) -> DataFrame:
    """Read a table with a fixed ``schema``, for consumers that must tolerate schema changes.

    A column is null if it is missing or stored with a different type. A table that was never
    loaded is empty. ``lineage_exprs`` are extra SQL expressions over ``first`` and ``last``.
    """
    layout = warehouse.layouts().get(name)
    if layout:
        df = read_with_lineage(warehouse, name, layout)
        aliases = {
            (c.name, c.spark_type): alias
            for c, alias in zip(layout.columns, layout.aliases)
        }
    else:
        df, aliases = empty_table(warehouse.spark, LINEAGE_SCHEMA), {}
    fields = [
        (field.name, field.dataType.simpleString())
        for field in StructType.fromDDL(schema)
    ]
    exprs = [
        f"CAST({aliases.get((c, dtype), 'NULL')} AS {dtype}) AS `{c}`"
        for c, dtype in fields
    ]
    return df.selectExpr(*exprs, *lineage_exprs)


def describe_tables(
    spark: SparkSession,
    layouts: Mapping[str, Layout],
    read_table: Callable[[str], DataFrame],
) -> DataFrame:
    """Return one row per table column with its stored type and row, null and distinct counts."""
    profiles = (
        _describe_table(name, layout, read_table(name))
        for name, layout in layouts.items()
    )
    return reduce(DataFrame.union, profiles, empty_table(spark, _PROFILE_SCHEMA))


def _describe_table(name: str, layout: Layout, df: DataFrame) -> DataFrame:
    column_stats = ", ".join(
        f"""struct({literal(name)}, {literal(column)}, {ordinal}, '{dtype}',
                   {column in layout.key}, count(*), count(*) - count({alias}),
                   count(DISTINCT {alias}))"""
        for ordinal, (alias, (column, dtype)) in enumerate(
            zip(layout.aliases, df.dtypes), 1
        )
    )
    return df.toDF(*layout.aliases).selectExpr(f"inline(array({column_stats}))")
