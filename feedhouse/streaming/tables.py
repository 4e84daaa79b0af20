"""Incremental maintenance of tables and counts from streams of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from feedhouse.operators.deliveries import latest_rows, value_columns
from feedhouse.operators.merge import find_new_rows, upsert
from feedhouse.operators.sizes import input_bytes
from feedhouse.sinks.warehouse import Transaction, Warehouse, build_bucket_expr
from feedhouse.storage import Staging, list_names, escape_glob
from feedhouse.streaming.batches import (
    accumulate_totals,
    process_available_batches,
    process_batches_exactly_once,
)

ARTISTS_PER_GENRE_TABLE = "artists-per-genre"

BUCKET_BYTES = 128 * 1024 * 1024
MIN_BUCKETS = 8


def get_quarantine_table_name(table: str) -> str:
    return f"{table}-quarantine"


def upsert_stream(
    change_stream: DataFrame,
    initial_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    key_columns: Sequence[str],
    version_columns: Sequence[str],
) -> None:
    """Upsert possibly out-of-order changes into ``table``, which is seeded from ``initial_df``.

    ``version_columns`` are stored with each row and a change is applied only if its version is
    higher, so late and duplicate changes are safe. Changes with a null key are quarantined.

    The table is bucketed by key, and each batch reads and writes only the affected buckets.
    The whole table is rewritten only when it needs more than twice its current bucket count.
    """
    update_columns = [*value_columns(initial_df, key_columns), *version_columns]
    unversioned_df = initial_df.withColumns(
        {
            column: lit(None).cast(change_stream.schema[column].dataType)
            for column in version_columns
        }
    )
    has_null_key = " OR ".join(f"{column} IS NULL" for column in key_columns)
    old_version, new_version = (
        ", ".join(f"{side}.{column}" for column in version_columns)
        for side in ("old", "new")
    )
    update_conditions = dict.fromkeys(
        update_columns, f"struct({new_version}) > struct({old_version})"
    )

    def write_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        target_df = warehouse.read(table) if table in warehouse else unversioned_df
        latest_df = latest_rows(
            batch_df.where(f"NOT ({has_null_key})"),
            key_columns,
            update_columns,
            version_columns,
        )
        with Staging(warehouse.spark) as staging:
            updates_df = staging.keep(latest_df.drop("times_delivered"))
            num_buckets = warehouse.bucket_count(table)
            if (
                required_buckets := max(
                    MIN_BUCKETS, input_bytes(target_df) // BUCKET_BYTES
                )
            ) > 2 * num_buckets:
                num_buckets = required_buckets
            else:
                affected_buckets = (
                    updates_df.select(build_bucket_expr(key_columns, num_buckets))
                    .distinct()
                    .collect()
                )
                target_df = warehouse.read_buckets(
                    table, {bucket for (bucket,) in affected_buckets}
                )
            merged_df = upsert(
                target_df, updates_df, key_columns, only_if=update_conditions
            )
            transaction.replace_buckets(table, merged_df, key_columns, num_buckets)
        transaction.append(
            get_quarantine_table_name(table), batch_df.where(has_null_key)
        )

    process_batches_exactly_once(change_stream, warehouse, table, write_batch)


def append_new_keys(
    stream: DataFrame,
    existing_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    key_columns: Sequence[str],
) -> None:
    """Append to ``table`` one row for each key in the stream that is not in ``existing_df``.

    Duplicates may arrive arbitrarily far apart, so the tables themselves are the deduplication state.
    Each batch is first deduplicated by key, and a small batch is then looked up without
    shuffling the tables. Rows with a null key are skipped.
    """

    def write_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        seen_keys_df = existing_df.select(*key_columns)
        if table in warehouse:
            seen_keys_df = seen_keys_df.union(
                warehouse.read(table).select(*key_columns)
            )
        with Staging(warehouse.spark) as staging:
            deduped_df = staging.keep(
                batch_df.dropna(subset=list(key_columns)).dropDuplicates(
                    list(key_columns)
                )
            )
            transaction.append(
                table, find_new_rows(seen_keys_df, deduped_df, key_columns)
            )

    process_batches_exactly_once(stream, warehouse, table, write_batch)


def count_artists_per_genre(
    link_stream: DataFrame, genre_df: DataFrame, warehouse: Warehouse
) -> None:
    """Maintain exact distinct counts of artists and primary artists per genre name.

    The first stream deduplicates each batch of links and looks up genre names in a batch join
    that adaptive query execution can split. The second keeps one state entry per genre name, artist
    and role, so even a skewed genre is spread over all tasks and replays from the first are safe.
    It emits only first occurrences, which are added to the stored counts.
    """
    genre_names_df = genre_df.selectExpr("genre_id", "name AS genre_name")
    roles_expr = (
        "explode(if(is_primary = 1, array(false, true), array(false))) AS as_main"
    )
    spark = warehouse.spark
    links_path = f"{warehouse.root}/sightings"

    def write_enriched_links(batch_df: DataFrame, _: int) -> None:
        with Staging(spark) as staging:
            deduped_df = staging.keep(
                batch_df.selectExpr("genre_id", "artist_id", roles_expr).distinct()
            )
            deduped_df.join(genre_names_df, "genre_id").drop("genre_id").write.mode(
                "append"
            ).parquet(links_path)

    def write_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        increments_df = batch_df.selectExpr(
            "genre_name",
            "int(NOT as_main) AS artist_count",
            "int(as_main) AS primary_artist_count",
        )
        totals_df = accumulate_totals(
            warehouse, ARTISTS_PER_GENRE_TABLE, increments_df, ["genre_name"]
        )
        transaction.replace(ARTISTS_PER_GENRE_TABLE, totals_df)

    process_available_batches(link_stream, warehouse, "sightings", write_enriched_links)
    if list_names(spark, links_path):
        schema = "genre_name string, artist_id bigint, as_main boolean"
        enriched_stream = spark.readStream.schema(schema).parquet(
            escape_glob(links_path)
        )
        process_batches_exactly_once(
            enriched_stream.dropDuplicates(),
            warehouse,
            ARTISTS_PER_GENRE_TABLE,
            write_batch,
        )
