"""Read the Parquet tables in a catalog data folder, each at ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_LOADED_TABLE_SCHEMAS = {
    "artist": "artist_id bigint, name string, is_actual_artist int, view_url string",
    "genre": "genre_id bigint, parent_id bigint, name string",
    "genre_artist": "genre_id bigint, artist_id bigint, is_primary int",
}

SCHEMAS = {
    "feed_files": "file_id bigint, delivery_id bigint, file_name string, arrived_at timestamp_ntz",
    "feed_records": "record_id bigint, file_id bigint, record_text string",
    "upload_files": (
        "upload_id bigint, file_name string, dialect string, arrived_at timestamp_ntz, "
        "content binary"
    ),
    **_LOADED_TABLE_SCHEMAS,
    **{
        f"{name}_delta": f"row_id bigint, delivery_id bigint, {columns}, arrived_at timestamp_ntz"
        for name, columns in _LOADED_TABLE_SCHEMAS.items()
    },
}

# Approximate input size per micro-batch when processing a backlog. Each batch commits separately.
BATCH_BYTES = 64 * 1024**3

PRIMARY_KEYS = {
    "artist": ["artist_id"],
    "genre": ["genre_id"],
    "genre_artist": ["genre_id", "artist_id"],
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


def stream_table(
    spark: SparkSession, folder: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a table as a file stream. The path is a glob so that it can also match a single file."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    struct_type = StructType.fromDDL(schema).simpleString()
    return (
        spark.range(0)
        .selectExpr(f"CAST(NULL AS {struct_type}) AS row")
        .select("row.*")
        .limit(0)
    )
