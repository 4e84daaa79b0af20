"""List folders and read their files in executor tasks.

Spark's file sources list in a single process, skip empty and hidden files, and fail the whole job
if one file is unreadable. Here, tasks access storage through Arrow file systems (local, HDFS, S3,
GCS and Azure) and record any error in the affected file's row. Python only handles raw bytes.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedhouse.functions.checksums import checksum
from feedhouse.functions.records import HEADER_RECORDS
from feedhouse.storage import Staging, resolve_hadoop_path
from feedhouse.workers import prepare_workers

CHUNK_BYTES = 4 * 1024 * 1024
SEARCH_BYTES = 64 * 1024
MAX_SPLITS_PER_FILE = 10_000
MAX_FOLDERS_PER_TASK = 64

# Spark's size limit for a single value, regardless of how it is read.
MAX_VALUE_BYTES = 2**31 - 2**20

# Takes the file system, the base path and one input row; yields dicts of column name to values.
RowHandler = Callable[..., Iterable[dict]]


def list_files(spark: SparkSession, root: str, staging: Staging) -> DataFrame:
    """List files under ``root``: relative ``path``, ``size_bytes``, ``modified`` (epoch millis).

    Each task walks a limited number of folders and returns the unvisited ones, which the next pass
    redistributes. A missing folder is treated as empty. A subfolder that cannot be listed is
    returned as a file, so that reading it fails and the error is recorded.
    """
    schema = "path string, size_bytes bigint, modified bigint, is_folder boolean"
    folders = spark.range(1, numPartitions=1).selectExpr("'' AS prefix")
    listings = []
    while True:
        entries = staging.keep(_flat_map_rows(folders, root, _walk_folders, schema))
        listings.append(entries.where("NOT is_folder").drop("is_folder"))
        folders = entries.where("is_folder").selectExpr("path || '/' AS prefix")
        if folders.isEmpty():
            return reduce(DataFrame.union, listings)
        folders = _repartition_work_items(folders)


def read_records(files: DataFrame, root: str, record_terminator: str) -> DataFrame:
    """Divide ``files`` (file_id, path, optional size_bytes) into splits and read their records.

    Each record has ``file_id``, ``split``, ``number`` (1-based within the split) and ``bytes``.
    Each split ends with a summary row: ``splits`` (the file's split count), ``number`` (the split's
    record count), ``checksum``, ``is_utf8``, and ``error`` if the read failed. The summary of the
    first split also has ``head``: the header records, even if they extend past that split.
    """
    if "size_bytes" not in files.columns:
        paths = _repartition_work_items(files.select("file_id", "path"))
        files = _flat_map_rows(
            paths, root, _stat_file, "file_id bigint, path string, size_bytes bigint"
        )
    max_partition_bytes = files.sparkSession._jconf.filesMaxPartitionBytes()
    split_offsets = files.selectExpr(
        "*",
        f"greatest({max_partition_bytes}, size_bytes div {MAX_SPLITS_PER_FILE} + 1) AS length",
        "sequence(0, greatest(size_bytes - 1, 0), length) AS starts",
    )
    splits = split_offsets.selectExpr(
        "file_id",
        "posexplode(starts) AS (split, start)",
        "size(starts) AS splits",
        "path",
        "size_bytes",
        "length",
    )
    schema = """file_id bigint, split int, number bigint, bytes binary,
                splits int, checksum bigint, is_utf8 boolean, error string, head array<binary>"""
    return _flat_map_rows(
        _repartition_work_items(splits),
        root,
        partial(_read_split, record_terminator.encode()),
        schema,
    )


def read_contents(files: DataFrame, root: str) -> DataFrame:
    """Read each ``path``, adding ``content`` and ``checksum``, or ``read_error`` on failure."""
    content_schema = StructType.fromDDL(
        "content binary, checksum bigint, read_error string"
    )
    schema = StructType([*files.schema, *content_schema])
    return _flat_map_rows(
        _repartition_work_items(files), root, _read_whole_file, schema.toNullable()
    )


def open_storage(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop folder URI to an Arrow file system and a path within it."""
    scheme, _, rest = uri.partition(":")
    file_system, path = FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{rest}"
    )
    return file_system, path.rstrip("/")


def resolve_folder_uri(spark: SparkSession, root: str) -> str:
    return resolve_hadoop_path(spark, root)[1].toUri().toASCIIString()


def _repartition_work_items(df: DataFrame) -> DataFrame:
    """Repartition explicitly, since AQE cannot tell that these few rows are costly to process."""
    spark = df.sparkSession
    return df.repartition(spark.sparkContext.defaultParallelism, *df.columns[:2])


def _flat_map_rows(
    df: DataFrame, root: str, handler: RowHandler, schema: StructType | str
) -> DataFrame:
    """Apply ``handler`` to every row, filling any ``schema`` columns it omits with nulls."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    uri = resolve_folder_uri(df.sparkSession, root)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        file_system, base = open_storage(uri)
        for row in (row for batch in batches for row in batch.to_pylist()):
            for columns in handler(file_system, base, **row):
                num_rows = len(next(iter(columns.values())))
                arrays = [
                    columns.get(field.name, pa.nulls(num_rows, field.type))
                    for field in arrow_schema
                ]
                yield pa.record_batch(arrays, schema=arrow_schema)

    prepare_workers(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def _walk_folders(file_system: FileSystem, base: str, prefix: str) -> Iterator[dict]:
    queue, results = deque([prefix]), []
    for _ in range(MAX_FOLDERS_PER_TASK):
        if not queue:
            break
        folder = queue.popleft()
        try:
            entries = file_system.get_file_info(
                FileSelector(f"{base}/{folder}", allow_not_found=True)
            )
        except OSError:
            if not folder:
                raise
            results.append((folder[:-1], 0, 0, False))
            continue
        for entry in entries:
            path = folder + _decode_entry_name(entry)
            if entry.type == FileType.Directory:
                queue.append(f"{path}/")
            else:
                results.append(
                    (path, entry.size or 0, (entry.mtime_ns or 0) // 10**6, False)
                )
    results += [(folder[:-1], 0, 0, True) for folder in queue]
    if results:
        yield dict(
            zip(
                ("path", "size_bytes", "modified", "is_folder"),
                map(list, zip(*results)),
            )
        )


def _decode_entry_name(entry: pa.fs.FileInfo) -> str:
    try:
        return entry.base_name
    except UnicodeDecodeError as error:
        return error.object.decode("utf-8", "backslashreplace")


def _stat_file(
    file_system: FileSystem, base: str, file_id: int, path: str
) -> Iterator[dict]:
    """Yield the file's size, or the sentinel -1 on error so that the later read also fails."""
    try:
        size = _get_file_size(file_system, f"{base}/{path}")
    except OSError:
        size = -1
    yield {"file_id": [file_id], "path": [path], "size_bytes": [size]}


def _read_split(
    mark: bytes, file_system: FileSystem, base: str, **split
) -> Iterator[dict]:
    summary = split | {"number": 0, "checksum": 0, "is_utf8": True}
    file_path = f"{base}/{split['path']}"
    start = split["start"]
    size = split["size_bytes"]
    try:
        if _get_file_size(file_system, file_path) != size:
            raise OSError("the file changed after it was listed")
        with file_system.open_input_file(file_path) as file:
            if start == 0:
                summary["head"] = _read_leading_records(file, mark)
            for offset, chunk in _chunks(
                file, start, min(start + split["length"], size), mark
            ):
                records = _split_records(chunk, offset, mark)
                yield {
                    "bytes": records,
                    "number": summary["number"] + 1 + np.arange(len(records)),
                    "file_id": np.full(len(records), split["file_id"]),
                    "split": np.full(len(records), split["split"], np.int32),
                }
                summary["number"] += len(records)
                summary["checksum"] = (
                    summary["checksum"] + checksum(chunk, offset)
                ) % 2**63
                summary["is_utf8"] &= chunk.decode(errors="ignore").encode() == chunk
    except OSError as error:
        summary["error"] = _format_error(error)
    yield {name: [value] for name, value in summary.items()}


def _read_leading_records(file: pa.NativeFile, mark: bytes) -> list[bytes]:
    end = 0
    limit = min(file.size(), MAX_VALUE_BYTES + 1)
    for _ in range(HEADER_RECORDS):
        end = _find_next_record_offset(file, end + len(mark), limit, mark)
    return (
        _split_records(_read_exactly(file, 0, end), 0, mark).to_pylist() if end else []
    )


def _split_records(chunk: bytes, offset: int, mark: bytes) -> pa.Array:
    records = pc.split_pattern(pa.array([chunk]), mark).values
    # Drop the segment after the last terminator if it is empty or only a line break.
    if records[-1].as_py() in (b"", b"\n", b"\r\n") and (offset or len(records) > 1):
        return records[:-1]
    return records


def _chunks(
    file: pa.NativeFile, start: int, stop: int, mark: bytes
) -> Iterator[tuple[int, bytes]]:
    """Yield record-aligned ``(offset, chunk)`` pairs for records starting in ``[start, stop)``."""
    offset = start and _find_next_record_offset(file, start, stop, mark)
    while offset < stop:
        limit = min(file.size(), offset + MAX_VALUE_BYTES + 1)
        end = _find_next_record_offset(
            file, min(offset + CHUNK_BYTES, stop), limit, mark
        )
        yield offset, _read_exactly(file, offset, end - offset)
        offset = end


def _find_next_record_offset(
    file: pa.NativeFile, offset: int, limit: int, mark: bytes
) -> int:
    """Return the first record boundary at or after ``offset``, capped at ``limit``."""
    for block_start in range(max(offset - len(mark), 0), limit, SEARCH_BYTES):
        match_index = file.read_at(
            min(SEARCH_BYTES + len(mark), limit - block_start), block_start
        ).find(mark)
        if match_index >= 0:
            return block_start + match_index + len(mark)
    return limit


def _read_whole_file(file_system: FileSystem, base: str, **row) -> Iterator[dict]:
    try:
        size = _get_file_size(file_system, file_path := f"{base}/{row['path']}")
        with file_system.open_input_file(file_path) as input_file:
            row["content"] = _read_exactly(input_file, 0, size)
        row["checksum"] = checksum(row["content"])
    except OSError as error:
        row |= {"content": b"", "read_error": _format_error(error)}
    yield {name: [value] for name, value in row.items()}


def _get_file_size(file_system: FileSystem, file_path: str) -> int:
    info = file_system.get_file_info(file_path)
    if info.type == FileType.NotFound:
        raise FileNotFoundError("the file is no longer there")
    if not info.is_file:
        raise OSError("this is neither a plain file nor a folder that can be listed")
    return info.size


def _read_exactly(file: pa.NativeFile, offset: int, length: int) -> bytes:
    if length > MAX_VALUE_BYTES:
        raise OSError("a single value cannot be longer than 2 GB")
    data = file.read_at(length, offset)
    if len(data) < length:
        raise OSError("the file changed while it was read")
    return data


def _format_error(error: OSError) -> str:
    return f"{type(error).__name__}: {error}"
