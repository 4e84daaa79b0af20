"""Set up a session's Python workers to run this package's code."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from feedhouse.storage import resolve_hadoop_path, make_scratch_path

CODE_ARCHIVE_NAME = "feedhouse-code.zip"

# At Spark's default of 64 MB per batch, a worker's arrays can exceed the executor memory overhead.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"

_package_upload_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors once, and cap the Arrow batch size unless already set."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    with _package_upload_lock:
        if not any(
            name.endswith(f"/{CODE_ARCHIVE_NAME}")
            for name in spark.sparkContext.listFiles
        ):
            file_system, archive_path = resolve_hadoop_path(
                spark, f"{make_scratch_path(spark, 'code')}/{CODE_ARCHIVE_NAME}"
            )
            stream = file_system.create(archive_path)
            try:
                stream.write(_zip_package())
            finally:
                stream.close()
            spark.sparkContext.addPyFile(archive_path.toUri().toString())


def _zip_package() -> bytes:
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()
