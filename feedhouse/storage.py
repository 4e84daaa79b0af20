"""Shared storage: file system access, scratch directories and intermediate tables.

All access goes through the Hadoop FileSystem API, so a path may be local, on HDFS or in an
object store. Intermediate results are written as tables under ``spark.checkpoint.dir``.
They survive executor loss, and their size on disk tells Spark's planner whether they are
small enough to broadcast.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

# Staging directories that the current job has created and not yet removed.
_open_stagings: ContextVar[set[Staging] | None] = ContextVar(
    "open_stagings", default=None
)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop file system for ``path`` and the fully qualified path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def escape_glob(path: str) -> str:
    """Escape a path for Spark's readers, which treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedhouse-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


class Staging:
    """A dedicated scratch directory for one job's intermediate tables.

    As a context manager, it deletes the directory on exit, so DataFrames read from it must not be
    used afterwards.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._root = make_scratch_path(spark, "staging")
        self.name = self._root.rpartition("/")[2]
        if (stagings := _open_stagings.get()) is not None:
            stagings.add(self)

    def new_path(self) -> str:
        return f"{self._root}/{uuid.uuid4().hex}"

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back, truncating its lineage."""
        path = self.new_path()
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def keep_apart(
        self, df: DataFrame, partition_column: str, max_partitions: int
    ) -> DataFrame:
        """Like :meth:`keep`, but partitioned by ``partition_column`` to allow partition pruning.

        The column must have low cardinality, with at most ``max_partitions`` values. Each task can
        then keep one writer open per partition instead of sorting its rows.
        """
        path, conf = self.new_path(), df.sparkSession.conf
        previous_limit = conf.get(_MAX_CONCURRENT_WRITERS_KEY)
        # Spark falls back to sorting as soon as it reaches the limit, so allow one extra writer.
        conf.set(_MAX_CONCURRENT_WRITERS_KEY, str(max_partitions + 1))
        try:
            df.write.partitionBy(partition_column).parquet(path)
        finally:
            conf.set(_MAX_CONCURRENT_WRITERS_KEY, previous_limit)
        return self._spark.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        file_system, root = resolve_hadoop_path(self._spark, self._root)
        file_system.delete(root, True)
        if stagings := _open_stagings.get():
            stagings.discard(self)

    def __enter__(self) -> Staging:
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to storage and read it back. Like a checkpoint, the result outlives the call."""
    return Staging(df.sparkSession).keep(df)


def tidy(job: Callable) -> Callable:
    """Decorate ``job`` to delete its staging directories on exit, except those its result reads.

    Nested jobs defer cleanup to the outermost job.
    """

    @wraps(job)
    def wrapper(*args, **kwargs):
        if _open_stagings.get() is not None:
            return job(*args, **kwargs)
        stagings, result = set(), None
        token = _open_stagings.set(stagings)
        try:
            return (result := job(*args, **kwargs))
        finally:
            _open_stagings.reset(token)
            input_files = (
                result.inputFiles()
                if stagings and isinstance(result, DataFrame)
                else []
            )
            referenced_names = {
                segment for file in input_files for segment in file.split("/")
            }
            for staging in stagings:
                if staging.name not in referenced_names:
                    staging.remove()

    return wrapper
