"""Directory operations on Hadoop-compatible file systems, and staging in shared scratch space."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._fs.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def holds(self, relative_path: str) -> bool:
        return self._fs.exists(self._new_path(self._path, relative_path))

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def move_into(self, parent: str) -> None:
        """Move the directory into ``parent`` on the same file system. The target must not already exist."""
        target = self._new_path(parent, self._path.getName())
        if self._fs.exists(target):
            raise FileExistsError(str(target))
        if not (
            self._fs.mkdirs(target.getParent()) and self._fs.rename(self._path, target)
        ):
            raise OSError(f"could not move {self.path} to {target}")


class _StagingFolder(Folder):
    """A temporary directory that stores an intermediate DataFrame as Parquet."""

    def __init__(self, rows: DataFrame):
        spark = rows.sparkSession
        super().__init__(spark, new_scratch_path(spark, "staged"))
        rows.write.parquet(self.path)
        self.rows = spark.read.schema(rows.schema).parquet(self.path)
        self._fs.deleteOnExit(self._path)
        _stages_in_scope.get([]).append(self)

    def discard(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


_stages_in_scope: ContextVar[list[_StagingFolder]] = ContextVar("stages_in_scope")


def materialise(rows: DataFrame) -> DataFrame:
    """Write an intermediate result to shared scratch space and read it back.

    The result is computed only once, survives executor loss, and has size statistics that Spark
    uses to choose a join strategy. The files are kept until the application exits or the
    enclosing ``staging_scope`` ends.
    """
    return _StagingFolder(rows).rows


def materialise_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like ``materialise``, but also return the size of the written files in bytes."""
    staging_folder = _StagingFolder(rows)
    return staging_folder.rows, staging_folder.size()


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete data materialised within the block on exit, to limit disk usage in long-running applications."""
    staging_folders: list[_StagingFolder] = []
    token = _stages_in_scope.set(staging_folders)
    try:
        yield
    finally:
        _stages_in_scope.reset(token)
        for staging_folder in staging_folders:
            staging_folder.discard()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _create_local_scratch_root(context)


@cache
def _create_local_scratch_root(context: SparkContext) -> str:
    """Create a scratch directory for local mode without changing the Spark config. It is deleted on exit."""
    hadoop = context._jvm.org.apache.hadoop.fs
    root = f"file:{tempfile.mkdtemp(prefix='factorsieve-')}"
    hadoop.FileSystem.getLocal(context._jsc.hadoopConfiguration()).deleteOnExit(
        hadoop.Path(root)
    )
    return root
