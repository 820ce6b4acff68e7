"""Scratch directories and versioned output on the cluster's shared file system.

Caller-supplied paths are never overwritten or deleted. Replacement output is written to a new
version directory alongside the old one, so readers never see a partial write.
"""

import atexit
import functools
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from exosift.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_VERSION_NAME = re.compile(r"v(\d{8})-\w+")
_COMPLETE_MARKER = "_COMPLETE"

_SCRATCH_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


class Location:
    """A file or directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @functools.cached_property
    def _system(self) -> JavaObject:
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def url(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._handle).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._handle)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._handle)
        )

    def usage(self) -> tuple[int, int]:
        """Return the file count and total size in bytes, including subdirectories."""
        if not self.exists():
            raise FileNotFoundError(self.path)
        summary = self._system.getContentSummary(self._handle)
        return summary.getFileCount(), summary.getLength()

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._system.mkdirs(self._handle)

    def touch(self) -> None:
        """Create an empty file if the path does not exist."""
        self._system.createNewFile(self._handle)

    def remove(self) -> None:
        """Delete this directory recursively. Use only on directories created by this run."""
        self._system.delete(self._handle, True)


def unique_name(prefix: str) -> str:
    """Return `prefix` with a random suffix to avoid collisions between runs."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the scratch directory shared by all executors.

    On a cluster, configure that directory with ``spark.checkpoint.dir``. Only a local session
    may leave it unset; it then falls back to a temporary directory deleted on process exit.
    """
    shared_dir = (
        _SCRATCH_SCOPE.get()
        or spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = _local_scratch_dir()
    return f"{shared_dir.rstrip('/')}/{unique_name(purpose)}"


@functools.cache
def _local_scratch_dir() -> str:
    scratch_dir = tempfile.mkdtemp(prefix="exosift-")
    atexit.register(shutil.rmtree, scratch_dir, ignore_errors=True)
    return f"file://{scratch_dir}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a scratch directory and delete it when the context exits."""
    scratch_dir = Location(spark, scratch_path(spark, purpose))
    scratch_dir.make_folder()
    try:
        yield scratch_dir.path
    finally:
        scratch_dir.remove()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch directories that this thread created within the context."""
    with temporary_folder(spark, "scope") as scope_dir:
        token = _SCRATCH_SCOPE.set(scope_dir)
        try:
            yield
        finally:
            _SCRATCH_SCOPE.reset(token)


def materialize(
    frame: DataFrame, purpose: str, compression: str | None = None
) -> DataFrame:
    """Write a DataFrame to a scratch directory and read it back, so it survives executor loss.

    The directory is deleted when the application or an enclosing `scratch_scope` exits.
    """
    spark = frame.sparkSession
    with _managed_scratch_folder(spark, purpose) as scratch_dir:
        frame.write.parquet(scratch_dir.path, compression=compression)
    return spark.read.schema(frame.schema).parquet(scratch_dir.path)


def materialize_bucketed(
    frame: DataFrame, purpose: str, key: str, buckets: int
) -> DataFrame:
    """Like `materialize`, but bucket by `key` so that joins on it do not shuffle the stored rows.

    Spark supports bucketing only for catalog tables. The catalog entry is dropped immediately;
    the returned DataFrame retains the bucketing metadata.
    """
    spark = frame.sparkSession
    table_name = unique_name(purpose)
    with _managed_scratch_folder(spark, purpose) as scratch_dir:
        writer = frame.repartition(buckets, key).write.bucketBy(buckets, key)
        writer.saveAsTable(table_name, format="parquet", path=scratch_dir.url)
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def _managed_scratch_folder(spark: SparkSession, purpose: str) -> Iterator[Location]:
    scratch_dir = Location(spark, scratch_path(spark, purpose))
    yield scratch_dir
    if _SCRATCH_SCOPE.get() is None:
        scratch_dir._system.deleteOnExit(scratch_dir._handle)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


@contextmanager
def new_version(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield a new version path under `root`, and commit it as the latest version on success."""
    root_dir = Location(spark, root)
    version_numbers = [
        int(match[1])
        for match in map(_VERSION_NAME.fullmatch, root_dir.names())
        if match
    ]
    version_dir = (
        root_dir / f"v{max(version_numbers, default=0) + 1:08d}-{uuid.uuid4().hex[:8]}"
    )
    yield version_dir.path
    (version_dir / _COMPLETE_MARKER).touch()


def list_versions(spark: SparkSession, root: str) -> list[str]:
    """Return the paths of completed versions under `root`, oldest first."""
    root_dir = Location(spark, root)
    versions = (
        root_dir / name for name in root_dir.names() if _VERSION_NAME.fullmatch(name)
    )
    return [
        version.path for version in versions if (version / _COMPLETE_MARKER).exists()
    ]


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Return the path of the latest completed version under `root`, if any."""
    return next(reversed(list_versions(spark, root)), None)
