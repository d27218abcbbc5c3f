"""Helpers for paths on the cluster's shared file system and for checkpointing to scratch space."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from chalkline.session import is_single_node

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_lock = threading.Lock()


class SharedPath:
    """A file or directory on any Hadoop-compatible file system (local, HDFS, object store)."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self}/{name}")

    @property
    def uri(self) -> str:
        """The path as a percent-encoded URI with a PyArrow-compatible scheme."""
        return self._path.toUri().toASCIIString().replace("s3a://", "s3://", 1)

    @property
    def is_local(self) -> bool:
        """Whether the path is on a locally mounted file system."""
        return self._files.getScheme() == "file"

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is a directory. The path must exist."""
        return self._files.getFileStatus(self._path).isDirectory()

    def modified_at(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        return self._files.getFileStatus(self._path).getModificationTime()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """List this directory's entries in sorted order, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def next_numbered(self, suffix: str = "") -> SharedPath:
        """Return the path of the next sequentially numbered entry in this directory."""
        next_number = (
            max((int(name.removesuffix(suffix)) for name in self.names()), default=0)
            + 1
        )
        return self / f"{next_number:08d}{suffix}"

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file."""
        stream = self._files.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    @contextmanager
    def drafted(self) -> Iterator[SharedPath]:
        """Yield a hidden staging path and, if the block succeeds, rename it to this path, which must not exist."""
        staging_path = SharedPath(
            self.spark, f"{self._path.getParent().toString()}/_{uuid.uuid4().hex}"
        )
        yield staging_path
        if self.exists() or not self._files.rename(staging_path._path, self._path):
            raise FileExistsError(f"{self} was written by another run")


def _get_scratch_root(spark: SparkSession) -> str:
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    sc = spark.sparkContext
    with _scratch_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _get_temp_root(spark))
    return configured_dir or sc.getCheckpointDir()


def _get_temp_root(spark: SparkSession) -> str:
    if not is_single_node(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="chalkline-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def resolve_output_folder(
    spark: SparkSession, location: str | None = None
) -> SharedPath:
    """Return ``location`` as a path, defaulting to a new directory in the shared scratch space."""
    return SharedPath(
        spark, location or f"{_get_scratch_root(spark)}/run-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared scratch space, so the data survives executor loss."""
    _get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def set_down(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared scratch space and read it back.

    Iterative algorithms use this instead of ``checkpoint`` because it also resets the optimizer's size
    estimates, which would otherwise compound with every join in every iteration.
    """
    path = str(resolve_output_folder(rows.sparkSession))
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost cache blocks are recomputed.

    The cache is populated eagerly, so concurrent jobs don't each compute the same data.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()
