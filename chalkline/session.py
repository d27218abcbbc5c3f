"""SparkSession setup and helpers for running Spark actions concurrently."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs share their cleaning steps, so a larger codegen cache lets them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column costs more than query planning for the wide schemas.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Tuning defaults for reading the landing tables. They do not affect results, and cluster or caller settings override them.
READ_SETTINGS = {
    # Attendance marks and documents compress so well that 512 KB is enough to justify a separate task.
    "spark.sql.files.openCostInBytes": "512k",
    # The JVM does not JIT-compile methods above this size, which whole-stage codegen exceeds when cleaning wide schemas.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. If ``master`` is omitted, ``spark-submit`` determines it.

    The jobs produce the same results in any other session.
    """
    builder = SparkSession.builder.appName("chalkline").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_default_settings(spark, READ_SETTINGS)
    return spark


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply any ``settings`` not already set on the session, and return the keys that were applied."""
    applied_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, settings[key])
    return applied_keys


@contextmanager
def supplied_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply any ``settings`` not already set on the session for the duration of a ``with`` block."""
    applied_keys = apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def is_single_node(spark: SparkSession) -> bool:
    """Return whether the session has a local master, so all tasks run on this machine and share its filesystem."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that adaptive query execution cannot or must not coalesce.

    Uses the session setting, or the number of cores if the setting is unset on a single node.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None and is_single_node(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def compute_task_count(
    spark: SparkSession, total_work: float, work_per_task: int
) -> int:
    """Return a task count that caps each task at ``work_per_task`` and is at least the shuffle partition count."""
    return max(get_shuffle_partitions(spark), math.ceil(total_work / work_per_task))


class ConcurrentActions:
    """Submits independent Spark actions from a thread pool so that the cluster runs them concurrently.

    Exiting the ``with`` block waits for all actions and raises the first failure.
    """

    def __init__(self, spark: SparkSession, max_workers: int = 4):
        self._spark = spark
        self._pool = ThreadPoolExecutor(max_workers)
        self._started: list[Future] = []

    def start(self, action: Callable[..., Any], *args: Any, **kwargs: Any) -> Future:
        """Submit ``action`` under the caller's job group, so that cancelling the group also cancels the action."""
        future = self._pool.submit(
            inheritable_thread_target(self._spark)(action), *args, **kwargs
        )
        self._started.append(future)
        return future

    def wait(self) -> None:
        """Block until all submitted actions have succeeded, or raise the first failure."""
        for future in self._started:
            future.result()

    def __enter__(self) -> ConcurrentActions:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        self._pool.shutdown(cancel_futures=exc_value is not None)
        if exc_value is None:
            self.wait()
