"""Shared streaming utilities for reading landing tables in micro-batches and upserting into target tables."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Collection, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.numbers import zero_if_null
from chalkline.operators.joins import adaptive_skew_join
from chalkline.session import (
    SHUFFLE_PARTITIONS,
    get_shuffle_partitions,
    supplied_settings,
)
from chalkline.sinks.tables import Table, TableSpec
from chalkline.sinks.warehouse import Warehouse
from chalkline.sources.landing import LandingReader, delivery_batch_number
from chalkline.sources.layouts import get_schema_ddl
from chalkline.storage import checkpoint

# Partition column and default bucket count for the tables that streaming jobs upsert into.
PARTITION_COLUMN = "part"
NUM_BUCKETS = 4

_MAX_FILES_PER_BATCH = 2000

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Late rows must never be dropped, so there are no watermarks and state grows without bound. RocksDB keeps it
# off-heap, and changelog checkpointing uploads only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs a read before every write, and the metric is unused.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a local file system, Hadoop's newer FileContext API spawns several processes per file rename.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
}

_start_lock = threading.Lock()


class StreamJob:
    """A streaming job that processes all data landed since the last run, then stops.

    Offsets and state are checkpointed under the output directory, so a run with the same directory resumes from them.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None,
        spec: TableSpec,
        batches: int,
    ):
        self.warehouse = Warehouse(spark, output_dir)
        self.table = self.warehouse.table(spec)
        self._spark = spark
        self._landing = LandingReader(spark, input_dir)
        self._home = self.warehouse.root / f"streams/{spec.name}"
        self._batches = batches

    def feed(self, table_name: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Read a landing table as a stream with its declared schema, optionally selecting only ``columns``.

        The full table is split into about ``batches`` micro-batches, or more if the per-batch file limit is hit.
        """
        path = self._landing.path(table_name)
        schema = get_schema_ddl(table_name, columns)
        source_dir = (
            str(path)
            if path.is_folder()
            else self._split_archive(table_name, columns or ["*"])
        )
        options = {"recursiveFileLookup": not path.is_folder()}
        num_files = (
            self._spark.read.format("binaryFile")
            .options(**options)
            .load(source_dir)
            .count()
        )
        files_per_batch = min(
            max(1, math.ceil(num_files / self._batches)), _MAX_FILES_PER_BATCH
        )
        return (
            self._spark.readStream.schema(schema)
            .options(**options, maxFilesPerTrigger=files_per_batch)
            .parquet(source_dir)
        )

    def parts(self, num_buckets: int) -> Callable[[Column | str], Column]:
        """Return a function that builds the partition expression from a period and the school's hash bucket.

        A batch rewrites only the partitions that it changes, so a late delivery rewrites one bucket of one period.
        ``num_buckets`` is persisted on the first run and cannot change afterwards.
        """
        buckets_file = self._home / "buckets.txt"
        if not buckets_file.exists():
            with buckets_file.drafted() as staging_path:
                staging_path.write_text(str(num_buckets))
        if int(buckets_file.read_text()) != num_buckets:
            raise ValueError(
                f"this stream's tables have {buckets_file.read_text()} buckets, not {num_buckets}"
            )
        bucket = F.pmod(F.hash("school_id"), F.lit(num_buckets))
        return lambda period: zero_if_null(period).cast("bigint") * num_buckets + bucket

    def run(
        self,
        stream_df: DataFrame,
        output_mode: str,
        process_batch: Callable[[DataFrame, int], None],
        condense: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Run the query, calling ``process_batch`` with each micro-batch and its id.

        ``process_batch`` must be idempotent, because a batch can be replayed after a restart. Each batch is first
        transformed by ``condense``, if given, and checkpointed, so streaming state is updated only once.
        """

        def checkpoint_and_process(batch_df: DataFrame, batch_id: int) -> None:
            process_batch(
                checkpoint(condense(batch_df) if condense else batch_df), batch_id
            )

        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(checkpoint_and_process)
            .trigger(availableNow=True)
        )
        settings = {
            **_STATE_SETTINGS,
            SHUFFLE_PARTITIONS: str(get_shuffle_partitions(self._spark)),
        }
        if self._home.is_local:
            settings |= _LOCAL_DISK_SETTINGS
        # A query copies the session config at startup, so the settings only need to apply during start().
        with _start_lock, supplied_settings(self._spark, settings):
            query = writer.start(checkpointLocation=str(self._home / "progress"))
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _split_archive(self, table_name: str, columns: Sequence[str]) -> str:
        """Split a single-file table into deliveries by landing time, since one file cannot span micro-batches."""
        archive_path = self._landing.path(table_name)
        deliveries_dir = self._home / f"deliveries/{table_name}"
        version_dir = (
            deliveries_dir / f"{archive_path.modified_at()}-{archive_path.size()}"
        )
        if not version_dir.exists():
            raw_df = self._landing.raw(table_name)
            deliveries_df = raw_df.select(
                *columns, delivery_batch_number(raw_df, self._batches).alias("delivery")
            )
            with version_dir.drafted() as staging_path:
                deliveries_df.write.parquet(str(staging_path), partitionBy="delivery")
        return str(deliveries_dir)


def upsert(
    table: Table,
    key: Sequence[str],
    changed_keys_df: DataFrame,
    updates_df: DataFrame,
    partitions: Collection[Any],
) -> None:
    """Delete the keys in ``changed_keys_df`` and insert ``updates_df`` in one commit, rewriting only ``partitions``."""
    if partitions:
        existing_df = table.read(partitions=partitions)
        unchanged_df = adaptive_skew_join(
            existing_df, changed_keys_df.select(*key), key, "left_anti"
        )
        merged_df = unchanged_df.unionByName(updates_df.select(*existing_df.columns))
        table.replace_partitions(
            merged_df.hint("rebalance", table.partition_by), partitions
        )
