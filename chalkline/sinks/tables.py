"""Versioned Parquet tables with atomic commits.

Data is first staged in its own directory. Publishing then adds one small version file that lists the
directories making up the table. Nothing is overwritten or deleted, so readers never see a partial load and
a failed run leaves the previous data intact. Each table supports a single writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from chalkline.operators.columns import conform_to_schema, create_empty_df
from chalkline.storage import SharedPath

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Row IDs account for most of a long table's size, and Snappy (Spark's default) barely halves them.
_COMPRESSION = "zstd"


@dataclass(frozen=True)
class TableSpec:
    """A table's name, primary key columns and partition column."""

    name: str
    key: Sequence[str] = ()
    partition_by: str | None = None


@dataclass(frozen=True)
class TableVersion:
    """The manifest of one table version. ``last_batch`` is the ID of the latest batch appended to it."""

    schema: dict
    partition_by: str | None
    folders: list[str]
    last_batch: int | None = None


def _get_partition_folders(
    version: TableVersion, partitions: Collection[Any]
) -> list[str]:
    partition_values = {
        _NULL_PARTITION if value is None else str(value) for value in partitions
    }
    return [
        folder
        for folder in version.folders
        if unquote(folder.rpartition("=")[2]) in partition_values
    ]


class Table:
    """A versioned table, optionally partitioned by one low-cardinality column such as year or month."""

    def __init__(self, folder: SharedPath, partition_by: str | None = None):
        self.partition_by = partition_by
        self._spark = folder.spark
        self._data = folder / "data"
        self._versions = folder / "versions"

    def exists(self) -> bool:
        """Return whether the table has a published version."""
        return bool(self._versions.names())

    def current(self) -> TableVersion:
        """Return the latest published version."""
        version_files = self._versions.names()
        if not version_files:
            raise FileNotFoundError(f"no table has been published at {self._versions}")
        return TableVersion(
            **json.loads((self._versions / version_files[-1]).read_text())
        )

    def read(
        self,
        version: TableVersion | None = None,
        partitions: Collection[Any] | None = None,
    ) -> DataFrame:
        """Read the current version or a staged ``version``, optionally limited to the given ``partitions``."""
        version = version or self.current()
        folders = (
            version.folders
            if partitions is None
            else _get_partition_folders(version, partitions)
        )
        schema = StructType.fromJson(version.schema)
        if not folders:
            return create_empty_df(self._spark, schema)
        columns = schema.fieldNames()
        base_path = str(self._data)
        reader = self._spark.read.schema(schema.add("load", "string")).option(
            "basePath", base_path
        )
        return reader.parquet(*(f"{base_path}/{folder}" for folder in folders)).select(
            *columns
        )

    def stage(
        self, df: DataFrame, partitions: Collection[str] | None = None
    ) -> TableVersion:
        """Write ``df`` to a staging directory that is not yet visible to readers.

        A partitioned write makes Spark sort each task's rows by partition. If ``partitions`` lists every partition
        value in ``df`` (non-null IDs only), each partition is written separately instead. This is faster when
        filtering to a single partition is cheap.
        """
        load_name = f"load={uuid4().hex}"
        load_dir = self._data / load_name
        if partitions is None:
            df.write.parquet(
                str(load_dir), partitionBy=self.partition_by, compression=_COMPRESSION
            )
        else:
            for value in partitions:
                partition_df = df.filter(df[self.partition_by] == value).drop(
                    self.partition_by
                )
                partition_df.write.parquet(
                    str(load_dir / f"{self.partition_by}={value}"),
                    compression=_COMPRESSION,
                )
        folders = (
            [f"{load_name}/{name}" for name in load_dir.names()]
            if self.partition_by
            else [load_name]
        )
        return TableVersion(df.schema.jsonValue(), self.partition_by, folders)

    def stage_beside(
        self, df: DataFrame, replaced_partitions: Collection[Any] = ()
    ) -> TableVersion:
        """Stage the current data, minus ``replaced_partitions``, plus ``df`` conformed to the table's schema."""
        if not self.exists():
            return self.stage(df)
        current = self.current()
        staged_version = self.stage(
            conform_to_schema(df, StructType.fromJson(current.schema))
        )
        replaced_folders = set(_get_partition_folders(current, replaced_partitions))
        retained_folders = [
            folder for folder in current.folders if folder not in replaced_folders
        ]
        return replace(current, folders=retained_folders + staged_version.folders)

    def publish(self, version: TableVersion) -> None:
        """Atomically commit a staged version as the current version."""
        with self._versions.next_numbered(".json").drafted() as temp_path:
            temp_path.write_text(json.dumps(asdict(version)))

    def create_if_absent(self, schema: StructType) -> None:
        """Publish an empty table if the table does not exist."""
        if not self.exists():
            self.publish(TableVersion(schema.jsonValue(), self.partition_by, []))

    def replace(self, df: DataFrame) -> None:
        """Create or overwrite the table with ``df``."""
        self.publish(self.stage(df))

    def replace_partitions(self, df: DataFrame, partitions: Collection[Any]) -> None:
        """Overwrite the given partitions with ``df``, leaving the files of other partitions untouched."""
        self.publish(self.stage_beside(df, partitions))

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append ``df``. With increasing ``batch`` IDs, replaying a batch after a restart is idempotent."""
        # Stage even a replayed batch: a streaming query only commits state for batches that are fully consumed.
        staged_version = self.stage_beside(df)
        if batch is None:
            self.publish(staged_version)
        elif staged_version.last_batch is None or batch > staged_version.last_batch:
            self.publish(replace(staged_version, last_batch=batch))

    def compact(self) -> None:
        """Compact the small files left by appends into fewer, larger files."""
        current = self.current()
        rebalanced_df = self.read(current).hint(
            "rebalance", *filter(None, [self.partition_by])
        )
        self.publish(replace(current, folders=self.stage(rebalanced_df).folders))

    def unused_folders(self) -> list[SharedPath]:
        """Return the directories of superseded or aborted loads that the current version does not reference."""
        referenced_loads = {
            folder.partition("/")[0] for folder in self.current().folders
        }
        return [
            self._data / load_name
            for load_name in self._data.names()
            if load_name not in referenced_loads
        ]

    def partitions_of(self, df: DataFrame) -> list[str | None]:
        """Collect the distinct partition values in ``df`` (expected to be few), formatted as in directory names."""
        values_df = (
            df.select(self.partition_by)
            .distinct()
            .selectExpr(f"string({self.partition_by})")
        )
        return [value for (value,) in values_df.collect()]
