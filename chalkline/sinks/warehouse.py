"""The output location for jobs, and the steps shared by every table load."""

from __future__ import annotations

import json
import logging
from collections.abc import Collection, Sequence
from concurrent.futures import Future
from contextlib import ExitStack
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from chalkline.operators.integrity import count_rows_and_keys
from chalkline.session import ConcurrentActions
from chalkline.sinks.exports import CsvExport
from chalkline.sinks.tables import Table, TableSpec
from chalkline.storage import cached, resolve_output_folder

log = logging.getLogger(__name__)


class DuplicateKeyError(ValueError):
    """Raised when staged rows violate the table's primary key. The rows are not published."""


class Warehouse:
    """A directory holding ``tables``, ``audit`` files, ``rejects``, ``exports``, ``snapshots`` and run ``reports``.

    If no location is given, a new directory in the cluster's shared scratch space is used.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.root = resolve_output_folder(spark, location)

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec``, which may not exist yet."""
        return Table(self.root / f"tables/{spec.name}", spec.partition_by)

    def tables(self) -> dict[str, Table]:
        """Return all published tables, keyed by name."""
        table_names = (
            name
            for name in (self.root / "tables").names()
            if self.table(TableSpec(name)).exists()
        )
        return {name: self.table(self.stored_spec(name)) for name in table_names}

    def stored_spec(self, name: str) -> TableSpec:
        """Return a spec with the name and partition column of a published table."""
        return TableSpec(
            name, partition_by=self.table(TableSpec(name)).current().partition_by
        )

    def register_views(self) -> None:
        """Register every table as a temporary view for ``spark.sql``."""
        for name, table in self.tables().items():
            table.read().createOrReplaceTempView(name)

    def export(
        self, name: str, header: bool = True, sep: str = ",", crc_files: bool = True
    ) -> CsvExport:
        """Return a CSV export for consumers outside the warehouse."""
        return CsvExport(
            self.root / f"exports/{name}", header, sep, crc_files=crc_files
        )

    def audit(self, name: str, compressed: bool = False) -> CsvExport:
        """Return an audit CSV export of cleaned rows for the school office to review."""
        return CsvExport(self.root / f"audit/{name}", compressed=compressed)

    def rejects(self, name: str) -> Table:
        """Return the table of rows rejected by a job's latest run."""
        return Table(self.root / f"rejects/{name}")

    def report(self, name: str, **metrics: Any) -> None:
        """Log run metrics and save them as JSON."""
        log.info(
            "%s: %s",
            name,
            ", ".join(f"{metric}={value}" for metric, value in metrics.items()),
        )
        (self.root / f"reports/{name}.json").write_text(json.dumps(metrics))

    def reported(self, name: str) -> dict[str, Any]:
        """Return the latest metrics reported under ``name``."""
        return json.loads((self.root / f"reports/{name}.json").read_text())

    def snapshot(self, spec: TableSpec, run_time: datetime) -> Table:
        """Return a table's snapshot for ``run_time``, which may not exist yet."""
        return Table(
            self.root / f"snapshots/{spec.name}/{format_run_timestamp(run_time)}",
            spec.partition_by,
        )

    def take_snapshot(self, spec: TableSpec, run_time: datetime) -> Table:
        """Snapshot the table's current contents. An existing snapshot is never overwritten."""
        snapshot = self.snapshot(spec, run_time)
        if not snapshot.exists():
            snapshot.replace(self.table(spec).read())
        return snapshot

    def restore(self, spec: TableSpec, run_time: datetime) -> None:
        """Restore a table from its snapshot for ``run_time``."""
        self.table(spec).replace(self.snapshot(spec, run_time).read())


def format_run_timestamp(run_time: datetime) -> str:
    """Format a run time as a directory name that sorts chronologically."""
    return f"{run_time:%Y%m%dT%H%M%S.%f}"


class TableLoad(ExitStack):
    """Context manager for a single load of one table.

    Audit files and rejects are written concurrently with staging. The table is published last, and only if
    every other step has succeeded.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None, spec: TableSpec):
        super().__init__()
        self.warehouse = Warehouse(spark, output_dir)
        self.table = self.warehouse.table(spec)
        self._spec = spec
        self._counts: dict[str, Future] = {}
        self._caches = self.enter_context(ExitStack())
        self._background = self.enter_context(ConcurrentActions(spark))

    def cache(self, df: DataFrame) -> DataFrame:
        """Cache a DataFrame used by several outputs until the load ends."""
        return self._caches.enter_context(cached(df))

    def audit(
        self,
        name: str,
        df: DataFrame,
        split_by: Sequence[str] = (),
        compressed: bool = False,
    ) -> None:
        """Write an audit CSV in the background."""
        self._background.start(
            self.warehouse.audit(name, compressed).write, df, split_by
        )

    def set_aside(self, name: str, df: DataFrame) -> None:
        """Write rejected rows to this table's rejects directory in the background."""
        self._background.start(
            self.warehouse.rejects(f"{self._spec.name}/{name}").replace, df
        )

    def count(self, metric: str, df: DataFrame) -> None:
        """Count rows in the background for the load report."""
        self._counts[metric] = self._background.start(df.count)

    def publish(
        self,
        df: DataFrame,
        *,
        audit: bool = False,
        append: bool = False,
        unless_empty: bool = False,
        partitions: Collection[str] | None = None,
        **extra_metrics: int,
    ) -> DataFrame:
        """Stage ``df``, check key uniqueness, publish, report the row count, and return the stored table.

        ``audit`` also writes the staged table as a gzipped audit CSV, ``append`` keeps the existing rows, and
        ``unless_empty`` leaves an existing table unchanged if there are no rows. ``extra_metrics`` are added to
        the report. A full reload that lists all its ``partitions`` stages each separately; see ``Table.stage``.
        """
        version = (
            self.table.stage_beside(df) if append else self.table.stage(df, partitions)
        )
        staged_df = self.table.read(version)
        if audit:
            self.audit(self._spec.name, staged_df, compressed=True)
        row_count = self._checked_count(staged_df)
        self._background.wait()
        metrics = {
            metric: future.result() for metric, future in self._counts.items()
        } | extra_metrics
        if row_count == 0 and unless_empty and self.table.exists():
            existing_df = self.table.read()
            self.warehouse.report(
                self._spec.name,
                row_count=existing_df.count(),
                published=False,
                **metrics,
            )
            return existing_df
        self.table.publish(version)
        self.warehouse.report(
            self._spec.name, row_count=row_count, published=True, **metrics
        )
        return staged_df

    def _checked_count(self, staged_df: DataFrame) -> int:
        if not self._spec.key:
            return staged_df.count()
        row_count, key_count = count_rows_and_keys(staged_df, self._spec.key)
        if key_count < row_count:
            key = ", ".join(self._spec.key)
            raise DuplicateKeyError(
                f"{self._spec.name}: {row_count} rows have only {key_count} values of ({key})"
            )
        return row_count
