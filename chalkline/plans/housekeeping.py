"""Warehouse utilities: ad hoc SQL, database export, snapshot restore and storage maintenance."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chalkline.plans.refresh import TABLES
from chalkline.sinks.database import Database, DatabaseTable, keyed_by
from chalkline.sinks.warehouse import Warehouse


def query_warehouse(
    spark: SparkSession, warehouse_dir: str, statement: str
) -> DataFrame:
    """Run a Spark SQL statement with each published table registered as a view of the same name."""
    Warehouse(spark, warehouse_dir).register_views()
    return spark.sql(statement)


def copy_to_database(
    spark: SparkSession,
    warehouse_dir: str,
    url: str,
    *,
    user: str | None = None,
    password: str | None = None,
    connections: int = 4,
) -> DataFrame:
    """Reload every published table into the dashboard's database and return each table's row count.

    Tables produced by ``refresh_warehouse`` are created with their primary keys.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    database = Database(url, user, password, connections)
    primary_keys = {spec.name: spec.key for spec in TABLES}
    row_counts = []
    for name, table in warehouse.tables().items():
        df = table.read()
        row_counts.append(
            (
                name,
                DatabaseTable(
                    spark, database, name, keyed_by(primary_keys.get(name, ()), df)
                ).reload(df),
            )
        )
    return spark.createDataFrame(row_counts, "table_name string, row_count bigint")


def restore_table(
    spark: SparkSession, warehouse_dir: str, table_name: str, run_time: datetime
) -> DataFrame:
    """Restore a table to its state before the run at ``run_time``, using that run's snapshot."""
    warehouse = Warehouse(spark, warehouse_dir)
    spec = warehouse.stored_spec(table_name)
    warehouse.restore(spec, run_time)
    return warehouse.table(spec).read()


def compact_table(
    spark: SparkSession, warehouse_dir: str, table_name: str
) -> DataFrame:
    """Compact the small files left by appends to a table into fewer, larger files."""
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table(warehouse.stored_spec(table_name))
    table.compact()
    return table.read()


def list_unused_folders(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """List the data folders that no published table references. Jobs never delete, so cleanup is left to the operator.

    Run this while the warehouse is idle, because an in-progress load has not published its folder yet.
    """
    tables = Warehouse(spark, warehouse_dir).tables()
    unused = [
        (name, str(folder), folder.size())
        for name, table in tables.items()
        for folder in table.unused_folders()
    ]
    return spark.createDataFrame(
        unused, "table_name string, folder string, n_bytes bigint"
    )
