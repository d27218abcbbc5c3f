from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from chalkline import storage
from chalkline.sinks.tables import TableSpec
from chalkline.sinks.warehouse import TableLoad, DuplicateKeyError, Warehouse
from tests.support import read_run_report, collect_rows

SPEC = TableSpec("things", key=["id"], partition_by="year")


@pytest.fixture
def things(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "id bigint, year string")


def with_forced_failure(df):
    return df.filter(F.raise_error("made to fail").isNull())


def test_replace_partitions_leaves_other_partitions_untouched(spark, out, things):
    table = Warehouse(spark, out).table(SPEC)
    table.replace(things((1, "a=/b"), (2, None), (3, "007")))
    untouched_files = table.read(partitions=["007"]).inputFiles()
    table.replace_partitions(things((4, "a=/b")), ["a=/b", None])
    assert collect_rows(table.read()) == [(3, "007"), (4, "a=/b")]
    assert table.read(partitions=["007"]).inputFiles() == untouched_files


def test_append_conforms_to_table_schema_and_is_idempotent_per_batch(
    spark, out, things
):
    table = Warehouse(spark, out).table(SPEC)
    table.append(things((1, "a")), batch=0)
    for _ in range(2):
        table.append(
            spark.createDataFrame([("b", "2", 9)], "year string, id string, extra int"),
            batch=1,
        )
    assert collect_rows(table.read()) == [(1, "a"), (2, "b")]


def test_reader_keeps_its_version_after_table_is_replaced(spark, out, things):
    table = Warehouse(spark, out).table(SPEC)
    table.replace(things((1, "a")))
    old_version_df = table.read()
    table.replace(things())
    assert (collect_rows(old_version_df), collect_rows(table.read())) == (
        [(1, "a")],
        [],
    )


@pytest.mark.parametrize("fault", ["key", "rows", "audit"])
def test_failed_load_keeps_existing_rows(spark, out, things, fault):
    with TableLoad(spark, out, SPEC) as load:
        load.publish(things((1, "a")))
    new_df = things((2, "a"), (2 if fault == "key" else 3, "b"))
    with pytest.raises((DuplicateKeyError, PySparkException)), TableLoad(
        spark, out, SPEC
    ) as load:
        load.audit("copy", with_forced_failure(new_df) if fault == "audit" else new_df)
        load.publish(with_forced_failure(new_df) if fault == "rows" else new_df)
    assert collect_rows(load.table.read()) == [(1, "a")]
    assert read_run_report(out, "things")["row_count"] == 1


def test_snapshot_is_immutable(spark, out, things):
    warehouse = Warehouse(spark, out)
    run_time = datetime(2026, 1, 1)
    for row_id in (1, 2):
        warehouse.table(SPEC).replace(things((row_id, "a")))
        warehouse.take_snapshot(SPEC, run_time)
    warehouse.restore(SPEC, run_time)
    assert collect_rows(warehouse.table(SPEC).read()) == [(1, "a")]


@pytest.mark.parametrize(("header", "sep"), [(True, ","), (False, "\t")])
def test_export_round_trip_preserves_values(spark, out, header, sep):
    texts = [
        'a,"b"\\',
        "tab\there",
        "two\r\nlines\n.",
        " padded ",
        "007",
        "nan",
        "#1",
        "అ😀",
        "x" * 200_000,
        None,
    ]
    df = spark.createDataFrame(
        [(text, date(2025, 1, 9)) for text in texts], "text string, day date"
    )
    export = Warehouse(spark, out).export("texts", header, sep)
    export.write(df)
    assert collect_rows(export.read(df.schema)) == collect_rows(df)


def test_export_is_replaced_only_on_successful_write(spark, out, things):
    export = Warehouse(spark, out).export("things")
    schema = things().schema
    export.write(things((1, "a")), split_by=["year"])
    with pytest.raises(PySparkException):
        export.write(with_forced_failure(things((2, "b"))), split_by=["year"])
    assert collect_rows(export.read(schema)) == [(1, "a")]
    export.write(things((3, "c")), split_by=["year"])
    assert collect_rows(export.read(schema)) == [(3, "c")]


def test_scratch_space_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir in str(storage.resolve_output_folder(spark))
    assert all(
        checkpoint_dir in file for file in storage.set_down(spark.range(3)).inputFiles()
    )
    storage.checkpoint(spark.range(3))
    assert list(Path(checkpoint_dir).glob("*/rdd-*"))


def test_scratch_space_on_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.resolve_output_folder(spark)


def test_sequential_ids_compress_to_under_two_bytes_each(spark, out):
    warehouse = Warehouse(spark, out)
    ids_df = spark.range(10**11, 10**11 + 200_000, numPartitions=1)
    table = warehouse.table(TableSpec("numbered"))
    table.replace(ids_df)
    assert table.read().intersect(ids_df).count() == 200_000
    assert warehouse.root.size() < 2 * 200_000
