"""Upsert daily attendance register exports into a table with one row per student and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.operators.screening import (
    REJECT_REASON,
    filter_rejected,
    with_reject_reason,
)
from chalkline.operators.survivors import deduplicate_by_order
from chalkline.records.keys import STUDENT, STUDENT_DAY
from chalkline.records.marks import clean_marks
from chalkline.session import ConcurrentActions, compute_task_count
from chalkline.sinks.tables import Table, TableSpec
from chalkline.sinks.warehouse import Warehouse
from chalkline.sources.landing import LandingReader, delivery_batch_number
from chalkline.storage import set_down

MERGED_MARKS = TableSpec("merged_marks", key=STUDENT_DAY, partition_by="mark_date")

# Target rows per sort task. Attendance marks compress too well for tasks to be sized by bytes.
ROWS_PER_TASK = 2_000_000

_COLUMNS = [*STUDENT_DAY, "mark", "class_label", "export_id", "landed_at"]


def merge_marks(table: Table, batch: DataFrame) -> None:
    """Upsert marks by key, keeping the latest export and rewriting only the date partitions in the batch.

    Existing and new rows are ranked by the same ordering, so batches can arrive out of order or be replayed.
    """
    batch = batch.select(*_COLUMNS)
    table.create_if_absent(batch.schema)
    dates = table.partitions_of(batch)
    latest_first = [F.desc("landed_at"), F.desc("export_id"), "mark", "class_label"]
    # Range partitioning with the date first splits a large day across tasks, while each task writes few partitions.
    keys = ["mark_date", *STUDENT]
    combined_df = table.read(partitions=dates).unionByName(batch)
    partitioned_df = combined_df.repartitionByRange(
        compute_task_count(batch.sparkSession, combined_df.count(), ROWS_PER_TASK),
        *keys,
    )
    table.replace_partitions(
        deduplicate_by_order(partitioned_df, keys, latest_first), dates
    )


def merge_attendance_exports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = 2,
) -> DataFrame:
    """Merge register exports into ``merged_marks``, split into ``batches`` by landing time, and return the table."""
    landing = LandingReader(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table(MERGED_MARKS)
    marks = clean_marks(landing.raw("attendance_marks"))
    validated_df = with_reject_reason(
        marks, {"blank key": F.isnull("adm_no"), "no date": F.isnull("mark_date")}
    )
    batch_no = F.when(
        F.isnull(REJECT_REASON),
        delivery_batch_number(landing.raw("attendance_marks"), batches),
    )
    # Stage without partitioning by batch, which would force each task to sort all the marks it reads.
    staged_df = set_down(validated_df.withColumn("batch_no", batch_no))
    with ConcurrentActions(spark) as background:
        rejected_df = filter_rejected(staged_df).drop("batch_no")
        background.start(
            warehouse.rejects(f"{MERGED_MARKS.name}/rows").replace, rejected_df
        )
        for batch_index in range(batches):
            merge_marks(table, staged_df.filter(F.col("batch_no") == batch_index))
    return table.read()
