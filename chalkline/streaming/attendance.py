"""Streaming jobs that update attendance counts and absence alerts as attendance registers land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.operators.day_sets import BLOCK_COLUMN, merge_day_masks
from chalkline.operators.joins import broadcast_if_small, adaptive_skew_join
from chalkline.records import Records
from chalkline.records.keys import STUDENT, STUDENT_YEAR, YEAR
from chalkline.records.marks import (
    CHRONIC_ABSENCE_THRESHOLD,
    MARKS,
    filter_absences,
    count_daily_marks,
    day_marks,
    sent_marks,
)
from chalkline.sinks.tables import TableSpec
from chalkline.streaming.runner import NUM_BUCKETS, PARTITION_COLUMN, StreamJob, upsert
from chalkline.storage import checkpoint

PACKED_MARKS = TableSpec(
    "packed_marks", key=[*STUDENT, BLOCK_COLUMN], partition_by=PARTITION_COLUMN
)
DAILY_ATTENDANCE = TableSpec(
    "daily_attendance", key=["school_id", "mark_date"], partition_by=PARTITION_COLUMN
)
ABSENCE_ALERTS = TableSpec(
    "absence_alerts", key=STUDENT_YEAR, partition_by=PARTITION_COLUMN
)

_SCHOOL_BLOCK = ["school_id", BLOCK_COLUMN]


def _compute_daily_attendance(packed_df: DataFrame) -> DataFrame:
    counts_df = count_daily_marks(day_marks(packed_df), _SCHOOL_BLOCK)
    return counts_df.select(
        BLOCK_COLUMN,
        *DAILY_ATTENDANCE.key,
        "n_present",
        "n_absent",
        "n_holiday",
        "n_transferred",
    )


def stream_daily_attendance(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = 3,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Maintain daily counts per school in ``daily_attendance``, handling duplicates and corrections.

    ``packed_marks`` stores all marks seen so far as per-student day bitmasks. Merging a batch into it is
    idempotent, and counts are recomputed only for the schools and day blocks that the batch affects.
    """
    job = StreamJob(spark, input_dir, output_dir, DAILY_ATTENDANCE, batches)
    marks_table = job.warehouse.table(PACKED_MARKS)
    marks_df = job.feed("attendance_marks")
    partition_expr = job.parts(buckets)(BLOCK_COLUMN)

    def upsert_batch(packed_df: DataFrame, _: int) -> None:
        affected_keys_df = broadcast_if_small(
            packed_df.select(*_SCHOOL_BLOCK).distinct()
        )
        partitions = marks_table.partitions_of(
            packed_df.withColumn(PARTITION_COLUMN, partition_expr)
        )
        existing_df = adaptive_skew_join(
            marks_table.read(partitions=partitions).drop(PARTITION_COLUMN),
            affected_keys_df,
            _SCHOOL_BLOCK,
            "left_semi",
        )
        merged_df = checkpoint(
            merge_day_masks(
                existing_df.unionByName(packed_df), STUDENT, list(MARKS.values())
            )
        )
        upsert(
            marks_table,
            _SCHOOL_BLOCK,
            affected_keys_df,
            merged_df.withColumn(PARTITION_COLUMN, partition_expr),
            partitions,
        )
        upsert(
            job.table,
            _SCHOOL_BLOCK,
            affected_keys_df,
            _compute_daily_attendance(merged_df).withColumn(
                PARTITION_COLUMN, partition_expr
            ),
            partitions,
        )

    marks_table.create_if_absent(
        sent_marks(marks_df).withColumn(PARTITION_COLUMN, partition_expr).schema
    )
    job.table.create_if_absent(
        _compute_daily_attendance(marks_table.read())
        .withColumn(PARTITION_COLUMN, partition_expr)
        .schema
    )
    job.run(marks_df, "append", upsert_batch, condense=sent_marks)
    return job.table.read().drop(BLOCK_COLUMN, PARTITION_COLUMN)


def stream_absence_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    threshold: int = CHRONIC_ABSENCE_THRESHOLD,
    batches: int = 3,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Upsert an alert into ``absence_alerts`` as soon as a student's absent days in a year exceed ``threshold``.

    The state is each student's set of absent days, bounded by the length of the year. Subsequent and
    late-arriving absences update the alert's count and the date on which the threshold was crossed.
    """
    job = StreamJob(spark, input_dir, output_dir, ABSENCE_ALERTS, batches)
    alerts_df = (
        Records(spark, input_dir)
        .years.by_day(filter_absences(job.feed("attendance_marks")))
        .groupBy(*STUDENT_YEAR)
        .agg(F.sort_array(F.collect_set("mark_date")).alias("days"))
        .filter(F.size("days") > threshold)
        .withColumns(
            {
                "crossed_on": F.get("days", threshold),
                "n_absent": F.size("days").cast("bigint"),
            }
        )
        .withColumn(PARTITION_COLUMN, job.parts(buckets)(YEAR))
        .drop("days")
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        upsert(
            job.table,
            STUDENT_YEAR,
            batch_df,
            batch_df,
            job.table.partitions_of(batch_df),
        )

    job.table.create_if_absent(alerts_df.schema)
    job.run(alerts_df, "update", upsert_batch)
    return job.table.read().drop(PARTITION_COLUMN)
