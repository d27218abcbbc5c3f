"""Cascade student and class deletions to child tables, emulating ON DELETE CASCADE and ON DELETE SET NULL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.numbers import zero_if_null
from chalkline.operators.day_sets import BLOCK_COLUMN, unpack_days
from chalkline.operators.joins import flag_matches
from chalkline.operators.stacking import union_tables
from chalkline.records import Records
from chalkline.records.keys import STUDENT, STUDENT_DAY, STUDENT_YEAR, YEAR
from chalkline.session import ConcurrentActions, get_shuffle_partitions
from chalkline.sinks.tables import TableSpec
from chalkline.sinks.warehouse import Warehouse
from chalkline.storage import checkpoint

REMAINING_LEDGER = TableSpec("remaining_ledger", key=STUDENT_YEAR, partition_by=YEAR)
REMAINING_ATTENDANCE = TableSpec(
    "remaining_attendance", key=STUDENT_DAY, partition_by=YEAR
)


def cascade_delete(
    df: DataFrame,
    removed_students_df: DataFrame,
    closed_classes_df: DataFrame,
    weight: Column,
) -> tuple[DataFrame, dict[str, int]]:
    """Drop the rows of removed student-years and set references to closed classes to null.

    Also returns the counts of removed and cleared rows, with each row weighted by ``weight``.
    """
    closed_flags_df = closed_classes_df.select("class_no", F.lit(True).alias("_closed"))
    flagged_df = checkpoint(
        flag_matches(df, removed_students_df, STUDENT_YEAR, "_removed").join(
            closed_flags_df, "class_no", "left"
        )
    )
    is_removed = F.col("_removed")
    is_closed = F.isnotnull("_closed")
    conditions = {"rows_removed": is_removed, "rows_cleared": is_closed & ~is_removed}
    counts_df = flagged_df.agg(
        *(
            zero_if_null(F.sum(F.when(condition, weight))).alias(name)
            for name, condition in conditions.items()
        )
    )
    remaining_df = flagged_df.filter(~is_removed).withColumn(
        "class_no", F.when(~is_closed, F.col("class_no"))
    )
    return remaining_df.select(*df.columns), counts_df.first().asDict()


def cascade_removals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    closed_class: str = "Pre KG",
) -> DataFrame:
    """Delete transferred student-years from the ledger and attendance, and null out the closed class in both."""
    records = Records(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    transfers_df = records.transfers
    closed_classes_df = records.classes.table.filter(
        F.col("class_label") == closed_class
    )

    def write_table(
        spec: TableSpec, df: DataFrame, counts: dict[str, int]
    ) -> DataFrame:
        warehouse.table(spec).replace(df)
        warehouse.report(spec.name, **counts)
        return warehouse.table(spec).read()

    def cascade_to_ledger() -> DataFrame:
        ledger_df = records.ledger.select(*STUDENT_YEAR, "class_no")
        return write_table(
            REMAINING_LEDGER,
            *cascade_delete(ledger_df, transfers_df, closed_classes_df, F.lit(1)),
        )

    def cascade_to_attendance() -> DataFrame:
        marks_df = records.years.by_block(records.class_day_marks, ["marked"], "left")
        day_sets_df = marks_df.select(*STUDENT_YEAR, "class_no", BLOCK_COLUMN, "marked")
        remaining_sets_df, counts = cascade_delete(
            day_sets_df, transfers_df, closed_classes_df, F.bit_count("marked")
        )
        days_df = unpack_days(
            remaining_sets_df.repartition(get_shuffle_partitions(spark), *STUDENT),
            "marked",
            "mark_date",
        )
        return write_table(
            REMAINING_ATTENDANCE,
            days_df.select(*STUDENT_YEAR, "mark_date", "class_no"),
            counts,
        )

    with ConcurrentActions(spark) as actions:
        ledger_future = actions.start(cascade_to_ledger)
        attendance_future = actions.start(cascade_to_attendance)
    remaining_df = union_tables(
        "child",
        {"ledger": ledger_future.result(), "attendance": attendance_future.result()},
    )
    return remaining_df.select("child", *STUDENT, YEAR, "mark_date", "class_no")
