"""Attendance reports for closed academic years, whose marks are only available as grids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.numbers import safe_divide
from chalkline.operators.day_sets import count_by_day, count_days
from chalkline.operators.screening import filter_by_values
from chalkline.records import Records
from chalkline.records.grids import STATUS_IDS
from chalkline.records.keys import SCHOOL_YEAR, STUDENT_YEAR
from chalkline.records.marks import CHRONIC_ABSENCE_THRESHOLD


def _attendance_rate() -> Column:
    return safe_divide("n_present", F.col("n_present") + F.col("n_absent"))


def grid_attendance_by_day(
    spark: SparkSession,
    input_dir: str,
    *,
    year: int | None = None,
    class_no: int | None = None,
) -> DataFrame:
    """Aggregate the grids per school and day: ledger student count, count per status and attendance rate."""
    statuses = filter_by_values(
        Records(spark, input_dir, year=year).grid_statuses, class_no=class_no
    )
    count_columns = {
        "n_students": "listed",
        **{f"n_{status}": status for status in STATUS_IDS},
    }
    return count_by_day(statuses, SCHOOL_YEAR, "mark_date", count_columns).withColumn(
        "attendance_rate", _attendance_rate()
    )


def grid_attendance_by_student(
    spark: SparkSession,
    input_dir: str,
    *,
    year: int | None = None,
    class_no: int | None = None,
    threshold: int = CHRONIC_ABSENCE_THRESHOLD,
) -> DataFrame:
    """Aggregate the grids per student and year: day count per status, attendance rate and chronic absence flag."""
    statuses = filter_by_values(
        Records(spark, input_dir, year=year).grid_statuses, class_no=class_no
    )
    return (
        statuses.groupBy(*STUDENT_YEAR, "class_no")
        .agg(*(count_days(status).alias(f"n_{status}") for status in STATUS_IDS))
        .withColumns(
            {
                "attendance_rate": _attendance_rate(),
                "is_chronic": F.col("n_absent") > threshold,
            }
        )
    )
