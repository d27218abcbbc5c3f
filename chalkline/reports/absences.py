"""Student absence reports."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chalkline.functions.dates import month_start
from chalkline.functions.numbers import safe_divide
from chalkline.operators.day_sets import (
    BLOCK_COLUMN,
    count_days,
    mask_before,
    first_day,
    last_day,
    unpack_days,
    mask_difference,
)
from chalkline.operators.screening import filter_by_values
from chalkline.records import Records
from chalkline.records.keys import STUDENT, STUDENT_DAY, STUDENT_YEAR, YEAR
from chalkline.records.marks import CHRONIC_ABSENCE_THRESHOLD, filter_absences
from chalkline.sinks.tables import TableSpec
from chalkline.sinks.warehouse import Warehouse

ABSENCE_SKETCHES = TableSpec(
    "absent_student_sketches", key=["school_id", "month_start"]
)

# A theta sketch retains about 2^13 hashes: counts are exact up to that many students, and within about 1% beyond.
_SKETCH_BITS = 13


def absentee_list(
    spark: SparkSession,
    input_dir: str,
    *,
    year: int | None = None,
    class_no: int | None = None,
    from_day: date | None = None,
    to_day: date | None = None,
) -> DataFrame:
    """List absences by student and day, with name, class and phone number. The date range is inclusive."""
    records = Records(spark, input_dir, year=year)
    absences = filter_by_values(records.in_period(records.absences), class_no=class_no)
    if from_day:
        absences = absences.filter(F.col("mark_date") >= from_day)
    if to_day:
        absences = absences.filter(F.col("mark_date") <= to_day)
    contacts = records.enrolments.select(*STUDENT_YEAR, "student_name", "phone_no")
    with_year = filter_by_values(
        records.years.by_day(absences, how="left"), academic_year_id=year
    )
    with_contacts = with_year.join(contacts, STUDENT_YEAR, "left")
    return with_contacts.select(
        *STUDENT_DAY, YEAR, "class_label", "student_name", "phone_no"
    )


def yesterday_absentees(
    spark: SparkSession, input_dir: str, *, run_date: date
) -> DataFrame:
    """List the absentees per class for the day before ``run_date``. Does not depend on the system clock."""
    absences = filter_by_values(
        Records(spark, input_dir).absences, mark_date=run_date - timedelta(days=1)
    )
    return absences.groupBy("school_id", "class_no", "mark_date").agg(
        F.count("*").alias("n_absent"),
        F.sort_array(F.collect_list("adm_no")).alias("absentees"),
    )


def chronic_absentees(
    spark: SparkSession,
    input_dir: str,
    *,
    year: int | None = None,
    class_no: int | None = None,
    threshold: int = CHRONIC_ABSENCE_THRESHOLD,
) -> DataFrame:
    """Return students with more than ``threshold`` absences in a year. ``class_no`` filters on the enrolled class."""
    records = Records(spark, input_dir, year=year)
    chronic = (
        records.yearly_day_marks.groupBy(*STUDENT_YEAR)
        .agg(
            count_days("absent").alias("n_absent"),
            count_days("present").alias("n_present"),
            F.max(last_day("absent")).alias("last_absent_on"),
        )
        .filter(F.col("n_absent") > threshold)
    )
    rate = safe_divide("n_absent", F.col("n_absent") + F.col("n_present")).alias(
        "absence_rate"
    )
    enrolments = records.enrolments.select(*STUDENT_YEAR, "student_name", "class_no")
    enriched = filter_by_values(
        chronic.join(enrolments, STUDENT_YEAR, "left"), class_no=class_no
    )
    return enriched.select(
        *STUDENT_YEAR, "student_name", "n_absent", "n_present", rate, "last_absent_on"
    )


def absence_streaks(
    spark: SparkSession, input_dir: str, *, min_length: int = 3
) -> DataFrame:
    """Find streaks of consecutive absences. Only a present mark ends a streak; holidays and unmarked days are skipped."""
    later_blocks_window = (
        Window.partitionBy(*STUDENT)
        .orderBy(F.desc(BLOCK_COLUMN))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    marks = Records(spark, input_dir).day_marks.withColumn(
        "back_on", F.min(first_day("present")).over(later_blocks_window)
    )
    # All absences in a streak share the same next present date, so it serves as the grouping key.
    returned_on = F.coalesce(
        first_day(mask_difference("present", mask_before("mark_date"))), "back_on"
    )
    return (
        unpack_days(marks, "absent", "mark_date")
        .groupBy(*STUDENT, returned_on.alias("returned_on"))
        .agg(
            F.min("mark_date").alias("first_day"),
            F.max("mark_date").alias("last_day"),
            F.count("*").alias("n_absent"),
        )
        .filter(F.col("n_absent") >= min_length)
        .select(*STUDENT, "first_day", "last_day", "n_absent", "returned_on")
    )


def sketch_absent_students(absences: DataFrame) -> DataFrame:
    """Build a mergeable, bounded-size theta ``sketch`` of the absent students per school and month."""
    sketch = F.theta_sketch_agg(F.xxhash64(*STUDENT), _SKETCH_BITS).alias("sketch")
    return absences.groupBy(
        "school_id", month_start("mark_date").alias("month_start")
    ).agg(sketch)


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct students per school and month, per school, per month and overall. Null keys mark totals."""
    merged = F.theta_union_agg("sketch", _SKETCH_BITS)
    return sketches.cube(*ABSENCE_SKETCHES.key).agg(
        F.theta_sketch_estimate(merged).alias("approx_students")
    )


def approx_absent_students(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct count of absent students from stored sketches, which roll up without rescanning the marks.

    A theta sketch depends only on the set of students, so duplicate or reordered rows do not affect the estimates.
    """
    absences = filter_absences(Records(spark, input_dir).landed_marks)
    sketch_table = Warehouse(spark, output_dir).table(ABSENCE_SKETCHES)
    sketch_table.replace(sketch_absent_students(absences))
    return roll_up_sketches(sketch_table.read())
