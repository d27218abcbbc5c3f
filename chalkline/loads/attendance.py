"""Load attendance grids into fact tables with one row per student and day, and derive their dimensions.

The grids are read once into day sets (bitmasks of days). Marks and calendars stay packed through every shuffle
and are only exploded to one row per day on output.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.classes import BRANCH_NAMES, GRADE_COLORS, GRADE_NAMES
from chalkline.functions.numbers import zero_if_null
from chalkline.functions.text import case_when, recode
from chalkline.operators.day_sets import (
    mask_before,
    has_day,
    unpack_days,
    mask_difference,
)
from chalkline.operators.ordering import serial_number
from chalkline.operators.survivors import deduplicate_by_order
from chalkline.records import Records
from chalkline.records.classes import ClassSections
from chalkline.records.fees import LEDGER_ORDER
from chalkline.records.grids import (
    GRID_MASKS,
    STATUS_IDS,
    unpivot_grid_days,
    parse_grid_records,
    aggregate_grid_students,
    find_header_errors,
    parse_grid_headers,
    build_status_masks,
    build_yearly_day_sets,
)
from chalkline.records.keys import SCHOOL_YEAR, STUDENT, STUDENT_DAY, STUDENT_YEAR, YEAR
from chalkline.records.marks import is_valid_student
from chalkline.session import ConcurrentActions, compute_task_count
from chalkline.sinks.tables import TableSpec
from chalkline.sinks.warehouse import TableLoad, Warehouse
from chalkline.storage import checkpoint, set_down

ATTENDANCE = TableSpec(
    "attendance_report", key=[*STUDENT_YEAR, "mark_date"], partition_by=YEAR
)
POOLED_ATTENDANCE = TableSpec(
    "attendance_all_years", key=STUDENT_DAY, partition_by=YEAR
)
CLASS_TABLE = TableSpec("class_table", key=["school_id", "member_id"])

STATUS_LABELS = {1: "Absent", 2: "Present", 3: "Not Joined", 4: "Holiday"}

# Admission numbers above this threshold were issued on or after this date, so their earlier marks are invalid.
INTAKE_DAY = date(2024, 4, 1)
LAST_EARLIER_NUMBER = 17165

# Sized so that a task can sort its daily rows by year for a partitioned write without spilling.
STUDENT_YEARS_PER_TASK = 10_000

_DIMENSIONS = ("class", "grade", "branch", "status")
_DIMENSION_SCHEMA = (
    "school_id bigint, member_id bigint, label string, parent_id int, color string"
)


def build_attendance_rows(statuses: DataFrame, student_years: int = 0) -> DataFrame:
    """Explode status bitmasks into one row per ``student_no`` and day, adding ``status_id`` and ``id``.

    The id is ``student_no`` followed by five digits for the day, so it is unique and deterministic.
    ``student_years`` is an upper bound on the student-years in the input. It only affects the partition count.
    """
    # Set the partition count explicitly, as Spark underestimates the work from the size of the packed rows.
    num_partitions = compute_task_count(
        statuses.sparkSession, student_years, STUDENT_YEARS_PER_TASK
    )
    repartitioned = statuses.repartition(num_partitions, "student_no")
    return unpack_days(repartitioned, "listed", "mark_date").withColumns(
        {
            "status_id": case_when(
                (has_day(mask, "mark_date"), status)
                for mask, status in STATUS_IDS.items()
            ),
            "id": F.col("student_no") * 100_000
            + F.datediff("mark_date", F.lit(date(1900, 1, 1))),
        }
    )


def _filter_to_ledger_students(
    load: TableLoad,
    day_sets: DataFrame,
    ledger_students: DataFrame,
    scope: Sequence[str],
) -> DataFrame:
    """Return the students in ``day_sets`` that match ``ledger_students``, and record counts in the load report."""
    join_keys = [*scope, "adm_no"]
    grid_students = day_sets.filter("row_no > 1").select(*join_keys).distinct()
    load.count("students_in_grids", grid_students)
    load.count("students_in_ledger", grid_students.join(ledger_students, join_keys))
    return aggregate_grid_students(day_sets, scope).join(ledger_students, join_keys)


def load_attendance(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_dir: str | None = None,
    ledger: DataFrame | None = None,
) -> DataFrame:
    """Reload ``attendance_report`` from each year's grids, with one status per ledger student and day.

    Grids are read from the landing table, or from the landing directory ``files_dir`` if given. Pass ``ledger``
    to reuse a ledger that is already loaded.
    """
    records = Records(spark, input_dir, strict=True)
    files = records.csv_files("attendance", files_dir)
    ledger_keys = (
        (records.fee_lines if ledger is None else ledger)
        .select(*STUDENT_YEAR)
        .distinct()
    )
    with TableLoad(spark, output_dir, ATTENDANCE) as load:
        load.set_aside("files", find_header_errors(parse_grid_headers(files)))
        with ConcurrentActions(spark) as background:
            students_future = background.start(
                serial_number, ledger_keys, "student_no", STUDENT_YEAR
            )
            day_sets = build_yearly_day_sets(files, records.years)
        matched_students = records.classes.by_label(
            _filter_to_ledger_students(
                load,
                day_sets.filter(is_valid_student()),
                students_future.result(),
                SCHOOL_YEAR,
            )
        )
        # The audit and each year partition explode the bitmasks separately, which avoids sorting daily rows by year.
        statuses = set_down(
            build_status_masks(matched_students, day_sets, SCHOOL_YEAR).drop(
                "class_label"
            )
        )
        rows = build_attendance_rows(statuses, students_future.result().count())
        rows = rows.select(
            "id", *ATTENDANCE.key, "class_no", "grade_id", "branch_id", "status_id"
        )
        load.audit(ATTENDANCE.name, rows, compressed=True)
        return load.publish(rows, partitions=load.table.partitions_of(statuses))


def drop_marks_before_admission(
    day_sets: DataFrame, intake_day: date, last_earlier_number: int
) -> DataFrame:
    """Clear marks dated before ``intake_day`` for admission numbers above ``last_earlier_number``."""
    admission_number = F.when(
        F.col("adm_no").rlike(r"^[0-9]+\z"), F.col("adm_no").try_cast("double")
    )
    invalid_mask = F.when(
        admission_number > last_earlier_number, mask_before(F.lit(intake_day))
    ).otherwise(0)
    return day_sets.withColumns(
        {name: mask_difference(name, invalid_mask) for name in GRID_MASKS}
    )


def map_classes_by_year(fee_lines: DataFrame, classes: ClassSections) -> DataFrame:
    """Build ``year_classes`` per student: a map from year to the class on their last fee line, or 0 if unknown."""
    last_lines = deduplicate_by_order(
        fee_lines, STUDENT_YEAR, [F.desc_nulls_first(name) for name in LEDGER_ORDER]
    )
    student_classes = classes.by_label(last_lines.select(*STUDENT_YEAR, "class_label"))
    entries = F.collect_list(F.struct(YEAR, zero_if_null("class_no")))
    return student_classes.groupBy(*STUDENT).agg(
        F.map_from_entries(entries).alias("year_classes")
    )


def load_attendance_all_years(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_dir: str | None = None,
    intake_day: date = INTAKE_DAY,
    last_earlier_number: int = LAST_EARLIER_NUMBER,
) -> DataFrame:
    """Reload ``attendance_all_years`` from all of each school's grids, adding the year and class for each day.

    The class is looked up in that year's ledger. Students missing from it are excluded for that year,
    except in the first year, where their class defaults to 0. Marks before ``intake_day`` are ignored for
    admission numbers above ``last_earlier_number``.
    """
    records = Records(spark, input_dir, strict=True)
    grids = parse_grid_headers(records.csv_files("attendance", files_dir))
    classes = map_classes_by_year(records.fee_lines, records.classes)
    school_key = ["school_id"]
    with TableLoad(spark, output_dir, POOLED_ATTENDANCE) as load:
        load.set_aside("files", find_header_errors(grids))
        day_sets = checkpoint(unpivot_grid_days(parse_grid_records(grids), school_key))
        valid_sets = day_sets.filter(is_valid_student(trial_pattern=r"^[A-Za-z]+\z"))
        cleaned_sets = drop_marks_before_admission(
            valid_sets, intake_day, last_earlier_number
        )
        ledger_students = serial_number(classes, "student_no", STUDENT)
        matched_students = _filter_to_ledger_students(
            load, cleaned_sets, ledger_students, school_key
        )
        statuses = (
            records.years.by_block(
                build_status_masks(matched_students, day_sets, school_key), ["listed"]
            )
            .withColumn("class_no", F.try_element_at("year_classes", F.col(YEAR)))
            .filter(
                F.isnotnull("class_no")
                | (F.col(YEAR) == min(records.years.ids(), default=None))
            )
            .fillna(0, ["class_no"])
        )
        rows = build_attendance_rows(
            statuses, ledger_students.count() * len(records.years.ids())
        )
        return load.publish(
            rows.select(
                "id",
                *STUDENT_DAY,
                YEAR,
                "class_no",
                "grade_id",
                "branch_id",
                "status_id",
            )
        )


def build_attendance_dimensions(statuses: DataFrame) -> DataFrame:
    """Return each school's distinct class, grade, branch and status members, including null and 0 ids."""

    def build_member(
        dimension: str,
        member_id: Any,
        label: Any,
        parent_id: Any = None,
        color: Any = None,
    ) -> Column:
        return F.struct(
            F.lit(dimension).alias("dimension"),
            F.lit(member_id).cast("bigint").alias("member_id"),
            F.lit(label).cast("string").alias("label"),
            F.lit(parent_id).cast("int").alias("parent_id"),
            F.lit(color).cast("string").alias("color"),
        )

    group_keys = ["school_id", "class_label", "class_no", "grade_id", "branch_id"]
    class_groups = statuses.groupBy(*group_keys).agg(
        F.min(F.struct(YEAR, "adm_no")).alias("first_student"),
        *(F.bit_or(mask).alias(mask) for mask in STATUS_IDS),
    )
    grade_color = recode("grade_id", dict(zip(GRADE_NAMES, GRADE_COLORS.values())))
    members = F.array(
        build_member(
            "class", F.col("class_no"), F.col("class_label"), F.col("grade_id")
        ),
        build_member(
            "grade",
            F.col("grade_id"),
            recode("grade_id", GRADE_NAMES),
            F.col("branch_id"),
            grade_color,
        ),
        build_member("branch", F.col("branch_id"), recode("branch_id", BRANCH_NAMES)),
        *(
            F.when(
                F.col(mask) > 0,
                build_member("status", status, STATUS_LABELS.get(status)),
            )
            for mask, status in STATUS_IDS.items()
        ),
    )
    exploded = class_groups.select(
        "school_id", "first_student", F.inline(F.array_compact(members))
    )
    return deduplicate_by_order(
        exploded, ["school_id", "dimension", "member_id"], ["first_student"]
    ).drop("first_student")


def load_attendance_dimensions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the class, grade, branch and status dimensions for attendance, and reload ``class_table``."""
    members = checkpoint(
        build_attendance_dimensions(
            Records(spark, input_dir, strict=True).grid_statuses
        )
    )
    warehouse = Warehouse(spark, output_dir)
    exports = {name: warehouse.export(f"{name}_dimension") for name in _DIMENSIONS}
    with ConcurrentActions(spark) as background:
        for name, export in exports.items():
            background.start(
                export.write,
                members.filter(F.col("dimension") == name).drop("dimension"),
            )
    with TableLoad(spark, str(warehouse.root), CLASS_TABLE) as load:
        load.publish(exports["class"].read(_DIMENSION_SCHEMA))
    return members
