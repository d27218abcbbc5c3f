"""Load the yearly rosters into the enrolment and student master tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.classes import grade_branch
from chalkline.operators.joins import flag_matches, adaptive_skew_join
from chalkline.operators.ordering import serial_number
from chalkline.operators.screening import filter_valid, filter_rejected
from chalkline.operators.survivors import deduplicate_by_order
from chalkline.records import Records
from chalkline.records.keys import SHEET_ORDER, STUDENT, STUDENT_YEAR, YEAR
from chalkline.records.rosters import compute_adjacent_years, parse_roster_lines
from chalkline.sinks.tables import TableSpec
from chalkline.sinks.warehouse import TableLoad

ENROLMENTS = TableSpec("students", key=["id"], partition_by=YEAR)
STUDENT_MASTER = TableSpec("student_list", key=STUDENT)

# Enrolment status_id values.
CONTINUING = 1
NOT_COMING = 2
NEW = 3
GRADUATED = 4
TRANSFER_APPLIED = 5

# Sort order of students in a school's register.
_REGISTER_ORDER = [YEAR, "class_no", "gender", "student_name", *SHEET_ORDER]
_MASTER_COLUMNS = """
    student_name gender mother_name father_name pen_number dob phone_no religion caste sub_caste second_lang remarks
    student_aadhar father_aadhar mother_aadhar apaar_id
""".split()


def derive_enrolment_statuses(
    roster_lines: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Derive ``status_id`` per student and year from the school's adjacent years and its transfer list.

    Students who leave from the school's highest grade are marked as graduated. A transfer application counts
    even if the student stays. No student is marked as leaving in a school's latest year, or as new in its first.
    """
    is_leaving = ~F.col("own_next").eqNullSafe(F.col("school_next"))
    status = (
        F.when(is_leaving & (F.col("own_grade") == F.col("school_grade")), GRADUATED)
        .when(F.isnotnull("school_next") & F.col("applied"), TRANSFER_APPLIED)
        .when(is_leaving, NOT_COMING)
        .when(~F.col("own_previous").eqNullSafe(F.col("school_previous")), NEW)
        .otherwise(CONTINUING)
    )
    flagged_df = flag_matches(
        compute_adjacent_years(roster_lines), transfers, STUDENT_YEAR, "applied"
    )
    return flagged_df.select(*STUDENT_YEAR, status.alias("status_id"))


def build_enrolment_rows(roster_lines: DataFrame, transfers: DataFrame) -> DataFrame:
    """Add status and branch to each roster line and assign sequential IDs in register order."""
    with_status_df = adaptive_skew_join(
        roster_lines,
        derive_enrolment_statuses(roster_lines, transfers),
        STUDENT_YEAR,
        "inner",
    )
    projected_df = with_status_df.select(
        *STUDENT, *_REGISTER_ORDER, "grade_id", "status_id"
    )
    # Rows with an unknown grade default to the highest branch.
    branch = grade_branch("grade_id", default=3).alias("branch_id")
    numbered_df = serial_number(projected_df, "id", ["school_id", *_REGISTER_ORDER])
    return numbered_df.select(
        "id", *STUDENT, "class_no", "grade_id", YEAR, "status_id", branch
    )


def build_student_master(roster_lines: DataFrame) -> DataFrame:
    """Deduplicate to one roster line per student, preferring lines with parent names, then the earliest year."""
    deduplicated_df = deduplicate_by_order(
        roster_lines, STUDENT, ["mother_name", "father_name", *_REGISTER_ORDER]
    )
    return deduplicated_df.select(*STUDENT, *_MASTER_COLUMNS)


def load_enrolments(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reload ``students``, marking each roster line as graduated, transfer applied, not coming, new or continuing."""
    records = Records(spark, input_dir, strict=True)
    validated_df = records.screened_roster
    transfers = records.transfers
    with TableLoad(spark, output_dir, ENROLMENTS) as load:
        validated_df = load.cache(validated_df)
        roster_lines = parse_roster_lines(filter_valid(validated_df))
        load.set_aside("rows", filter_rejected(validated_df))
        load.audit("roster_lines", roster_lines)
        return load.publish(build_enrolment_rows(roster_lines, transfers))


def load_student_master(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reload ``student_list`` with one master record per student, selected from their yearly roster lines."""
    roster_lines = Records(spark, input_dir, strict=True).roster_lines
    with TableLoad(spark, output_dir, STUDENT_MASTER) as load:
        return load.publish(build_student_master(roster_lines), audit=True)
