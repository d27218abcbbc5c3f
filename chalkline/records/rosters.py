"""Validation, parsing and deduplication of the yearly student rosters and transfer lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chalkline.functions.dates import parse_date
from chalkline.functions.numbers import parse_integer
from chalkline.operators.joins import salted_join
from chalkline.operators.screening import with_reject_reason
from chalkline.operators.survivors import deduplicate_keep_last
from chalkline.records.keys import SCHOOL_YEAR, SHEET_ORDER, STUDENT, STUDENT_YEAR, YEAR
from chalkline.records.years import AcademicYears


def validate_roster(df: DataFrame, years: AcademicYears) -> DataFrame:
    """Add the year ID to cleaned roster rows, and a reject reason to those with a blank key or unknown year."""
    reject_rules = {"blank key": F.isnull("adm_no"), "unknown year": F.isnull(YEAR)}
    return with_reject_reason(years.by_label(df, "left"), reject_rules)


def parse_roster_lines(lines: DataFrame) -> DataFrame:
    """Parse the date and integer columns and upper-case the gender. ``dob_text`` preserves the raw value."""
    integer_columns = {
        name: parse_integer(name) for name in ("class_no", "joined_year", "grade_id")
    }
    return lines.withColumns(
        {
            **integer_columns,
            "gender": F.upper("gender"),
            "dob": parse_date("dob"),
            "dob_text": F.col("dob"),
        }
    )


def enrolments(roster_lines: DataFrame) -> DataFrame:
    """Keep the last line per student and year, since corrections are appended to the bottom of a sheet."""
    return deduplicate_keep_last(roster_lines, STUDENT_YEAR, SHEET_ORDER)


def compute_adjacent_years(roster_lines: DataFrame) -> DataFrame:
    """Return one row per student and year, with the previous and next years of both the student and the school.

    ``own_previous`` and ``own_next`` are the student's adjacent enrolled years; ``own_grade`` and ``own_next_grade``
    are their highest grade in the current and next of those. The ``school_`` columns are the school-level equivalents.
    """

    def add_adjacent_years(
        df: DataFrame, partition_keys: list[str], prefix: str
    ) -> DataFrame:
        year_window = Window.partitionBy(*partition_keys).orderBy(YEAR)
        window_exprs = {
            "previous": F.lag(YEAR),
            "next": F.lead(YEAR),
            "next_grade": F.lead(f"{prefix}_grade"),
        }
        return df.withColumns(
            {
                f"{prefix}_{name}": expr.over(year_window)
                for name, expr in window_exprs.items()
            }
        )

    students = roster_lines.groupBy(*STUDENT, YEAR).agg(
        F.max("grade_id").alias("own_grade")
    )
    schools = students.groupBy(*SCHOOL_YEAR).agg(
        F.max("own_grade").alias("school_grade")
    )
    student_years = add_adjacent_years(students, STUDENT, "own")
    school_years = add_adjacent_years(schools, ["school_id"], "school")
    return salted_join(student_years, school_years, SCHOOL_YEAR, ["adm_no"], "inner")


def transfers(df: DataFrame, years: AcademicYears) -> DataFrame:
    """Return the distinct student and year keys with a transfer certificate application."""
    return (
        years.by_label(df.filter(F.isnotnull("adm_no")))
        .select(*STUDENT_YEAR)
        .distinct()
    )
