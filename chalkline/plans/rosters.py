"""Roster-based maintenance jobs: audit exports and batch planning for portal attendance downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.dates import date_range
from chalkline.operators.stacking import union_tables
from chalkline.records import Records
from chalkline.records.keys import SCHOOL_YEAR, SHEET_ORDER, STUDENT_YEAR, YEAR
from chalkline.session import ConcurrentActions
from chalkline.sinks.warehouse import Warehouse

# One human-readable format and two for database bulk loaders.
FILE_FORMATS = {
    "headed": {"header": True, "sep": ","},
    "headerless": {"header": False, "sep": ","},
    "tab": {"header": False, "sep": "\t"},
}


def export_audit_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the roster lines in each file format, partitioned by year, and return the rows read back."""
    roster_df = Records(spark, input_dir).roster_lines.select(
        *SHEET_ORDER,
        *STUDENT_YEAR,
        "student_name",
        "dob",
        "class_no",
        "phone_no",
        "remarks",
    )
    warehouse = Warehouse(spark, output_dir)

    def write_and_read_back(file_format: str) -> DataFrame:
        export = warehouse.export(f"roster_{file_format}", **FILE_FORMATS[file_format])
        export.write(roster_df, split_by=[YEAR])
        return export.read(roster_df.schema)

    with ConcurrentActions(spark) as actions:
        futures = {
            file_format: actions.start(write_and_read_back, file_format)
            for file_format in FILE_FORMATS
        }
    return union_tables(
        "file_form",
        {file_format: future.result() for file_format, future in futures.items()},
    )


def plan_download_batches(
    spark: SparkSession, input_dir: str, *, span_days: int = 31
) -> DataFrame:
    """Split each school's academic years into date ranges for attendance downloads, with a file name per batch."""
    records = Records(spark, input_dir)
    school_years_df = records.roster_lines.select(*SCHOOL_YEAR).distinct()
    batch_starts = F.posexplode(date_range("start_date", "end_date", span_days)).alias(
        "batch_no", "batch_start"
    )
    batches_df = (
        records.years.with_details(
            school_years_df, "academic_year", "start_date", "end_date"
        )
        .select("*", batch_starts)
        .withColumn("batch_no", F.col("batch_no") + 1)
        .withColumn(
            "batch_end", F.least(F.date_add("batch_start", span_days - 1), "end_date")
        )
    )
    file_name = F.format_string(
        "Attendance_%s_%s_%s.csv",
        "academic_year",
        F.monthname("batch_start"),
        F.monthname("batch_end"),
    )
    return batches_df.select(
        *SCHOOL_YEAR,
        "batch_no",
        "batch_start",
        "batch_end",
        file_name.alias("file_name"),
    )
