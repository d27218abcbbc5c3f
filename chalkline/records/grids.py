"""Parse attendance grids: wide CSV files with a record per student, a column per day and a per-file header.

``scope_columns`` is the grouping key used to combine grids: either the school, or the school and academic year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline.functions.cells import map_cells_by_header, find_header_positions
from chalkline.functions.classes import grade_branch, label_grade, plain_label
from chalkline.functions.dates import parse_dates
from chalkline.functions.numbers import zero_if_null
from chalkline.functions.text import clean_cell, strip
from chalkline.operators.columns import with_columns_no_pushdown
from chalkline.operators.day_sets import (
    BLOCK_COLUMN,
    mask_union,
    mask_intersection,
    mask_before,
    first_day,
    merge_day_masks,
    pack_days,
    mask_difference,
)
from chalkline.operators.joins import salted_join
from chalkline.operators.screening import filter_rejected, with_reject_reason
from chalkline.records.keys import FILE_ORDER, SCHOOL_YEAR, STUDENT_YEAR
from chalkline.records.marks import MARKS, is_valid_student
from chalkline.records.years import AcademicYears
from chalkline.session import get_shuffle_partitions
from chalkline.sources.csv_records import (
    split_csv_chunks,
    parse_csv_chunks,
    parse_record_at,
)
from chalkline.storage import checkpoint

DAY_FORMAT = "d.M.yyyy"

# Headers exactly as the portal exports them, including typos.
GRID_HEADERS = {
    "adm_no": "Students Number",
    "student_name": "Name",
    "class_label": "Class",
    "printed_present": "Present Days",
    "printed_absent": "Absent Days",
    "printed_total": "Toral Working Days",
}

# Day bitmask columns of a grid record. ``marked`` covers every day with a non-empty cell.
GRID_MASKS = ["absent", "present", "holiday", "marked"]

# Maps each bitmask column to the status_id of its attendance rows.
STATUS_IDS = {"absent": 1, "present": 2, "not_joined": 3, "holiday": 4, "no_status": 0}


def parse_grid_headers(files_df: DataFrame) -> DataFrame:
    """Add each file's ``headers``, their parsed dates as ``days`` (null for non-date headers) and ``is_grid``."""
    headers_df = with_columns_no_pushdown(
        files_df, {"headers": F.transform(parse_record_at("csv_text", 1), strip)}
    )
    is_grid = F.array_contains("headers", GRID_HEADERS["adm_no"]).eqNullSafe(True)
    return headers_df.withColumns(
        {"days": parse_dates("headers", DAY_FORMAT), "is_grid": is_grid}
    )


def find_header_errors(headers_df: DataFrame) -> DataFrame:
    """Return the files that are not grids or have ``unknown_headers`` (neither an expected header nor a date)."""
    non_date_headers = F.zip_with(
        "headers", "days", lambda header, day: F.when(day.isNull(), header)
    )
    unknown_headers = F.array_except(
        F.array_compact(non_date_headers), F.lit(list(GRID_HEADERS.values()))
    )
    reject_rules = {
        "no grid": ~F.col("is_grid"),
        "unknown header": F.size("unknown_headers") > 0,
    }
    files_df = with_columns_no_pushdown(
        headers_df, {"unknown_headers": unknown_headers}
    )
    return filter_rejected(
        with_reject_reason(
            files_df.select(
                "file_id", "school_id", "file_name", "is_grid", "unknown_headers"
            ),
            reject_rules,
        )
    )


def parse_grid_records(headers_df: DataFrame) -> DataFrame:
    """Parse grids into records with the named columns, ``cells`` and the file's ``days``. Row 1 is the header.

    Files are split into chunks and repartitioned before parsing, so a large file is spread across many tasks.
    """
    positions = find_header_positions("headers", GRID_HEADERS.values(), "exact")
    chunks_df = split_csv_chunks(
        headers_df.filter("is_grid").withColumn("positions", positions).drop("headers")
    )
    repartitioned_df = chunks_df.repartition(
        get_shuffle_partitions(chunks_df.sparkSession), "file_id", "part_no"
    )
    return parse_csv_chunks(repartitioned_df).withColumns(
        map_cells_by_header(GRID_HEADERS)
    )


def unpivot_grid_days(records_df: DataFrame, scope_columns: Sequence[str]) -> DataFrame:
    """Unpivot the day columns into day sets: one row per record and block, with its scope, student and class.

    Non-date columns map to a null block, so a record without days still has a row. The header has text in
    every day column, so its ``marked`` bitmask covers all the days in its file.
    """
    # Including part_no in the key lets Spark reuse the existing partitioning and pack the cells without a shuffle.
    record_key = [*scope_columns, *FILE_ORDER, "part_no", "adm_no", "class_label"]
    cells_df = records_df.select(
        *record_key, F.inline(F.arrays_zip("days", "cells")).alias("mark_date", "mark")
    )
    mask_conditions = {
        name: F.col("mark") == mark
        for mark, name in MARKS.items()
        if name in GRID_MASKS
    }
    cleaned_df = cells_df.withColumn("mark", clean_cell("mark"))
    return pack_days(
        cleaned_df,
        record_key,
        "mark_date",
        {**mask_conditions, "marked": F.isnotnull("mark")},
    ).drop("part_no")


def aggregate_grid_students(
    day_sets_df: DataFrame, scope_columns: Sequence[str]
) -> DataFrame:
    """Aggregate per student and scope: the first non-null class, the ``first_marked`` date and ``marks`` by block."""
    student_key = [*scope_columns, "adm_no"]
    records_df = day_sets_df.filter("row_no > 1")
    # Every record has a null-block row. Taking the class from that row alone lets the masks merge without a sort.
    labels_df = records_df.filter(F.isnull(BLOCK_COLUMN)).select(
        *student_key, *FILE_ORDER, "class_label"
    )
    blocks_df = merge_day_masks(
        records_df.filter(F.isnotnull(BLOCK_COLUMN)), student_key, GRID_MASKS
    )
    first_label = F.min(
        F.when(F.isnotnull("class_label"), F.struct(*FILE_ORDER, "class_label"))
    )
    # Day columns are limited to the years 1900 to 2099, which bounds the size of the list collected per student.
    mark_entries = F.collect_list(
        F.when(
            F.isnotnull(BLOCK_COLUMN),
            F.struct(BLOCK_COLUMN, F.struct("absent", "present", "holiday")),
        )
    )
    return (
        blocks_df.unionByName(labels_df, allowMissingColumns=True)
        .groupBy(*student_key)
        .agg(
            plain_label(first_label["class_label"]).alias("class_label"),
            F.min(first_day("marked")).alias("first_marked"),
            F.map_from_entries(mark_entries).alias("marks"),
        )
        .withColumn("grade_id", label_grade("class_label"))
        .withColumn("branch_id", grade_branch("grade_id"))
    )


def build_status_masks(
    students_df: DataFrame, day_sets_df: DataFrame, scope_columns: Sequence[str]
) -> DataFrame:
    """For each student, assign every day ``listed`` in their scope's grids to one of the ``STATUS_IDS`` bitmasks."""
    calendars_df = (
        merge_day_masks(
            day_sets_df.filter((F.col("row_no") == 1) & F.isnotnull(BLOCK_COLUMN)),
            scope_columns,
            ["marked"],
        )
        .groupBy(*scope_columns)
        .agg(
            F.sort_array(
                F.collect_list(F.struct(BLOCK_COLUMN, F.col("marked").alias("listed")))
            ).alias("calendar")
        )
    )
    blocks_df = salted_join(
        students_df, calendars_df, scope_columns, ["adm_no"], "inner"
    ).select("*", F.inline("calendar"))
    block_marks = F.try_element_at("marks", F.col(BLOCK_COLUMN))
    absent, present, holiday = (
        zero_if_null(block_marks[name]) for name in ("absent", "present", "holiday")
    )
    not_joined = mask_intersection("listed", mask_before("first_marked"))
    status_masks = {
        "absent": absent,
        "present": mask_difference(present, absent),
        "holiday": mask_difference(holiday, mask_union(absent, present)),
        "not_joined": not_joined,
        "no_status": mask_difference(
            "listed", mask_union(absent, present, holiday, not_joined)
        ),
    }
    return blocks_df.withColumns(status_masks).drop("calendar", "marks", "first_marked")


def build_yearly_day_sets(files_df: DataFrame, years: AcademicYears) -> DataFrame:
    """Build day sets by school and year for grids with a known year. Checkpoints eagerly so files are read once."""
    return checkpoint(
        unpivot_grid_days(
            parse_grid_records(parse_grid_headers(years.by_label(files_df))),
            SCHOOL_YEAR,
        )
    )


def build_yearly_students(day_sets_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Aggregate the valid students from ``build_yearly_day_sets``; ``in_ledger`` flags those in that year's ledger."""
    ledger_students_df = (
        ledger_df.select(*STUDENT_YEAR).distinct().withColumn("in_ledger", F.lit(True))
    )
    return aggregate_grid_students(
        day_sets_df.filter(is_valid_student()), SCHOOL_YEAR
    ).join(ledger_students_df, STUDENT_YEAR, "left")
