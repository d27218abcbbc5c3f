"""Merge attendance grids with overlapping periods and report conflicts between them.

A school's grids are combined across all years. A file *covers* a student's day if it has a row for the student
and a column for the day, even if the cell is empty. The *best* mark is chosen by priority: A, then P, H and TC,
then any other text in sort order, with blanks last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chalkline.functions.text import clean_cell, recode
from chalkline.operators.columns import with_columns_no_pushdown
from chalkline.operators.day_sets import (
    BLOCK_COLUMN,
    mask_intersection,
    pack_days,
    unpack_days,
)
from chalkline.records import Records
from chalkline.records.grids import parse_grid_records, parse_grid_headers
from chalkline.records.keys import STUDENT, STUDENT_DAY
from chalkline.records.marks import MARKS, is_valid_student

MERGE_RULES = ("leftmost", "best")


def _build_file_coverage(files: DataFrame) -> DataFrame:
    """Build ``days`` bitmasks for each valid student, file and ``mark``, including null marks."""
    records = parse_grid_records(parse_grid_headers(files)).filter(
        (F.col("row_no") > 1) & is_valid_student()
    )
    cells = records.select(
        *STUDENT,
        "file_id",
        F.inline(F.arrays_zip("days", "cells")).alias("mark_date", "mark"),
    )
    dated_cells = cells.filter(F.isnotnull("mark_date"))
    day_masks = pack_days(
        dated_cells, [*STUDENT, "file_id", "mark"], "mark_date", {"days": F.lit(True)}
    )
    return with_columns_no_pushdown(day_masks, {"mark": clean_cell("mark")})


def _resolve_file_overlaps(coverage: DataFrame) -> DataFrame:
    """Return ``n_files``, the file and mark selected by each merge rule, and a ``disagree`` flag per student and day."""
    priority = recode(
        "mark", {mark: rank for rank, mark in enumerate(MARKS)}, len(MARKS)
    )
    best_in_file = F.min(
        F.struct(F.isnull("mark").alias("is_blank"), priority.alias("place"), "mark")
    ).alias("ranked")
    leftmost = F.min(F.struct("file_id", "ranked"))
    best = F.min(F.struct("ranked", "file_id"))
    return (
        unpack_days(coverage, "days", "mark_date")
        .groupBy(*STUDENT_DAY, BLOCK_COLUMN, "file_id")
        .agg(best_in_file)
        .groupBy(*STUDENT_DAY, BLOCK_COLUMN)
        .agg(
            F.count("*").alias("n_files"),
            leftmost["file_id"].alias("leftmost_file_id"),
            leftmost["ranked"]["mark"].alias("leftmost_mark"),
            best["file_id"].alias("best_file_id"),
            best["ranked"]["mark"].alias("best_mark"),
            (best["ranked"] != F.max("ranked")).alias("disagree"),
        )
        .drop(BLOCK_COLUMN)
    )


def merge_period_grids(
    spark: SparkSession, input_dir: str, *, rule: str = "best"
) -> DataFrame:
    """Return one mark per student and covered day: the ``best`` mark, or the ``leftmost`` file's even if blank."""
    if rule not in MERGE_RULES:
        raise ValueError(f"the rule is one of {', '.join(MERGE_RULES)}, not {rule}")
    coverage = _build_file_coverage(
        Records(spark, input_dir).csv_files("attendance")
    ).repartition(*STUDENT, BLOCK_COLUMN)
    return _resolve_file_overlaps(coverage).selectExpr(
        *STUDENT_DAY, f"{rule}_file_id AS file_id", f"{rule}_mark AS mark"
    )


def reconcile_period_grids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the student days on which overlapping grids conflict, with the mark selected by each merge rule.

    Overlaps are detected on the bitmasks, so only days covered by multiple files are exploded into rows.
    """
    block_window = Window.partitionBy(*STUDENT, BLOCK_COLUMN)
    preceding_files_window = block_window.orderBy("file_no").rangeBetween(
        Window.unboundedPreceding, -1
    )
    overlaps = (
        _build_file_coverage(Records(spark, input_dir).csv_files("attendance"))
        .withColumn("file_no", F.dense_rank().over(block_window.orderBy("file_id")))
        .withColumn(
            "again",
            mask_intersection("days", F.bit_or("days").over(preceding_files_window)),
        )
        .withColumn(
            "days", mask_intersection("days", F.bit_or("again").over(block_window))
        )
        .filter("days > 0")
    )
    return _resolve_file_overlaps(overlaps).filter("disagree").drop("disagree")
