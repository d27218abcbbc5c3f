"""Cleaning and deduplication of the daily attendance register exports.

A student's *day mark* is the highest-priority mark submitted for a day. Day marks are stored as day sets: one row
per student and block of days, with a bitmask for each mark type and ``marked`` for their union.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chalkline.functions.classes import plain_label
from chalkline.functions.numbers import zero_if_null
from chalkline.functions.text import clean_cell, recode
from chalkline.operators.columns import with_columns_no_pushdown
from chalkline.operators.day_sets import (
    BLOCK_COLUMN,
    mask_union,
    mask_intersection,
    count_by_day,
    pack_days,
    unpack_days,
    mask_difference,
)
from chalkline.operators.joins import broadcast_if_small
from chalkline.operators.survivors import deduplicate_by_order
from chalkline.records.keys import STUDENT, STUDENT_DAY
from chalkline.storage import checkpoint

# Mark codes and their bitmask columns, in priority order: if a student has several marks for a day, the first listed wins.
MARKS = {"A": "absent", "P": "present", "H": "holiday", "TC": "transferred"}
MARK_MASKS = [*MARKS.values(), "marked"]

# Staff test the portal with this admission number, and with numbers that start with a letter.
TEST_ADM_NO = "786"

# A student with more absences than this in one year is chronically absent.
CHRONIC_ABSENCE_THRESHOLD = 30


def is_valid_student(trial_pattern: str = "^[A-Za-z]") -> Column:
    """Return a condition that holds when ``adm_no`` is non-null and not a test entry."""
    return (F.col("adm_no") != TEST_ADM_NO) & ~F.col("adm_no").rlike(trial_pattern)


def clean_marks(rows: DataFrame) -> DataFrame:
    """Trim the text columns of raw marks and convert blanks to null."""
    return rows.withColumns(
        {name: clean_cell(name) for name in ("adm_no", "class_label", "mark")}
    )


def filter_absences(rows: DataFrame) -> DataFrame:
    """Return the cleaned absence rows that have a date and a valid student. Duplicates are kept."""
    # The filter on the raw text is pushed down to the Parquet scan, so most rows skip the cleaning.
    candidates = rows.filter(F.col("mark").contains("A") & F.isnotnull("mark_date"))
    return clean_marks(candidates).filter((F.col("mark") == "A") & is_valid_student())


def absences(rows: DataFrame) -> DataFrame:
    """Return one row per student and absent day, with a normalized ``class_label``. Absence outranks all other marks."""
    return _deduplicate_marks(filter_absences(rows)).select(
        *STUDENT_DAY, plain_label("class_label").alias("class_label")
    )


def pack_landed_days(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Aggregate raw marks into a ``days`` bitmask and ``n_rows`` per school, block and raw value of ``columns``.

    The text columns are cleaned after the aggregation, when far fewer rows remain.
    """
    packed = pack_days(
        rows,
        ["school_id", *columns],
        "mark_date",
        {"days": F.lit(True)},
        F.count("*").alias("n_rows"),
    )
    return with_columns_no_pushdown(
        packed, {name: clean_cell(name) for name in columns}
    )


def sent_marks(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return a day bitmask per submitted mark for valid students, before priority is applied, partitioned by student."""
    packed = pack_landed_days(
        rows.filter(F.isnotnull("mark_date")), ["adm_no", "mark", *by]
    )
    valid = packed.filter(F.col("mark").isin(*MARKS) & is_valid_student())
    masks = (
        F.expr(f"bit_or(if(mark = '{mark}', days, 0)) AS {name}")
        for mark, name in MARKS.items()
    )
    return valid.repartition(*STUDENT).groupBy(*STUDENT, *by, BLOCK_COLUMN).agg(*masks)


def day_marks(
    submitted_marks: DataFrame, get_mask: Callable[[str], Column] = F.col
) -> DataFrame:
    """Keep the highest-priority mark per day of ``sent_marks``. ``get_mask`` returns all days a mark was submitted for."""
    mask_names = list(MARKS.values())
    resolved_masks = {
        name: mask_difference(name, mask_union(*map(get_mask, mask_names[:rank])))
        for rank, name in enumerate(mask_names)
        if rank
    }
    return submitted_marks.withColumns(resolved_masks).withColumn(
        "marked", mask_union(*mask_names)
    )


def resolve_day_marks_by_class(rows: DataFrame) -> DataFrame:
    """Resolve raw rows into day marks, split by the normalized ``class_label`` of each day's winning row.

    Bitmask operations resolve nearly every day. If the winning mark appears under two labels, the latest export
    breaks the tie, so only the rows for those conflicting days are re-read and ranked.
    """
    block_window = Window.partitionBy(*STUDENT, BLOCK_COLUMN)
    preceding_labels_window = block_window.orderBy("class_label").rowsBetween(
        Window.unboundedPreceding, -1
    )
    marks_by_label = checkpoint(
        day_marks(
            sent_marks(rows, ["class_label"]),
            lambda name: F.bit_or(name).over(block_window),
        )
        .withColumn(
            "disputed",
            mask_intersection(
                "marked", zero_if_null(F.bit_or("marked").over(preceding_labels_window))
            ),
        )
        .withColumn("disputed", F.bit_or("disputed").over(block_window))
    )
    conflict_keys = unpack_days(
        marks_by_label.filter("disputed > 0"), "disputed", "mark_date"
    ).select(*STUDENT_DAY)
    date_literals = [
        f"DATE '{day}'"
        for (day,) in conflict_keys.select(F.col("mark_date").cast("string"))
        .distinct()
        .collect()
    ]
    candidate_rows = rows.filter(f"mark_date IN ({', '.join(date_literals) or 'NULL'})")
    conflicting_rows = with_columns_no_pushdown(
        candidate_rows, {"adm_no": clean_cell("adm_no")}
    ).join(
        broadcast_if_small(conflict_keys) if date_literals else conflict_keys,
        STUDENT_DAY,
        "left_semi",
    )

    mask_conditions = {
        **{name: F.col("mark") == mark for mark, name in MARKS.items()},
        "marked": F.lit(True),
    }
    resolved = pack_days(
        _deduplicate_marks(clean_marks(conflicting_rows)),
        [*STUDENT, "class_label"],
        "mark_date",
        mask_conditions,
    )
    conflict_free = marks_by_label.withColumns(
        {name: mask_difference(name, "disputed") for name in MARK_MASKS}
    ).filter("marked > 0")
    return (
        conflict_free.drop("disputed")
        .unionByName(resolved)
        .withColumn("class_label", plain_label("class_label"))
    )


def count_daily_marks(marks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count day marks per key and ``mark_date``: one column per mark (``n_absent``, etc.) plus ``n_marked``."""
    return count_by_day(
        marks, keys, "mark_date", {f"n_{name}": name for name in MARK_MASKS}
    )


def _deduplicate_marks(marks: DataFrame) -> DataFrame:
    priority = recode(
        "mark", {mark: index for index, mark in enumerate(MARKS)}, len(MARKS)
    )
    return deduplicate_by_order(
        marks, STUDENT_DAY, [priority, F.desc("export_id"), "class_label"]
    )
