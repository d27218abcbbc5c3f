"""Tests for report behavior not covered by the reference SQL: filters, estimates and sampling."""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal
from statistics import mean

import pytest

from chalkline import reports
from chalkline.reports.absences import roll_up_sketches, sketch_absent_students
from tests.support import CLASSES, FOOTER, make_mark, collect_rows, collect_values

SEPTEMBER_FILTER = "BETWEEN '2026-09-01' AND '2026-09-30'"


def test_daily_class_comes_from_row_kept_by_deduplication(spark, landed):
    mark_values = [(1, "P", "I - A", 1), (1, "P", "X - A", 2), (1, "p", "Pre KG", 3)]
    mark_values += [(2, "A", "I - A", 1), (2, "P", "X - A", 2)]
    mark_values += [
        (3, "H", None, 5),
        (3, "H", "X - A", 5),
        (3, "H", "Pre KG", 5),
        (4, "P", None, 2),
        (4, "P", "I - A", 1),
    ]
    marks = [
        make_mark("1", date(2026, 7, day), mark, class_label=label, export_id=export_id)
        for day, mark, label, export_id in mark_values
    ]
    trend_df = reports.attendance_trend(spark, landed(attendance_marks=marks)).filter(
        "grain = 'class'"
    )
    assert collect_rows(trend_df, "class_no", "n_marked", "n_absent") == [
        (1, 1, 0),
        (7, 1, 1),
        (42, 1, 0),
        (None, 1, 0),
    ]


def test_absence_streak_spans_holidays_and_date_gaps(spark, landed):
    marks_by_date = {
        date(2026, 1, 5): "A",
        date(2026, 1, 6): "H",
        date(2026, 6, 1): "A",
        date(2026, 6, 2): "A",
    }
    marks = [
        make_mark("1", day, mark)
        for day, mark in {**marks_by_date, date(2026, 12, 1): "P"}.items()
    ]
    streaks_df = reports.absence_streaks(
        spark, landed(attendance_marks=[*marks, make_mark("1", date(2026, 6, 1), "P")])
    )
    assert collect_rows(streaks_df, "first_day", "n_absent", "returned_on") == [
        (date(2026, 1, 5), 3, date(2026, 12, 1))
    ]


def test_yesterday_absentees_handles_month_boundary(spark, landed):
    landing_dir = landed(
        attendance_marks=[
            make_mark(adm_no, date(2024, 2, 29), "A") for adm_no in ("2", "10", "2")
        ]
    )
    absentees_df = reports.yesterday_absentees(
        spark, landing_dir, run_date=date(2024, 3, 1)
    )
    assert collect_values(absentees_df, "absentees") == [["10", "2"]]


def test_concession_is_deducted_from_last_terms_first(spark, landed):
    classes = [
        {
            **CLASSES[1],
            **dict.fromkeys(["term1", "term2", "term3", "term4"], Decimal(100)),
        }
    ]
    fee_row = {
        "adm_no": "1",
        "student_name": "ANKA",
        "class_no": "7",
        "term1": "120",
        "discount_concession": "130",
    }
    dues_df = reports.term_dues(
        spark, landed(class_sections=classes, fee_sheet_rows=[fee_row, *FOOTER])
    )
    assert collect_rows(dues_df, "term_no", "billed", "outstanding") == [
        (1, 100, 0),
        (2, 100, 100),
        (3, 70, 70),
        (4, 0, 0),
    ]


def test_extension_is_valid_until_month_end(spark, landed):
    months = ["AUGUST 2024", "September 2024", "Aug 2024", "soon", None]
    fee_rows = [
        {"adm_no": str(i), "permission_upto": month, "total_fee_due": "5"}
        for i, month in enumerate(months)
    ]
    landing_dir = landed(
        fee_sheet_rows=[{"student_name": "ANKA", **row} for row in fee_rows] + FOOTER
    )
    lapsed_df = reports.lapsed_extensions(spark, landing_dir, as_of=date(2024, 9, 30))
    assert collect_rows(
        lapsed_df, "permission_upto", "allowed_until", "days_overdue"
    ) == [
        ("AUGUST 2024", date(2024, 8, 31), 30),
        ("Aug 2024", date(2024, 8, 31), 30),
        ("soon", None, None),
    ]


def test_high_cardinality_estimates_ignore_duplicates_and_row_order(spark):
    columns = [
        "id % 3 AS school_id",
        "string(id) AS adm_no",
        "DATE '2026-07-01' AS mark_date",
    ]
    absences_df = spark.range(90_000).selectExpr(*columns)
    duplicated_df = absences_df.union(absences_df.filter("adm_no < '5'")).repartition(
        3, "adm_no"
    )
    estimates, estimates_with_duplicates = (
        collect_rows(roll_up_sketches(sketch_absent_students(df)))
        for df in (absences_df, duplicated_df)
    )
    assert estimates == estimates_with_duplicates
    assert [row[2] for row in estimates] == pytest.approx(
        [30_000] * 6 + [90_000] * 2, rel=0.05
    )
