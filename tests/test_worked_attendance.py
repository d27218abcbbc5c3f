"""Tests for the attendance and enrolment reports against hand-computed results. All personal data is synthetic."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from chalkline import models, plans, reports
from tests.support import (
    make_payment_attempt,
    fee_sheet,
    make_grid_file,
    make_year_row,
    make_mark,
    make_receipt,
    collect_rows,
    collect_values,
)


def nth_day(day_number: int, year: int = 2026) -> date:
    """Return the date for a 1-based day number, where day 1 is 1 August of the given year."""
    return date(year, 8, 1) + timedelta(days=day_number - 1)


def test_chronic_absentees_requires_more_than_30_absences(spark, landed):
    absence_counts = {("1", 2026): 30, ("2", 2026): 31, ("3", 2025): 31}
    marks = [
        make_mark(adm_no, nth_day(n + 1, year), "A")
        for (adm_no, year), count in absence_counts.items()
        for n in range(count)
    ]
    marks += [
        make_mark("1", nth_day(1), "A"),
        make_mark("1", nth_day(1, 2025), "A"),
        make_mark("2", nth_day(40)),
        make_mark("2", nth_day(41), "H"),
    ]
    landing_dir = landed(
        attendance_marks=marks,
        roster_rows=[make_year_row(3, adm_no="2", student_name="BORO", class_no="7")],
    )

    assert collect_rows(reports.chronic_absentees(spark, landing_dir)) == [
        (1, 2, "3", None, 31, 0, 1.0, nth_day(31, 2025)),
        (1, 3, "2", "BORO", 31, 1, 31 / 32, nth_day(31)),
    ]
    assert collect_values(
        reports.chronic_absentees(spark, landing_dir, year=2), "adm_no"
    ) == ["3"]
    assert collect_values(
        reports.chronic_absentees(spark, landing_dir, class_no=7), "adm_no"
    ) == ["2"]
    assert [
        reports.absentee_list(spark, landing_dir, year=year).count()
        for year in (2, 3, 99)
    ] == [32, 61, 0]


@pytest.mark.parametrize(
    ("earlier_days", "marked", "absent", "baseline", "is_unusual"),
    [
        ((2, 3, 4, 5, 29), 24, 5, 0.1, True),
        ((2, 3, 4, 5, 29), 25, 5, 0.1, False),
        ((2, 3, 4, 5, 29), 4, 4, 0.1, False),
        ((1, 3, 4, 5, 29), 24, 5, None, False),
    ],
    ids=[
        "over twice",
        "exactly twice",
        "too few absences",
        "too few days in four weeks",
    ],
)
def test_unusual_absence_days_flags_rate_above_twice_baseline(
    spark, landed, earlier_days, marked, absent, baseline, is_unusual
):
    marks = [
        make_mark(str(n), nth_day(day_number), "P" if n else "A")
        for day_number in earlier_days
        for n in range(10)
    ]
    marks += [
        make_mark(str(n), nth_day(30), "A" if n < absent else "P")
        for n in range(marked)
    ]
    last_row = collect_rows(
        reports.unusual_absence_days(spark, landed(attendance_marks=marks))
    )[-1]
    assert last_row == (
        1,
        nth_day(30),
        marked,
        absent,
        absent / marked,
        baseline,
        is_unusual,
    )


def test_missing_registers_only_reports_school_days_within_class_date_range(
    spark, landed
):
    marks = [
        make_mark("9", nth_day(n), "H" if n == 4 else "P", class_label="X - A")
        for n in range(1, 8)
    ]
    marks += [
        make_mark(adm_no, nth_day(n), class_label="I - A")
        for adm_no, n in (("1", 2), ("2", 2), ("1", 6))
    ]
    missing_df = reports.missing_registers(spark, landed(attendance_marks=marks))
    assert collect_rows(missing_df) == [
        (1, 7, nth_day(3), nth_day(2), 2),
        (1, 7, nth_day(5), nth_day(2), 2),
    ]


def test_first_attendance_day_and_coverage(spark, landed):
    marks = [
        make_mark("1", nth_day(1), "H"),
        make_mark("1", nth_day(3)),
        make_mark("2", nth_day(100)),
        make_mark(" 2", nth_day(101), "TC"),
    ]
    marks += [
        make_mark("786", nth_day(2)),
        make_mark("test", None),
        make_mark(" ", nth_day(3), "?"),
    ]
    landing_dir = landed(
        attendance_marks=marks,
        fee_sheet_rows=fee_sheet({"adm_no": "2"}, {"adm_no": "786"}),
    )
    assert [
        row[2:]
        for row in collect_rows(reports.first_attendance_day(spark, landing_dir))
    ] == [
        ("1", nth_day(1), nth_day(3), "P", 0),
        ("2", nth_day(100), nth_day(101), "TC", 2),
    ]
    assert collect_rows(reports.attendance_coverage(spark, landing_dir)) == [
        (1, 7, 5, nth_day(1), nth_day(101), 4, 2, 1)
    ]


def test_overlapping_grids_merge_with_leftmost_and_best_rules(spark, landed):
    grid_files = [
        make_grid_file(
            "Students Number,1.8.2026,2.8.2026,3.8.2026\n1,,P,x\n2,H,P,P\n2,P,A\n786,P"
        ),
        make_grid_file(
            "Students Number,1.8.2026,2.8.2026,3.8.2026\n1,TC, P,L\n2,P,H\n786,A",
            academic_year="draft",
        ),
        make_grid_file("Students Number,3.8.2026\n1,L"),
    ]
    landing_dir = landed(csv_files=grid_files)
    assert [
        row[1:]
        for row in collect_rows(reports.reconcile_period_grids(spark, landing_dir))
    ] == [
        ("1", nth_day(1), 2, 1, None, 2, "TC"),
        ("1", nth_day(3), 3, 1, "x", 2, "L"),
        ("2", nth_day(2), 2, 1, "A", 1, "A"),
        ("2", nth_day(3), 2, 1, "P", 1, "P"),
    ]
    for rule, expected in {
        "leftmost": [None, "P", "x", "P", "A", "P"],
        "best": ["TC", *"PLPAP"],
    }.items():
        assert [
            row[-1]
            for row in collect_rows(
                reports.merge_period_grids(spark, landing_dir, rule=rule)
            )
        ] == expected


def test_cohort_retention_and_movements_handle_enrolment_gap(spark, landed):
    grades = {"1": {1: 4, 2: 5, 3: 5}, "2": {1: 4, 3: 6}, "3": {2: 4}}
    roster = [
        make_year_row(year, adm_no=adm_no, grade_id=str(grade))
        for adm_no in grades
        for year, grade in grades[adm_no].items()
    ]
    landing_dir = landed(roster_rows=roster)
    assert [
        row[1:] for row in collect_rows(reports.cohort_retention(spark, landing_dir))
    ] == [
        (1, 1, 2, 2, 1.0, 0, 0),
        (1, 2, 2, 1, 0.5, 1, 0),
        (1, 3, 2, 2, 1.0, 1, 1),
        (2, 2, 1, 1, 1.0, 0, 0),
        (2, 3, 1, 0, 0.0, 0, 0),
    ]
    movements = [
        row[-1] for row in collect_rows(reports.leavers_and_joiners(spark, landing_dir))
    ]
    assert movements == ["continuing", "left", "new", "continuing", "new", "left"]


def test_project_enrolment_uses_promotion_rate_and_intake(spark, landed):
    # Grade 1 has a 50% promotion rate and an intake of three new students.
    roster = [make_year_row(1, adm_no=adm_no, grade_id="1") for adm_no in "12"] + [
        make_year_row(2, adm_no="1", grade_id="2")
    ]
    roster += [make_year_row(2, adm_no=adm_no, grade_id="1") for adm_no in "345"]
    projection_df = models.project_enrolment(
        spark, landed(roster_rows=roster), years_ahead=2
    )
    assert projection_df.count() == 2 * 13
    actual = [
        row[1:] for row in collect_rows(projection_df.filter("expected_students > 0"))
    ]
    assert actual == [(1, 1, 3), (1, 2, 1.5), (2, 1, 3), (2, 2, 1.5)]


def test_student_detail_history_creates_new_version_when_value_reverts(spark, landed):
    phones = {"1": {1: "5", 2: None, 3: "5"}, "2": {1: None, 3: " "}}
    roster = [
        make_year_row(year, adm_no=adm_no, phone_no=phone)
        for adm_no in phones
        for year, phone in phones[adm_no].items()
    ]
    versions = [
        row[1:6]
        for row in collect_rows(
            reports.student_detail_history(spark, landed(roster_rows=roster))
        )
    ]
    assert versions == [
        ("1", 1, 1, 1, False),
        ("1", 2, 2, 2, False),
        ("1", 3, 3, 3, True),
        ("2", 1, 1, 3, True),
    ]


def test_class_strength_and_branches_with_multiple_classes(spark, landed):
    students = [
        ("1", "7", "MALE"),
        ("2", "7.0", "other"),
        ("3", "8", "female"),
        ("4", "42", None),
        ("5", "x", None),
    ]
    student_rows = [
        dict(zip(("adm_no", "class_no", "gender"), student)) for student in students
    ]
    known_classes = [(7, "I - A", 4, 2), (8, "II - A", 5, 2), (42, "X - A", 13, 3)]
    class_rows = [
        dict(zip(("class_no", "class_label", "grade_id", "branch_id"), row))
        for row in known_classes
    ]
    landing_dir = landed(
        roster_rows=student_rows,
        fee_sheet_rows=fee_sheet(*student_rows),
        class_sections=class_rows,
    )
    assert [
        row[2:] for row in collect_rows(reports.class_strength(spark, landing_dir))
    ] == [
        (7, "I - A", 2, 1, 0),
        (8, "II - A", 1, 0, 1),
        (42, "X - A", 1, 0, 0),
        (None, None, 1, 0, 0),
    ]
    assert collect_rows(reports.branches_with_many_classes(spark, landing_dir)) == [
        (1, 1, 2, 2, 3, 5)
    ]


def test_student_overview_avoids_join_fanout(spark, landed):
    landing_dir = landed(
        roster_rows=[{"adm_no": "11", "class_no": "7"}, {"adm_no": "12"}],
        fee_sheet_rows=fee_sheet(
            {"adm_no": "11", "payment_status": "RTE", "total_fee_due": "3"}
        ),
        receipt_rows=[
            make_receipt("1"),
            make_receipt("2", paid_on="2-8-2024"),
            make_receipt("3", "99"),
        ],
        gateway_rows=[
            make_payment_attempt("T1"),
            make_payment_attempt("T2", amount="1"),
            make_payment_attempt("T3", txn_date="16-Jul-2024 10:00:00"),
        ],
        attendance_marks=[
            make_mark("11", nth_day(n, 2024), mark) for n, mark in enumerate("PPAH")
        ],
    )
    assert [
        row[2:] for row in collect_rows(reports.student_overview(spark, landing_dir))
    ] == [
        ("11", None, 7, "RTE", 3, 2, 1000, date(2024, 8, 2), 501, 2, 1),
        ("12", None, None, None, None, 0, 0, None, 0, 0, 0),
    ]


def test_plan_download_batches_allows_single_day_final_batch(spark, landed):
    batches = collect_rows(
        plans.plan_download_batches(
            spark, landed(roster_rows=[make_year_row(3, adm_no="1")])
        )
    )
    assert batches[0][2:] == (
        1,
        date(2026, 6, 15),
        date(2026, 7, 15),
        "Attendance_2026-27_Jun_Jul.csv",
    )
    assert batches[-1][2:] == (
        7,
        date(2026, 12, 18),
        date(2026, 12, 18),
        "Attendance_2026-27_Dec_Dec.csv",
    )
