"""Tests for the data quality checks against hand-computed results. All personal data and data errors are synthetic."""

from __future__ import annotations

from datetime import date, datetime

from chalkline import plans, quality
from tests.support import (
    make_payment_attempt,
    fee_sheet,
    make_html_table,
    make_year_row,
    make_mark,
    make_page,
    make_receipt,
    collect_rows,
)

DAY = date(2024, 8, 1)


def test_check_unique_keys_reports_keys_with_multiple_rows(spark, landed):
    landing_dir = landed(
        roster_rows=[
            {"adm_no": "1"},
            {"adm_no": " 1"},
            {"adm_no": "01"},
            make_year_row(2, adm_no="1"),
            {},
            {},
        ],
        fee_sheet_rows=fee_sheet(
            *[{"adm_no": "2"}] * 3, {"adm_no": "2", "school_id": 2}
        ),
        receipt_rows=[
            make_receipt("7"),
            make_receipt("7", amount="1"),
            make_receipt("8"),
        ],
        attendance_marks=[
            make_mark("3", DAY),
            make_mark("3", DAY, "?"),
            make_mark("4", DAY),
            make_mark("5", None),
            make_mark("5", None),
        ],
    )
    assert collect_rows(quality.check_unique_keys(spark, landing_dir)) == [
        ("attendance", 1, None, DAY, "3", 2),
        ("ledger", 1, 1, None, "2", 3),
        ("receipt", 1, 1, None, "7", 2),
        ("roster", 1, 1, None, "1", 2),
    ]


def test_check_column_rules_at_boundary_values(spark, landed):
    valid_row = {
        "adm_no": "😀" * 20,
        "student_name": "A" * 100,
        "phone_no": "5" * 25,
        "gender": "mAlE",
        "dob": "1-1-2015",
    }
    valid_row |= {"class_label": "I - A", "class_no": "7.0"}
    invalid_overrides = [
        {"adm_no": "1" * 21},
        {"student_name": "A" * 101},
        {"phone_no": "5" * 26},
        {"gender": "M", "dob": "?"},
    ]
    fee_row = {
        "adm_no": "1",
        "term1": "99999999.99",
        "term2": "-100000000",
        "term3": "1,200",
        "term4": " ",
    }
    landing_dir = landed(
        roster_rows=[
            valid_row,
            *(valid_row | override for override in invalid_overrides),
        ],
        fee_sheet_rows=fee_sheet(fee_row),
    )
    assert collect_rows(
        quality.check_column_rules(spark, landing_dir), "row_no", "column_name", "rule"
    ) == [
        (1, "term2", "precision"),
        (1, "term3", "number"),
        (2, "adm_no", "length"),
        (3, "student_name", "length"),
        (4, "phone_no", "length"),
        (5, "dob", "required"),
        (5, "gender", "domain"),
    ]


def test_reports_orphan_fact_rows_and_class_numbers(spark, landed):
    landing_dir = landed(
        roster_rows=[
            {"adm_no": "1", "class_no": "45.0"},
            {"adm_no": "1", "class_no": "45", "school_id": 2},
        ],
        fee_sheet_rows=fee_sheet(
            {"adm_no": "1", "class_no": "7"}, {"adm_no": "01", "class_no": "x"}
        ),
        receipt_rows=[
            make_receipt("1", "1"),
            make_receipt("2", ""),
            make_receipt("3", "9"),
            make_receipt("4", "9"),
        ],
        attendance_marks=[
            make_mark("1", DAY),
            make_mark("1", date(2025, 4, 1)),
            make_mark("1", date(2025, 6, 16)),
        ]
        * 2,
    )
    assert collect_rows(quality.check_references(spark, landing_dir)) == [
        ("attendance", 1, 2, "1", 1),
        ("attendance", 1, None, "1", 1),
        ("ledger", 1, 1, "01", 1),
        ("receipt", 1, 1, "9", 2),
    ]
    assert collect_rows(quality.orphan_class_numbers(spark, landing_dir)) == [
        ("roster_rows", 45, 2, 2)
    ]


def test_reports_missing_values_and_unparseable_birth_dates(spark, landed):
    birth_dates = [None, " ", "nan", "1-2-2020", " 1-2-2020", "31-02-2020"]
    landing_dir = landed(
        roster_rows=[
            {"adm_no": "1" if index else "2", "dob": dob}
            for index, dob in enumerate(birth_dates)
        ]
    )
    profile_df = quality.profile_missing_values(spark, landing_dir).filter(
        "column_name = 'dob'"
    )
    assert collect_rows(profile_df) == [("roster_rows", "dob", 1, 1, 1, 3, 2)]
    assert collect_rows(
        quality.unreadable_birth_dates(spark, landing_dir),
        "row_no",
        "reason",
        "suggested_dob",
    ) == [
        (1, "blank", None),
        (2, "blank", date(2020, 2, 1)),
        (3, "unreadable", date(2020, 2, 1)),
        (6, "unreadable", date(2020, 2, 1)),
    ]


def test_gateway_deduplication_keeps_first_row_with_max_amount(spark, landed):
    rows = [
        make_payment_attempt("T1", amount=amount) for amount in ("x", "9", "9", "3")
    ] + [make_payment_attempt("T2"), *[make_payment_attempt(" ")] * 2]
    duplicates_df = quality.repeated_gateway_rows(spark, landed(gateway_rows=rows))
    assert collect_rows(duplicates_df, "row_no", "n_rows", "kept") == [
        (1, 4, False),
        (2, 4, True),
        (3, 4, False),
        (4, 4, False),
    ]


def test_layout_drift_detects_reordered_headers(spark, landed):
    first_landed_at = datetime(2025, 1, 1)
    last_landed_at = datetime(2025, 2, 1)
    pages = [
        make_page("payments", make_html_table("ab") * 2),
        make_page("payments", make_html_table("ab") + make_html_table("ba")),
    ]
    landing_dir = landed(
        portal_pages=[
            pages[0],
            {**pages[1], "landed_at": last_landed_at},
            make_page("payments", "<p>Please sign in"),
        ]
    )
    actual = [
        row[1:] for row in collect_rows(quality.report_layout_drift(spark, landing_dir))
    ]
    assert actual == [
        ("a|b", 3, 2, 1, first_landed_at, last_landed_at),
        ("b|a", 1, 1, 1, last_landed_at, last_landed_at),
    ]


def test_audit_export_and_csv_scan_preserve_special_characters(spark, landed):
    remarks = 'a,"b"\tc\nd'
    csv_files = [
        {"csv_text": 'x\n\n" y,",\n', "file_kind": "other"},
        {"csv_text": "z", "file_name": "other.CSV"},
    ]
    landing_dir = landed(
        roster_rows=[{"adm_no": "007", "remarks": remarks}], csv_files=csv_files
    )
    actual = collect_rows(
        plans.export_audit_csv(spark, landing_dir),
        "file_form",
        "adm_no",
        "phone_no",
        "remarks",
    )
    assert actual == [
        (file_form, "007", None, remarks)
        for file_form in ("headed", "headerless", "tab")
    ]
    assert collect_rows(
        plans.scan_csv_records(spark, landing_dir), "row_no", "cells"
    ) == [(1, ["x"]), (2, [" y,", ""])]
