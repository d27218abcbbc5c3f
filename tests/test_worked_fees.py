"""Edge-case tests for the fee and payment reports against hand-computed results. All personal data is synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from chalkline import reports
from tests.support import (
    make_payment_attempt,
    make_collection_page,
    make_concessions_page,
    fee_sheet,
    make_html_table,
    make_year_row,
    make_page,
    make_receipt,
    make_receipts_page,
    collect_rows,
    collect_values,
)


def test_fee_summary_and_breakdown_totals(spark, landed):
    fee_rows = fee_sheet(
        {
            "adm_no": "1",
            "class_no": "7",
            "total_fee_paid": "60",
            "total_fee_due": "25",
            "payment_status": "1 Term",
        },
        {
            "adm_no": "2",
            "discount_concession": "10",
            "exempted": "5",
            "fine": "9",
            "staff_name": "A TEACHER",
        },
        {
            "adm_no": "10",
            "class_no": "7",
            "payment_status": "2 terms paid",
            "staff_name": "A TEACHER",
        },
        {"adm_no": "1", "school_id": 2},
    )
    landing_dir = landed(fee_sheet_rows=fee_rows)
    assert collect_rows(reports.fee_summary(spark, landing_dir)) == [
        (1, 1, 3, 100, 60, 10, 5, 25, 9, 0.6),
        (1, 2, 1, 0, 0, 0, 0, 0, 0, None),
        (1, None, 4, 100, 60, 10, 5, 25, 9, 0.6),
    ]
    branches_df = reports.payments_by_branch(spark, landing_dir).filter(
        "school_id = 1 AND grain != 'status'"
    )
    assert collect_rows(branches_df, "branch_name", "n_students", "total_fees") == [
        ("Primary", 2, 85),
        ("Unknown", 1, 15),
        (None, 3, 100),
    ]
    status_groups_df = reports.students_by_payment_status(spark, landing_dir).filter(
        "school_id = 1"
    )
    assert collect_rows(status_groups_df, "status_group", "student_share") == [
        ("Partially Paid", 2 / 3),
        ("Unknown", 1 / 3),
    ]
    assert collect_rows(reports.staff_children_fees(spark, landing_dir)) == [
        (1, 1, "A TEACHER", 2, ["10", "2"], 15, 0, 10, 0)
    ]


def test_term_dues_counts_but_does_not_bill_students_with_unknown_class(spark, landed):
    fee_rows = fee_sheet(
        {"adm_no": "1", "class_no": "99", "term1": "40"}, {"adm_no": "2", "term1": "2"}
    )
    dues_df = reports.term_dues(spark, landed(fee_sheet_rows=fee_rows)).filter(
        "term_no = 1"
    )
    assert [row[2:] for row in collect_rows(dues_df)] == [
        (99, 1, 1, None, None, 40, None),
        (None, 1, 1, None, None, 2, None),
    ]


def test_unpaid_students_filters_by_status_and_largest_dues_ranks_by_amount(
    spark, landed
):
    fee_rows = fee_sheet(
        {"adm_no": "1", "payment_status": "NOT PAID", "total_fee_due": "30"},
        {"adm_no": "2", "payment_status": "Not Paid", "class_no": "7"},
        {
            "adm_no": "3",
            "payment_status": "1 Term",
            "total_fee_due": "30",
            "class_no": "7",
        },
        {"adm_no": "4", "total_fee_due": "20"},
        {"adm_no": "5", "total_fee_due": "-5"},
    )
    landing_dir = landed(
        fee_sheet_rows=fee_rows, roster_rows=[{"adm_no": "1", "phone_no": "5550100001"}]
    )
    unpaid_df = reports.unpaid_students(spark, landing_dir)
    assert collect_rows(unpaid_df, "list_no", "adm_no", "phone_no") == [
        (1, "2", None),
        (2, "1", "5550100001"),
    ]
    largest_dues_df = reports.largest_dues(spark, landing_dir, count=2)
    assert collect_rows(largest_dues_df, "due_rank", "adm_no", "due_share") == [
        (1, "3", 30 / 80),
        (2, "1", 30 / 80),
    ]
    assert reports.largest_dues(spark, landing_dir).count() == 3


def test_arrears_carry_forward_across_missing_year(spark, landed):
    dues = [
        ("1", 1, "50"),
        ("1", 3, "-20"),
        ("2", 1, "10"),
        ("3", 1, "0"),
        ("4", 3, "5"),
    ]
    fee_rows = fee_sheet(
        *(
            make_year_row(year, adm_no=adm_no, total_fee_due=due)
            for adm_no, year, due in dues
        )
    )
    landing_dir = landed(
        fee_sheet_rows=fee_rows,
        roster_rows=[make_year_row(3, adm_no="1"), make_year_row(1, adm_no="2")],
    )
    assert [
        row[1:]
        for row in collect_rows(reports.carry_forward_arrears(spark, landing_dir))
    ] == [
        ("1", 1, 0, 50, 50, False),
        ("1", 3, 50, -20, 30, False),
        ("2", 1, 0, 10, 10, True),
        ("3", 1, 0, 0, 0, False),
        ("4", 3, 0, 5, 5, False),
    ]


def test_date_aggregations_at_academic_year_boundaries(spark, landed):
    amounts = {
        "16-7-2024": "1",
        "23-7-2024": "20",
        "24-7-2024": "300",
        "1-4-2025": "4000",
    }
    receipts = [
        make_receipt(day, paid_on=day, amount=amount) for day, amount in amounts.items()
    ]
    landing_dir = landed(
        receipt_rows=[
            *receipts,
            make_receipt("1", paid_on="16-6-2025", amount="7", **make_year_row(2)),
        ]
    )

    pace_by_year_week = {
        row[1:3]: row[3:]
        for row in collect_rows(reports.collection_pace(spark, landing_dir))
    }
    assert len(pace_by_year_week) == 37 + 42
    assert [pace_by_year_week[1, week][:2] for week in (0, 1, 2, 36)] == [
        (21, 21),
        (300, 321),
        (0, 321),
        (4000, 4321),
    ]
    assert [pace_by_year_week[2, week] for week in (0, 36, 37)] == [
        (7, 7, 21),
        (0, 7, 4321),
        (0, 7, None),
    ]

    calendar_by_date = {
        row[2]: row[3:]
        for row in collect_rows(
            reports.school_calendar(spark, landing_dir).filter("academic_year_id = 1")
        )
    }
    assert (
        len(calendar_by_date),
        sum(day[-1] for day in calendar_by_date.values()),
    ) == (258, 320)
    assert calendar_by_date[date(2024, 7, 24)] == (2024, "Jul", "Wednesday", 0, 1, 300)
    assert calendar_by_date[date(2024, 8, 9)] == (2024, "Aug", "Friday", 1, 0, 0)

    monthly_df = reports.collections_by_date(spark, landing_dir, year=1).filter(
        "grain = 'month'"
    )
    assert [row[3:] for row in collect_rows(monthly_df)] == [
        (date(2024, 7, 1), 3, 1, 321),
        (date(2025, 4, 1), 1, 1, 4000),
    ]


def test_non_cash_receipts_excludes_cash_case_insensitively(spark, landed):
    receipt = ("1", "1-8-2024", 500)
    pages = [
        make_receipts_page(
            Cash=[receipt], card=[receipt, ("2", "soon", 400)], CARD=[receipt]
        )
    ]
    totals_df = reports.non_cash_receipts(spark, landed(portal_pages=pages))
    assert [row[3:] for row in collect_rows(totals_df)] == [
        ("CARD", date(2024, 8, 1), 2, 1000),
        ("CARD", None, 1, 400),
    ]


def test_failed_payment_recovery_window_is_168_hours_inclusive(spark, landed):
    success_timestamps = [
        "31-Jul-2024 09:59:59",
        "31-Jul-2024 10:00:00",
        "7-Aug-2024 10:00:00",
        "7-Aug-2024 10:00:01",
    ]
    rows = [
        make_payment_attempt(f"F{n}", outcome="FAILED", udfex5=str(n)) for n in range(4)
    ]
    rows += [
        make_payment_attempt(f"S{n}{suffix}", txn_date=timestamp, udfex5=str(n))
        for n, timestamp in enumerate(success_timestamps)
        for suffix in "ba"
    ]
    recovery_df = reports.failed_payment_recovery(spark, landed(gateway_rows=rows))
    assert collect_rows(
        recovery_df, "txn_id", "recovery_txn_id", "seconds_to_recover"
    ) == [
        ("F0", None, None),
        ("F1", "S1a", 0),
        ("F2", "S2a", 168 * 3600),
        ("F3", None, None),
    ]


def test_gateway_account_totals_include_split_and_unallocated_amounts(spark, landed):
    entries_by_txn = {
        "whole": [("FEES", "100")],
        "split": [("Multi", "70"), ("FEES", "50"), ("FEES", "50"), ("BUS", "20")],
        "no legs": [("Multi", "900")],
        "bad leg": [("Multi", "8"), ("BUS", "3"), ("FEES", "#REF!")],
    }
    rows = [
        make_payment_attempt(txn_id, amount=amount, product=account)
        for txn_id in entries_by_txn
        for account, amount in entries_by_txn[txn_id]
    ]
    rows.append(make_payment_attempt("failed", outcome="FAILED", product="FEES"))
    totals_df = reports.gateway_account_totals(spark, landed(gateway_rows=rows))
    expected = [("BUS", 2, 23), ("FEES", 3, 150), (None, 2, 905)]
    assert (
        collect_rows(totals_df, "account_name", "n_payments", "total_amount")
        == expected
    )


def test_settlement_lag_uses_calendar_days(spark, landed):
    rows = [
        make_payment_attempt(
            "T1",
            "23:59:59",
            settlement_date="1-Aug-2024 00:00:00",
            total_chargeable="4",
        ),
        make_payment_attempt(
            "T2", settlement_date="3-Aug-2024 09:00:00", net_amount_to_be_paid="490"
        ),
        make_payment_attempt("T3", amount="7", settlement_date="NA"),
        make_payment_attempt("T4", outcome="FAILED"),
    ]
    landing_dir = landed(gateway_rows=rows)
    assert collect_rows(reports.gateway_settlements(spark, landing_dir)) == [
        (1, date(2024, 7, 1), 3, 1007, 4, 490, 1, 7, 2, 3)
    ]
    assert collect_values(
        reports.gateway_outcomes(spark, landing_dir), "outcome_share"
    ) == [0.25, 0.75]


def test_reconcile_ledgers_all_outcomes(spark, landed):
    amounts = {
        "total_fee_paid": "60",
        "discount_concession": "10",
        "total_fee_due": "30",
    }
    fee_rows = fee_sheet(
        *(
            {"adm_no": adm_no, "class_no": "7" if adm_no in "16" else "1", **amounts}
            for adm_no in "123456"
        )
    )
    portal_rows = [
        (1, 100, 60, 10, 30),
        (1, 0, 0, 0, 0),
        (2, 99, 60, 10, 30),
        (3, 100, 61, 10, 30),
        (4, 100, 60, 8, 30),
    ]
    pages = [make_collection_page(*portal_rows, (5, 100, 60, 10, 33), (7, 1, 1, 0, 0))]
    landing_dir = landed(
        fee_sheet_rows=fee_rows,
        portal_pages=pages,
        roster_rows=[{"adm_no": "7", "class_no": "7"}],
    )
    assert [
        row[2:] for row in collect_rows(reports.reconcile_ledgers(spark, landing_dir))
    ] == [
        ("1", "match", 0, 0, 0, 0),
        ("2", "mismatch", 1, 0, 0, 0),
        ("3", "mismatch", 0, -1, 0, 0),
        ("4", "mismatch", 0, 0, 2, 0),
        ("5", "mismatch", 0, 0, 0, -3),
        ("6", "sheet_only", None, None, None, None),
        ("7", "portal_only", None, None, None, None),
    ]
    assert collect_values(
        reports.reconcile_ledgers(spark, landing_dir, year=1, class_no=7), "adm_no"
    ) == ["1", "6", "7"]
    assert reports.reconcile_ledgers(spark, landing_dir, year=2).isEmpty()


def test_reconcile_receipts_to_ledger_all_outcomes(spark, landed):
    fee_rows = fee_sheet(
        *({"adm_no": adm_no, "total_fee_paid": "500"} for adm_no in "1234")
    )
    amounts = {"1": "500", "2": "500.01", "3": "499.99", "5": "1"}
    receipts = [
        make_receipt(adm_no, adm_no, amount=amount)
        for adm_no, amount in amounts.items()
    ] * 2
    reconciled_df = reports.reconcile_receipts_to_ledger(
        spark, landed(fee_sheet_rows=fee_rows, receipt_rows=receipts)
    )
    assert collect_rows(reconciled_df, "adm_no", "n_receipts", "outcome") == [
        ("1", 1, "match"),
        ("2", 1, "ledger_behind"),
        ("3", 1, "receipts_missing"),
        ("4", 0, "receipts_missing"),
        ("5", 1, "no_ledger_row"),
    ]


def test_reconcile_online_payments_all_outcomes(spark, landed):
    headers = ["Payment Id", "Amount", "Amount", "Created", "Date Added"]
    payment_legs = [
        ("T1", 200, 500, "1/8/2024", "1/8/2024"),
        ("T1", 300, 500, "1/8/2024", "2/8/2024"),
        ("T2", 499, 500),
    ]
    payment_legs += [("T3", 501, 501, "1/8/2024", "1/8/2024"), ("T5", 1, 1, "1/8/2024")]
    gateway_rows = [make_payment_attempt(f"T{n}") for n in range(1, 5)] + [
        make_payment_attempt("T5", outcome="FAILED")
    ]
    landing_dir = landed(
        portal_pages=[make_page("payments", make_html_table(headers, *payment_legs))],
        gateway_rows=gateway_rows,
    )
    assert [
        row[1:]
        for row in collect_rows(reports.reconcile_online_payments(spark, landing_dir))
    ] == [
        ("T1", 2, 500, 500, 500, "match", True),
        ("T2", 1, 499, 500, 500, "mismatch", False),
        ("T3", 1, 501, 501, 500, "mismatch", False),
        ("T4", 0, None, None, 500, "gateway_only", False),
        ("T5", 1, 1, 1, None, "portal_only", False),
    ]


def test_reconcile_concessions_all_outcomes(spark, landed):
    ledger_concessions = {"1": "50", "2": "50", "3": "50", "4": "0"}
    fee_rows = fee_sheet(
        *(
            {"adm_no": adm_no, "discount_concession": amount}
            for adm_no, amount in ledger_concessions.items()
        )
    )
    concessions_page = make_concessions_page(
        (1, "1-8-2024", 25),
        (1, "1-8-2024", 25),
        (2, "1-9-2024", 49),
        (5, "2-9-2024", 1),
    )
    landing_dir = landed(
        fee_sheet_rows=fee_rows,
        portal_pages=[concessions_page],
        roster_rows=[{"adm_no": "1", "class_no": "7"}],
    )
    assert collect_rows(
        reports.reconcile_concessions(spark, landing_dir),
        "adm_no",
        "concession_diff",
        "outcome",
    ) == [
        ("1", 0, "match"),
        ("2", 1, "mismatch"),
        ("3", 50, "not_granted"),
        ("5", None, "no_ledger_row"),
    ]
    assert [
        row[4:]
        for row in collect_rows(
            reports.concession_breakdown(spark, landing_dir).filter(
                "grain != 'student'"
            )
        )
    ] == [
        (7, None, 2, 1, 50),
        (None, None, 2, 2, 50),
        (None, date(2024, 8, 1), 2, 1, 50),
        (None, date(2024, 9, 1), 2, 2, 50),
    ]


def test_reconcile_roster_to_ledger_all_findings(spark, landed):
    enrolled_students = {
        "1": ("an ka", "7"),
        "2": ("BORO", "1"),
        "3": ("ANKA", None),
        "4": (None, "7"),
        "5": ("ANKA", "7"),
    }
    roster = [
        {"adm_no": adm_no, "student_name": name, "class_no": class_no}
        for adm_no, (name, class_no) in enrolled_students.items()
    ]
    fee_rows = fee_sheet(*({"adm_no": adm_no, "class_no": "7"} for adm_no in "12346"))
    findings_df = reports.reconcile_roster_to_ledger(
        spark, landed(roster_rows=roster, fee_sheet_rows=fee_rows)
    )
    assert collect_rows(findings_df, "adm_no", "finding") == [
        ("2", "other_class"),
        ("2", "other_name"),
        ("3", "other_class"),
        ("4", "other_name"),
        ("5", "not_billed"),
        ("6", "not_enrolled"),
    ]


@pytest.mark.parametrize(
    ("names", "expected"),
    [(["B"], (0, None)), (["an ka"], (1, "0")), (["ANKA"] * 2, (2, None))],
)
def test_assign_unkeyed_receipts_requires_unique_name_match(
    spark, landed, names, expected
):
    roster = [
        {"adm_no": str(index), "student_name": name} for index, name in enumerate(names)
    ]
    landing_dir = landed(
        roster_rows=roster,
        receipt_rows=[
            make_receipt("1", "0"),
            make_receipt("2", ""),
            make_receipt("3", "99"),
        ],
    )
    actual = collect_rows(
        reports.assign_unkeyed_receipts(spark, landing_dir),
        "receipt_no",
        "n_candidates",
        "suggested_adm_no",
    )
    assert actual == [("2", *expected), ("3", *expected)]
