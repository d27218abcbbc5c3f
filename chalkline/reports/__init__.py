"""The questions that the office and its dashboard ask. Each report takes the folder of landed tables."""

from chalkline.reports.absences import (
    absence_streaks,
    absentee_list,
    approx_absent_students,
    chronic_absentees,
    yesterday_absentees,
)
from chalkline.reports.attendance import (
    attendance_coverage,
    attendance_trend,
    first_attendance_day,
    missing_registers,
    unusual_absence_days,
)
from chalkline.reports.closed_years import (
    grid_attendance_by_day,
    grid_attendance_by_student,
)
from chalkline.reports.dues import (
    carry_forward_arrears,
    lapsed_extensions,
    largest_dues,
    term_dues,
    unpaid_students,
)
from chalkline.reports.fees import (
    concession_breakdown,
    fee_summary,
    payments_by_branch,
    staff_children_fees,
    students_by_payment_status,
)
from chalkline.reports.grid_overlaps import merge_period_grids, reconcile_period_grids
from chalkline.reports.online_payments import (
    failed_payment_recovery,
    gateway_account_totals,
    gateway_outcomes,
    gateway_settlements,
)
from chalkline.reports.receipts import (
    approx_receipt_quantiles,
    collection_pace,
    collections_by_date,
    non_cash_receipts,
    school_calendar,
    student_fee_history,
)
from chalkline.reports.reconciliation import (
    assign_unkeyed_receipts,
    reconcile_concessions,
    reconcile_ledgers,
    reconcile_online_payments,
    reconcile_receipts_to_ledger,
    reconcile_roster_to_ledger,
)
from chalkline.reports.students import (
    branches_with_many_classes,
    class_strength,
    cohort_retention,
    leavers_and_joiners,
    student_detail_history,
    student_overview,
)

__all__ = [
    "absence_streaks",
    "absentee_list",
    "approx_absent_students",
    "approx_receipt_quantiles",
    "assign_unkeyed_receipts",
    "attendance_coverage",
    "attendance_trend",
    "branches_with_many_classes",
    "carry_forward_arrears",
    "chronic_absentees",
    "class_strength",
    "cohort_retention",
    "collection_pace",
    "collections_by_date",
    "concession_breakdown",
    "failed_payment_recovery",
    "fee_summary",
    "first_attendance_day",
    "gateway_account_totals",
    "gateway_outcomes",
    "gateway_settlements",
    "grid_attendance_by_day",
    "grid_attendance_by_student",
    "lapsed_extensions",
    "largest_dues",
    "leavers_and_joiners",
    "merge_period_grids",
    "missing_registers",
    "non_cash_receipts",
    "payments_by_branch",
    "reconcile_concessions",
    "reconcile_ledgers",
    "reconcile_online_payments",
    "reconcile_period_grids",
    "reconcile_receipts_to_ledger",
    "reconcile_roster_to_ledger",
    "school_calendar",
    "staff_children_fees",
    "student_detail_history",
    "student_fee_history",
    "student_overview",
    "students_by_payment_status",
    "term_dues",
    "unpaid_students",
    "unusual_absence_days",
    "yesterday_absentees",
]
