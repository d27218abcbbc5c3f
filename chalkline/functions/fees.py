"""Business rules for school fees."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from chalkline.functions.numbers import MONEY_TYPE, zero_if_null
from chalkline.functions.text import as_column, case_when

# The activity fee is due with the second term and applies to all classes except sections of these grades.
ACTIVITY_FEE = 400
GRADES_WITHOUT_ACTIVITY_FEE = ("LKG", "UKG", "X")

# Dashboard payment groups, mapped to the raw statuses that the office enters for each.
STATUS_GROUPS = {
    "Paid": ("Total Paid",),
    "Partially Paid": (
        "1 Term",
        "2 Terms",
        "3 Terms",
        "1 Term Paid",
        "2 Terms Paid",
        "3 Terms Paid",
    ),
    "Not Paid": ("Not Paid",),
    "RTE": ("RTE",),
    "Exempted": ("Exempted",),
}


def add_amounts(*amounts: Column | str) -> Column:
    """Return the row-wise sum of several amount columns."""
    first, *rest = map(as_column, amounts)
    return sum(rest, first).cast(MONEY_TYPE)


def status_group(status: Column | str) -> Column:
    """Map a raw payment status to its dashboard group, ignoring case. Unmapped statuses become ``Unknown``."""
    status = F.upper(status)
    rules = (
        (status.isin(*map(str.upper, raw_statuses)), group)
        for group, raw_statuses in STATUS_GROUPS.items()
    )
    return case_when(rules, "Unknown")


def allocate_terms(
    class_label: Column | str,
    fees: Column | str,
    paid: Column | str,
    discount: Column | str,
    activity_fee: int = ACTIVITY_FEE,
) -> dict[str, Column]:
    """Allocate the amount paid across ``term1`` to ``term4`` in whole units, matching the office's statements.

    The terms may not sum to the payment: a partially paid first term shows as 0, and any payment toward the
    fourth shows as the full term minus the discount, which can be negative.
    """
    is_exempt = as_column(class_label).rlike(
        f"^(?:{'|'.join(GRADES_WITHOUT_ACTIVITY_FEE)}) - "
    )
    activity_due = F.when(is_exempt, 0).otherwise(activity_fee)
    term_fee = (as_column(fees) - activity_due) * Decimal("0.25")
    after_term1 = as_column(paid) - term_fee
    after_term2 = after_term1 - term_fee - activity_due
    terms = {
        "term1": F.when(after_term1 >= 0, term_fee),
        "term2": F.when(after_term1 > 0, F.least(after_term1, term_fee + activity_due)),
        "term3": F.when(after_term2 > 0, F.least(after_term2, term_fee)),
        "term4": F.when(after_term2 > term_fee, term_fee - zero_if_null(discount)),
    }
    return {name: zero_if_null(amount).cast("bigint") for name, amount in terms.items()}
