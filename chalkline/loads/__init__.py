"""Jobs that load landing-zone inputs into warehouse tables.

Each job takes an input directory and an output location, writes its audit files and rejects to that location,
and publishes its table only after all other steps have succeeded.
"""

from chalkline.loads.attendance import (
    load_attendance,
    load_attendance_all_years,
    load_attendance_dimensions,
)
from chalkline.loads.fee_archive import conform_fee_sheets
from chalkline.loads.fees import (
    load_fee_ledger,
    load_ledger_dimensions,
    load_older_fee_sheets,
)
from chalkline.loads.gateway import load_gateway_transactions
from chalkline.loads.portal import (
    load_concessions,
    load_fee_collection,
    load_portal_payments,
)
from chalkline.loads.receipts import load_flat_receipts, load_sectioned_receipts
from chalkline.loads.statements import build_term_statements
from chalkline.loads.students import load_enrolments, load_student_master

__all__ = [
    "build_term_statements",
    "conform_fee_sheets",
    "load_attendance",
    "load_attendance_all_years",
    "load_attendance_dimensions",
    "load_concessions",
    "load_enrolments",
    "load_fee_collection",
    "load_fee_ledger",
    "load_flat_receipts",
    "load_gateway_transactions",
    "load_ledger_dimensions",
    "load_older_fee_sheets",
    "load_portal_payments",
    "load_sectioned_receipts",
    "load_student_master",
]
