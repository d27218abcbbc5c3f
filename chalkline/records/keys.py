"""Key column definitions. Admission numbers are strings and are only unique within a school."""

YEAR = "academic_year_id"

STUDENT = ["school_id", "adm_no"]
SCHOOL_YEAR = ["school_id", YEAR]
STUDENT_YEAR = ["school_id", YEAR, "adm_no"]
STUDENT_DAY = ["school_id", "adm_no", "mark_date"]
RECEIPT = ["school_id", YEAR, "receipt_no"]
TRANSACTION = ["school_id", "txn_id"]

# Sort keys that give a row's original position in the landed source.
SHEET_ORDER = ["sheet_id", "row_no"]
PAGE_ORDER = ["page_id", "row_no"]
FILE_ORDER = ["file_id", "row_no"]
EXPORT_ORDER = ["export_id", "row_no"]
