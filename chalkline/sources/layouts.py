"""Declared schemas for all landing tables."""

from __future__ import annotations

from collections.abc import Iterable

# Columns of the school office sheets and the payment gateway export, in source order.
ROSTER_COLUMNS = """
    sno adm_no student_name class_label gender mother_name father_name pen_number dob phone_no religion caste
    sub_caste second_lang remarks class_no joined_year grade_id student_aadhar father_aadhar mother_aadhar apaar_id
""".split()
TRANSFER_COLUMNS = "adm_no student_name class_label applied_on".split()
FEE_SHEET_COLUMNS = """
    sno adm_no student_name class_label gender fb_no term1 term2 term3 term4 total_fee_paid discount_concession
    exempted total_fee_due permission_upto fine payment_status class_no ac_no concession_type staff_name
""".split()
OLDER_FEE_SHEET_COLUMNS = """
    sno student_name adm_no fb_no class_label term1 term2 term3 term4 total_fee_paid discount_concession
    total_fee_due permission_upto fine payment_status class_no ac_no concession_type staff_name
""".split()
GATEWAY_COLUMNS = """
    merchant_name merchant_id client_code txn_id merchant_txn_id amount currency txn_date product txn_type bank_name
    txn_status recon_status bank_ref_no auth_no customer_acc_no ifsc_code settlement_date merchant_type discriminator
    emi_bank card_issuing_bank emi_tenure udf1 udf2 udf3 udf4 udf9 card_number emi_status emi_reason emi_date
    txn_charges gst_18 sb_cess krishi_kalyan_cess total_chargeable net_amount_to_be_paid settlement_date_2
    address_line_1 address_line_2 country state_name city zip_code description refund_amount refund_initiated_date
    refund_processed_date refund_closed_date refund_closing_remarks card_type scheme beneficiary_name imps_status
    settlement_type udfex1 udfex2 udfex3 udfex4 udfex5 udfex6 udfex7 udfex8 udfex9 udfex10 qr_transaction_type
    gateway_mid gateway_tid switch_mid switch_tid proc_code umn execution_txn_id
""".split()


def _columns_of_type(data_type: str, column_names: Iterable[str]) -> dict[str, str]:
    return dict.fromkeys(column_names, data_type)


_SHEET_ROW_SCHEMA = {
    "sheet_id": "bigint",
    "row_no": "bigint",
    "school_id": "bigint",
    "academic_year": "string",
}

SCHEMAS: dict[str, dict[str, str]] = {
    "academic_years": {
        "academic_year_id": "bigint",
        "academic_year": "string",
        "portal_code": "bigint",
        "start_date": "date",
        "end_date": "date",
        "holidays": "array<date>",
    },
    "class_sections": {
        "class_no": "bigint",
        "class_label": "string",
        "grade_id": "bigint",
        "grade_name": "string",
        "branch_id": "bigint",
        "branch_name": "string",
        **_columns_of_type(
            "decimal(18,2)", ["term1", "term2", "term3", "term4", "total_fees"]
        ),
    },
    "roster_rows": {**_SHEET_ROW_SCHEMA, **_columns_of_type("string", ROSTER_COLUMNS)},
    "transfer_rows": {
        **_SHEET_ROW_SCHEMA,
        **_columns_of_type("string", TRANSFER_COLUMNS),
    },
    "fee_sheet_rows": {
        **_SHEET_ROW_SCHEMA,
        **_columns_of_type("string", FEE_SHEET_COLUMNS),
    },
    "fee_patches": {
        **_columns_of_type("bigint", ["patch_id", "school_id"]),
        **_columns_of_type(
            "string", ["academic_year", "adm_no", "permission_upto", "fine"]
        ),
        "entered_at": "timestamp_ntz",
    },
    "receipt_rows": {
        **_columns_of_type("bigint", ["page_id", "row_no", "school_id"]),
        "academic_year": "string",
        "landed_at": "timestamp_ntz",
        "cells": "array<string>",
    },
    "gateway_rows": {
        **_columns_of_type("bigint", ["export_id", "row_no", "school_id"]),
        "landed_at": "timestamp_ntz",
        **_columns_of_type("string", GATEWAY_COLUMNS),
    },
    "attendance_marks": {
        **_columns_of_type("bigint", ["export_id", "school_id"]),
        **_columns_of_type("string", ["adm_no", "class_label"]),
        "mark_date": "date",
        "mark": "string",
        "landed_at": "timestamp_ntz",
    },
    "csv_files": {
        **_columns_of_type("bigint", ["file_id", "school_id"]),
        **_columns_of_type("string", ["academic_year", "file_kind", "file_name"]),
        "landed_at": "timestamp_ntz",
        "csv_text": "string",
    },
    "portal_pages": {
        **_columns_of_type("bigint", ["page_id", "school_id"]),
        **_columns_of_type("string", ["report_kind", "url"]),
        "landed_at": "timestamp_ntz",
        "html": "string",
    },
    "fee_workbooks": {
        **_columns_of_type("bigint", ["workbook_id", "school_id"]),
        **_columns_of_type("string", ["academic_year", "file_name"]),
        "landed_at": "timestamp_ntz",
        "xlsx": "binary",
    },
}


def get_schema_ddl(table: str, columns: Iterable[str] | None = None) -> str:
    """Return a landing table's schema as a DDL string, optionally limited to the given ``columns``."""
    return ", ".join(
        f"{name} {SCHEMAS[table][name]}" for name in columns or SCHEMAS[table]
    )
