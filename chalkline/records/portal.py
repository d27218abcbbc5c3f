"""Parsers that convert the school portal's four HTML reports into typed rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline.functions.cells import cell, map_cells_by_position
from chalkline.functions.dates import parse_date
from chalkline.functions.numbers import (
    parse_grouped_number,
    parse_integer,
    parse_money,
    parse_number,
    parse_whole_money,
)
from chalkline.operators.columns import with_columns_no_pushdown
from chalkline.operators.screening import REJECT_REASON, with_reject_reason
from chalkline.records.keys import SCHOOL_YEAR, YEAR
from chalkline.records.years import AcademicYears
from chalkline.sources.html_tables import (
    split_html_sections,
    parse_html_tables,
    extract_rows_by_header,
    explode_table_rows,
)

TABLE_ORDER = ["page_id", "table_no", "row_no"]

# Receipts report: fallback column names for tables without a header, and the first-cell values that identify
# non-receipt rows. Amounts below the minimum are not fee payments.
DEFAULT_RECEIPT_HEADERS = [
    "S.No",
    "Receipt No.",
    "Class/Sec",
    "Student Number",
    "Student Name",
    "Date Added",
    "-",
    "Activity Fee",
    "TERM FEE 1",
    "TERM FEE 2",
    "Total Received Amount",
]
SUBTOTAL_MARKERS = ("0", "Total", "Totals")
MIN_RECEIPT_AMOUNT = 400

# The portal had a single term fee column in this year, so its reports have fewer columns.
SINGLE_TERM_YEAR = "2024-25"

# Sentinel date that the portal shows when there is no refund.
NO_REFUND_DATE = date(1970, 1, 1)

_SECTION_LABELS = {"account_name": "Account Name", "payment_mode": "Payment Mode"}

# Output column to source header mappings for each report. The payments report has two headers named Amount.
_RECEIPT_HEADERS = {
    "adm_no": "Student Number",
    "student_name": "Student Name",
    "paid_on": "Date Added",
    "received_amount": "Total Received Amount",
}
_CONCESSION_HEADERS = {
    "date_text": "Date",
    "adm_no": "Student Number",
    "student_name": "Student Name",
    "discount_given": "Discount Given",
}
_PAYMENT_HEADERS = {
    "sno": "SNo",
    "adm_no": "AdmNo",
    "payment_id": "Payment Id",
    "account_name": "Account",
    "posting_status": "Status",
    "term_amount": "Amount",
    "created": "Created",
    "settled": "Settled",
    "refund_on": "Refund On",
    "receipt_no": "Receipt No",
    "received_amount": "Amount",
    "date_added": "Date Added",
    "difference": "Difference",
}
_CONCESSION_WIDTH = 8


def build_page_errors(pages: DataFrame, reason: str) -> DataFrame:
    """Build error records for unusable pages, with the reject reason and the fields needed to refetch them."""
    return pages.select(
        "page_id", "school_id", "url", "landed_at", F.lit(reason).alias(REJECT_REASON)
    )


def find_undated_pages(pages: DataFrame, years: AcademicYears) -> DataFrame:
    """Return error records for pages whose URL matches no known academic year."""
    return build_page_errors(
        years.by_url(pages, "left").filter(F.isnull(YEAR)), "unknown year"
    )


def split_receipt_sections(pages: DataFrame) -> DataFrame:
    """Split receipts pages into account sections, excluding the trailing cancelled receipts."""
    return split_html_sections(pages, "Account Name:", "CANCELLED RECEIPTS")


def parse_section_receipts(
    sections: DataFrame, min_amount: int = MIN_RECEIPT_AMOUNT
) -> DataFrame:
    """Parse the receipts in each section's first table. Rows with an unparseable date are kept with a null date."""
    headers = F.when(F.array_size("headers") > 0, F.col("headers")).otherwise(
        F.lit(DEFAULT_RECEIPT_HEADERS)
    )
    tables = (
        parse_html_tables(
            sections.select("page_id", *SCHOOL_YEAR, "html"), labels=_SECTION_LABELS
        )
        .filter("table_no = 1")
        .fillna("Unknown", list(_SECTION_LABELS))
        .withColumn("headers", headers)
    )
    rows = extract_rows_by_header(tables, _RECEIPT_HEADERS).withColumn("sno", cell(0))
    is_student_row = (
        ~F.col("sno").isin(*SUBTOTAL_MARKERS)
        & F.isnotnull("adm_no")
        & F.isnotnull("student_name")
    )
    return (
        with_columns_no_pushdown(
            rows,
            {
                "received_amount": F.when(
                    is_student_row, parse_grouped_number("received_amount")
                )
            },
        )
        .filter(F.col("received_amount") >= min_amount)
        .withColumn("paid_on", parse_date("paid_on"))
        .select(
            "page_id",
            *SCHOOL_YEAR,
            "sno",
            "adm_no",
            "paid_on",
            "received_amount",
            "account_name",
            "payment_mode",
        )
    )


def validate_collection_pages(pages: DataFrame) -> DataFrame:
    """Parse collection pages into student rows with whole amounts, adding a reject reason for a wrong column count.

    ``pages`` must include the year ID and the ``academic_year`` label, which determines the layout.
    """
    rows = explode_table_rows(parse_html_tables(pages, "b-t").drop("headers"))
    is_single_term = F.col("academic_year") == SINGLE_TERM_YEAR
    cell_count = F.size("cells")
    amounts = {
        "total_fees": F.when(is_single_term, cell(5)).otherwise(cell(6)),
        "total_fee_paid": cell(-3),
        "discount_concession": cell(-2),
        "total_due": cell(-1),
    }
    students = (
        rows.filter(
            (F.col("row_no") > 1)
            & ~F.get("cells", 0).startswith("Total").eqNullSafe(True)
        )
        .withColumns(
            {**map_cells_by_position([None, "adm_no", "student_name"]), **amounts}
        )
        .withColumns({name: parse_whole_money(name) for name in amounts})
        .select(
            *TABLE_ORDER,
            *SCHOOL_YEAR,
            "academic_year",
            "adm_no",
            "student_name",
            *amounts,
            "cells",
        )
    )
    return with_reject_reason(
        students, {"width": cell_count != F.when(is_single_term, 11).otherwise(13)}
    ).drop("academic_year")


def validate_concession_pages(pages: DataFrame) -> DataFrame:
    """Parse concessions pages, adding a reject reason to rows without an admission number or a parseable date."""
    tables = parse_html_tables(pages, "table_view").withColumn(
        "headers", F.slice("headers", 1, _CONCESSION_WIDTH)
    )
    rows = extract_rows_by_header(tables, _CONCESSION_HEADERS).filter(
        F.size("cells") >= _CONCESSION_WIDTH
    )
    parsed = rows.select(
        *TABLE_ORDER,
        *SCHOOL_YEAR,
        "adm_no",
        "student_name",
        "date_text",
        parse_date("date_text", "yyyy-M-d", "d-M-yyyy", "d/M/yyyy").alias("granted_on"),
        parse_money("discount_given").alias("discount_given"),
    )
    return with_reject_reason(
        parsed, {"blank key": F.isnull("adm_no"), "date": F.isnull("granted_on")}
    )


def payment_legs(pages: DataFrame) -> DataFrame:
    """Parse each page's first table into one row per payment leg. ``is_mismatch`` uses the portal's reported difference."""
    tables = parse_html_tables(pages.select("page_id", "school_id", "html")).filter(
        "table_no = 1"
    )
    rows = extract_rows_by_header(tables, _PAYMENT_HEADERS).filter(
        F.array_max("cells") != ""
    )
    parsed_columns = {
        "sno": parse_integer("sno"),
        **{
            name: parse_number(name)
            for name in ("term_amount", "received_amount", "difference")
        },
        **{
            name: parse_date(name, "d/M/yyyy")
            for name in ("created", "settled", "refund_on", "date_added")
        },
        "is_mismatch": F.isnotnull("difference")
        & ~parse_number("difference").eqNullSafe(0),
    }
    return (
        rows.withColumns(parsed_columns)
        .withColumn("refund_on", F.nullif("refund_on", F.lit(NO_REFUND_DATE)))
        .select("page_id", "row_no", "school_id", *_PAYMENT_HEADERS, "is_mismatch")
    )
