"""Parsing and deduplication of the flat receipts report, whose rows are ingested as arrays of cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.functions.cells import cell, map_cells_by_position
from chalkline.functions.dates import parse_date
from chalkline.functions.numbers import sum_money, parse_number
from chalkline.operators.columns import with_columns_no_pushdown
from chalkline.operators.survivors import deduplicate_keep_last
from chalkline.records.keys import PAGE_ORDER, RECEIPT
from chalkline.records.years import AcademicYears

# Both layouts start with these cells and end with the amount and remarks. In between are a placeholder, the
# activity fee and one or two term fees.
RECEIPT_WIDTHS = (11, 12)
_LEADING_CELLS = (
    "sno",
    "receipt_no",
    "class_label",
    "adm_no",
    "student_name",
    "paid_on",
)


def parse_receipt_cells(df: DataFrame) -> DataFrame:
    """Parse receipt cells into typed columns. The values are only valid for rows with a supported column count."""
    extracted = df.withColumns(
        {
            **map_cells_by_position(_LEADING_CELLS),
            "received_amount": cell(-2),
            "remarks": cell(-1),
        }
    )
    parsed = with_columns_no_pushdown(
        extracted, {"receipt_no": F.col("receipt_no"), "paid_on": parse_date("paid_on")}
    )
    return parsed.withColumn("received_amount", parse_number("received_amount"))


def receipt_lines(df: DataFrame, years: AcademicYears) -> DataFrame:
    """Return the rows with a supported column count, a known year, a receipt number and a parseable date."""
    parsed = parse_receipt_cells(df.filter(F.size("cells").isin(*RECEIPT_WIDTHS)))
    return years.by_label(
        parsed.filter("receipt_no IS NOT NULL AND paid_on IS NOT NULL")
    ).drop("cells")


def receipts(lines: DataFrame) -> DataFrame:
    """Deduplicate receipts, keeping the last line of each so that corrections override earlier lines."""
    return deduplicate_keep_last(lines, RECEIPT, PAGE_ORDER)


def receipt_totals() -> list[Column]:
    """Return the ``n_receipts`` and ``total_amount`` aggregate expressions. Unparseable amounts count as 0."""
    return [
        F.count("*").alias("n_receipts"),
        sum_money("received_amount").alias("total_amount"),
    ]
