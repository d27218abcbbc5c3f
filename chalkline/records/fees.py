"""Validate, parse and deduplicate the school office's yearly fee sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline.functions.fees import add_amounts
from chalkline.functions.numbers import parse_integer, parse_money
from chalkline.operators.joins import update_by_key
from chalkline.operators.layout import drop_footer_rows
from chalkline.operators.screening import with_reject_reason
from chalkline.operators.survivors import deduplicate_by_order, deduplicate_keep_last
from chalkline.records.keys import SHEET_ORDER, STUDENT_YEAR, YEAR
from chalkline.records.years import AcademicYears

# Number of footer rows (totals and signatures) at the end of every fee sheet.
FOOTER_ROWS = 7

TERMS = ["term1", "term2", "term3", "term4"]
FEE_COMPONENTS = ["total_fee_paid", "discount_concession", "exempted", "total_fee_due"]
MONEY_COLUMNS = [*TERMS, *FEE_COMPONENTS, "fine"]

# Sort order of a year's ledger. Deduplication keeps each student's first line in this order.
LEDGER_ORDER = ["class_no", "student_name", *SHEET_ORDER]


def validate_fee_sheets(
    df: DataFrame, years: AcademicYears, raw_df: DataFrame
) -> DataFrame:
    """Drop the footers (located using ``raw_df``), add the year id, and give invalid rows a reject reason."""
    reject_rules = {
        "unknown year": F.isnull(YEAR),
        "blank key": F.isnull("adm_no") | F.isnull("student_name"),
    }
    return with_reject_reason(
        years.by_label(drop_footer_rows(df, "sheet_id", FOOTER_ROWS, raw_df), "left"),
        reject_rules,
    )


def parse_fee_lines(df: DataFrame) -> DataFrame:
    """Parse the class number and any money columns in the schema, and add ``total_fees`` and ``staff``.

    Unparseable amounts default to 0. The total excludes fines.
    """
    input_columns = set(df.columns)
    parsed_amounts = {
        name: parse_money(name) for name in MONEY_COLUMNS if name in input_columns
    }
    return df.withColumns(
        {**parsed_amounts, "class_no": parse_integer("class_no")}
    ).withColumns(
        {
            "total_fees": add_amounts(
                *(name for name in FEE_COMPONENTS if name in input_columns)
            ),
            "staff": F.isnotnull("staff_name").cast("int"),
        }
    )


def ledger(fee_lines_df: DataFrame) -> DataFrame:
    """Deduplicate fee lines to one per student and year."""
    return deduplicate_by_order(fee_lines_df, STUDENT_YEAR, LEDGER_ORDER)


def apply_ledger_patches(ledger_df: DataFrame, patches_df: DataFrame) -> DataFrame:
    """Overwrite each row's extension and fine with its latest patch, even if blank, and flag it as ``patched``."""
    latest_df = deduplicate_keep_last(
        patches_df, STUDENT_YEAR, ["entered_at", "patch_id", "permission_upto", "fine"]
    )
    updates_df = latest_df.select(
        *STUDENT_YEAR, "permission_upto", parse_money("fine").alias("fine")
    )
    return update_by_key(ledger_df, updates_df, STUDENT_YEAR, "patched")
