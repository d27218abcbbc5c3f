"""Validate landed data against the warehouse's unique key, column and foreign key constraints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.numbers import parse_number
from chalkline.operators.day_sets import count_days
from chalkline.operators.integrity import (
    find_rule_violations,
    find_orphans,
    find_duplicate_keys,
)
from chalkline.operators.screening import filter_valid
from chalkline.operators.stacking import union_tables
from chalkline.records import Records
from chalkline.records.fees import MONEY_COLUMNS
from chalkline.records.keys import (
    RECEIPT,
    SCHOOL_YEAR,
    SHEET_ORDER,
    STUDENT_DAY,
    STUDENT_YEAR,
)
from chalkline.records.marks import clean_marks

# Constraints of the dashboard database: required columns, allowed genders, text lengths and monetary precision.
REQUIRED_ROSTER_COLUMNS = (
    "student_name",
    "class_label",
    "gender",
    "phone_no",
    "dob",
    "class_no",
)
GENDERS = ("MALE", "FEMALE")
MAX_TEXT_LENGTHS = {
    "adm_no": 20,
    "phone_no": 25,
    "student_name": 100,
    "mother_name": 100,
    "father_name": 100,
}
MONEY_LIMIT = 100_000_000


def check_unique_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the duplicate keys in the rosters, fee sheets, receipts and attendance registers."""
    records = Records(spark, input_dir)
    marks_df = clean_marks(records.landed_marks)
    key_checks = {
        "roster": (records.roster_lines, STUDENT_YEAR),
        "ledger": (records.fee_lines, STUDENT_YEAR),
        "receipt": (records.receipt_lines, RECEIPT),
        "attendance": (marks_df.dropna(subset=STUDENT_DAY), STUDENT_DAY),
    }
    duplicates_df = union_tables(
        "rule",
        {rule: find_duplicate_keys(df, key) for rule, (df, key) in key_checks.items()},
    )
    key_value = F.coalesce("adm_no", "receipt_no").alias("key_value")
    return duplicates_df.select("rule", *SCHOOL_YEAR, "mark_date", key_value, "n_rows")


def check_column_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the roster and fee sheet cells that are missing, out of domain, too long, non-numeric or too large."""
    records = Records(spark, input_dir)

    def build_rule(
        name: str, column: str, is_violated: Column
    ) -> tuple[Column, dict[str, str]]:
        return is_violated, {"column_name": column, "rule": name}

    roster_rules = [
        *(
            build_rule("required", column, F.isnull(column))
            for column in REQUIRED_ROSTER_COLUMNS
        ),
        build_rule("domain", "gender", ~F.col("gender").isin(*GENDERS)),
        *(
            build_rule("length", column, F.length(column) > limit)
            for column, limit in MAX_TEXT_LENGTHS.items()
        ),
    ]
    id_columns = [*SHEET_ORDER, "school_id"]
    amount = F.col("amount")
    money_violations_df = (
        filter_valid(records.screened_fee_sheets)
        .unpivot(id_columns, MONEY_COLUMNS, "column_name", "text")
        .filter(F.isnotnull("text"))
        .withColumn("amount", parse_number("text"))
        .withColumn(
            "rule",
            F.when(amount.isNull(), "number").when(
                F.abs(amount) >= MONEY_LIMIT, "precision"
            ),
        )
        .filter(F.isnotnull("rule"))
        .drop("text", "amount")
    )
    roster_violations_df = find_rule_violations(
        records.roster_lines, id_columns, roster_rules
    )
    return union_tables(
        "table_name",
        {"roster_rows": roster_violations_df, "fee_sheet_rows": money_violations_df},
    )


def check_references(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the student-years referenced by the ledger, receipts or registers but missing from the rosters."""
    records = Records(spark, input_dir)
    marks_df = records.years.by_block(records.day_marks, ["marked"], how="left")
    child_tables = {
        "ledger": (records.fee_lines, F.lit(1).cast("bigint")),
        "receipt": (records.receipts.filter(F.isnotnull("adm_no")), F.count("*")),
        "attendance": (marks_df, count_days("marked")),
    }
    reference_counts = {
        name: df.groupBy(*STUDENT_YEAR).agg(count_expr.alias("n_rows"))
        for name, (df, count_expr) in child_tables.items()
    }
    return find_orphans(
        union_tables("child", reference_counts), records.roster_lines, STUDENT_YEAR
    )


def orphan_class_numbers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the class numbers used in the sheets but missing from the class table, with line and school counts."""
    records = Records(spark, input_dir)
    sheets = {"roster_rows": records.roster_lines, "fee_sheet_rows": records.fee_lines}
    usage_df = (
        union_tables(
            "table_name",
            {name: df.select("class_no", "school_id") for name, df in sheets.items()},
        )
        .groupBy("table_name", "class_no")
        .agg(
            F.count("class_no").alias("n_lines"),
            F.count_distinct("school_id").alias("n_schools"),
        )
    )
    return find_orphans(
        usage_df.filter("n_lines > 0"), records.classes.table, ["class_no"]
    )
