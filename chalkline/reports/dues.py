"""Reports on outstanding fees: by term, by student and across years."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chalkline.functions.dates import parse_month
from chalkline.functions.fees import add_amounts, status_group
from chalkline.functions.numbers import MONEY_TYPE, sum_money, zero_if_null, safe_divide
from chalkline.operators.joins import salted_join
from chalkline.operators.ordering import serial_number
from chalkline.operators.survivors import top_n_per_key
from chalkline.records import Records
from chalkline.records.fees import TERMS, apply_ledger_patches
from chalkline.records.keys import SCHOOL_YEAR, STUDENT, STUDENT_YEAR, YEAR
from chalkline.storage import checkpoint


def term_dues(
    spark: SparkSession, input_dir: str, *, year: int | None = None
) -> DataFrame:
    """Compute the amounts billed under the fee structure, paid and outstanding, and students in arrears per class and term.

    Concessions and exemptions are deducted from the last terms first. A class missing from the class table has no fee
    structure: its students and payments are counted, and ``billed``, ``n_behind`` and ``outstanding`` are null.
    """
    records = Records(spark, input_dir, year=year)
    fee_structure = records.classes.table.select(
        "class_no", *(zero_if_null(term).alias(f"{term}_fee") for term in TERMS)
    )
    fee_columns = [f"{term}_fee" for term in TERMS]
    deductions = add_amounts("discount_concession", "exempted")

    def build_term_struct(index: int) -> Column:
        net_fee = F.greatest(
            F.least(fee_columns[index], add_amounts(*fee_columns[index:]) - deductions),
            F.lit(0),
        )
        billed = F.when(F.isnotnull(fee_columns[index]), net_fee)
        return F.struct(
            F.lit(index + 1).alias("term_no"),
            billed.alias("billed"),
            F.col(TERMS[index]).alias("paid"),
        )

    shortfall = F.col("billed") - F.least("billed", "paid")
    return (
        records.ledger.join(fee_structure, "class_no", "left")
        .select(
            *SCHOOL_YEAR,
            "class_no",
            F.inline(F.array(*map(build_term_struct, range(len(TERMS))))),
        )
        .groupBy(*SCHOOL_YEAR, "class_no", "term_no")
        .agg(
            F.count("*").alias("n_students"),
            F.sum((shortfall > 0).cast("int")).alias("n_behind"),
            F.sum("billed").cast(MONEY_TYPE).alias("billed"),
            sum_money("paid").alias("paid"),
            F.sum(shortfall).cast(MONEY_TYPE).alias("outstanding"),
        )
    )


def lapsed_extensions(
    spark: SparkSession, input_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Return students with outstanding fees whose payment extension has expired, after applying ledger patches.

    ``days_overdue`` is counted to ``as_of``, or by default to the end of the academic year. Students whose extension has
    no parseable month and year are also listed, with the raw text and null ``allowed_until`` and ``days_overdue``.
    """
    records = Records(spark, input_dir)
    outstanding = apply_ledger_patches(
        records.ledger.filter("total_fee_due > 0"), records.fee_patches
    )
    days_overdue = F.datediff(
        F.col("end_date") if as_of is None else F.lit(as_of), "allowed_until"
    )
    detail_columns = [
        "student_name",
        "class_no",
        "total_fee_due",
        "fine",
        "permission_upto",
    ]
    return (
        records.years.with_details(outstanding, "end_date")
        .withColumn("allowed_until", F.last_day(parse_month("permission_upto")))
        .withColumn("days_overdue", days_overdue)
        .filter(
            "days_overdue > 0 OR (permission_upto IS NOT NULL AND allowed_until IS NULL)"
        )
        .select(*STUDENT_YEAR, *detail_columns, "allowed_until", "days_overdue")
    )


def unpaid_students(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a numbered call list of students marked as not paid, with their dues and phone number."""
    records = Records(spark, input_dir)
    detail_columns = ["student_name", "class_no", "total_fee_due", "permission_upto"]
    unpaid = records.ledger.filter(status_group("payment_status") == "Not Paid").select(
        *STUDENT_YEAR, *detail_columns
    )
    with_phone = unpaid.join(
        records.enrolments.select(*STUDENT_YEAR, "phone_no"), STUDENT_YEAR, "left"
    )
    numbered = serial_number(
        with_phone,
        "list_no",
        ["class_no", "student_name", "adm_no"],
        within=SCHOOL_YEAR,
    )
    return numbered.select(*STUDENT_YEAR, "list_no", *detail_columns, "phone_no")


def largest_dues(spark: SparkSession, input_dir: str, *, count: int = 10) -> DataFrame:
    """Return the top ``count`` students by amount due per school and year, with their share of that group's total."""
    dues = Records(spark, input_dir).ledger.select(
        *STUDENT_YEAR, "student_name", "class_no", "total_fee_due"
    )
    outstanding = checkpoint(dues.filter("total_fee_due > 0"))
    school_totals = outstanding.groupBy(*SCHOOL_YEAR).agg(
        F.sum("total_fee_due").alias("owed")
    )
    top_dues = top_n_per_key(
        outstanding,
        SCHOOL_YEAR,
        [F.desc("total_fee_due"), "class_no", "adm_no"],
        count,
        "due_rank",
    )
    share = safe_divide("total_fee_due", "owed").alias("due_share")
    return top_dues.join(school_totals, SCHOOL_YEAR).select(
        *SCHOOL_YEAR,
        "due_rank",
        "adm_no",
        "student_name",
        "class_no",
        "total_fee_due",
        share,
    )


def carry_forward_arrears(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each student's running total of dues across years, flagging students who left with an unpaid balance."""
    records = Records(spark, input_dir)
    students = records.roster_lines.groupBy(*STUDENT).agg(
        F.max(YEAR).alias("last_enrolled")
    )
    schools = students.groupBy("school_id").agg(
        F.max("last_enrolled").alias("last_roster")
    )

    running_total = (
        F.sum("total_fee_due")
        .over(Window.partitionBy(*STUDENT).orderBy(YEAR))
        .cast(MONEY_TYPE)
    )
    arrears = records.ledger.withColumn("carried_forward", running_total).join(
        students, STUDENT, "left"
    )
    has_left = (F.col("last_roster") > F.col(YEAR)) & ~(
        F.col("last_enrolled") > F.col(YEAR)
    ).eqNullSafe(True)
    return salted_join(arrears, schools, ["school_id"], ["adm_no"]).select(
        *STUDENT,
        YEAR,
        (F.col("carried_forward") - F.col("total_fee_due"))
        .cast(MONEY_TYPE)
        .alias("brought_forward"),
        F.col("total_fee_due").alias("year_due"),
        "carried_forward",
        (has_left & (F.col("carried_forward") > 0))
        .eqNullSafe(True)
        .alias("left_in_arrears"),
    )
