"""Fee ledger reports: dashboard totals and concession breakdowns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chalkline.functions.dates import month_start
from chalkline.functions.fees import status_group
from chalkline.functions.numbers import sum_money, safe_divide
from chalkline.operators.joins import adaptive_skew_join
from chalkline.operators.screening import filter_by_values, filter_by_month
from chalkline.operators.stacking import aggregate_grouping_sets
from chalkline.records import Records
from chalkline.records.keys import SCHOOL_YEAR, STUDENT_YEAR, YEAR


def filter_ledger(
    ledger: DataFrame, class_no: int | None, payment_status: str | None
) -> DataFrame:
    """Apply the dashboard's filters. ``payment_status`` is a typed status or a group, such as ``Partially Paid``."""
    filtered_df = filter_by_values(ledger, class_no=class_no)
    if payment_status is None:
        return filtered_df
    status_cols = (F.upper("payment_status"), F.upper(status_group("payment_status")))
    return filtered_df.filter(F.lit(payment_status.upper()).isin(*status_cols))


def _sum_amounts(*amount_cols: str) -> list[Column]:
    return [sum_money(name).alias(name) for name in amount_cols]


def fee_summary(
    spark: SparkSession,
    input_dir: str,
    *,
    year: int | None = None,
    class_no: int | None = None,
    payment_status: str | None = None,
) -> DataFrame:
    """Return yearly fee totals per school, plus an all-schools rollup with a null ``school_id``."""
    ledger = filter_ledger(
        Records(spark, input_dir, year=year).ledger, class_no, payment_status
    )
    totals = ledger.groupingSets([[YEAR, "school_id"], [YEAR]], YEAR, "school_id").agg(
        F.count("*").alias("n_students"),
        sum_money("total_fees").alias("total_fees"),
        sum_money("total_fee_paid").alias("collected"),
        sum_money("discount_concession").alias("concessions"),
        sum_money("exempted").alias("exempted"),
        sum_money("total_fee_due").alias("pending"),
        sum_money("fine").alias("fines"),
    )
    return totals.withColumn("collected_share", safe_divide("collected", "total_fees"))


def payments_by_branch(
    spark: SparkSession,
    input_dir: str,
    *,
    year: int | None = None,
    class_no: int | None = None,
    payment_status: str | None = None,
) -> DataFrame:
    """Aggregate students, fees and payments by branch and payment status, with subtotals per branch and year."""
    records = Records(spark, input_dir, year=year)
    ledger = records.classes.with_details(
        filter_ledger(records.ledger, class_no, payment_status), "branch_name"
    )
    dimension_cols = ["branch_name", "payment_status"]
    amount_cols = ["total_fees", "total_fee_paid", "total_fee_due"]
    grains = {"status": dimension_cols, "branch": ["branch_name"], "year": []}
    totals = aggregate_grouping_sets(
        ledger.fillna("Unknown", dimension_cols),
        SCHOOL_YEAR,
        grains,
        F.count("*").alias("n_students"),
        *_sum_amounts(*amount_cols),
    )
    return totals.select(
        "grain", *SCHOOL_YEAR, *dimension_cols, "n_students", *amount_cols
    )


def students_by_payment_status(
    spark: SparkSession,
    input_dir: str,
    *,
    year: int | None = None,
    class_no: int | None = None,
    payment_status: str | None = None,
) -> DataFrame:
    """Return the count and share of fully paid, partially paid and unpaid students per school and year."""
    ledger = filter_ledger(
        Records(spark, input_dir, year=year).ledger, class_no, payment_status
    )
    status_group_col = status_group("payment_status").alias("status_group")
    counts = ledger.groupBy(*SCHOOL_YEAR, status_group_col).agg(
        F.count("*").alias("n_students")
    )
    total_students = F.sum("n_students").over(Window.partitionBy(*SCHOOL_YEAR))
    return counts.withColumn("student_share", safe_divide("n_students", total_students))


def staff_children_fees(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each staff member's children per year, with their total fees and concessions."""
    staff_children = Records(spark, input_dir).ledger.filter(F.isnotnull("staff_name"))
    return staff_children.groupBy(*SCHOOL_YEAR, "staff_name").agg(
        F.count("*").alias("n_children"),
        F.sort_array(F.collect_list("adm_no")).alias("children"),
        *_sum_amounts(
            "total_fees", "total_fee_paid", "discount_concession", "total_fee_due"
        ),
    )


def concession_breakdown(
    spark: SparkSession,
    input_dir: str,
    *,
    year: int | None = None,
    class_no: int | None = None,
    month: date | None = None,
) -> DataFrame:
    """Aggregate the concessions granted in each school and year at student, class and month grain."""
    records = Records(spark, input_dir, year=year)
    concessions = adaptive_skew_join(
        records.concessions,
        records.enrolments.select(*STUDENT_YEAR, "class_no"),
        STUDENT_YEAR,
    )
    concessions = filter_by_month(
        filter_by_values(concessions, class_no=class_no), "granted_on", month
    )
    totals = aggregate_grouping_sets(
        concessions.withColumns(
            {"month_start": month_start("granted_on"), "student": F.col("adm_no")}
        ),
        SCHOOL_YEAR,
        {"student": ["adm_no"], "class": ["class_no"], "month": ["month_start"]},
        F.count("*").alias("n_concessions"),
        F.count_distinct("student").alias("n_students"),
        sum_money("discount_given").alias("total_discount"),
    )
    return totals.select(
        *SCHOOL_YEAR,
        "grain",
        "adm_no",
        "class_no",
        "month_start",
        "n_concessions",
        "n_students",
        "total_discount",
    )
