"""Receipt reports: fee collections by date, account and student."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chalkline.functions.dates import date_range, month_start
from chalkline.functions.numbers import MONEY_TYPE, sum_money, zero_if_null
from chalkline.operators.ordering import (
    running_count,
    running_sum,
    with_skew_aware_running_aggregates,
)
from chalkline.operators.screening import filter_by_values, filter_by_month
from chalkline.operators.stacking import aggregate_grouping_sets
from chalkline.records import Records
from chalkline.records.keys import PAGE_ORDER, RECEIPT, SCHOOL_YEAR, STUDENT_YEAR, YEAR
from chalkline.records.receipts import receipt_totals


def collections_by_date(
    spark: SparkSession,
    input_dir: str,
    *,
    year: int | None = None,
    month: date | None = None,
) -> DataFrame:
    """Aggregate receipts, paying students and amount collected per school and year at day and month grain."""
    receipts = filter_by_month(
        Records(spark, input_dir, year=year).receipts, "paid_on", month
    )
    totals = aggregate_grouping_sets(
        receipts.withColumn("month_start", month_start("paid_on")),
        SCHOOL_YEAR,
        {"day": ["paid_on"], "month": ["month_start"]},
        F.count_distinct("adm_no").alias("n_students"),
        *receipt_totals(),
    )
    period_start = F.coalesce("paid_on", "month_start").alias("period_start")
    return totals.select(
        *SCHOOL_YEAR, "grain", period_start, "n_receipts", "n_students", "total_amount"
    )


def non_cash_receipts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate non-cash receipts by account, payment mode and day, for reconciliation with bank statements."""
    receipts = Records(spark, input_dir).portal_receipts.withColumn(
        "payment_mode", F.upper("payment_mode")
    )
    non_cash = receipts.filter("payment_mode != 'CASH'")
    return non_cash.groupBy(
        *SCHOOL_YEAR, "account_name", "payment_mode", "paid_on"
    ).agg(*receipt_totals())


def student_fee_history(
    spark: SparkSession,
    input_dir: str,
    *,
    year: int | None = None,
    school_id: int | None = None,
    adm_no: str | None = None,
) -> DataFrame:
    """Return each student's receipts numbered in date order, with the running total paid and remaining balance."""
    records = Records(spark, input_dir, year=year)
    filters = {"school_id": school_id, "adm_no": adm_no}
    receipts = filter_by_values(
        records.receipts.filter(F.isnotnull("adm_no")), **filters
    )
    receipt_lines = (
        receipts
        if records.stored
        else filter_by_values(
            records.receipt_lines.filter(F.isnotnull("adm_no")), **filters
        )
    )
    history = with_skew_aware_running_aggregates(
        receipts.select(*RECEIPT, *PAGE_ORDER, "adm_no", "paid_on", "received_amount"),
        STUDENT_YEAR,
        ["paid_on", *PAGE_ORDER],
        among=receipt_lines,
        payment_no=running_count(),
        running_paid=running_sum("received_amount"),
    )
    payable = (F.col("total_fee_paid") + F.col("total_fee_due")).alias("payable")
    return history.join(
        filter_by_values(records.ledger, **filters).select(*STUDENT_YEAR, payable),
        STUDENT_YEAR,
        "left",
    ).select(
        *RECEIPT,
        "adm_no",
        "payment_no",
        "paid_on",
        "received_amount",
        F.col("running_paid").cast(MONEY_TYPE),
        (F.col("payable") - F.col("running_paid")).cast(MONEY_TYPE).alias("balance"),
    )


def school_calendar(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a date spine per school and year, with holiday flags and daily collections, so charts have no gaps."""
    records = Records(spark, input_dir)
    day_in_year = F.when(
        F.expr("paid_on BETWEEN start_date AND end_date"), F.col("paid_on")
    ).alias("day")
    receipts = records.years.with_details(records.receipts, "start_date", "end_date")
    # The totals map has at most one entry per day of the school year, so it fits in a single row.
    map_entry = F.when(
        F.isnotnull("day"), F.struct("day", F.struct("n_receipts", "total_amount"))
    )
    school_years = (
        receipts.groupBy(*SCHOOL_YEAR, day_in_year)
        .agg(*receipt_totals())
        .groupBy(*SCHOOL_YEAR)
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("totals"))
    )
    years = records.years.with_details(
        school_years, "start_date", "end_date", "holidays"
    )
    calendar_days = F.transform(
        date_range("start_date", "end_date"),
        lambda day: F.struct(
            day, F.array_contains("holidays", day), F.try_element_at("totals", day)
        ),
    )
    calendar = years.select(
        *SCHOOL_YEAR,
        F.inline(calendar_days).alias("calendar_date", "is_listed", "totals"),
    )
    return calendar.select(
        *SCHOOL_YEAR,
        "calendar_date",
        F.year("calendar_date").alias("calendar_year"),
        F.date_format("calendar_date", "MMM").alias("month_name"),
        F.date_format("calendar_date", "EEEE").alias("weekday_name"),
        zero_if_null(F.col("is_listed").cast("int")).alias("is_holiday"),
        *(
            zero_if_null(f"totals.{name}").alias(name)
            for name in ("n_receipts", "total_amount")
        ),
    )


def collection_pace(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each school's cumulative weekly collections alongside those for the same week of the previous year.

    Receipts dated outside their academic year are clamped to its first or last week.
    """
    records = Records(spark, input_dir)

    def week_index(day: Column | str) -> Column:
        return F.floor(F.datediff(day, "start_date") / 7).cast("int")

    receipts = records.years.with_details(
        records.receipts, "start_date", "end_date"
    ).filter("start_date <= end_date")
    clamped_date = F.least(F.greatest("paid_on", "start_date"), "end_date")
    weekly_totals = receipts.groupBy(
        *SCHOOL_YEAR,
        week_index("end_date").alias("last_week"),
        week_index(clamped_date).alias("week_no"),
    ).agg(sum_money("received_amount").alias("amount"))
    amounts_by_week = F.map_from_entries(F.collect_list(F.struct("week_no", "amount")))
    cumulative_window = Window.partitionBy(*SCHOOL_YEAR).orderBy("week_no")
    weeks = (
        weekly_totals.groupBy(*SCHOOL_YEAR)
        .agg(F.max("last_week").alias("last_week"), amounts_by_week.alias("amounts"))
        .withColumn("week_no", F.explode(F.sequence(F.lit(0), "last_week")))
        .withColumn(
            "week_amount", zero_if_null(F.try_element_at("amounts", F.col("week_no")))
        )
        .withColumn(
            "cumulative_amount",
            F.sum("week_amount").over(cumulative_window).cast(MONEY_TYPE),
        )
    )

    year_index = F.array_position(
        F.lit(records.years.ids()).cast("array<bigint>"), F.col(YEAR)
    )
    previous_year_window = (
        Window.partitionBy("school_id", "week_no")
        .orderBy(year_index)
        .rangeBetween(-1, -1)
    )
    previous_cumulative = (
        F.max("cumulative_amount")
        .over(previous_year_window)
        .alias("previous_cumulative")
    )
    return weeks.select(
        *SCHOOL_YEAR, "week_no", "week_amount", "cumulative_amount", previous_cumulative
    )


def approx_receipt_quantiles(
    spark: SparkSession, input_dir: str, *, accuracy: int = 1000
) -> DataFrame:
    """Return the approximate p50, p90 and p99 receipt amounts for each year, per school and for all schools.

    Each quantile is an actual receipt amount, with a relative rank error of at most ``1 / accuracy``.
    """
    receipts = Records(spark, input_dir).receipts.filter(F.isnotnull("received_amount"))
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles_df = receipts.groupingSets(
        [[YEAR, "school_id"], [YEAR]], YEAR, "school_id"
    ).agg(
        F.count("*").alias("n_receipts"),
        F.percentile_approx(
            "received_amount", list(quantiles.values()), accuracy
        ).alias("found"),
    )
    return quantiles_df.withColumns(
        {name: F.col("found")[index] for index, name in enumerate(quantiles)}
    ).drop("found")
