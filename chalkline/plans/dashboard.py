"""Precomputed dashboard metrics for every combination of the class, payment status and month filters.

Each source is first aggregated per student and month. The sources are unioned rather than joined, to avoid
fan-out. A student has one class and status per year, so even distinct student counts are additive across
those two dimensions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chalkline.functions.dates import month_start
from chalkline.functions.fees import status_group
from chalkline.functions.numbers import sum_money, zero_if_null
from chalkline.operators.day_sets import (
    BLOCK_COLUMN,
    mask_union,
    mask_intersection,
    mask_between,
    first_day,
    last_day,
    merge_day_masks,
    mask_difference,
)
from chalkline.operators.screening import filter_by_values
from chalkline.operators.stacking import union_tables
from chalkline.records import Records
from chalkline.records.keys import SCHOOL_YEAR, STUDENT_YEAR, YEAR
from chalkline.records.marks import CHRONIC_ABSENCE_THRESHOLD
from chalkline.reports.reconciliation import compare_ledgers
from chalkline.session import compute_task_count
from chalkline.sinks.tables import TableSpec
from chalkline.sinks.warehouse import TableLoad
from chalkline.storage import set_down

ALL, UNKNOWN = "All", "Unknown"

DASHBOARD = TableSpec(
    "dashboard",
    key=[*SCHOOL_YEAR, "class_label", "status_group", "month"],
    partition_by=YEAR,
)

# Target number of fact and ledger rows per task when sorting by student.
ROWS_PER_TASK = 750_000

# Metrics set to 0 for each value of the attendance filter.
_HIDDEN_METRICS_BY_STATUS = {
    "present": ("n_absent", "n_absentees", "n_chronic"),
    "absent": ("n_present",),
}

# Filter predicate for each of the dashboard's student lists.
_STUDENT_LIST_FILTERS = {
    "absentees": "n_absent > 0",
    "chronic_absentees": "is_chronic",
    "mismatches": "n_mismatched > 0",
}


def _month_label(day: str) -> Column:
    return F.coalesce(F.date_format(day, "yyyy-MM"), F.lit(UNKNOWN)).alias("month")


def _explode_with_all(dimension: str) -> Column:
    return F.explode(F.array_distinct(F.array(dimension, F.lit(ALL))))


def _monthly_attendance(grids: DataFrame, registers: DataFrame) -> DataFrame:
    """Count each student's days present and absent per month with data. Grids override registers on days they list."""
    mask_cols = [
        "listed",
        "present",
        "absent",
        "marked",
        "marked_present",
        "marked_absent",
    ]
    sources = {
        "grids": grids.select(
            *STUDENT_YEAR, BLOCK_COLUMN, "listed", "present", "absent"
        ),
        "registers": registers.withColumnsRenamed(
            {"present": "marked_present", "absent": "marked_absent"}
        ),
    }
    merged_df = merge_day_masks(
        union_tables("source", sources).fillna(0, mask_cols), STUDENT_YEAR, mask_cols
    )
    recorded_mask = mask_union("listed", "marked")
    month_mask = mask_between("month_start", F.last_day("month_start"))
    months = F.sequence(
        month_start(first_day(recorded_mask)),
        last_day(recorded_mask),
        F.expr("INTERVAL 1 MONTH"),
    )

    def count_days(status: str) -> Column:
        status_mask = mask_union(status, mask_difference(f"marked_{status}", "listed"))
        return F.bit_count(mask_intersection(status_mask, month_mask)).alias(
            f"n_{status}"
        )

    monthly_df = merged_df.withColumn("month_start", F.explode(months)).filter(
        mask_intersection(recorded_mask, month_mask) > 0
    )
    return monthly_df.select(
        *STUDENT_YEAR,
        _month_label("month_start"),
        count_days("present"),
        count_days("absent"),
    )


def compute_student_metrics(records: Records) -> DataFrame:
    """Compute each student's metrics per month and for ``All`` months, with the class and status from the ledger."""
    monthly_facts = {
        "receipts": records.portal_receipts.select(
            *STUDENT_YEAR, _month_label("paid_on"), "received_amount"
        ),
        "concessions": records.concessions.select(
            *STUDENT_YEAR, _month_label("granted_on"), "discount_given"
        ),
        "attendance": _monthly_attendance(
            records.grid_statuses, records.yearly_day_marks
        ),
    }
    billed_df = compare_ledgers(records.ledger, records.portal_collection).filter(
        "outcome != 'portal_only'"
    )
    ledger = records.classes.with_details(
        billed_df.drop("class_label"), "class_label"
    ).select(
        *STUDENT_YEAR,
        F.lit(ALL).alias("month"),
        "class_label",
        status_group("payment_status").alias("status_group"),
        "outcome",
        "total_fee_due",
    )
    facts = set_down(
        union_tables("source", monthly_facts)
        .drop("source")
        .unionByName(ledger, allowMissingColumns=True)
    )
    # Size tasks by row count: day bitmasks and compressed pages make byte estimates far too low.
    partitioned_df = facts.repartition(
        compute_task_count(facts.sparkSession, facts.count(), ROWS_PER_TASK),
        *STUDENT_YEAR,
    )
    student_window = Window.partitionBy(*STUDENT_YEAR)
    dimensions = ("class_label", "status_group")
    return (
        partitioned_df.withColumn("month", _explode_with_all("month"))
        .groupBy(*STUDENT_YEAR, "month")
        .agg(
            *(F.max(name).alias(name) for name in dimensions),
            F.count("outcome").alias("n_students"),
            F.count_if(F.col("outcome") == "mismatch").alias("n_mismatched"),
            sum_money("total_fee_due").alias("pending"),
            sum_money("received_amount").alias("collected"),
            sum_money("discount_given").alias("concessions"),
            *(
                zero_if_null(F.sum(name)).alias(name)
                for name in ("n_present", "n_absent")
            ),
        )
        .withColumns(
            {
                name: F.coalesce(F.max(name).over(student_window), F.lit(UNKNOWN))
                for name in dimensions
            }
        )
        .withColumn(
            "is_chronic",
            F.max("n_absent").over(student_window) > CHRONIC_ABSENCE_THRESHOLD,
        )
    )


def roll_up_metrics(student_metrics: DataFrame) -> DataFrame:
    """Aggregate the output of ``compute_student_metrics`` by month, class and status, with ``All`` totals for each."""
    was_absent = F.col("n_absent") > 0
    flags = {
        "n_absentees": was_absent.cast("int"),
        "n_chronic": (was_absent & F.col("is_chronic")).cast("int"),
    }
    measures = [
        *(F.sum(name).alias(name) for name in ("n_students", "n_mismatched")),
        *(
            sum_money(name).alias(name)
            for name in ("pending", "collected", "concessions")
        ),
        *(F.sum(name).alias(name) for name in ("n_present", "n_absent", *flags)),
    ]
    cube_df = student_metrics.withColumns(flags).groupBy(*DASHBOARD.key).agg(*measures)
    for name in ("class_label", "status_group"):
        cube_df = cube_df.withColumn(name, _explode_with_all(name))
    return cube_df.groupBy(*DASHBOARD.key).agg(*measures)


def refresh_dashboard(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    year: int | None = None,
    class_label: str | None = None,
    payment_status: str | None = None,
    month: str | None = None,
    attendance_status: str | None = None,
) -> DataFrame:
    """Reload ``dashboard`` with dues, collections, concessions, attendance and mismatches for all filter combinations.

    The full table is stored; filters apply only to the returned rows. ``payment_status`` is a status group such as
    ``Partially Paid`` and ``month`` has the form ``2026-09``; these and ``class_label`` also accept ``All`` or
    ``Unknown``. ``attendance_status`` is ``present`` or ``absent``, and sets the other status's metrics to 0.
    """
    hidden_metrics = (
        _HIDDEN_METRICS_BY_STATUS[attendance_status.lower()]
        if attendance_status
        else ()
    )
    with TableLoad(spark, output_dir, DASHBOARD) as load:
        published_df = load.publish(
            roll_up_metrics(
                compute_student_metrics(Records(spark, input_dir, strict=True))
            )
        )
    filtered_df = filter_by_values(
        published_df,
        academic_year_id=year,
        class_label=class_label,
        status_group=payment_status,
        month=month,
    )
    return filtered_df.withColumns(
        dict.fromkeys(hidden_metrics, F.lit(0).cast("bigint"))
    )


def dashboard_list(
    spark: SparkSession,
    input_dir: str,
    *,
    name: str,
    year: int | None = None,
    class_label: str | None = None,
) -> DataFrame:
    """Return the students in a dashboard drill-down list: ``absentees``, ``chronic_absentees`` or ``mismatches``."""
    metrics = filter_by_values(
        compute_student_metrics(Records(spark, input_dir, year=year)),
        month=ALL,
        class_label=class_label,
    )
    return metrics.filter(_STUDENT_LIST_FILTERS[name]).drop("month", "n_students")
