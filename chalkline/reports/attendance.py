"""School- and class-level attendance reports built from the daily registers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chalkline.functions.dates import date_range, month_start
from chalkline.functions.numbers import zero_if_null, safe_divide
from chalkline.functions.text import case_when
from chalkline.operators.day_sets import (
    BLOCK_COLUMN,
    to_day_block,
    mask_intersection,
    count_days,
    mask_before,
    first_day,
    last_day,
    merge_day_masks,
)
from chalkline.operators.joins import salted_join
from chalkline.operators.screening import filter_by_values
from chalkline.operators.stacking import aggregate_grouping_sets
from chalkline.records import Records
from chalkline.records.keys import SCHOOL_YEAR, STUDENT, STUDENT_YEAR
from chalkline.records.marks import (
    MARK_MASKS,
    MARKS,
    count_daily_marks,
    is_valid_student,
    pack_landed_days,
)
from chalkline.storage import checkpoint

# A day is unusual if it has at least this many absences and more than twice the baseline absence rate. The
# baseline covers the preceding BASELINE_DAYS and requires at least MIN_BASELINE_DAYS with marks.
MIN_UNUSUAL_ABSENCES = 5
BASELINE_DAYS, MIN_BASELINE_DAYS = 28, 5


def attendance_trend(
    spark: SparkSession,
    input_dir: str,
    *,
    year: int | None = None,
    class_no: int | None = None,
    month: date | None = None,
    mark: str | None = None,
) -> DataFrame:
    """Compute each school's mark counts and attendance rate by day, month and class. The rate uses only present and absent."""
    records = Records(spark, input_dir, year=year, month=month)
    marks = records.in_period(records.class_day_marks)
    if year is not None:
        marks = filter_by_values(
            records.years.by_block(marks, MARK_MASKS), academic_year_id=year
        )
    if mark is not None:
        cleared_masks = {
            name: F.expr("0L") for code, name in MARKS.items() if code != mark
        }
        marks = marks.withColumns({**cleared_masks, "marked": F.col(MARKS[mark])})
    daily = count_daily_marks(
        filter_by_values(marks, class_no=class_no), ["school_id", "class_no"]
    )
    counts = aggregate_grouping_sets(
        daily.withColumn("month_start", month_start("mark_date")),
        ["school_id"],
        {"day": ["mark_date"], "month": ["month_start"], "class": ["class_no"]},
        *(F.sum(name).alias(name) for name in ("n_marked", "n_present", "n_absent")),
    )
    period_start = F.coalesce("mark_date", "month_start").alias("period_start")
    rate = safe_divide("n_present", F.col("n_present") + F.col("n_absent")).alias(
        "attendance_rate"
    )
    return counts.select(
        "school_id",
        "grain",
        period_start,
        "class_no",
        "n_marked",
        "n_present",
        "n_absent",
        rate,
    )


def attendance_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize the ingested attendance data per school, including how many of its students appear in the ledger."""
    records = Records(spark, input_dir)
    # Grouping sets produce both the per-block and the per-student rows in a single scan.
    grouping_sets = {"block": [BLOCK_COLUMN], "student": ["adm_no"]}
    aggregates = (F.bit_or("days").alias("days"), F.sum("n_rows").alias("n_rows"))
    summaries = aggregate_grouping_sets(
        pack_landed_days(records.landed_marks, ["adm_no"]),
        ["school_id"],
        grouping_sets,
        *aggregates,
    )
    days, n_rows = (
        F.when(F.col("grain") == "block", F.col(name)) for name in ("days", "n_rows")
    )
    ledger_students = (
        records.fee_lines.select(*STUDENT)
        .distinct()
        .withColumn("in_ledger", F.lit(True))
    )
    return (
        summaries.join(ledger_students, STUDENT, "left")
        .groupBy("school_id")
        .agg(
            F.sum(n_rows).alias("n_rows"),
            zero_if_null(count_days(days)).alias("n_days"),
            F.min(first_day(days)).alias("first_day"),
            F.max(last_day(days)).alias("last_day"),
            F.count("adm_no").alias("n_students"),
            F.count_if(is_valid_student()).alias("n_valid"),
            F.count_if(is_valid_student() & F.col("in_ledger")).alias("n_in_ledger"),
        )
    )


def first_attendance_day(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each student's first and last marked date per year, and the number of school days before the first."""
    marks = Records(spark, input_dir).yearly_day_marks
    last_marked_date = F.max(last_day("marked"))
    date_ranges = marks.groupBy(*STUDENT_YEAR).agg(
        F.min(first_day("marked")).alias("first_day"),
        last_marked_date.alias("last_day"),
        case_when(
            (F.max(last_day(name)) == last_marked_date, mark)
            for mark, name in MARKS.items()
        ).alias("last_mark"),
    )
    earlier_blocks_window = (
        Window.partitionBy(*SCHOOL_YEAR)
        .orderBy(BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    calendar = merge_day_masks(marks, SCHOOL_YEAR, ["marked"])
    calendar = calendar.withColumn(
        "earlier", count_days("marked").over(earlier_blocks_window)
    )
    with_first_block = date_ranges.withColumn(BLOCK_COLUMN, to_day_block("first_day"))
    days_not_joined = zero_if_null("earlier") + F.bit_count(
        mask_intersection("marked", mask_before("first_day"))
    )
    joined = salted_join(
        with_first_block, calendar, [*SCHOOL_YEAR, BLOCK_COLUMN], ["adm_no"], "inner"
    )
    return joined.select(*date_ranges.columns, days_not_joined.alias("days_not_joined"))


def missing_registers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find days on which a school was open but a class submitted no register, with the expected mark count."""
    records = Records(spark, input_dir)
    marks = records.class_day_marks.filter(F.isnotnull("class_no"))
    registers = checkpoint(
        count_daily_marks(
            records.years.by_block(marks, MARK_MASKS), [*SCHOOL_YEAR, "class_no"]
        ).selectExpr(
            *SCHOOL_YEAR,
            "class_no",
            "mark_date",
            "n_marked AS n_expected",
            "n_present + n_absent > 0 AS was_open",
        )
    )
    next_register_date = F.lead("mark_date").over(
        Window.partitionBy(*SCHOOL_YEAR, "class_no").orderBy("mark_date")
    )
    gap_days = (
        registers.withColumn("next_day", next_register_date)
        .withColumnRenamed("mark_date", "previous_day")
        .withColumn(
            "mark_date",
            F.explode(
                date_range(F.date_add("previous_day", 1), F.date_sub("next_day", 1))
            ),
        )
    )
    open_days = registers.filter("was_open").select("school_id", "mark_date").distinct()
    missing = gap_days.join(open_days, ["school_id", "mark_date"], "left_semi")
    return missing.select(
        "school_id", "class_no", "mark_date", "previous_day", "n_expected"
    )


def unusual_absence_days(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each school's daily absence rate to a trailing four-week baseline, flagging days at over twice that rate."""
    daily = (
        count_daily_marks(Records(spark, input_dir).day_marks, ["school_id"])
        .selectExpr(
            "school_id", "mark_date", "n_present + n_absent AS n_marked", "n_absent"
        )
        .filter("n_marked > 0")
    )
    baseline_window = (
        Window.partitionBy("school_id")
        .orderBy(F.unix_date("mark_date"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    has_baseline = F.count("*").over(baseline_window) >= MIN_BASELINE_DAYS
    baseline_absent, baseline_marked = (
        F.sum(name).over(baseline_window).cast("decimal(19)")
        for name in ("n_absent", "n_marked")
    )
    # Cross-multiply so that rounding cannot flag a rate of exactly twice the baseline.
    exceeds_twice_baseline = (
        F.col("n_absent") * baseline_marked > 2 * F.col("n_marked") * baseline_absent
    )
    return daily.withColumns(
        {
            "absence_rate": safe_divide("n_absent", "n_marked"),
            "baseline_rate": F.when(
                has_baseline, safe_divide(baseline_absent, baseline_marked)
            ),
            "is_unusual": has_baseline
            & (F.col("n_absent") >= MIN_UNUSUAL_ABSENCES)
            & exceeds_twice_baseline,
        }
    )
