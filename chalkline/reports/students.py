"""Reports on student enrolment and its year-over-year changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chalkline.functions.numbers import sum_money, safe_divide
from chalkline.operators.day_sets import count_days
from chalkline.records import Records
from chalkline.records.keys import SCHOOL_YEAR, STUDENT, STUDENT_YEAR, YEAR
from chalkline.records.rosters import compute_adjacent_years

TRACKED_ATTRIBUTES = ("student_name", "mother_name", "father_name", "phone_no")


def class_strength(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the students in the ledger per class section, in total and by gender."""
    records = Records(spark, input_dir)
    counts = records.ledger.groupBy(*SCHOOL_YEAR, "class_no").agg(
        F.count("*").alias("strength"),
        F.count_if(F.upper("gender") == "MALE").alias("n_male"),
        F.count_if(F.upper("gender") == "FEMALE").alias("n_female"),
    )
    labelled_counts = records.classes.with_details(counts, "class_label")
    return labelled_counts.select(
        *SCHOOL_YEAR, "class_no", "class_label", "strength", "n_male", "n_female"
    )


def branches_with_many_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the branches with more than one class section, per school and year."""
    records = Records(spark, input_dir)
    return (
        records.enrolments.select(*SCHOOL_YEAR, "class_no")
        .join(records.classes.table, "class_no")
        .groupBy(*SCHOOL_YEAR, "branch_id")
        .agg(
            F.count_distinct("class_no").alias("n_classes"),
            F.count("*").alias("n_students"),
            F.max("grade_id").alias("top_grade_id"),
        )
        .filter("n_classes > 1")
    )


def leavers_and_joiners(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify students as left, new or continuing for each pair of adjacent years in a school."""
    is_continuing = F.col("own_next") == F.col("school_next")
    is_new = ~F.col("own_previous").eqNullSafe(F.col("school_previous"))
    outbound = F.struct(
        F.col(YEAR).alias("from_year_id"),
        F.col("school_next").alias("to_year_id"),
        F.when(is_continuing, "continuing").otherwise("left").alias("movement"),
    )
    inbound = F.struct(
        F.col("school_previous").alias("from_year_id"),
        F.col(YEAR).alias("to_year_id"),
        F.when(is_new, "new").alias("movement"),
    )
    movements = compute_adjacent_years(Records(spark, input_dir).roster_lines).select(
        *STUDENT, F.inline(F.array(outbound, inbound))
    )
    return movements.dropna().select(
        "school_id", "from_year_id", "to_year_id", "adm_no", "movement"
    )


def cohort_retention(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return yearly retention, promotion and grade repetition figures for each school's intake cohorts."""
    enrolments = Records(spark, input_dir).enrolments
    cohort_keys = ["school_id", "cohort_year_id"]
    student_window = Window.partitionBy(*STUDENT).orderBy(YEAR)
    grade_delta = F.col("grade_id") - F.lag("grade_id").over(student_window)
    cohort_counts = (
        enrolments.withColumns(
            {
                "cohort_year_id": F.min(YEAR).over(student_window),
                "grade_step": grade_delta,
            }
        )
        .groupBy(*cohort_keys, YEAR)
        .agg(
            F.count("*").alias("n_enrolled"),
            F.count_if(F.col("grade_step") > 0).alias("n_promoted"),
            F.count_if(F.col("grade_step") == 0).alias("n_repeating"),
        )
    )
    # The data is small from here on: at most one row per school, cohort year and academic year.
    counts_by_year = F.map_from_entries(
        F.collect_list(
            F.struct(YEAR, F.struct("n_enrolled", "n_promoted", "n_repeating"))
        )
    )
    dense_counts = (
        cohort_counts.withColumn(
            "school_years", F.collect_set(YEAR).over(Window.partitionBy("school_id"))
        )
        .groupBy(*cohort_keys, "school_years")
        .agg(
            counts_by_year.alias("counts"),
            F.min_by("n_enrolled", YEAR).alias("cohort_size"),
        )
        .withColumn(YEAR, F.explode("school_years"))
        .filter(F.col(YEAR) >= F.col("cohort_year_id"))
        .withColumn("counts", F.try_element_at("counts", F.col(YEAR)))
        .select(*cohort_keys, YEAR, "cohort_size", "counts.*")
        .fillna(0)
    )
    retention = safe_divide("n_enrolled", "cohort_size").alias("retention")
    return dense_counts.select(
        *cohort_keys,
        YEAR,
        "cohort_size",
        "n_enrolled",
        retention,
        "n_promoted",
        "n_repeating",
    )


def student_detail_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each student's name, parents and phone number, with effective year ranges."""
    attributes = F.struct(*TRACKED_ATTRIBUTES)
    student_window = Window.partitionBy(*STUDENT).orderBy(YEAR)
    has_changed = ~attributes.eqNullSafe(F.lag(attributes).over(student_window))
    return (
        Records(spark, input_dir)
        .enrolments.withColumns(
            {
                "changed": has_changed,
                "is_last": F.lead(YEAR).over(student_window).isNull(),
            }
        )
        .withColumn(
            "version_no", F.count_if("changed").over(student_window).cast("int")
        )
        .groupBy(*STUDENT, "version_no", *TRACKED_ATTRIBUTES)
        .agg(
            F.min(YEAR).alias("from_year_id"),
            F.max(YEAR).alias("to_year_id"),
            F.bool_or("is_last").alias("is_current"),
        )
        .select(
            *STUDENT,
            "version_no",
            "from_year_id",
            "to_year_id",
            "is_current",
            *TRACKED_ATTRIBUTES,
        )
    )


def student_overview(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one denormalised row per enrolment, with class, dues, receipts, online payments and attendance.

    Every source is pre-aggregated to one row per student and year, so the joins share the same partitioning.
    """
    records = Records(spark, input_dir)
    online_payments = records.years.by_day(
        records.transactions.filter("succeeded"), "txn_date"
    )
    summaries = [
        records.ledger.select(*STUDENT_YEAR, "payment_status", "total_fee_due"),
        records.receipts.groupBy(*STUDENT_YEAR).agg(
            F.count("*").alias("n_receipts"),
            sum_money("received_amount").alias("receipts_paid"),
            F.max("paid_on").alias("last_paid_on"),
        ),
        online_payments.groupBy(*STUDENT_YEAR).agg(
            sum_money("amount").alias("online_paid")
        ),
        records.yearly_day_marks.groupBy(*STUDENT_YEAR).agg(
            count_days("present").alias("n_present"),
            count_days("absent").alias("n_absent"),
        ),
    ]
    overview = records.enrolments.select(*STUDENT_YEAR, "student_name", "class_no")
    for summary in summaries:
        overview = overview.join(summary, STUDENT_YEAR, "left")
    return overview.fillna(
        0, ["n_receipts", "receipts_paid", "online_paid", "n_present", "n_absent"]
    )
