"""Fee collection and enrolment forecasts for each school."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chalkline.functions.classes import GRADE_NAMES
from chalkline.functions.numbers import MONEY_TYPE, sum_money, safe_divide
from chalkline.records import Records
from chalkline.records.keys import SCHOOL_YEAR, YEAR
from chalkline.records.rosters import compute_adjacent_years
from chalkline.sinks.warehouse import Warehouse
from chalkline.storage import checkpoint

PERIOD_DAYS = 30

# Candidate exponents for enrolment growth, from 1 (collections scale proportionally) down to 0 (no effect).
GROWTH_WEIGHTS = [tenths / 10 for tenths in range(10, -1, -1)]

_NUM_GRADES = len(GRADE_NAMES)


def _compute_forecasts(
    history: DataFrame, year_id: int | None, weights: Sequence[float]
) -> DataFrame:
    """Compute a year's ``forecasts`` (one per weight), ``actual_amount`` and ``baseline`` by school and period."""
    is_target = F.col(YEAR) == year_id
    target_student_count = F.max(F.when(is_target, F.col("students"))).over(
        Window.partitionBy("school_id")
    )
    prior_amount = F.when(F.col(YEAR) < year_id, F.col("amount").cast("double"))
    scaled_means = (
        F.avg((prior_amount * F.pow("growth", weight)).cast(MONEY_TYPE))
        for weight in weights
    )
    return (
        history.withColumn(
            "growth",
            F.coalesce(safe_divide(target_student_count, "students"), F.lit(1.0)),
        )
        .select("*", F.posexplode("amounts").alias("period_no", "amount"))
        .groupBy("school_id", "period_no")
        .agg(
            F.array(*(F.greatest(mean, F.lit(0)) for mean in scaled_means)).alias(
                "forecasts"
            ),
            sum_money(F.when(is_target, F.col("amount"))).alias("actual_amount"),
            F.avg(prior_amount).alias("baseline"),
        )
        .filter(F.isnotnull("baseline"))
    )


def _select_growth_weight(history: DataFrame, year_id: int | None) -> float:
    """Return the growth weight with the lowest backtest error on a closed year. Ties go to the largest weight."""
    backtest_df = _compute_forecasts(history, year_id, GROWTH_WEIGHTS).select(
        "actual_amount", F.posexplode("forecasts")
    )
    errors = (
        backtest_df.groupBy("pos")
        .agg(F.sum(F.abs(F.col("col") - F.col("actual_amount"))))
        .collect()
    )
    return GROWTH_WEIGHTS[
        min(((error, index) for index, error in errors), default=(0, 0))[1]
    ]


def forecast_collections(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    running_year: str = "2026-27",
    periods: int = 6,
) -> DataFrame:
    """Forecast each school's collections for the first 30-day periods of the running year.

    The forecast for a period is the mean of the prior years' amounts, each scaled by the school's enrolment growth
    since that year raised to an exponent. The exponent is tuned across all schools on the last closed year. It is
    written to the run report, along with the errors of the forecast and of the unscaled baseline.
    """
    records = Records(spark, input_dir)
    running_year_id = records.years.id_of(running_year)
    period_no = F.greatest(
        F.floor(F.datediff("paid_on", "start_date") / PERIOD_DAYS), F.lit(0)
    )
    period_totals = (
        sum_money(F.when(period_no == period, F.col("received_amount")))
        for period in range(periods)
    )
    collections_df = (
        records.years.with_details(records.receipts, "start_date")
        .groupBy(*SCHOOL_YEAR)
        .agg(F.array(*period_totals).alias("amounts"))
    )
    student_counts = records.roster_lines.groupBy(*SCHOOL_YEAR).agg(
        F.count_distinct("adm_no").alias("students")
    )
    history = checkpoint(collections_df.join(student_counts, SCHOOL_YEAR, "full"))
    closed_year_ids = [
        year_id
        for year_id in records.years.ids()
        if running_year_id is not None and year_id < running_year_id
    ]
    weight = _select_growth_weight(history, max(closed_year_ids, default=None))

    forecast = _compute_forecasts(history, running_year_id, [weight]).selectExpr(
        "school_id",
        "period_no",
        "double(forecasts[0]) AS forecast_amount",
        "actual_amount",
        "baseline",
    )
    errors = forecast.agg(
        F.sum(F.abs(F.col("forecast_amount") - F.col("actual_amount"))).alias(
            "forecast_error"
        ),
        F.sum(F.abs(F.col("baseline") - F.col("actual_amount"))).alias(
            "baseline_error"
        ),
    )
    Warehouse(spark, output_dir).report(
        "collections_forecast", growth_weight=weight, **errors.first().asDict()
    )
    return forecast.drop("baseline")


def estimate_grade_transitions(enrolments: DataFrame) -> DataFrame:
    """Estimate a linear grade transition model for each school, stored in one row of bounded size.

    ``flows`` holds the transitions into each grade, weighted by the share of the source grade that moves there or,
    for source grade 0, by the mean yearly intake. ``heads`` holds the latest year's headcount by grade.
    """
    valid_df = enrolments.filter(F.col("grade_id").between(1, _NUM_GRADES))
    grade = F.col("own_grade").cast("int")
    next_grade = F.when(
        F.col("own_next") == F.col("school_next"), F.col("own_next_grade").cast("int")
    )
    is_intake = ~F.col("own_previous").eqNullSafe(F.col("school_previous"))
    transition_counts = (
        compute_adjacent_years(valid_df)
        .groupBy("school_id", grade.alias("grade"), next_grade.alias("moves_to"))
        .agg(
            F.count("school_next").alias("movers"),
            F.count_if(is_intake).alias("intake"),
            F.count_if(F.isnull("school_next")).alias("heads"),
            F.collect_set("school_next").alias("later_years"),
        )
    )
    later_years = F.flatten(
        F.collect_list("later_years").over(Window.partitionBy("school_id"))
    )
    num_year_pairs = F.size(F.array_distinct(later_years))
    transition_rate = safe_divide(
        "movers", F.sum("movers").over(Window.partitionBy("school_id", "grade"))
    )

    def build_flow(source: Column, target: str, weight: Column) -> Column:
        return F.struct(
            source.alias("source"),
            F.col(target).alias("target"),
            weight.alias("weight"),
        )

    flows = F.array(
        build_flow(F.col("grade"), "moves_to", F.col("share")),
        build_flow(F.lit(0), "grade", safe_divide("intake", "pairs")),
    )
    headcounts = (
        F.sum(F.when(F.col("grade") == grade_id, F.col("heads")).otherwise(0.0))
        for grade_id in GRADE_NAMES
    )
    return (
        transition_counts.withColumn("pairs", num_year_pairs)
        .filter("pairs > 0")
        .withColumn("share", transition_rate)
        .groupBy("school_id")
        .agg(
            F.sort_array(F.flatten(F.collect_list(flows))).alias("flows"),
            F.array(*headcounts).alias("heads"),
        )
    )


def _project_next_year(headcounts: Column) -> Column:
    def sum_inflows(grade: Column) -> Column:
        def add_flow(acc: Column, flow: Column) -> Column:
            return acc + flow.weight * F.when(flow.source == 0, 1.0).otherwise(
                F.get(headcounts, flow.source - 1)
            )

        return F.aggregate(
            F.filter("flows", lambda flow: flow.target == grade), F.lit(0.0), add_flow
        )

    return F.transform(F.sequence(F.lit(1), F.lit(_NUM_GRADES)), sum_inflows)


def project_enrolment(
    spark: SparkSession, input_dir: str, *, years_ahead: int = 5
) -> DataFrame:
    """Project each school's enrolment by grade from its historical promotion rates and mean intake."""
    yearly_headcounts = F.aggregate(
        F.array_repeat(F.lit(0), years_ahead),
        F.array("heads"),
        lambda acc, _: F.array_append(acc, _project_next_year(F.element_at(acc, -1))),
    )
    return (
        estimate_grade_transitions(Records(spark, input_dir).enrolments)
        .select(
            "school_id", F.posexplode(yearly_headcounts).alias("years_ahead", "heads")
        )
        .filter("years_ahead > 0")
        .select(
            "school_id",
            "years_ahead",
            F.posexplode("heads").alias("grade_id", "expected_students"),
        )
        .withColumn("grade_id", F.col("grade_id") + 1)
    )
