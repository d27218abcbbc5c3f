"""Early warning models for student non-return, unpaid dues and chronic absence."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.numbers import sum_money, zero_if_null, safe_divide
from chalkline.models.risk_model import roc_auc, train_risk_model
from chalkline.operators.day_sets import (
    mask_union,
    mask_intersection,
    count_days,
    mask_before,
)
from chalkline.operators.joins import salted_join
from chalkline.records import Records
from chalkline.records.keys import SCHOOL_YEAR, STUDENT, STUDENT_YEAR, YEAR
from chalkline.records.marks import CHRONIC_ABSENCE_THRESHOLD
from chalkline.session import ConcurrentActions
from chalkline.sinks.warehouse import Warehouse
from chalkline.storage import checkpoint


def _clipped_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """A ratio held between 0 and 1, so that a phone number in a money cell cannot swamp a model."""
    return F.least(
        F.greatest(zero_if_null(safe_divide(numerator, denominator)), F.lit(0.0)),
        F.lit(1.0),
    )


def _log_scale(amount: Column | str) -> Column:
    return F.log1p(F.greatest(amount, F.lit(0)))


def _with_features(
    df: DataFrame, passthrough_cols: list[str], features: Mapping[str, Column]
) -> DataFrame:
    """Compute numeric features with nulls as 0, and checkpoint them for reuse across training iterations."""
    feature_cols = (
        zero_if_null(value.cast("double")).alias(name)
        for name, value in features.items()
    )
    return checkpoint(df.select(*passthrough_cols, *feature_cols))


def _train_and_score(
    warehouse: Warehouse,
    model_name: str,
    df: DataFrame,
    features: list[str],
    label_col: str,
    year_ids: list[int | None],
) -> DataFrame:
    """Train on the first of ``year_ids``, return the second year's rows with ``risk`` added, and report the AUC."""
    training_df, scoring_df = (
        df.filter(F.col(YEAR) == year_id) for year_id in year_ids
    )
    model = train_risk_model(
        training_df, features, label_col, warehouse.root / f"models/{model_name}.json"
    )
    scored_df = scoring_df.withColumn("risk", model.risk())
    warehouse.report(
        model_name,
        roc_auc=roc_auc(scored_df, label_col),
        training_share=model.training_share,
    )
    return scored_df


def predict_non_return(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    training_year: str = "2024-25",
    scoring_year: str = "2025-26",
) -> DataFrame:
    """Predict each student's probability of not returning after ``scoring_year``, training on ``training_year``.

    Students in their school's highest grade are excluded because they leave regardless. Features use only the
    student's payments in the same year; the following year supplies only the ``did_leave`` label.
    """
    records = Records(spark, input_dir)
    year_ids = [records.years.id_of(training_year), records.years.id_of(scoring_year)]
    enrolments = records.enrolments.select(*STUDENT_YEAR, "grade_id").filter(
        F.col(YEAR).isin(year_ids)
    )
    top_grades = enrolments.groupBy(*SCHOOL_YEAR).agg(
        F.max("grade_id").alias("top_grade")
    )
    returning_students = records.years.shift(
        records.roster_lines.select(*STUDENT_YEAR), -1
    ).distinct()
    receipt_totals = records.receipts.groupBy(*STUDENT_YEAR).agg(
        F.count("*").alias("n_receipts"), F.sum("received_amount").alias("received")
    )
    labelled_df = (
        salted_join(enrolments, top_grades, SCHOOL_YEAR, ["adm_no"], "inner")
        .filter("grade_id < top_grade")
        .join(
            returning_students.withColumn("returns", F.lit(True)), STUDENT_YEAR, "left"
        )
        .join(records.ledger, STUDENT_YEAR, "left")
        .join(receipt_totals, STUDENT_YEAR, "left")
        .withColumn("did_leave", F.isnull("returns"))
    )
    features = {
        "due_size": _log_scale("total_fee_due"),
        "due_share": _clipped_ratio("total_fee_due", "total_fees"),
        "received_share": _clipped_ratio("received", "total_fees"),
        "receipt_count": _log_scale("n_receipts"),
        "is_exempted": F.col("exempted") > 0,
    }
    labelled_df = _with_features(labelled_df, [*STUDENT_YEAR, "did_leave"], features)
    scored_df = _train_and_score(
        Warehouse(spark, output_dir),
        "non_return",
        labelled_df,
        list(features),
        "did_leave",
        year_ids,
    )
    return scored_df.select(*STUDENT, "risk", "did_leave")


def predict_unpaid_dues(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    training_year: str = "2024-25",
    scoring_year: str = "2025-26",
    early_days: int = 120,
) -> DataFrame:
    """Predict which students will end the year with dues, using class fees and the first ``early_days`` of receipts."""
    records = Records(spark, input_dir)
    year_ids = [records.years.id_of(training_year), records.years.id_of(scoring_year)]
    days_since_start = F.datediff("paid_on", "start_date")
    early_payments = (
        records.years.with_details(records.receipts, "start_date")
        .filter(days_since_start < early_days)
        .groupBy(*STUDENT_YEAR)
        .agg(
            sum_money("received_amount").alias("early_paid"),
            F.count("*").alias("n_receipts"),
            F.min(days_since_start).alias("first_paid_after"),
        )
    )
    non_exempt_df = records.ledger.filter(
        (F.col("exempted") == 0) & F.col(YEAR).isin(year_ids)
    )
    labelled_df = (
        non_exempt_df.select(
            *STUDENT_YEAR, "class_no", (F.col("total_fee_due") > 0).alias("has_dues")
        )
        .transform(records.classes.with_details, "total_fees")
        .join(early_payments, STUDENT_YEAR, "left")
        .fillna(0, ["early_paid"])
    )
    features = {
        "paid_size": _log_scale("early_paid"),
        "paid_share": _clipped_ratio("early_paid", "total_fees"),
        "receipt_count": _log_scale("n_receipts"),
        "waited_share": _clipped_ratio(
            F.coalesce("first_paid_after", F.lit(early_days)), F.lit(early_days)
        ),
    }
    labelled_df = _with_features(
        labelled_df, [*STUDENT_YEAR, "early_paid", "has_dues"], features
    )
    scored_df = _train_and_score(
        Warehouse(spark, output_dir),
        "unpaid_dues",
        labelled_df,
        list(features),
        "has_dues",
        year_ids,
    )
    return scored_df.select(*STUDENT, "early_paid", "risk", "has_dues")


def predict_chronic_absence(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    early_days: int = 60,
    folds: int = 3,
) -> DataFrame:
    """Predict chronic absence from attendance in the first ``early_days`` of the year.

    Scores are out-of-fold: students are hashed into ``folds``, and each fold is scored by a model trained on the rest.
    """
    records = Records(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    early_mask = mask_before(F.date_add("start_date", early_days))
    labelled_df = (
        records.years.with_details(records.yearly_day_marks, "start_date")
        .groupBy(*STUDENT_YEAR)
        .agg(
            count_days(
                mask_intersection(early_mask, mask_union("absent", "present"))
            ).alias("early_marks"),
            count_days(mask_intersection(early_mask, "absent")).alias("early_absences"),
            (count_days("absent") > CHRONIC_ABSENCE_THRESHOLD).alias("is_chronic"),
        )
        .filter("early_marks > 0")
        .withColumn("fold", F.pmod(F.hash(*STUDENT), F.lit(folds)))
    )
    features = {
        "absence_count": _log_scale("early_absences"),
        "absence_share": _clipped_ratio("early_absences", "early_marks"),
    }
    labelled_df = _with_features(
        labelled_df, [*STUDENT_YEAR, "early_absences", "is_chronic", "fold"], features
    )

    def build_fold_risk(fold: int) -> Column:
        model_path = warehouse.root / f"models/chronic_absence_fold_{fold}.json"
        return train_risk_model(
            labelled_df.filter(F.col("fold") != fold),
            list(features),
            "is_chronic",
            model_path,
        ).risk()

    with ConcurrentActions(spark) as executor:
        futures = [executor.start(build_fold_risk, fold) for fold in range(folds)]
    scored_df = labelled_df.withColumn(
        "risk", F.get(F.array(*(future.result() for future in futures)), "fold")
    )
    warehouse.report("chronic_absence", roc_auc=roc_auc(scored_df, "is_chronic"))
    return scored_df.select(*STUDENT_YEAR, "early_absences", "risk", "is_chronic")
