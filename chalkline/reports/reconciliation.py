"""Reconciliation reports across rosters, fee sheets, the portal, receipts and the payment gateway."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.numbers import MONEY_TYPE, sum_money, zero_if_null
from chalkline.functions.text import name_key
from chalkline.operators.integrity import find_rule_violations
from chalkline.operators.joins import flag_matches, adaptive_skew_join, anti_join
from chalkline.operators.screening import filter_by_values
from chalkline.operators.survivors import deduplicate_by_order
from chalkline.records import Records
from chalkline.records.keys import RECEIPT, SCHOOL_YEAR, STUDENT_YEAR
from chalkline.records.portal import TABLE_ORDER

# Maps each difference column to its (ledger column, portal report column) pair.
_COMPARED_AMOUNTS = {
    "fees_diff": ("total_fees", "total_fees"),
    "paid_diff": ("total_fee_paid", "total_fee_paid"),
    "concession_diff": ("discount_concession", "discount_concession"),
    "due_diff": ("total_fee_due", "total_due"),
}


def compare_ledgers(ledger: DataFrame, portal_collection: DataFrame) -> DataFrame:
    """Full outer join the ledger to the portal report, adding an ``outcome`` and ledger-minus-portal differences."""
    sheet_cols, portal_cols = zip(*_COMPARED_AMOUNTS.values())
    sheet = ledger.withColumn("sheet", F.struct(*sheet_cols))
    deduplicated = deduplicate_by_order(
        portal_collection.filter(F.isnotnull("adm_no")), STUDENT_YEAR, TABLE_ORDER
    )
    portal = deduplicated.select(*STUDENT_YEAR, F.struct(*portal_cols).alias("portal"))

    differences = {
        name: (F.col("sheet")[sheet_col] - F.col("portal")[portal_col]).cast(MONEY_TYPE)
        for name, (sheet_col, portal_col) in _COMPARED_AMOUNTS.items()
    }
    outcome = (
        F.when(F.isnull("portal"), "sheet_only")
        .when(F.isnull("sheet"), "portal_only")
        .when(F.greatest(*map(F.abs, differences)) == 0, "match")
        .otherwise("mismatch")
    )
    compared = sheet.join(portal, STUDENT_YEAR, "full").withColumns(differences)
    return compared.withColumn("outcome", outcome).drop("sheet", "portal")


def reconcile_ledgers(
    spark: SparkSession,
    input_dir: str,
    *,
    year: int | None = None,
    class_no: int | None = None,
) -> DataFrame:
    """Return the office's fee sheet amounts minus the portal's, for each student and year in either source.

    ``class_no`` filters on the student's ledger row, falling back to their enrolment if they have no ledger row.
    """
    records = Records(spark, input_dir, year=year)
    compared = compare_ledgers(records.ledger, records.portal_collection)
    if class_no is not None:
        compared = flag_matches(
            compared,
            filter_by_values(records.enrolments, class_no=class_no),
            STUDENT_YEAR,
            "enrolled",
        )
        is_portal_only = F.col("outcome") == "portal_only"
        compared = compared.filter(
            (F.col("class_no") == class_no) | (is_portal_only & F.col("enrolled"))
        )
    return compared.select(*STUDENT_YEAR, "outcome", *_COMPARED_AMOUNTS)


def reconcile_online_payments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile each online payment's legs with its receipt and gateway amounts, and flag late postings."""
    records = Records(spark, input_dir)
    payment_keys = ["school_id", "payment_id"]
    portal = (
        records.payment_legs.filter(F.isnotnull("payment_id"))
        .groupBy(*payment_keys)
        .agg(
            F.count("*").alias("n_legs"),
            F.sum("term_amount").cast(MONEY_TYPE).alias("legs_amount"),
            F.max("received_amount").alias("receipt_amount"),
            F.bool_or(F.col("created") != F.col("date_added")).alias("posted_late"),
        )
    )
    gateway = records.transactions.filter("succeeded").select(
        "school_id",
        F.col("txn_id").alias("payment_id"),
        F.col("amount").alias("gateway_amount"),
        "succeeded",
    )
    outcome = (
        F.when(F.isnull("n_legs"), "gateway_only")
        .when(F.isnull("succeeded"), "portal_only")
        .when(
            F.expr("legs_amount = receipt_amount AND receipt_amount = gateway_amount"),
            "match",
        )
        .otherwise("mismatch")
    )
    return portal.join(gateway, payment_keys, "full").select(
        *payment_keys,
        zero_if_null("n_legs").alias("n_legs"),
        "legs_amount",
        "receipt_amount",
        "gateway_amount",
        outcome.alias("outcome"),
        F.col("posted_late").eqNullSafe(True).alias("posted_late"),
    )


def reconcile_receipts_to_ledger(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile each student's receipt total with the paid amount in the ledger."""
    records = Records(spark, input_dir)
    ledger = records.ledger.select(
        *STUDENT_YEAR, F.col("total_fee_paid").alias("ledger_paid")
    )
    receipts = (
        records.receipts.filter(F.isnotnull("adm_no"))
        .groupBy(*STUDENT_YEAR)
        .agg(
            F.count("*").alias("n_receipts"),
            sum_money("received_amount").alias("receipts_paid"),
        )
    )
    difference = F.col("paid_diff")
    outcome = (
        F.when(difference == 0, "match")
        .when(difference < 0, "ledger_behind")
        .when(difference > 0, "receipts_missing")
        .otherwise("no_ledger_row")
    )
    return (
        ledger.join(receipts, STUDENT_YEAR, "full")
        .fillna(0, ["n_receipts", "receipts_paid"])
        .withColumn(
            "paid_diff",
            (F.col("ledger_paid") - F.col("receipts_paid")).cast(MONEY_TYPE),
        )
        .withColumn("outcome", outcome)
    )


def reconcile_concessions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile ledger concessions with those granted in the portal, in both directions."""
    records = Records(spark, input_dir)
    ledger = records.ledger.selectExpr(
        *STUDENT_YEAR, "concession_type", "discount_concession AS ledger_concession"
    )
    portal = records.concessions.groupBy(*STUDENT_YEAR).agg(
        F.count("*").alias("n_granted"), sum_money("discount_given").alias("granted")
    )
    outcome = (
        F.when(F.isnull("ledger_concession"), "no_ledger_row")
        .when(F.col("concession_diff") == 0, "match")
        .when(F.col("n_granted") == 0, "not_granted")
        .otherwise("mismatch")
    )
    return (
        ledger.join(portal, STUDENT_YEAR, "full")
        .fillna(0, ["n_granted", "granted"])
        .filter("ledger_concession != 0 OR n_granted > 0")
        .withColumn(
            "concession_diff",
            (F.col("ledger_concession") - F.col("granted")).cast(MONEY_TYPE),
        )
        .withColumn("outcome", outcome)
    )


def reconcile_roster_to_ledger(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find students who are enrolled but not billed, billed but not enrolled, or billed under another class or name.

    Returns one row per finding. A class or name that is null on only one side counts as a mismatch.
    """
    records = Records(spark, input_dir)
    attributes = F.struct("student_name", "class_no")
    roster = records.enrolments.select(*STUDENT_YEAR, attributes.alias("roster"))
    ledger = records.ledger.select(*STUDENT_YEAR, attributes.alias("ledger"))
    is_matched = F.isnotnull("roster") & F.isnotnull("ledger")
    violation_conditions = {
        "not_billed": F.isnull("ledger"),
        "not_enrolled": F.isnull("roster"),
        "other_class": is_matched
        & ~F.col("roster.class_no").eqNullSafe(F.col("ledger.class_no")),
        "other_name": is_matched
        & ~name_key("roster.student_name").eqNullSafe(name_key("ledger.student_name")),
    }
    rules = [
        (condition, {"finding": finding})
        for finding, condition in violation_conditions.items()
    ]
    findings = find_rule_violations(
        roster.join(ledger, STUDENT_YEAR, "full"),
        [*STUDENT_YEAR, "roster", "ledger"],
        rules,
    )
    return findings.selectExpr(
        *STUDENT_YEAR,
        "finding",
        "roster.student_name AS roster_name",
        "roster.class_no AS roster_class_no",
        "ledger.student_name AS ledger_name",
        "ledger.class_no AS ledger_class_no",
    )


def assign_unkeyed_receipts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return receipts with a blank or unknown admission number, suggesting one if exactly one enrolment matches by name."""
    records = Records(spark, input_dir)
    join_keys = [*SCHOOL_YEAR, "name"]
    candidates = (
        records.enrolments.withColumn("name", name_key("student_name"))
        .groupBy(*join_keys)
        .agg(F.count("*").alias("n_candidates"), F.min("adm_no").alias("candidate"))
    )
    unmatched_receipts = anti_join(records.receipts, records.roster_lines, STUDENT_YEAR)
    return adaptive_skew_join(
        unmatched_receipts.withColumn("name", name_key("student_name")),
        candidates,
        join_keys,
    ).select(
        *RECEIPT,
        "adm_no",
        "received_amount",
        zero_if_null("n_candidates").alias("n_candidates"),
        F.when(F.col("n_candidates") == 1, F.col("candidate")).alias(
            "suggested_adm_no"
        ),
    )
