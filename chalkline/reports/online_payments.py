"""Reports on payment gateway transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chalkline.functions.dates import to_local_epoch_seconds, month_start
from chalkline.functions.numbers import sum_money, zero_if_null, safe_divide
from chalkline.operators.ordering import running_min, with_running_aggregates
from chalkline.records import Records
from chalkline.records.gateway import SPLIT_TOTAL, parse_settlement
from chalkline.records.keys import STUDENT, TRANSACTION


def gateway_outcomes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate transactions by bank, channel and outcome, with each outcome's share of attempts."""
    channel_keys = ["bank_name", "discriminator"]
    outcomes = (
        Records(spark, input_dir)
        .transactions.groupBy(*channel_keys, "description")
        .agg(
            F.count("*").alias("n_transactions"),
            sum_money("amount").alias("total_amount"),
        )
    )
    total_attempts = F.sum("n_transactions").over(Window.partitionBy(*channel_keys))
    return outcomes.withColumn(
        "outcome_share", safe_divide("n_transactions", total_attempts)
    )


def gateway_settlements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return gross, net and unsettled amounts, gateway charges and settlement lag per school and month."""
    payments = parse_settlement(
        Records(spark, input_dir).transactions.filter("succeeded")
    )
    is_unsettled = F.isnull("settlement_date")
    lag_days = F.datediff("settlement_date", "txn_date")
    return payments.groupBy(
        "school_id", month_start("txn_date").alias("month_start")
    ).agg(
        F.count("*").alias("n_transactions"),
        sum_money("amount").alias("gross_amount"),
        sum_money("total_chargeable").alias("charges"),
        sum_money("net_amount_to_be_paid").alias("net_amount"),
        F.count_if(is_unsettled).alias("n_unsettled"),
        sum_money(F.when(is_unsettled, F.col("amount"))).alias("unsettled_amount"),
        F.avg(lag_days).alias("avg_lag_days"),
        F.max(lag_days).alias("max_lag_days"),
    )


def gateway_account_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return daily online payment totals per school bank account, with split payments broken into their legs.

    Legs are deduplicated across exports and counted only if the overall transaction succeeded. Any amount left
    unallocated, because legs are missing or unparseable, is reported under a null ``account_name``.
    """
    records = Records(spark, input_dir)
    legs = (
        records.gateway_entries.filter(
            F.col("succeeded") & (F.col("product") != SPLIT_TOTAL)
        )
        .groupBy(*TRANSACTION, F.col("product").alias("account_name"))
        .agg(F.max("amount").alias("part"))
    )
    txn_day = F.col("txn_date").cast("date").alias("txn_day")
    payments = records.transactions.filter("succeeded").select(
        *TRANSACTION, txn_day, "amount"
    )
    leg_totals = legs.groupBy(*TRANSACTION).agg(sum_money("part").alias("assigned"))
    unallocated = (
        payments.join(leg_totals, TRANSACTION, "left")
        .withColumn("part", F.col("amount") - zero_if_null("assigned"))
        .filter("assigned IS NULL OR part > 0")
    )
    return (
        legs.join(payments, TRANSACTION)
        .unionByName(unallocated, allowMissingColumns=True)
        .groupBy("school_id", "account_name", "txn_day")
        .agg(F.count("*").alias("n_payments"), sum_money("part").alias("total_amount"))
    )


def failed_payment_recovery(
    spark: SparkSession, input_dir: str, *, within_hours: int = 168
) -> DataFrame:
    """Return each failed online payment with the student's next successful one, if within ``within_hours``.

    A running minimum over each student's attempts in descending time order finds the next success, which avoids
    a self-join between failures and successes.
    """
    transactions = Records(spark, input_dir).transactions
    attempts = transactions.select(
        *TRANSACTION, "adm_no", "txn_date", "succeeded"
    ).dropna()
    successful_txn = F.when(F.col("succeeded"), F.struct("txn_date", "txn_id"))
    latest_first = [F.desc("txn_date"), F.desc("succeeded"), "txn_id"]
    failures = with_running_aggregates(
        attempts, STUDENT, latest_first, next_success=running_min(successful_txn)
    ).filter("NOT succeeded")

    recovery_seconds = to_local_epoch_seconds(
        "next_success.txn_date"
    ) - to_local_epoch_seconds("txn_date")
    is_recovered = recovery_seconds <= within_hours * 3600
    return failures.select(
        *TRANSACTION,
        "adm_no",
        F.col("txn_date").alias("failed_at"),
        F.when(is_recovered, F.col("next_success.txn_id")).alias("recovery_txn_id"),
        F.when(is_recovered, F.col("next_success.txn_date")).alias("recovered_at"),
        F.when(is_recovered, recovery_seconds).alias("seconds_to_recover"),
    )
