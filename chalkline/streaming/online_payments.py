"""Streaming jobs that update online payments, receipt matches and payment sessions as gateway exports land."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.dates import to_local_epoch_seconds, month_key
from chalkline.operators.joins import adaptive_skew_join
from chalkline.operators.sessions import with_session_start
from chalkline.records import Records
from chalkline.records.gateway import gateway_entries, transaction_precedence
from chalkline.records.keys import EXPORT_ORDER, STUDENT, TRANSACTION
from chalkline.records.receipts import receipt_lines
from chalkline.sinks.tables import Table, TableSpec
from chalkline.sources.landing import clean_landed
from chalkline.streaming.runner import NUM_BUCKETS, PARTITION_COLUMN, StreamJob, upsert
from chalkline.storage import checkpoint

CURRENT_TRANSACTIONS = TableSpec(
    "current_transactions", key=TRANSACTION, partition_by=PARTITION_COLUMN
)
PAYMENT_MATCHES = TableSpec("payment_matches")
PAYMENT_ATTEMPTS = TableSpec("payment_attempts", partition_by="month")
PAYMENT_SESSIONS = TableSpec(
    "payment_sessions", key=[*STUDENT, "started_at"], partition_by=PARTITION_COLUMN
)

_STREAMED_COLUMNS = [
    *EXPORT_ORDER,
    *TRANSACTION,
    "udfex5",
    "amount",
    "txn_date",
    "description",
]


def _read_gateway_stream(job: StreamJob) -> DataFrame:
    return gateway_entries(clean_landed(job.feed("gateway_rows", _STREAMED_COLUMNS)))


def stream_gateway_transactions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = 3,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Maintain deduplicated successful online payments in ``current_transactions`` as overlapping exports land.

    The state holds each transaction's highest-precedence row, even if it failed, so a row with a larger amount
    replaces a payment leg, or deletes the payment if that row failed. The state also tracks every partition
    that may contain the payment.
    """
    job = StreamJob(spark, input_dir, output_dir, CURRENT_TRANSACTIONS, batches)
    columns = [*TRANSACTION, "adm_no", "amount", "txn_date", *EXPORT_ORDER]
    top_ranked_row = F.min(
        transaction_precedence(
            "adm_no", "amount", "txn_date", "succeeded", PARTITION_COLUMN
        )
    )
    changes_df = (
        _read_gateway_stream(job)
        .withColumn(PARTITION_COLUMN, job.parts(buckets)(month_key("txn_date")))
        .groupBy(*TRANSACTION)
        .agg(
            top_ranked_row.alias("row"), F.collect_set(PARTITION_COLUMN).alias("parts")
        )
        .select(*TRANSACTION, "row.*", "parts")
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        partitions = job.table.partitions_of(
            batch_df.select(F.explode("parts").alias(PARTITION_COLUMN))
        )
        upsert(
            job.table, TRANSACTION, batch_df, batch_df.filter("succeeded"), partitions
        )

    job.table.create_if_absent(changes_df.select(*columns, PARTITION_COLUMN).schema)
    job.run(changes_df, "update", upsert_batch)
    return job.table.read().select(*columns)


def match_payments(
    gateway_df: DataFrame, receipt_lines_df: DataFrame, within_days: int
) -> DataFrame:
    """Join successful gateway rows to receipt lines for the same student and amount, up to ``within_days`` later.

    Supports streaming and batch DataFrames. Both sides are deduplicated, so each match is emitted once. The
    join key includes the receipt's date bin, so a student's payments are only compared with receipts close in time.
    """

    def date_bin(day: Column) -> Column:
        return F.floor(F.unix_date(day) / (within_days + 1))

    txn_day = F.col("txn_day")
    last_day = F.date_add("txn_day", within_days)
    payments_df = (
        gateway_df.filter("succeeded")
        .select(
            *STUDENT,
            "txn_id",
            "amount",
            F.col("txn_date").cast("date").alias("txn_day"),
        )
        .dropna()
        .distinct()
        .withColumn(
            "span", F.explode(F.sequence(date_bin(txn_day), date_bin(last_day)))
        )
    )
    receipts_df = (
        receipt_lines_df.select(
            *STUDENT, "receipt_no", F.col("received_amount").alias("amount"), "paid_on"
        )
        .dropna()
        .distinct()
        .withColumn("span", date_bin(F.col("paid_on")))
    )
    matches_df = payments_df.join(receipts_df, [*STUDENT, "amount", "span"]).filter(
        F.col("paid_on").between(txn_day, last_day)
    )
    return matches_df.select(
        *STUDENT, "txn_id", "receipt_no", "amount", "txn_day", "paid_on"
    )


def stream_payment_matching(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    within_days: int = 7,
    batches: int = 3,
) -> DataFrame:
    """Append matched online payments and receipts to ``payment_matches``, regardless of which side arrives first."""
    job = StreamJob(spark, input_dir, output_dir, PAYMENT_MATCHES, batches)
    receipt_lines_df = receipt_lines(
        clean_landed(job.feed("receipt_rows")), Records(spark, input_dir).years
    )
    matches_df = match_payments(
        _read_gateway_stream(job), receipt_lines_df, within_days
    )
    job.table.create_if_absent(matches_df.schema)
    job.run(matches_df, "append", job.table.append)
    return job.table.read()


def sessionize_payments(attempts_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Group each student's payment attempts into sessions, splitting on gaps longer than ``gap_seconds``."""
    by_session = with_session_start(
        attempts_df, STUDENT, "second", gap_seconds
    ).groupBy(*STUDENT, "session_start")
    return by_session.agg(
        F.max("second").alias("session_end"),
        F.min("txn_date").alias("started_at"),
        F.max("txn_date").alias("ended_at"),
        F.count_distinct("txn_id").alias("n_attempts"),
        F.bool_or("succeeded").alias("succeeded"),
    )


def _overlaps_ranges(
    start_col: str, end_col: str, ranges: Iterable[tuple[int, int]]
) -> Column:
    """Build a pushdown-friendly predicate for whether ``[start_col, end_col]`` overlaps any inclusive range."""
    merged: list[list[int]] = []
    for low, high in sorted(ranges):
        if merged and low <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], high)
        else:
            merged.append([low, high])
    return F.expr(
        " OR ".join(
            f"{end_col} >= {low} AND {start_col} <= {high}" for low, high in merged
        )
    )


def _collect_monthly_ranges(
    df: DataFrame, start_col: str, end_col: str
) -> list[tuple[int, int, int, int]]:
    """Collect (start month, max end month, min start second, max end second) for each start month."""
    bounds = (
        F.max(month_key(end_col)),
        F.min(to_local_epoch_seconds(start_col)),
        F.max(to_local_epoch_seconds(end_col)),
    )
    return df.groupBy(month_key(start_col)).agg(*bounds).collect()


def _rebuild_sessions(
    sessions_table: Table,
    attempts_table: Table,
    batch_df: DataFrame,
    gap_seconds: int,
    partition_expr: Column,
) -> None:
    """Recompute the sessions of the batch's students that fall within ``gap_seconds`` of the batch's time ranges.

    The ranges are computed per month and pushed down to the scans, so the history between a late-arriving
    attempt and the current ones is skipped.
    """
    if not (ranges := _collect_monthly_ranges(batch_df, "txn_date", "txn_date")):
        return
    students_df = batch_df.select(*STUDENT).distinct()
    is_near_batch = _overlaps_ranges(
        "session_start",
        "session_end",
        ((start - gap_seconds, end + gap_seconds) for *_, start, end in ranges),
    )
    stale_df = checkpoint(
        adaptive_skew_join(
            sessions_table.read().filter(is_near_batch),
            students_df,
            STUDENT,
            "left_semi",
        )
    )

    ranges += _collect_monthly_ranges(stale_df, "started_at", "ended_at")
    month_filter = _overlaps_ranges("month", "month", (bounds[:2] for bounds in ranges))
    attempts_df = attempts_table.read().filter(
        month_filter
        & _overlaps_ranges("second", "second", (bounds[2:] for bounds in ranges))
    )
    # Other sessions may be truncated at the boundaries of the scanned ranges, but none of those is near the batch.
    rebuilt_df = sessionize_payments(
        adaptive_skew_join(attempts_df, students_df, STUDENT, "left_semi"), gap_seconds
    ).filter(is_near_batch)

    # A rebuilt session starts either at a stale session's start time or at one of the batch's attempts.
    start_times_df = stale_df.select("school_id", "started_at").union(
        batch_df.select("school_id", "txn_date")
    )
    partitions = sessions_table.partitions_of(
        start_times_df.withColumn(PARTITION_COLUMN, partition_expr)
    )
    upsert(
        sessions_table,
        PAYMENT_SESSIONS.key,
        stale_df,
        rebuilt_df.withColumn(PARTITION_COLUMN, partition_expr),
        partitions,
    )


def stream_payment_sessions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    gap_minutes: int = 30,
    batches: int = 3,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Maintain each student's sessions of payment attempts in ``payment_sessions``, to detect abandoned payments.

    Spark's session windows either drop late rows or emit all sessions in every batch. Instead, attempts are
    stored in ``payment_attempts``, partitioned by month, and each batch rebuilds only the sessions it can affect.
    """
    job = StreamJob(spark, input_dir, output_dir, PAYMENT_SESSIONS, batches)
    attempts_table = job.warehouse.table(PAYMENT_ATTEMPTS)
    gap_seconds = gap_minutes * 60
    partition_expr = job.parts(buckets)(month_key("started_at"))
    attempts_df = (
        _read_gateway_stream(job)
        .select(*STUDENT, "txn_id", "txn_date", "succeeded")
        .dropna()
    )
    attempts_df = attempts_df.withColumns(
        {"second": to_local_epoch_seconds("txn_date"), "month": month_key("txn_date")}
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        attempts_table.append(batch_df, batch_id)
        _rebuild_sessions(
            job.table, attempts_table, batch_df, gap_seconds, partition_expr
        )

    attempts_table.create_if_absent(attempts_df.schema)
    job.table.create_if_absent(
        sessionize_payments(attempts_table.read(), gap_seconds)
        .withColumn(PARTITION_COLUMN, partition_expr)
        .schema
    )
    job.run(attempts_df, "append", process_batch)
    return job.table.read().select(
        *STUDENT, "started_at", "ended_at", "n_attempts", "succeeded"
    )
