"""Streaming jobs that update receipts and collection totals as report pages land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.dates import month_key
from chalkline.operators.joins import adaptive_skew_join
from chalkline.records import Records
from chalkline.records.keys import PAGE_ORDER, RECEIPT, YEAR
from chalkline.records.portal import (
    split_receipt_sections,
    parse_section_receipts,
    find_undated_pages,
)
from chalkline.records.receipts import receipt_lines, receipt_totals
from chalkline.sinks.tables import TableSpec
from chalkline.sources.landing import clean_landed
from chalkline.streaming.runner import NUM_BUCKETS, PARTITION_COLUMN, StreamJob, upsert
from chalkline.storage import checkpoint

STREAMED_RECEIPTS = TableSpec("streamed_receipts", partition_by=YEAR)
UNDATED_PAGES = TableSpec("undated_receipt_pages", key=["page_id"])
CURRENT_RECEIPTS = TableSpec(
    "current_receipts", key=RECEIPT, partition_by=PARTITION_COLUMN
)
DAILY_COLLECTIONS = TableSpec(
    "daily_collections", key=["school_id", "paid_on"], partition_by=PARTITION_COLUMN
)


def stream_receipt_pages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = 3,
) -> DataFrame:
    """Append the receipts from newly landed pages to ``streamed_receipts``, processing each page exactly once."""
    job = StreamJob(spark, input_dir, output_dir, STREAMED_RECEIPTS, batches)
    years = Records(spark, input_dir).years
    pages_df = (
        clean_landed(job.feed("portal_pages"))
        .filter("report_kind = 'receipts'")
        .dropDuplicates(["page_id"])
    )

    def parse_receipts(batch_df: DataFrame) -> DataFrame:
        return parse_section_receipts(split_receipt_sections(years.by_url(batch_df)))

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        job.table.append(parse_receipts(batch_df), batch_id)
        job.warehouse.table(UNDATED_PAGES).append(
            find_undated_pages(batch_df, years), batch_id
        )

    job.table.create_if_absent(parse_receipts(pages_df).schema)
    job.run(pages_df, "append", append_batch)
    return job.table.read()


def stream_daily_collections(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = 3,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Maintain daily receipt counts and amounts per school in ``daily_collections``, handling corrections.

    The state holds each receipt's latest line and every payment date it has ever had. A change to the
    receipt can only affect those school and date pairs, so only they are re-aggregated.
    """
    job = StreamJob(spark, input_dir, output_dir, DAILY_COLLECTIONS, batches)
    receipts_table = job.warehouse.table(CURRENT_RECEIPTS)
    school_day_key = DAILY_COLLECTIONS.key
    partition_expr = job.parts(buckets)(month_key("paid_on"))
    latest_line = F.max(F.struct(*PAGE_ORDER, "paid_on", "received_amount"))
    changes_df = (
        receipt_lines(
            clean_landed(job.feed("receipt_rows")), Records(spark, input_dir).years
        )
        .groupBy(*RECEIPT)
        .agg(latest_line.alias("line"), F.collect_set("paid_on").alias("days"))
        .select(*RECEIPT, "line.paid_on", "line.received_amount", "days")
        .withColumn(PARTITION_COLUMN, partition_expr)
    )

    def aggregate_daily_totals(receipts_df: DataFrame) -> DataFrame:
        return receipts_df.groupBy(PARTITION_COLUMN, *school_day_key).agg(
            *receipt_totals()
        )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        affected_keys_df = checkpoint(
            batch_df.select("school_id", F.explode("days").alias("paid_on")).distinct()
        )
        partitions = receipts_table.partitions_of(
            affected_keys_df.withColumn(PARTITION_COLUMN, partition_expr)
        )
        upsert(receipts_table, RECEIPT, batch_df, batch_df, partitions)
        totals_df = aggregate_daily_totals(
            adaptive_skew_join(
                receipts_table.read(partitions=partitions),
                affected_keys_df,
                school_day_key,
                "left_semi",
            )
        )
        upsert(job.table, school_day_key, affected_keys_df, totals_df, partitions)

    receipts_table.create_if_absent(changes_df.drop("days").schema)
    job.table.create_if_absent(aggregate_daily_totals(receipts_table.read()).schema)
    job.run(changes_df, "update", upsert_batch)
    return job.table.read().drop(PARTITION_COLUMN)
