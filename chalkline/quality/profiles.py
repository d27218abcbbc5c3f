"""Profile the raw inputs for missing values, duplicates and schema drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.text import MISSING_MARKERS, strip
from chalkline.operators.joins import adaptive_skew_join
from chalkline.operators.stacking import union_tables
from chalkline.operators.survivors import deduplicate_keep_last
from chalkline.records import Records
from chalkline.records.gateway import transaction_precedence
from chalkline.records.keys import (
    EXPORT_ORDER,
    SHEET_ORDER,
    STUDENT,
    STUDENT_YEAR,
    TRANSACTION,
    YEAR,
)
from chalkline.sources.html_tables import parse_html_tables
from chalkline.sources.landing import LandingReader

PROFILED_TABLES = ("roster_rows", "fee_sheet_rows", "gateway_rows")


def missing_value_profile(df: DataFrame) -> DataFrame:
    """Count the null, blank, missing-marker, present and distinct values of each string column in one scan."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    cells_df = df.select(
        F.posexplode(F.array(*string_columns)).alias("place", "text"),
        F.lit(1).alias("n"),
    )
    # Add a zero-count row per column so that every column is reported even if the table is empty.
    padding_df = df.sparkSession.range(len(string_columns)).select(
        F.col("id").cast("int"), F.lit(None), F.lit(0)
    )
    value_counts_df = (
        cells_df.union(padding_df)
        .groupBy("place", strip("text").alias("value"))
        .agg(F.sum("n").alias("n"))
    )

    def count_cells_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    value = F.col("value")
    is_present = ~value.isin("", *MISSING_MARKERS)
    return value_counts_df.groupBy(
        F.get(F.lit(string_columns), "place").alias("column_name")
    ).agg(
        count_cells_where(value.isNull()).alias("n_null"),
        count_cells_where(value == "").alias("n_blank"),
        count_cells_where(value.isin(*MISSING_MARKERS)).alias("n_marker"),
        count_cells_where(is_present).alias("n_present"),
        F.count_if(is_present).alias("n_distinct"),
    )


def profile_missing_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the missing and present values in each string column of the raw sheets and the gateway export."""
    landing = LandingReader(spark, input_dir)
    profiles = {
        name: missing_value_profile(landing.raw(name)) for name in PROFILED_TABLES
    }
    return union_tables("table_name", profiles)


def unreadable_birth_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return roster lines with a blank or unparseable birth date, suggesting the student's latest valid one."""
    roster_df = Records(spark, input_dir).roster_lines
    latest_df = deduplicate_keep_last(
        roster_df.filter(F.isnotnull("dob")), STUDENT, [YEAR, *SHEET_ORDER]
    )
    suggestions_df = latest_df.select(*STUDENT, F.col("dob").alias("suggested_dob"))
    reason = (
        F.when(F.isnull("dob_text"), "blank").otherwise("unreadable").alias("reason")
    )
    missing_dob_df = adaptive_skew_join(
        roster_df.filter(F.isnull("dob")), suggestions_df, STUDENT
    )
    return missing_dob_df.select(
        *SHEET_ORDER, *STUDENT_YEAR, "dob_text", reason, "suggested_dob"
    )


def repeated_gateway_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all gateway rows with a duplicate transaction id; ``kept`` flags the row that deduplication retains."""
    output_columns = [*EXPORT_ORDER, *TRANSACTION, "product", "description", "amount"]
    entries_df = Records(spark, input_dir).gateway_entries.select(*output_columns)
    groups_df = entries_df.groupBy(*TRANSACTION).agg(
        F.count("*").alias("n_rows"), F.min(transaction_precedence()).alias("winner")
    )
    duplicates_df = adaptive_skew_join(
        entries_df, groups_df.filter("n_rows > 1"), TRANSACTION, "inner"
    )
    return duplicates_df.select(
        *output_columns,
        "n_rows",
        (transaction_precedence() == F.col("winner")).alias("kept"),
    )


def report_layout_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each portal report's header layouts and when they landed, to detect drift before it corrupts a load."""
    tables_df = parse_html_tables(Records(spark, input_dir).pages(), with_rows=False)
    return tables_df.groupBy(
        "report_kind", F.concat_ws("|", "headers").alias("layout")
    ).agg(
        F.count("*").alias("n_tables"),
        F.count_distinct("page_id").alias("n_pages"),
        F.count_distinct("school_id").alias("n_schools"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
