"""Validated publishing and patching of the stored fee ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.numbers import sum_money
from chalkline.loads.fees import FEE_LEDGER, build_ledger_rows, load_fee_ledger
from chalkline.operators.integrity import find_duplicate_keys
from chalkline.operators.joins import (
    flag_matches,
    adaptive_skew_join,
    salted_join,
    anti_join,
)
from chalkline.records import Records
from chalkline.records.fees import apply_ledger_patches
from chalkline.records.keys import SCHOOL_YEAR, STUDENT_YEAR
from chalkline.sinks.warehouse import TableLoad, Warehouse
from chalkline.storage import checkpoint, set_down


def publish_valid_school_years(warehouse: Warehouse, fee_lines: DataFrame) -> DataFrame:
    """Publish fee lines to ``fees_table`` for each school-year that has no duplicate students.

    A rejected school-year keeps its existing rows, and its duplicate lines are quarantined. All valid school-years
    are published atomically. Returns each school-year's validation result and its stored totals after publishing.
    """
    table = warehouse.table(FEE_LEDGER)
    staged_df = set_down(fee_lines)
    validation_df = checkpoint(
        staged_df.groupBy(*STUDENT_YEAR)
        .count()
        .groupBy(*SCHOOL_YEAR)
        .agg(
            F.sum("count").alias("staged_rows"),
            F.count_if(F.col("count") > 1).alias("repeated_students"),
        )
        .withColumn("published", F.col("repeated_students") == 0)
    )
    duplicates_df = adaptive_skew_join(
        staged_df,
        find_duplicate_keys(staged_df, STUDENT_YEAR),
        STUDENT_YEAR,
        "left_semi",
    )
    warehouse.rejects(f"{FEE_LEDGER.name}/quarantine").replace(duplicates_df)

    valid_keys = validation_df.filter("published").select(*SCHOOL_YEAR)
    valid_df = salted_join(staged_df, valid_keys, SCHOOL_YEAR, ["adm_no"], "left_semi")
    new_df = build_ledger_rows(
        set_down(valid_df), beside=table.read() if table.exists() else None
    )
    table.create_if_absent(new_df.schema)
    if years := table.partitions_of(valid_keys):
        unchanged_df = salted_join(
            table.read(partitions=years),
            valid_keys,
            SCHOOL_YEAR,
            ["adm_no"],
            "left_anti",
        )
        table.replace_partitions(unchanged_df.unionByName(new_df), years)

    stored_totals = (
        table.read()
        .groupBy(*SCHOOL_YEAR)
        .agg(
            F.count("*").alias("stored_rows"),
            sum_money("total_fee_paid").alias("stored_paid"),
        )
    )
    return validation_df.join(stored_totals, SCHOOL_YEAR, "left").fillna(
        0, ["stored_rows", "stored_paid"]
    )


def publish_checked_ledger(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the landed fee lines for every school-year that has no duplicate students."""
    return publish_valid_school_years(
        Warehouse(spark, output_dir), Records(spark, input_dir, strict=True).fee_lines
    )


def apply_fee_patches(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Patch the extensions and fines in ``fees_table`` in place, and write unmatched patches to a reject table.

    The ledger is loaded first if it does not exist yet. Loading or publishing resets these fields to the values in
    the source sheets, so apply patches afterwards.
    """
    patches = Records(spark, input_dir, strict=True).fee_patches
    with TableLoad(spark, output_dir, FEE_LEDGER) as load:
        if not load.table.exists():
            load_fee_ledger(spark, input_dir, str(load.warehouse.root))
        ledger = load.table.read()
        load.set_aside("patches", anti_join(patches, ledger, STUDENT_YEAR).distinct())
        published_df = load.publish(
            apply_ledger_patches(ledger, patches).select(*ledger.columns)
        )
    return flag_matches(
        published_df.select(*STUDENT_YEAR, "permission_upto", "fine"),
        patches,
        STUDENT_YEAR,
        "patched",
    )
