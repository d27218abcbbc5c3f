"""Load the portal's fee collection, concession and online payment reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chalkline.operators.ordering import serial_number
from chalkline.operators.screening import filter_valid, filter_rejected
from chalkline.records import Records
from chalkline.records.keys import PAGE_ORDER, STUDENT_YEAR, YEAR
from chalkline.records.portal import (
    TABLE_ORDER,
    build_page_errors,
    payment_legs,
    validate_collection_pages,
    validate_concession_pages,
    find_undated_pages,
)
from chalkline.sinks.tables import TableSpec
from chalkline.sinks.warehouse import TableLoad
from chalkline.sources.html_tables import has_table

FEE_COLLECTION = TableSpec("fees_collection", key=["id"], partition_by=YEAR)
CONCESSIONS = TableSpec("fee_concession_report", key=["id"], partition_by=YEAR)
PORTAL_PAYMENTS = TableSpec("portal_payments", key=PAGE_ORDER)


def load_fee_collection(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reload ``fees_collection`` with the portal's fees, payments, concessions and dues per student and year."""
    records = Records(spark, input_dir, strict=True)
    with TableLoad(spark, output_dir, FEE_COLLECTION) as load:
        load.set_aside(
            "pages", find_undated_pages(records.pages("collection"), records.years)
        )
        validated = load.cache(
            validate_collection_pages(records.dated_pages("collection"))
        )
        load.set_aside("rows", filter_rejected(validated))
        rows = serial_number(filter_valid(validated).drop("cells"), "id", TABLE_ORDER)
        load.audit(FEE_COLLECTION.name, rows, [YEAR])
        amount_columns = [
            "total_fees",
            "total_fee_paid",
            "discount_concession",
            "total_due",
        ]
        return load.publish(rows.select("id", *STUDENT_YEAR, *amount_columns))


def load_concessions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reload ``fee_concession_report`` with every dated concession, numbered across years. Duplicates are kept."""
    records = Records(spark, input_dir, strict=True)
    with TableLoad(spark, output_dir, CONCESSIONS) as load:
        load.set_aside(
            "pages", find_undated_pages(records.pages("concessions"), records.years)
        )
        validated = load.cache(
            validate_concession_pages(records.dated_pages("concessions"))
        )
        load.set_aside("rows", filter_rejected(validated))
        rows = serial_number(
            filter_valid(validated).drop("date_text"), "id", [YEAR, *TABLE_ORDER]
        )
        load.audit(CONCESSIONS.name, rows)
        return load.publish(
            rows.select("id", *STUDENT_YEAR, "granted_on", "discount_given")
        )


def load_portal_payments(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reload ``portal_payments`` with one row per leg of each online payment posted by the portal."""
    pages = Records(spark, input_dir, strict=True).pages("payments")
    with TableLoad(spark, output_dir, PORTAL_PAYMENTS) as load:
        load.set_aside(
            "pages", build_page_errors(pages.filter(~has_table()), "no table")
        )
        return load.publish(payment_legs(pages), audit=True)
