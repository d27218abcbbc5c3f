"""Load the portal's two receipts reports: sectioned (grouped by account) and flat."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.classes import hyphenate_section
from chalkline.operators.layout import with_source_metadata
from chalkline.operators.screening import (
    filter_valid,
    filter_rejected,
    with_reject_reason,
)
from chalkline.records import Records
from chalkline.records.keys import PAGE_ORDER, SCHOOL_YEAR, YEAR
from chalkline.records.portal import (
    MIN_RECEIPT_AMOUNT,
    SINGLE_TERM_YEAR,
    build_page_errors,
    split_receipt_sections,
    parse_section_receipts,
    find_undated_pages,
)
from chalkline.records.receipts import RECEIPT_WIDTHS, parse_receipt_cells
from chalkline.records.years import AcademicYears
from chalkline.sinks.tables import TableSpec
from chalkline.sinks.warehouse import TableLoad

SECTIONED_RECEIPTS = TableSpec("daywise_fees_collection", partition_by=YEAR)
FLAT_RECEIPTS = TableSpec("flat_receipts", key=PAGE_ORDER, partition_by=YEAR)

_FLAT_COLUMNS = "sno receipt_no class_label adm_no student_name paid_on received_amount remarks".split()


def load_sectioned_receipts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    append: bool = False,
    minimum: int = MIN_RECEIPT_AMOUNT,
) -> DataFrame:
    """Reload ``daywise_fees_collection`` with non-cancelled receipts, including their account and payment mode.

    If no receipts are found, for example when the portal only returned sign-in pages, the table is left unchanged.
    """
    records = Records(spark, input_dir, strict=True)
    sections = split_receipt_sections(records.dated_pages("receipts"))
    empty_pages = build_page_errors(
        sections.filter(F.isnull("section_no")), "no sections"
    )
    with TableLoad(spark, output_dir, SECTIONED_RECEIPTS) as load:
        load.set_aside(
            "pages",
            find_undated_pages(records.pages("receipts"), records.years).unionByName(
                empty_pages
            ),
        )
        receipts = load.cache(parse_section_receipts(sections, minimum))
        load.audit("receipts", receipts)
        load.audit("receipts_by_year", receipts, [YEAR])
        return load.publish(receipts, append=append, unless_empty=True)


def validate_flat_receipts(rows: DataFrame, years: AcademicYears) -> DataFrame:
    """Parse the rows above each page's summary, adding a reject reason for an invalid width, year or date.

    A page's first row sets the expected width. A ``TERM`` row starts a summary only in ``SINGLE_TERM_YEAR``.
    """
    with_metadata = with_source_metadata(
        rows, "page_id", F.get("cells", 0).contains("TERM")
    )
    detail_rows = with_metadata.filter(
        ~(F.col("in_summary") & F.col("academic_year").eqNullSafe(SINGLE_TERM_YEAR))
    )
    parsed = parse_receipt_cells(years.by_label(detail_rows, "left"))
    parsed = parsed.withColumn("class_label", hyphenate_section("class_label"))
    reject_conditions = {
        "width": ~F.col("source_width").isin(*RECEIPT_WIDTHS)
        | (F.size("cells") != F.col("source_width")),
        "year": F.isnull(YEAR),
        "date": F.isnull("paid_on"),
    }
    return with_reject_reason(parsed, reject_conditions).drop(
        "source_width", "in_summary"
    )


def load_flat_receipts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reload ``flat_receipts`` from the single-table receipts report, in either layout. Duplicates are kept."""
    records = Records(spark, input_dir, strict=True)
    validated = validate_flat_receipts(
        records.landing.cleaned("receipt_rows"), records.years
    )
    with TableLoad(spark, output_dir, FLAT_RECEIPTS) as load:
        load.set_aside("rows", filter_rejected(validated).drop(*_FLAT_COLUMNS))
        receipts = load.cache(
            filter_valid(validated).select(*PAGE_ORDER, *SCHOOL_YEAR, *_FLAT_COLUMNS)
        )
        load.audit(FLAT_RECEIPTS.name, receipts, [YEAR])
        return load.publish(receipts)
