"""One access point to all the kinds of record in a folder of landed tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import cached_property, wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.operators.day_sets import filter_day_range
from chalkline.operators.screening import filter_valid, filter_by_values
from chalkline.records import fees, gateway, grids, marks, portal, receipts, rosters
from chalkline.records.classes import ClassSections
from chalkline.records.keys import SCHOOL_YEAR, YEAR
from chalkline.records.years import AcademicYears
from chalkline.sinks.tables import Table
from chalkline.sources.folders import read_csv_files, read_workbook_files
from chalkline.sources.landing import LandingReader, clean_landed
from chalkline.storage import SharedPath

# Completion marker for a folder of materialized records. Contains the path of the source landed tables.
SOURCE_FILE = "source.txt"

STORED_RECORDS: list[str] = []


def _storable(derive: Callable[[Records], DataFrame]) -> cached_property:
    """Register a dataset for ``store_records``, as a cached property that reads the materialized copy if available."""
    STORED_RECORDS.append(derive.__name__)

    @wraps(derive)
    def read_or_derive(records: Records) -> DataFrame:
        df = (
            Table(records.stored / derive.__name__).read()
            if records.stored
            else derive(records)
        )
        return (
            df
            if records.year is None or YEAR not in df.columns
            else df.filter(F.col(YEAR) == records.year)
        )

    return cached_property(read_or_derive)


class Records:
    """The records in a folder of landed tables, or in one that ``store_records`` has made of it.

    With ``strict``, each landed table that is used is first checked against its declared layout.

    Records that have a year can be limited to one ``year``, and register marks also to the ``month`` of a date.
    These limits reach the scans, so that rows outside them are never cleaned, parsed or shuffled.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        strict: bool = False,
        *,
        year: int | None = None,
        month: date | None = None,
    ):
        self.year, self._month = year, month
        input_path = SharedPath(spark, input_dir)
        marker_path = input_path / SOURCE_FILE
        self.stored = input_path if marker_path.exists() else None
        self.landing = LandingReader(
            spark, marker_path.read_text() if self.stored else input_dir, strict
        )

    @cached_property
    def years(self) -> AcademicYears:
        """Lookup for the academic year dimension."""
        return AcademicYears(self.landing.dimension("academic_years"))

    @cached_property
    def classes(self) -> ClassSections:
        """Lookup for the class section dimension."""
        return ClassSections(self.landing.dimension("class_sections"))

    @cached_property
    def screened_roster(self) -> DataFrame:
        """All roster rows as strings, with a reject reason on invalid rows."""
        return rosters.validate_roster(self._labelled("roster_rows"), self.years)

    @_storable
    def roster_lines(self) -> DataFrame:
        """Typed roster rows with an admission number and a known year. Not deduplicated."""
        return rosters.parse_roster_lines(filter_valid(self.screened_roster))

    @_storable
    def enrolments(self) -> DataFrame:
        """Roster lines deduplicated to one per student and year."""
        return rosters.enrolments(self.roster_lines)

    @cached_property
    def transfers(self) -> DataFrame:
        """Student-years that appear on a transfer list."""
        return rosters.transfers(self.landing.cleaned("transfer_rows"), self.years)

    @cached_property
    def screened_fee_sheets(self) -> DataFrame:
        """All non-footer fee sheet rows as strings, with a reject reason on invalid rows."""
        return fees.validate_fee_sheets(
            self._labelled("fee_sheet_rows"),
            self.years,
            self.landing.raw("fee_sheet_rows"),
        )

    @_storable
    def fee_lines(self) -> DataFrame:
        """Typed fee sheet rows with an admission number, a student name and a known year. Not deduplicated."""
        return fees.parse_fee_lines(filter_valid(self.screened_fee_sheets))

    @_storable
    def ledger(self) -> DataFrame:
        """Fee lines deduplicated to one per student and year."""
        return fees.ledger(self.fee_lines)

    @cached_property
    def fee_patches(self) -> DataFrame:
        """Updates to extensions and fines as strings, with the year id where known. Not deduplicated."""
        return self.years.by_label(self.landing.cleaned("fee_patches"), "left")

    @cached_property
    def receipt_lines(self) -> DataFrame:
        """Flat receipts report lines with a date and a receipt number. Includes duplicates and corrections."""
        return receipts.receipt_lines(self._labelled("receipt_rows"), self.years)

    @_storable
    def receipts(self) -> DataFrame:
        """Receipt lines deduplicated to one per school, year and receipt number."""
        return receipts.receipts(self.receipt_lines)

    @cached_property
    def gateway_entries(self) -> DataFrame:
        """Gateway rows with a transaction id. Includes split payment legs and duplicates."""
        return gateway.gateway_entries(self.landing.cleaned("gateway_rows"))

    @_storable
    def transactions(self) -> DataFrame:
        """Gateway rows deduplicated to one per school and transaction id; ``succeeded`` holds the outcome."""
        return gateway.transactions(self.gateway_entries)

    @cached_property
    def landed_marks(self) -> DataFrame:
        """Raw attendance register rows in the selected period."""
        return self.in_period(self.landing.raw("attendance_marks"))

    @_storable
    def day_marks(self) -> DataFrame:
        """One attendance mark per valid student and day, packed as day sets."""
        return marks.day_marks(marks.sent_marks(self.landed_marks))

    @cached_property
    def yearly_day_marks(self) -> DataFrame:
        """Day marks that fall within a known academic year, with the year id."""
        yearly_df = self.years.by_block(
            self.in_period(self.day_marks), marks.MARK_MASKS
        )
        return filter_by_values(yearly_df, academic_year_id=self.year)

    @_storable
    def class_day_marks(self) -> DataFrame:
        """Day marks grouped by ``class_label`` and ``class_no``. Deriving them reads the marks eagerly."""
        return self.classes.by_label(
            marks.resolve_day_marks_by_class(self.landed_marks)
        )

    @_storable
    def absences(self) -> DataFrame:
        """One row per student and absent day, with ``class_label`` and ``class_no``."""
        return self.classes.by_label(marks.absences(self.landed_marks))

    @_storable
    def grid_statuses(self) -> DataFrame:
        """Grid attendance statuses of students in the ledger, as day sets. Deriving them reads the grids eagerly."""
        day_sets_df = grids.build_yearly_day_sets(
            self.csv_files("attendance"), self.years
        )
        ledger_students_df = self.classes.by_label(
            grids.build_yearly_students(day_sets_df, self.fee_lines).filter("in_ledger")
        )
        return grids.build_status_masks(ledger_students_df, day_sets_df, SCHOOL_YEAR)

    @_storable
    def portal_receipts(self) -> DataFrame:
        """Receipts parsed from the portal's sectioned report."""
        return portal.parse_section_receipts(
            portal.split_receipt_sections(self.dated_pages("receipts"))
        )

    @_storable
    def portal_collection(self) -> DataFrame:
        """Fees, payments and dues per student and year from the portal. Not deduplicated."""
        return filter_valid(
            portal.validate_collection_pages(self.dated_pages("collection"))
        ).drop("cells")

    @_storable
    def concessions(self) -> DataFrame:
        """Concessions with a valid date from the portal's discount report."""
        return filter_valid(
            portal.validate_concession_pages(self.dated_pages("concessions"))
        )

    @_storable
    def payment_legs(self) -> DataFrame:
        """Legs of the online payments recorded in the portal."""
        return portal.payment_legs(self.pages("payments"))

    def pages(self, report_kind: str | None = None) -> DataFrame:
        """Return the portal pages, optionally filtered by ``report_kind``."""
        return (
            self._pages
            if report_kind is None
            else self._pages.filter(F.col("report_kind") == report_kind)
        )

    def dated_pages(self, report_kind: str) -> DataFrame:
        """Return a report's pages that have a known academic year, with the year id and label."""
        pages_df = filter_by_values(
            self.years.by_url(self.pages(report_kind)), academic_year_id=self.year
        )
        return self.years.with_details(pages_df, "academic_year")

    def csv_files(self, file_kind: str, files_dir: str | None = None) -> DataFrame:
        """Return the landed CSV files of ``file_kind``, or read ``files_dir``, which must hold only that kind."""
        if files_dir:
            return read_csv_files(self.landing.spark, files_dir)
        return self._labelled("csv_files").filter(F.col("file_kind") == file_kind)

    def workbooks(self, files_dir: str | None = None) -> DataFrame:
        """Return the landed fee workbooks, or read them from ``files_dir`` if given."""
        if files_dir:
            return read_workbook_files(self.landing.spark, files_dir)
        return self.landing.cleaned("fee_workbooks")

    def in_period(self, df: DataFrame) -> DataFrame:
        """Filter rows with a ``mark_date``, or packed day marks, to the selected academic year and month."""
        periods: list[tuple[Column, Column]] = []
        if self.year is not None:
            periods.append(
                (
                    self.years.detail(self.year, "start_date"),
                    self.years.detail(self.year, "end_date"),
                )
            )
        if self._month is not None:
            periods.append(
                (F.lit(self._month.replace(day=1)), F.last_day(F.lit(self._month)))
            )
        for start_date, end_date in periods:
            if "mark_date" in df.columns:
                df = df.filter(F.col("mark_date").between(start_date, end_date))
            else:
                df = filter_day_range(df, marks.MARK_MASKS, start_date, end_date)
        return df

    def _labelled(self, table_name: str) -> DataFrame:
        """Read and clean a table, pre-filtering on the selected year's label by substring as it may be padded."""
        df = self.landing.raw(table_name)
        if self.year is not None:
            df = df.filter(
                F.col("academic_year").contains(
                    self.years.detail(self.year, "academic_year")
                )
            )
        return clean_landed(df)

    @cached_property
    def _pages(self) -> DataFrame:
        return self.landing.cleaned("portal_pages")
