"""Making a folder of landed tables out of the files that the schools send."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chalkline.operators.columns import conform_to_schema, create_empty_df
from chalkline.operators.screening import filter_valid, filter_rejected
from chalkline.operators.stacking import count_table_rows, union_tables
from chalkline.session import ConcurrentActions
from chalkline.sinks.warehouse import Warehouse
from chalkline.sources import intake
from chalkline.sources.folders import (
    read_csv_files,
    read_html_files,
    read_workbook_files,
)
from chalkline.sources.landing import LandingReader
from chalkline.sources.layouts import SCHEMAS, get_schema_ddl
from chalkline.sources.workbooks import parse_workbook_rows
from chalkline.storage import SharedPath, checkpoint

# Inbox subfolders for each sheet-row table, CSV file kind and portal report.
SHEET_FOLDERS = {
    "roster_rows": "rosters",
    "transfer_rows": "transfers",
    "fee_sheet_rows": "fee_sheets",
}
CSV_FOLDERS = {"attendance": "attendance_grids", "fee_sheet": "older_fee_sheets"}
PORTAL_REPORTS = ("receipts", "collection", "concessions", "payments")


class InboxReader:
    """Reads a folder of sent files as landed tables. Files that don't fit go to the warehouse's rejects."""

    def __init__(self, folder: SharedPath, warehouse: Warehouse):
        if not folder.exists():
            raise FileNotFoundError(f"there is no inbox at {folder}")
        self._spark = folder.spark
        self._folder = folder
        self._warehouse = warehouse

    def table(self, name: str) -> DataFrame:
        """Read a landing table conformed to its declared schema. It is empty if the inbox has no files for it."""
        readers = {
            **{
                table_name: partial(self._sheet_rows, table_name)
                for table_name in SHEET_FOLDERS
            },
            "academic_years": self._academic_years,
            "csv_files": self._csv_files,
            "fee_workbooks": partial(
                read_workbook_files, self._spark, self._subfolder("fee_workbooks")
            ),
            "gateway_rows": self._gateway_rows,
            "portal_pages": self._portal_pages,
            "receipt_rows": self._receipt_rows,
        }
        reader = readers.get(name, partial(self._plain_csv, name, get_schema_ddl(name)))
        return conform_to_schema(reader(), StructType.fromDDL(get_schema_ddl(name)))

    def _subfolder(self, name: str) -> str | None:
        return str(self._folder / name) if (self._folder / name).exists() else None

    def _plain_csv(self, table_name: str, schema: str) -> DataFrame:
        if not (folder := self._subfolder(table_name)):
            return create_empty_df(self._spark, schema)
        options = {
            "header": True,
            "enforceSchema": False,
            "escape": '"',
            "mode": "FAILFAST",
        }
        return self._spark.read.csv(folder, schema, **options)

    def _academic_years(self) -> DataFrame:
        years = self._plain_csv(
            "academic_years",
            get_schema_ddl("academic_years").replace("array<date>", "string"),
        )
        return years.withColumn(
            "holidays", F.split("holidays", " ").cast("array<date>")
        )

    def _sheet_rows(self, table_name: str) -> DataFrame:
        files = read_csv_files(self._spark, self._subfolder(SHEET_FOLDERS[table_name]))
        sheets = intake.validate_exported_sheets(files, table_name)
        self._warehouse.rejects(f"{table_name}/files").replace(
            filter_rejected(sheets).drop("csv_text", "positions")
        )
        return intake.extract_sheet_rows(filter_valid(sheets), table_name)

    def _receipt_rows(self) -> DataFrame:
        return intake.receipt_rows(
            read_html_files(self._spark, self._subfolder("flat_receipts"))
        )

    def _gateway_rows(self) -> DataFrame:
        rows = checkpoint(
            parse_workbook_rows(
                read_workbook_files(self._spark, self._subfolder("gateway"))
            )
        )
        workbooks = checkpoint(intake.validate_gateway_workbooks(rows))
        self._warehouse.rejects("gateway_rows/files").replace(
            filter_rejected(workbooks).drop("positions")
        )
        return intake.gateway_rows(rows, workbooks)

    def _csv_files(self) -> DataFrame:
        files_by_kind = {
            kind: read_csv_files(self._spark, self._subfolder(name))
            for kind, name in CSV_FOLDERS.items()
        }
        return union_tables("file_kind", files_by_kind)

    def _portal_pages(self) -> DataFrame:
        """Read saved portal pages. They have no URL, so build one that identifies their folder's academic year."""
        reports = {
            kind: read_html_files(self._spark, self._subfolder(kind))
            for kind in PORTAL_REPORTS
        }
        portal_code = F.min_by("portal_code", "academic_year_id").alias("portal_code")
        year_codes = self._academic_years().groupBy("academic_year").agg(portal_code)
        url = F.concat_ws(
            "?academic_years_id=", F.url_encode("file_name"), "portal_code"
        )
        return (
            union_tables("report_kind", reports)
            .join(year_codes, "academic_year", "left")
            .withColumn("url", url)
        )


def take_in_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the files of an inbox as a new folder of landed tables, and return each table's row count.

    The other jobs take ``output_dir`` as their input. It must not hold landed tables yet.
    """
    warehouse = Warehouse(spark, output_dir)
    inbox = InboxReader(SharedPath(spark, input_dir), warehouse)
    landing = LandingReader(spark, str(warehouse.root))

    def ingest_table(table_name: str) -> None:
        inbox.table(table_name).write.parquet(str(landing.path(table_name)))

    with ConcurrentActions(spark) as background:
        for table_name in SCHEMAS:
            background.start(ingest_table, table_name)
    return count_table_rows(
        {table_name: landing.raw(table_name) for table_name in SCHEMAS}
    )
