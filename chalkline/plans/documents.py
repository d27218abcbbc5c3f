"""Parse landed documents into raw rows and cells, for inspection and for layouts that no load supports yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.records import Records
from chalkline.sinks.tables import TableSpec
from chalkline.sinks.warehouse import Warehouse
from chalkline.sources.csv_records import parse_csv_records
from chalkline.sources.folders import (
    write_landing_files,
    read_csv_files,
    read_workbook_files,
)
from chalkline.sources.html_tables import parse_html_tables, explode_table_rows
from chalkline.sources.workbooks import find_unreadable_workbooks, parse_workbook_rows

WORKBOOK_ROWS = TableSpec("workbook_rows")


def scan_csv_records(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pattern: str = "*.csv",
) -> DataFrame:
    """Write the landed CSV contents to a landing folder and parse the files matching ``pattern`` into records."""
    folder = (Warehouse(spark, output_dir).root / "landing/csv_files").next_numbered()
    landed_df = Records(spark, input_dir).landing.cleaned("csv_files")
    write_landing_files(landed_df, folder, "file_id", "csv_text")
    files = read_csv_files(spark, str(folder), pattern)
    return parse_csv_records(
        files.select("file_id", "school_id", "file_name", "csv_text")
    )


def scan_workbook_cells(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the landed workbooks to a landing folder and return every non-blank cell of their first sheets."""
    warehouse = Warehouse(spark, output_dir)
    folder = (warehouse.root / "landing/fee_workbooks").next_numbered()
    workbooks = Records(spark, input_dir).workbooks()
    write_landing_files(workbooks, folder, "workbook_id", "xlsx")

    # Spark's file source skips empty files, so add them back to be reported as unreadable.
    empty_workbooks = workbooks.filter(F.isnull("xlsx") | (F.length("xlsx") == 0))
    files = read_workbook_files(spark, str(folder), "*").unionByName(empty_workbooks)
    table = warehouse.table(WORKBOOK_ROWS)
    table.replace(parse_workbook_rows(files.select("workbook_id", "file_name", "xlsx")))
    rows = table.read()
    warehouse.rejects(f"{WORKBOOK_ROWS.name}/files").replace(
        find_unreadable_workbooks(rows)
    )

    cells = rows.select(
        "workbook_id", "row_no", F.posexplode("cells").alias("col_no", "cell_text")
    )
    return cells.filter(F.isnotnull("cell_text")).withColumn(
        "col_no", F.col("col_no") + 1
    )


def extract_html_tables(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every table row with cells from the portal pages, along with its table's CSS class and headers."""
    tables = parse_html_tables(
        Records(spark, input_dir).pages().select("page_id", "html")
    )
    rows = explode_table_rows(tables).filter(F.size("cells") > 0)
    return rows.select("page_id", "table_no", "row_no", "css_class", "headers", "cells")
