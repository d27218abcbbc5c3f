"""Build term statements from the printed fee report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.cells import map_cells_by_position
from chalkline.functions.classes import contains_grade_name
from chalkline.functions.fees import ACTIVITY_FEE, allocate_terms
from chalkline.functions.numbers import null_if_zero, parse_number
from chalkline.operators.layout import forward_fill
from chalkline.operators.screening import filter_valid
from chalkline.records import Records
from chalkline.records.fees import TERMS
from chalkline.session import ConcurrentActions
from chalkline.sinks.exports import safe_folder_name
from chalkline.sinks.warehouse import Warehouse
from chalkline.sources.workbooks import find_unreadable_workbooks, parse_workbook_rows
from chalkline.storage import cached, checkpoint

# Layout of the printed report: the header row number, the number of trailing summary rows, the first class
# (whose heading appears above the header), and the column A values that mark non-student rows.
HEADER_ROW, SUMMARY_ROWS = 5, 55
FIRST_CLASS = "LKG - A"
NON_STUDENT_MARKERS = ("S.No.", "Total")

# Columns A to K. The activity and term fees, billed and paid, are skipped.
_TOTAL_COLUMNS = ["total_fee_paid", "discount_concession", "total_due"]
_LAYOUT = [
    "first",
    "adm_no",
    "student_name",
    None,
    None,
    "fees",
    None,
    None,
    *_TOTAL_COLUMNS,
]
_POSITION_COLUMNS = ["workbook_id", "row_no"]


def term_statements(rows: DataFrame, activity_fee: int, summary_rows: int) -> DataFrame:
    """Build one statement line per student row, forward-filling the class from the preceding heading."""
    body = rows.filter(
        F.col("row_no").between(HEADER_ROW + 1, F.col("last_row_no") - summary_rows)
    )
    mapped = body.withColumns(map_cells_by_position(_LAYOUT))
    class_heading = F.when(contains_grade_name("first"), F.col("first"))
    return (
        forward_fill(mapped, "workbook_id", "class_label", class_heading, FIRST_CLASS)
        .filter(~F.col("first").isin(*NON_STUDENT_MARKERS) & F.isnotnull("adm_no"))
        .withColumns({name: parse_number(name) for name in ("fees", *_TOTAL_COLUMNS)})
        .withColumns(
            allocate_terms(
                "class_label",
                "fees",
                "total_fee_paid",
                "discount_concession",
                activity_fee,
            )
        )
        .select(
            *_POSITION_COLUMNS,
            "school_id",
            "adm_no",
            "student_name",
            "class_label",
            *TERMS,
            *_TOTAL_COLUMNS,
        )
    )


def build_term_statements(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_dir: str | None = None,
    activity_fee: int = ACTIVITY_FEE,
    summary_rows: int = SUMMARY_ROWS,
) -> DataFrame:
    """Allocate each student's payments across four terms, and export the statements in full and by class section.

    Workbooks are read from the landing table, or from the landing directory ``files_dir`` if given.
    """
    workbooks = Records(spark, input_dir, strict=True).workbooks(files_dir)
    warehouse = Warehouse(spark, output_dir)
    parsed = parse_workbook_rows(
        workbooks.select("workbook_id", "school_id", "file_name", "xlsx")
    )
    with cached(parsed) as rows, ConcurrentActions(spark) as background:
        statements = checkpoint(
            term_statements(filter_valid(rows), activity_fee, summary_rows)
        )
        background.start(
            warehouse.rejects("term_statements/files").replace,
            find_unreadable_workbooks(rows),
        )

        formatted = statements.withColumns(
            {name: null_if_zero(name) for name in (*TERMS, *_TOTAL_COLUMNS)}
        )
        background.start(
            warehouse.export("term_statements").write,
            formatted,
            order_by=_POSITION_COLUMNS,
        )
        by_class = formatted.withColumn("section", safe_folder_name("class_label"))
        # Skip CRC files: sections are small, so the file count dominates the cost of this export.
        section_export = warehouse.export("term_statements_by_class", crc_files=False)
        section_export.write(by_class, ["school_id", "section"], _POSITION_COLUMNS)
    return statements
