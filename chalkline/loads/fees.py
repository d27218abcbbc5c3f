"""Load the school office's fee sheets into the ledger and its dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.cells import map_cells_by_position
from chalkline.operators.joins import broadcast_if_small, adaptive_skew_join
from chalkline.operators.ordering import serial_number
from chalkline.operators.screening import filter_valid, filter_rejected
from chalkline.operators.stacking import union_tables
from chalkline.operators.survivors import deduplicate_by_order
from chalkline.records import Records
from chalkline.records.fees import (
    FOOTER_ROWS,
    LEDGER_ORDER,
    MONEY_COLUMNS,
    TERMS,
    ledger,
    parse_fee_lines,
)
from chalkline.records.keys import FILE_ORDER, SHEET_ORDER, STUDENT, STUDENT_YEAR, YEAR
from chalkline.session import ConcurrentActions
from chalkline.sinks.tables import TableSpec
from chalkline.sinks.warehouse import TableLoad, Warehouse
from chalkline.sources.csv_records import validate_sheet_headers, parse_sheet_records
from chalkline.sources.layouts import OLDER_FEE_SHEET_COLUMNS
from chalkline.storage import checkpoint

FEE_LEDGER = TableSpec("fees_table", key=STUDENT_YEAR, partition_by=YEAR)
OLDER_FEE_LEDGER = TableSpec(
    "older_fees_table", ["school_id", "academic_year", "adm_no"], "academic_year"
)

LEDGER_COLUMNS = [
    *("sno", *STUDENT, "fb_no", *MONEY_COLUMNS),
    *("class_no", "staff", "staff_id", YEAR, "total_fees", "payment_status_id"),
]
# Extra columns stored in the ledger for the jobs that update it or publish subsets of it.
_MAINTENANCE_COLUMNS = ["permission_upto", "payment_status", "staff_name"]

_BLANK_STATUS = {"payment_status": ""}


def build_payment_status_dimension(fee_lines: DataFrame) -> DataFrame:
    """Assign ids to the distinct ``payment_status`` values across all schools, alphabetically with nulls first."""
    statuses = fee_lines.select("payment_status").distinct()
    return serial_number(
        statuses, "payment_status_id", [F.asc_nulls_first("payment_status")]
    )


def build_staff_dimension(fee_lines: DataFrame) -> DataFrame:
    """Assign ids to each school's distinct ``staff_name`` values, by first appearance in ledger order."""
    order_by = [YEAR, *LEDGER_ORDER]
    staff_lines = fee_lines.filter(F.isnotnull("staff_name")).select(
        "school_id", "staff_name", *order_by
    )
    first_lines = deduplicate_by_order(
        staff_lines, ["school_id", "staff_name"], order_by
    )
    return serial_number(first_lines, "staff_id", order_by, ["school_id"]).select(
        "school_id", "staff_name", "staff_id"
    )


def _reuse_existing_ids(
    members: DataFrame, existing_ledger: DataFrame | None, id_column: str
) -> DataFrame:
    """Reuse the surrogate keys in ``existing_ledger``, and offset new members' ids by the highest existing id."""
    if existing_ledger is None:
        return members
    natural_key = [name for name in members.columns if name != id_column]
    existing_ids = checkpoint(
        existing_ledger.fillna(_BLANK_STATUS)
        .groupBy(*natural_key)
        .agg(F.min(id_column).alias("known_id"))
    )
    max_id = existing_ids.agg(F.max("known_id")).first()[0] or 0
    stable_id = F.coalesce("known_id", F.col(id_column) + max_id).alias(id_column)
    return members.join(existing_ids, natural_key, "left").select(
        *natural_key, stable_id
    )


def build_ledger_rows(
    fee_lines: DataFrame, beside: DataFrame | None = None
) -> DataFrame:
    """Build the rows of ``fees_table``, keeping dimension ids consistent with any existing rows in ``beside``.

    Lines are numbered before deduplication, so ``sno`` can have gaps.
    """
    value_columns = [
        "fb_no",
        *MONEY_COLUMNS,
        "class_no",
        "staff",
        "total_fees",
        *_MAINTENANCE_COLUMNS,
    ]
    lines = fee_lines.select(
        *STUDENT_YEAR, *SHEET_ORDER, "student_name", *value_columns
    )

    def build_status_lookup() -> DataFrame:
        statuses = build_payment_status_dimension(lines).fillna(_BLANK_STATUS)
        return broadcast_if_small(
            _reuse_existing_ids(statuses, beside, "payment_status_id")
        )

    with ConcurrentActions(lines.sparkSession) as background:
        statuses_future = background.start(build_status_lookup)
        staff_future = background.start(
            lambda: _reuse_existing_ids(
                build_staff_dimension(lines), beside, "staff_id"
            )
        )
        rows = ledger(serial_number(lines, "sno", SHEET_ORDER))
    # Most rows have a null staff_name. They bypass the join, where they would form one skewed key per school.
    staff_rows = adaptive_skew_join(
        rows.filter(F.isnotnull("staff_name")),
        staff_future.result(),
        ["school_id", "staff_name"],
        "inner",
    )
    rows = staff_rows.unionByName(
        rows.filter(F.isnull("staff_name")), allowMissingColumns=True
    )
    rows = adaptive_skew_join(
        rows.fillna(_BLANK_STATUS),
        statuses_future.result(),
        ["payment_status"],
        "inner",
    )
    return rows.replace("", None, "payment_status").select(
        *LEDGER_COLUMNS, *_MAINTENANCE_COLUMNS
    )


def load_fee_ledger(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reload ``fees_table`` with one typed row per student and year, including total fees and dimension ids."""
    records = Records(spark, input_dir, strict=True)
    with TableLoad(spark, output_dir, FEE_LEDGER) as load:
        load.set_aside("rows", filter_rejected(records.screened_fee_sheets))
        lines = load.cache(records.fee_lines)
        load.audit("fee_lines", lines)
        return load.publish(build_ledger_rows(lines)).select(*LEDGER_COLUMNS)


def load_ledger_dimensions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the payment-status and staff dimensions that the ledger references, and return their union."""
    lines = Records(spark, input_dir, strict=True).fee_lines
    warehouse = Warehouse(spark, output_dir)

    def export_dimension(name: str, members: DataFrame, label_column: str) -> DataFrame:
        warehouse.export(f"{name}_dimension").write(members)
        return members.withColumnsRenamed(
            {f"{name}_id": "member_id", label_column: "label"}
        )

    with ConcurrentActions(spark) as background:
        staff_future = background.start(
            lambda: export_dimension(
                "staff", build_staff_dimension(lines), "staff_name"
            )
        )
        statuses = export_dimension(
            "payment_status", build_payment_status_dimension(lines), "payment_status"
        )
    members = union_tables(
        "dimension", {"payment_status": statuses, "staff": staff_future.result()}
    )
    return members.select("dimension", "school_id", "member_id", "label")


def build_older_ledger_rows(sheets: DataFrame) -> DataFrame:
    """Build one row per student and academic year from CSV sheets in the older layout, which has no exemptions."""
    mapped = parse_sheet_records(sheets, footer_rows=FOOTER_ROWS).withColumns(
        map_cells_by_position(OLDER_FEE_SHEET_COLUMNS)
    )
    lines = parse_fee_lines(
        mapped.filter(F.isnotnull("adm_no") & F.isnotnull("student_name"))
    )
    return deduplicate_by_order(
        lines, OLDER_FEE_LEDGER.key, ["class_no", "student_name", *FILE_ORDER]
    ).select(
        *OLDER_FEE_LEDGER.key,
        *(
            "student_name",
            "fb_no",
            "class_no",
            *TERMS,
            "total_fee_paid",
            "discount_concession",
            "total_fee_due",
        ),
        *("fine", "total_fees", "payment_status", "staff"),
    )


def load_older_fee_sheets(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_dir: str | None = None,
) -> DataFrame:
    """Reload ``older_fees_table`` from fee sheets exported as CSV in the older 19-column layout.

    Sheets are read from the landing table, or from the landing directory ``files_dir`` if given.
    """
    files = Records(spark, input_dir, strict=True).csv_files("fee_sheet", files_dir)
    sheets = validate_sheet_headers(files, [len(OLDER_FEE_SHEET_COLUMNS)])
    with TableLoad(spark, output_dir, OLDER_FEE_LEDGER) as load:
        load.set_aside("files", filter_rejected(sheets))
        return load.publish(build_older_ledger_rows(filter_valid(sheets)))
