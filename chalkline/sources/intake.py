"""Turning exported sheets, saved pages and gateway workbooks into rows of the landed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.functions.cells import (
    map_cells_by_header,
    map_cells_by_position,
    find_header_positions,
    squash_header,
)
from chalkline.operators.columns import with_columns_no_pushdown
from chalkline.operators.joins import adaptive_skew_join
from chalkline.operators.screening import (
    REJECT_REASON,
    filter_valid,
    with_reject_reason,
)
from chalkline.operators.survivors import deduplicate_by_order
from chalkline.sources.csv_records import (
    SHEET_HEADER_ROW,
    parse_record_at,
    validate_sheet_headers,
    parse_sheet_records,
)
from chalkline.sources.html_tables import parse_html_tables, explode_table_rows
from chalkline.sources.layouts import (
    FEE_SHEET_COLUMNS,
    GATEWAY_COLUMNS,
    SCHEMAS,
    ROSTER_COLUMNS,
)

# Sheets mapped by column position, with their allowed column counts. Older rosters lack the identity numbers.
_SHEET_SCHEMAS = {
    "roster_rows": (ROSTER_COLUMNS, (18, 22)),
    "fee_sheet_rows": (FEE_SHEET_COLUMNS, (21,)),
}

# The transfer list has no fixed schema, so its columns are mapped by header. Only the first is required.
_TRANSFER_HEADERS = {
    "adm_no": "Adm No.",
    "student_name": "Student Name",
    "class_label": "Class",
    "applied_on": "Applied On",
}

# Gateway columns whose name differs from their header, the columns required in a valid export, and
# the suffixes of the headers that are prefixed with the gateway's brand name.
_GATEWAY_HEADERS = {"settlement_date_2": "settlement_date", "state_name": "state"}
_REQUIRED_GATEWAY_COLUMNS = ("txn_id", "amount", "description")
_BRANDED_HEADER_SUFFIXES = {
    "txn_id": "txnid",
    "gateway_mid": "mid",
    "gateway_tid": "tid",
    "proc_code": "proccode",
}


def validate_exported_sheets(files_df: DataFrame, table: str) -> DataFrame:
    """Add a reject reason to CSV exports whose header does not match the target landing ``table``."""
    if table in _SHEET_SCHEMAS:
        return validate_sheet_headers(files_df, _SHEET_SCHEMAS[table][1])
    positions = find_header_positions(
        parse_record_at("csv_text", SHEET_HEADER_ROW),
        _TRANSFER_HEADERS.values(),
        "loose",
    )
    return with_reject_reason(
        files_df.withColumn("positions", positions),
        {"no key column": F.col("positions")[0] < 0},
    )


def extract_sheet_rows(sheets_df: DataFrame, table: str) -> DataFrame:
    """Extract the rows below the header of valid sheets, including footers, in the landing ``table``'s schema."""
    is_positional = table in _SHEET_SCHEMAS
    cell_columns = (
        map_cells_by_position(_SHEET_SCHEMAS[table][0])
        if is_positional
        else map_cells_by_header(_TRANSFER_HEADERS)
    )
    return (
        parse_sheet_records(sheets_df)
        .withColumns({**cell_columns, "sheet_id": F.col("file_id")})
        .select(*SCHEMAS[table])
    )


def receipt_rows(pages_df: DataFrame) -> DataFrame:
    """Extract the rows that have data cells from the first table on each page of the flat receipts report."""
    rows_df = explode_table_rows(parse_html_tables(pages_df).filter("table_no = 1"))
    return rows_df.filter(F.size("cells") > 0).select(*SCHEMAS["receipt_rows"])


def validate_gateway_workbooks(rows_df: DataFrame) -> DataFrame:
    """Return each workbook's header row, column ``positions`` and reject reason, given ``parse_workbook_rows`` output.

    The header is the first non-blank row and is matched ignoring case and punctuation. A header prefixed with
    the gateway's brand name is matched by its suffix and expected position.
    """
    expected_headers = [_GATEWAY_HEADERS.get(name, name) for name in GATEWAY_COLUMNS]
    suffixes = F.lit([_BRANDED_HEADER_SUFFIXES.get(name) for name in GATEWAY_COLUMNS])

    def resolve_branded_position(position: Column, expected: Column) -> Column:
        is_branded = squash_header(F.get("cells", expected)).endswith(
            F.get(suffixes, expected)
        )
        return F.when(
            (position < 0) & is_branded & ~F.array_contains("found", expected), expected
        ).otherwise(position)

    headers_df = deduplicate_by_order(
        rows_df, ["workbook_id"], ["row_no"]
    ).withColumnRenamed(REJECT_REASON, "damage")
    matched_df = with_columns_no_pushdown(
        headers_df, {"found": find_header_positions("cells", expected_headers, "loose")}
    )
    positions_df = with_columns_no_pushdown(
        matched_df, {"positions": F.transform("found", resolve_branded_position)}
    )
    reject_rules = {
        f"no {name}": F.col("positions")[GATEWAY_COLUMNS.index(name)] < 0
        for name in _REQUIRED_GATEWAY_COLUMNS
    }
    return (
        with_reject_reason(positions_df, reject_rules)
        .withColumn(REJECT_REASON, F.coalesce("damage", REJECT_REASON))
        .drop("damage", "found")
    )


def gateway_rows(rows_df: DataFrame, workbooks_df: DataFrame) -> DataFrame:
    """Extract the rows below the header of each workbook that passed ``validate_gateway_workbooks``."""
    headers_df = filter_valid(workbooks_df).select(
        "workbook_id", F.col("row_no").alias("header_row"), "positions"
    )
    # Hint a sort-merge join: Spark cannot estimate the size of parsed workbooks and would broadcast their rows.
    joined_df = adaptive_skew_join(
        rows_df, headers_df.hint("merge"), ["workbook_id"], "inner"
    ).filter("row_no > header_row")
    mapped_df = joined_df.withColumns(
        {**map_cells_by_header(GATEWAY_COLUMNS), "export_id": F.col("workbook_id")}
    )
    return mapped_df.select(*SCHEMAS["gateway_rows"])
