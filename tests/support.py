"""Builders of small landed tables and documents, and comparisons of results. All people here are made up."""

from __future__ import annotations

import csv
import io
import json
import threading
import zipfile
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path
from xml.dom import minidom
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from chalkline.crosscheck import resolve_dependencies
from chalkline.sinks.exports import CsvExport
from chalkline.sinks.warehouse import Warehouse
from chalkline.sources.layouts import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "array<date>": pa.list_(pa.date32()),
    "array<string>": pa.list_(pa.string()),
}
SQL_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "TIMESTAMP": "timestamp_ntz",
}

YEARS = [
    dict(zip(SCHEMAS["academic_years"], values))
    for values in [
        (1, "2024-25", 1, date(2024, 7, 17), date(2025, 3, 31), [date(2024, 8, 9)]),
        (2, "2025-26", 7, date(2025, 6, 16), date(2026, 3, 31), None),
        (3, "2026-27", 12, date(2026, 6, 15), date(2026, 12, 18), []),
    ]
]
CLASSES = [
    dict(zip(SCHEMAS["class_sections"], values), total_fees=Decimal(20000))
    for values in [
        (1, "Pre KG", 1, "Pre KG", 1, "Kindergarten"),
        (7, "I - A", 4, "I", 2, "Primary"),
        (42, "X - A", 13, "X", 3, "Higher"),
    ]
]
FOOTER = [{"adm_no": "Sign", "student_name": "Bursar"}] * 7
SUCCESS = "TRANSACTION IS SUCCESSFUL"

# Required options per job, set to the values that the job's reference SQL assumes.
REQUIRED_OPTIONS = {"yesterday_absentees": {"run_date": date(2026, 12, 1)}}

_STDOUT_LOCK = threading.Lock()


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build a landing table with defaults for IDs, row numbers, school, year, landing time and file name."""
    schema = SCHEMAS[table_name]
    defaults = {
        "school_id": 1,
        "academic_year": "2024-25",
        "landed_at": datetime(2025, 1, 1),
        "file_name": "export.csv",
    }
    id_column = "row_no" if "row_no" in schema else next(iter(schema))
    records = [
        {next(iter(schema)): 1, **defaults, id_column: row_no, **row}
        for row_no, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in schema.items()]),
    )


def write_landing_tables(landing_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all landing tables as Parquet. Omitted tables are empty, except academic years and class sections."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    tables = {"academic_years": YEARS, "class_sections": CLASSES, **tables}
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())),
            landing_dir / f"{name}.parquet",
        )
    return str(landing_dir)


def make_receipt(
    receipt_no: str,
    adm_no: str = "11",
    paid_on: str = "1-8-2024",
    amount: str = "500",
    **columns,
) -> dict:
    return {
        "cells": [
            "1",
            receipt_no,
            "I/A",
            adm_no,
            "ANKA",
            paid_on,
            "-",
            "0",
            amount,
            amount,
            "",
        ],
        **columns,
    }


def make_mark(
    adm_no: str | None, mark_date: date | None, mark_code: str | None = "P", **columns
) -> dict:
    return {"adm_no": adm_no, "mark_date": mark_date, "mark": mark_code, **columns}


def make_year_row(year_number: int, **columns) -> dict:
    return {"academic_year": YEARS[year_number - 1]["academic_year"], **columns}


def fee_sheet(*rows: dict) -> list[dict]:
    return [{"student_name": "ANKA", **row} for row in rows] + FOOTER


def make_payment_attempt(
    txn_id: str,
    time: str = "10:00:00",
    amount: str = "500",
    outcome: str = SUCCESS,
    **columns,
) -> dict:
    record = {
        "txn_id": txn_id,
        "udfex5": "11",
        "amount": amount,
        "description": outcome,
    }
    return {**record, "txn_date": f"31-Jul-2024 {time}", **columns}


def make_grid_file(text: str | None, **columns) -> dict:
    return {"file_kind": "attendance", "csv_text": text, **columns}


def make_html_table(
    headers: Sequence[str], *rows: Sequence, css_class: str = "table"
) -> str:
    html_rows = ["".join(f"<th>{header}</th>" for header in headers)]
    html_rows += ["".join(f"<td>{cell}</td>" for cell in row) for row in rows]
    return (
        f"<table class='{css_class}'>"
        + "".join(f"<tr>{html_row}</tr>\n" for html_row in html_rows)
        + "</table>"
    )


def make_page(report_kind: str, html: str | None, code: int = 1, **columns) -> dict:
    url = f"https://portal.invalid/{report_kind}?academic_years_id={code}"
    return {"report_kind": report_kind, "url": url, "html": html, **columns}


def make_collection_page(*students: tuple) -> dict:
    """Build the first academic year's collection report from ``(adm_no, fees, paid, concession, due)`` tuples."""
    rows = (
        (1, adm_no, "ANKA", 0, 0, fees, 0, 0, *rest) for adm_no, fees, *rest in students
    )
    return make_page("collection", make_html_table(["x"], *rows, css_class="b-t"))


def make_concessions_page(*concessions: tuple) -> dict:
    """Build the first academic year's concessions report from ``(adm_no, date, amount)`` tuples."""
    headers = ["Student Number", "Date", "Discount Given", *"abcde"]
    return make_page(
        "concessions",
        make_html_table(
            headers, *((*row, *"abcde") for row in concessions), css_class="table_view"
        ),
    )


def make_receipts_page(**receipts_by_mode: Sequence[tuple]) -> dict:
    """Build one account's receipts report for the first academic year from ``(adm_no, date, amount)`` tuples."""
    headers = [
        "S.No",
        "Student Name",
        "Student Number",
        "Date Added",
        "Total Received Amount",
    ]
    tables = {
        mode: make_html_table(headers, *((1, "ANKA", *row) for row in rows))
        for mode, rows in receipts_by_mode.items()
    }
    return make_page(
        "receipts",
        "".join(
            f"Account Name: FEES<br>Payment Mode: {mode}{tables[mode]}"
            for mode in tables
        ),
    )


def make_xlsx_from_xml(sheet_data: str, shared_strings: str = "") -> bytes:
    """Build a workbook whose first sheet is ``sheet2.xml``, with the given XML inside its ``sheetData``."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    targets = {"r0": "worksheets/sheet1.xml", "r1": "/xl/worksheets/sheet2.xml"}
    rels_xml = "".join(
        f'<Relationship Id="{rid}" Type="{rels_ns}/worksheet" Target="{path}"/>'
        for rid, path in targets.items()
    )
    rels_xml += (
        f'<Relationship Id="r2" Type="{rels_ns}/sharedStrings" Target="text.xml"/>'
    )
    sheets_xml = '<sheets><sheet r:id="r1"/><sheet r:id="r0"/></sheets>'
    parts = {
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rels_ns}">{sheets_xml}</workbook>',
        "xl/_rels/workbook.xml.rels": f"<Relationships>{rels_xml}</Relationships>",
        "xl/worksheets/sheet1.xml": f"<worksheet {main_xmlns}><sheetData><row><c><v>0</v></c></row></sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {main_xmlns}><sheetData>{sheet_data}</sheetData></worksheet>",
        "xl/text.xml": f"<sst {main_xmlns}>{shared_strings}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_xlsx_from_rows(rows: Iterable[Sequence]) -> bytes:
    """Build a workbook with the given rows, starting at row 1. ``None`` produces an empty cell."""

    def render_cell(row_no: int, column_index: int, value) -> str:
        address = f"{' AB'[column_index // 26].strip()}{chr(ord('A') + column_index % 26)}{row_no}"
        return (
            ""
            if value is None
            else f'<c r="{address}" t="inlineStr"><is><t>{escape(str(value))}</t></is></c>'
        )

    xml_rows = (
        "".join(render_cell(row_no, *item) for item in enumerate(row))
        for row_no, row in enumerate(rows, start=1)
    )
    return make_xlsx_from_xml("".join(f"<row>{xml_row}</row>" for xml_row in xml_rows))


def read_xlsx_cells(content: bytes | None) -> dict[tuple[int, int], str]:
    """Return the first sheet's non-blank cells keyed by (row, column), parsed independently of the library's reader."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return {}
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        return minidom.parseString(
            archive.read(part[1:] if part[0] == "/" else f"xl/{part}")
        ).getElementsByTagName(tag)

    def get_text(element, tag: str) -> str:
        return "".join(
            node.data
            for descendant in element.getElementsByTagName(tag)
            for node in descendant.childNodes
        )

    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    parts = [f"/{name}" for name in archive.namelist() if name.endswith(".xml")]
    shared_strings = [
        get_text(item, "t") for part in parts for item in find_elements(part, "si")
    ]
    cells = {}
    for cell in find_elements(
        targets[find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")], "c"
    ):
        value = (
            shared_strings[int(get_text(cell, "v"))]
            if cell.getAttribute("t") == "s"
            else get_text(cell, "v") + get_text(cell, "t")
        )
        address = cell.getAttribute("r")
        cells[int(address[1:]), ord(address[0]) - ord("A") + 1] = value.strip()
    return {position: value for position, value in cells.items() if value}


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls last."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def collect_values(df: DataFrame, column: str) -> list:
    """Collect one column's values in sorted order, nulls last."""
    return [value for (value,) in collect_rows(df, column)]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def fail_once(
    monkeypatch, target: object, method_name: str, after_calls: int = 0
) -> None:
    """Patch a method to raise once, after ``after_calls`` calls, to simulate an interrupted job."""
    original = getattr(target, method_name)
    call_counter = count()

    def flaky(*args, **kwargs):
        if next(call_counter) == after_calls:
            raise OSError("stopped for the test")
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method_name, flaky)


def read_csv_export(export: CsvExport) -> list[dict]:
    """Read the records of a CSV export that has headers, in file order, using the standard library parser."""
    files = sorted(Path(str(export.current()).removeprefix("file:")).rglob("*.csv"))
    return [
        record
        for file in files
        for record in csv.DictReader(
            io.StringIO(file.read_bytes().decode(), newline="")
        )
    ]


def list_table_files(spark: SparkSession, output_dir: str) -> dict[str, set[str]]:
    """Return the data files of each warehouse table."""
    return {
        name: set(table.read().inputFiles())
        for name, table in Warehouse(spark, output_dir).tables().items()
    }


def read_run_report(output_dir: str, name: str) -> dict:
    return json.loads(Path(output_dir, "reports", f"{name}.json").read_text())


def connect_duckdb(landing_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each landing table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(landing_dir, f"{name}.parquet")
        connection.sql(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def fetch_sql_rows(landing_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query and return its rows. The query may select from the library's reference SQL statements."""
    with connect_duckdb(landing_dir) as connection:
        return connection.sql(resolve_dependencies(query)).fetchall()


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring order and allowing for floating-point rounding."""

    def split_floats(rows: Iterable[Sequence]) -> list[tuple[str, list[float]]]:
        return sorted(
            (
                repr([... if isinstance(v, float) else v for v in row]),
                [v for v in row if isinstance(v, float)],
            )
            for row in rows
        )

    actual, expected = split_floats(actual), split_floats(expected)
    actual_counts = Counter(key for key, _ in actual)
    expected_counts = Counter(key for key, _ in expected)
    unexpected = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert (
        not unexpected and not missing
    ), f"surplus: {list(unexpected)[:3]}\nmissing: {list(missing)[:3]}"
    actual_floats, expected_floats = (
        [v for _, floats in rows for v in floats] for rows in (actual, expected)
    )
    assert actual_floats == pytest.approx(expected_floats, 1e-9)


def assert_matches_sql(df: DataFrame, landing_dir: str, query: str) -> None:
    """Assert that a DataFrame has the same schema and rows as a DuckDB query over the landing tables."""
    with connect_duckdb(landing_dir) as connection:
        expected = connection.sql(query)
        expected_types = [
            SQL_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(df.collect(), expected.fetchall())
