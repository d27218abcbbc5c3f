"""Tests for the loads' business rules and their reject, audit and export outputs. All personal data is fictional."""

from __future__ import annotations

import csv
import gzip
import re
import shutil
from datetime import date
from decimal import Decimal
from fractions import Fraction
from operator import itemgetter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from chalkline import loads
from chalkline.loads import attendance
from chalkline.sinks.warehouse import Warehouse
from chalkline.sources.landing import SchemaMismatchError
from tests.support import (
    FOOTER,
    SUCCESS,
    make_arrow_table,
    make_payment_attempt,
    read_csv_export,
    fee_sheet,
    make_grid_file,
    make_html_table,
    make_year_row,
    make_page,
    make_receipt,
    read_run_report,
    collect_rows,
    list_table_files,
    collect_values,
    read_xlsx_cells,
    make_xlsx_from_rows,
)


def read_reject_reasons(spark, output_dir: str, name: str) -> list[str]:
    return collect_values(
        Warehouse(spark, output_dir).rejects(name).read(), "reject_reason"
    )


def test_enrolment_statuses(spark, landed, out):
    first_year_grades = {"1": "5", " 2": "5", "3": "13", "4": "7", "6": "13.0"}
    roster = [
        {"adm_no": adm_no, "grade_id": grade}
        for adm_no, grade in first_year_grades.items()
    ]
    roster += [
        {"adm_no": adm_no, "academic_year": "2025-26"}
        for adm_no in ("1\t", "4", "5", "6")
    ]
    roster += [{"adm_no": " "}, {"adm_no": "9", "academic_year": "draft"}]
    landing_dir = landed(
        roster_rows=roster,
        transfer_rows=[{"adm_no": "3"}, {"adm_no": "4"}, {"adm_no": "4"}],
    )

    statuses = collect_rows(
        loads.load_enrolments(spark, landing_dir, out),
        "academic_year_id",
        "adm_no",
        "status_id",
    )
    assert [row[1:] for row in statuses[:5]] == [
        ("1", 1),
        ("2", 2),
        ("3", 4),
        ("4", 5),
        ("6", 1),
    ]
    assert [row[1:] for row in statuses[5:]] == [("1", 1), ("4", 1), ("5", 3), ("6", 1)]
    assert read_reject_reasons(spark, out, "students/rows") == [
        "blank key",
        "unknown year",
    ]
    assert (
        len(read_csv_export(Warehouse(spark, out).audit("roster_lines")))
        == read_run_report(out, "students")["row_count"]
        == 9
    )


def test_student_master_prefers_rows_with_parent_names_and_survives_failed_reload(
    spark, landed, out
):
    records = [
        ("2024-25", None, "no parents"),
        ("2026-27", "MIRA", "later"),
        ("2025-26", "MIRA", "kept"),
    ]
    roster = [
        dict(zip(("academic_year", "mother_name", "remarks"), record), adm_no="1")
        for record in records
    ]
    landing_dir = landed(roster_rows=roster)
    assert collect_values(
        loads.load_student_master(spark, landing_dir, out), "remarks"
    ) == ["kept"]

    pq.write_table(
        make_arrow_table("roster_rows", []).drop_columns("dob"),
        f"{landing_dir}/roster_rows.parquet",
    )
    with pytest.raises(SchemaMismatchError):
        loads.load_student_master(spark, landing_dir, out)
    assert (
        Warehouse(spark, out).table(loads.students.STUDENT_MASTER).read().count() == 1
    )


@pytest.mark.parametrize(
    ("load", "table", "rows", "column"),
    [
        (loads.load_enrolments, "roster_rows", [{"adm_no": "1"}], "gender"),
        (loads.load_student_master, "roster_rows", [{"adm_no": "1"}], "dob"),
        (loads.load_fee_ledger, "fee_sheet_rows", fee_sheet({"adm_no": "1"}), "fine"),
        (
            loads.load_gateway_transactions,
            "gateway_rows",
            [make_payment_attempt("T1")],
            "amount",
        ),
    ],
)
def test_schema_drift_in_later_file_preserves_existing_rows(
    spark, landed, out, tmp_path, load, table, rows, column
):
    landing_dir = tmp_path / "landed tables"
    table_dir = tmp_path / "landed tables" / f"{table}.parquet"
    shutil.copytree(
        landed(), landing_dir, ignore=shutil.ignore_patterns(table_dir.name)
    )
    table_dir.mkdir()
    valid_table = make_arrow_table(table, rows)
    pq.write_table(valid_table, table_dir / "a.parquet")
    assert load(spark, str(landing_dir), out).count() == 1
    files_before = list_table_files(spark, out)

    for drifted_table in (
        valid_table.drop_columns(column),
        valid_table.rename_columns({column: "renamed"}),
    ):
        pq.write_table(drifted_table, table_dir / "b.parquet")
        with pytest.raises(SchemaMismatchError, match=f"missing: {column}.*b.parquet"):
            load(spark, str(landing_dir), out)
    assert list_table_files(spark, out) == files_before


def test_fee_ledger_is_deduplicated_and_foreign_keys_match_dimensions(
    spark, landed, out
):
    records = [
        {
            "adm_no": "1",
            "class_no": "9",
            "payment_status": "RTE",
            "staff_name": "ONLY ON A REPEAT",
        },
        {
            "adm_no": "1",
            "class_no": "7",
            "total_fee_paid": "1,200",
            "exempted": "5",
            "total_fee_due": "2",
            "fine": "9",
        },
        {"adm_no": "2", "payment_status": "Total Paid", "staff_name": "A TEACHER"},
    ]
    sheet = [{"student_name": "ANKA", **record} for record in records] + FOOTER
    draft_sheet = [
        {**row, "sheet_id": 2, "academic_year": "draft"} for row in sheet[2:]
    ]
    landing_dir = landed(fee_sheet_rows=sheet + draft_sheet)

    ledger_df = loads.load_fee_ledger(spark, landing_dir, out)
    assert collect_rows(
        ledger_df, "sno", "total_fees", "staff_id", "payment_status_id"
    ) == [(2, 7, None, 1), (3, 0, 2, 3)]
    assert read_reject_reasons(spark, out, "fees_table/rows") == ["unknown year"]
    loads.load_ledger_dimensions(spark, landing_dir, out)
    staff = read_csv_export(Warehouse(spark, out).export("staff_dimension"))
    assert {row["staff_id"]: row["staff_name"] for row in staff} == {
        "1": "ONLY ON A REPEAT",
        "2": "A TEACHER",
    }


GRIDS = [
    "Students Number,Class,1.8.2024,02.08.2024,Notes\n1,ICSE (I - A),P,A\n3,,H,\n4,,P,P\n4,, A ,H\n5,,,\n99,,P,P\n",
    "5.8.2024,6.1.2025,Students Number,Class\nH,P,1,X - A\n,P,2\nP,TC,3,ICSE (V/Z)\nP,P,4\nP,P,786\n",
    "<html>Please sign in</html>",
]


@pytest.mark.parametrize("source", ["table", "folder"])
def test_attendance_statuses(spark, landed, out, tmp_path, source):
    ledger_rows = [
        {"adm_no": adm_no, "student_name": "ANKA"}
        for adm_no in ("1", "2", "3", "4", "5", "786")
    ]
    partition_dir = tmp_path / "grids" / "school_id=1" / "academic_year=2024-25"
    partition_dir.mkdir(parents=True)
    for index, text in enumerate(GRIDS):
        (partition_dir / f"{index}-grid.csv").write_text(text)
    grids = [
        {"file_kind": "attendance", "csv_text": text}
        for text in GRIDS
        if source == "table"
    ]
    landing_dir = landed(fee_sheet_rows=ledger_rows + FOOTER, csv_files=grids)

    attendance_df = loads.load_attendance(
        spark, landing_dir, out, files_dir=None if grids else str(tmp_path / "grids")
    )
    statuses = "".join(
        str(row[-1])
        for row in collect_rows(attendance_df, "adm_no", "mark_date", "status_id")
    )
    assert re.findall("....", statuses) == ["2142", "3332", "4020", "1222", "0000"]
    classes = collect_rows(
        attendance_df.select("adm_no", "class_no", "grade_id", "branch_id").distinct()
    )
    assert classes[:3] == [("1", 7, 4, 2), ("2", None, 0, 0), ("3", None, 8, 2)]
    assert read_reject_reasons(spark, out, "attendance_report/files") == [
        "no grid",
        "unknown header",
    ]
    report = read_run_report(out, "attendance_report")
    assert (
        report["students_in_grids"],
        report["students_in_ledger"],
        report["row_count"],
    ) == (6, 5, 20)


def test_all_years_attendance_ignores_marks_before_admission(spark, landed):
    grid = "Students Number,5.3.2024,1.8.2024,2.8.2024,1.8.2025\n17165,P,,P,P\n17166,P,,P,P"
    ledger_rows = [
        {"adm_no": "17165", "student_name": "ANKA", "class_label": "I - A"},
        {
            "adm_no": "17166",
            "student_name": "BORO",
            "class_label": "X - A",
            "academic_year": "2025-26",
        },
    ]
    landing_dir = landed(
        fee_sheet_rows=ledger_rows + FOOTER,
        csv_files=[{"file_kind": "attendance", "csv_text": grid}],
    )
    rows = collect_rows(
        loads.load_attendance_all_years(spark, landing_dir),
        "adm_no",
        "mark_date",
        "class_no",
        "status_id",
    )
    assert [row[2:] for row in rows] == [(7, 0), (7, 2), (0, 3), (0, 2), (42, 2)]


def test_sectioned_receipts(spark, landed, out):
    headers = [
        "S.No",
        "student number",
        "Student Name",
        "Date Added",
        "Total Received Amount",
    ]
    table = make_html_table(
        headers,
        *(
            (1, 11, "ANKA", "1-8-2024", 400),
            (2, 12, "BORO", "1-8-2024", 399),
            (3, 13, "CIDA", "soon", "1,200"),
        ),
        *((4, 14, "", "1-8-2024", 900), ("Totals", 15, "ALL", "", 9000)),
    )
    headerless_table = make_html_table(
        [], (1, 5, "I/A", 16, "DUVO", "2-8-2024", "-", 0, 0, 0, 500)
    )
    html = f"Account Name: A &amp; B<br>Payment Mode: CARD{table}Account Name:{headerless_table}CANCELLED RECEIPTS{table}"
    sign_in_page = make_page("receipts", "<p>Please sign in</p>")
    landing_dir = landed(
        portal_pages=[
            make_page("receipts", html),
            make_page("receipts", html, code=99),
            sign_in_page,
        ]
    )

    receipts_df = loads.load_sectioned_receipts(spark, landing_dir, out)
    assert collect_rows(
        receipts_df,
        "adm_no",
        "paid_on",
        "received_amount",
        "account_name",
        "payment_mode",
    ) == [
        ("11", date(2024, 8, 1), 400, "A & B", "CARD"),
        ("13", None, 1200, "A & B", "CARD"),
        ("16", date(2024, 8, 2), 500, "Unknown", "Unknown"),
    ]
    assert read_reject_reasons(spark, out, "daywise_fees_collection/pages") == [
        "no sections",
        "unknown year",
    ]
    assert (
        loads.load_sectioned_receipts(spark, landing_dir, out, append=True).count() == 6
    )
    assert (
        loads.load_sectioned_receipts(
            spark, landed(portal_pages=[sign_in_page]), out
        ).count()
        == 6
    )
    assert read_run_report(out, "daywise_fees_collection")["published"] is False


def test_invalid_flat_receipts_are_rejected_with_reason(spark, landed, out):
    summary_row = {"cells": ["TERM FEE", "9"]}
    rows = [
        make_receipt("1"),
        make_receipt("2", paid_on="someday"),
        {"cells": ["note"]},
        summary_row,
        make_receipt("3"),
    ]
    rows += [
        {**row, "page_id": 2, "academic_year": "2025-26"}
        for row in (make_receipt("4"), summary_row, make_receipt("5"))
    ]
    rows += [make_receipt("6", page_id=3, academic_year="draft")]
    assert collect_values(
        loads.load_flat_receipts(spark, landed(receipt_rows=rows), out), "receipt_no"
    ) == ["1", "4", "5"]
    assert read_reject_reasons(spark, out, "flat_receipts/rows") == [
        "date",
        "width",
        "width",
        "year",
    ]


def test_portal_collection_concession_and_payment_reports(spark, landed, out):
    collection_row = (1, 11, "ANKA", 0, 0, "1,20,000", 0, 0, 12.9, "None", 1)
    collection = make_html_table(["x"], collection_row, range(13), css_class="x b-t")
    headers = ["Student Number", "DATE", "Discount Given", "Student Name", *"abcd"]
    concession_row = (11, "01-02-2025", 50, "ANKA", *"abcd")
    concessions = make_html_table(
        headers,
        concession_row,
        concession_row,
        (11, "2-30-2025", *concession_row[2:]),
        css_class="table_view",
    )
    payments = make_html_table(
        ["Amount", "Refund On", "Amount", "Difference"],
        (400, "01/01/1970", 900, "Missmatch"),
    )
    reports = {
        "collection": collection,
        "concessions": concessions,
        "payments": payments,
    }
    landing_dir = landed(
        portal_pages=[
            *(make_page(*report) for report in reports.items()),
            make_page("payments", None),
        ]
    )

    assert collect_rows(
        loads.load_fee_collection(spark, landing_dir, out),
        "total_fees",
        "total_fee_paid",
    ) == [(120000, 12)]
    assert read_reject_reasons(spark, out, "fees_collection/rows") == ["width"]
    assert (
        read_csv_export(Warehouse(spark, out).audit("fees_collection"))[0][
            "student_name"
        ]
        == "ANKA"
    )
    assert (
        collect_values(loads.load_concessions(spark, landing_dir, out), "granted_on")
        == [date(2025, 2, 1)] * 2
    )
    assert read_reject_reasons(spark, out, "fee_concession_report/rows") == ["date"]
    payments_df = loads.load_portal_payments(spark, landing_dir, out)
    assert collect_rows(
        payments_df, "term_amount", "received_amount", "refund_on", "is_mismatch"
    ) == [(400, 900, None, True)]
    assert read_reject_reasons(spark, out, "portal_payments/pages") == ["no table"]


def test_gateway_rows_are_deduplicated_by_largest_amount_before_status_filter(
    spark, landed, out
):
    records = [
        ("T1", "8500", SUCCESS),
        ("T1", "9000", SUCCESS),
        ("T2", "7000", "FAILED"),
        ("T2", "6000", SUCCESS),
    ]
    records += [("T3", None, SUCCESS), ("T3", "400", SUCCESS), (" ", "1", SUCCESS)]
    landing_dir = landed(
        gateway_rows=[
            dict(zip(("txn_id", "amount", "description"), record)) for record in records
        ]
    )
    payments_df = loads.load_gateway_transactions(spark, landing_dir, out)
    assert collect_rows(payments_df, "id", "txn_id", "amount") == [
        (1, "T1", 9000),
        (2, "T3", 400),
    ]
    report = read_run_report(out, "gateway_transactions")
    assert (report["repeated_ids_before"], report["repeated_ids_after"]) == (3, 0)


def test_older_fee_sheets_with_wrong_column_count_are_rejected(spark, landed, out):
    def make_sheet_file(num_columns: int) -> dict:
        records = [
            "banner",
            "banner",
            ",".join("h" * num_columns),
            "1,ANKA,11,,,,,,,70,20,10",
            *["8,Bursar,Sign"] * 7,
        ]
        return {
            "file_kind": "fee_sheet",
            "academic_year": "2023-24",
            "csv_text": "\r\n".join(records),
        }

    fees_df = loads.load_older_fee_sheets(
        spark,
        landed(
            csv_files=[
                make_sheet_file(19),
                make_sheet_file(18),
                {"file_kind": "fee_sheet"},
            ]
        ),
        out,
    )
    assert collect_rows(fees_df, "academic_year", "adm_no", "total_fees") == [
        ("2023-24", "11", 100)
    ]
    assert read_reject_reasons(spark, out, "older_fees_table/files") == [
        "width",
        "width",
    ]


def parse_statement_lines(cells: dict[tuple[int, int], str]):
    def parse_decimal(row_no: int, column: int) -> Decimal | None:
        text = cells.get((row_no, column), "")
        return round(Decimal(text), 2) if re.fullmatch(r"-?\d+(\.\d+)?", text) else None

    class_label = "LKG - A"
    for row_no in range(6, max(cells, default=[0])[0] - 54):
        first_cell = cells.get((row_no, 1), "")
        if re.search(r"\b(Pre KG|[LU]KG|I{1,3}|IV|VI{0,3}|I?X)\b", first_cell):
            class_label = first_cell
        if first_cell in ("", "S.No.", "Total") or (row_no, 2) not in cells:
            continue
        fees, paid, discount, due = (
            parse_decimal(row_no, column) for column in (6, 9, 10, 11)
        )
        terms = [0] * 4
        if fees is not None and paid is not None:
            surcharge = (
                0 if class_label.startswith(("LKG - ", "UKG - ", "X - ")) else 400
            )
            term_fee = (Fraction(fees) - surcharge) / 4
            paid_amount = Fraction(paid)
            terms[0] = term_fee * (paid_amount >= term_fee)
            terms[1] = min(paid_amount - term_fee, term_fee + surcharge) * (
                paid_amount > term_fee
            )
            terms[2] = min(paid_amount - 2 * term_fee - surcharge, term_fee) * (
                paid_amount > 2 * term_fee + surcharge
            )
            terms[3] = (term_fee - Fraction(discount or 0)) * (
                paid_amount > 3 * term_fee + surcharge
            )
        yield row_no, cells[row_no, 2], cells.get((row_no, 3)), class_label, *map(
            int, terms
        ), paid, discount, due


def test_term_statements_match_reference_implementation(spark, medium, landed, out):
    student = [1, "11", "ANKA", 0, 0, 24200, 0, 0, 9000, 0, 15200]
    body = [
        student,
        ["Visitors"],
        student,
        ["CLASS: IX/A"],
        student[:6],
        ["Total", "x"],
        [2, None, "NO NUMBER"],
    ]
    edge_case_xlsx = make_xlsx_from_rows([["banner"]] * 5 + body + [student] * 55)
    workbooks = pq.read_table(f"{medium}/fee_workbooks.parquet").to_pylist()
    workbooks += [
        {"workbook_id": -1, "school_id": -1, "xlsx": edge_case_xlsx},
        {"workbook_id": -2, "xlsx": edge_case_xlsx[:50]},
    ]
    sheets = {
        workbook["workbook_id"]: read_xlsx_cells(workbook["xlsx"])
        for workbook in workbooks
    }
    expected = [
        (workbook_id, *line)
        for workbook_id, cells in sheets.items()
        for line in parse_statement_lines(cells)
    ]

    statements_df = loads.build_term_statements(
        spark, landed(fee_workbooks=workbooks), out
    )
    assert collect_rows(statements_df.drop("school_id")) == sorted(expected)
    warehouse = Warehouse(spark, out)
    assert -2 in collect_values(
        warehouse.rejects("term_statements/files").read(), "workbook_id"
    )
    exported_rows = read_csv_export(warehouse.export("term_statements"))
    assert [
        (int(row["workbook_id"]), int(row["row_no"])) for row in exported_rows
    ] == sorted(row[:2] for row in expected)
    assert [exported_rows[0][f"term{term_no}"] for term_no in (1, 2, 3)] == [
        "6050",
        "2950",
        "",
    ]
    by_class_rows = read_csv_export(warehouse.export("term_statements_by_class"))
    section_key = itemgetter("workbook_id", "class_label")
    row_orders = (
        [row["row_no"] for row in sorted(rows, key=section_key)]
        for rows in (by_class_rows, exported_rows)
    )
    assert next(row_orders) == next(row_orders)
    assert (
        len(
            list(
                Path(out).glob(
                    "exports/term_statements_by_class/*/school_id=-1/section=*"
                )
            )
        )
        == 2
    )


def test_statement_export_writes_one_file_per_section_partition(
    spark, landed, out, configure
):
    configure({"spark.sql.shuffle.partitions": "1"})
    student = [1, "11", "ANKA", 0, 0, 24200, 0, 0, 9000, 0, 15200]
    content = make_xlsx_from_rows(
        [["banner"]] * 5 + [student, ["I - A"], student[:2]] + [student] * 55
    )
    workbooks = [{"workbook_id": 1, "xlsx": content}] * 2 + [
        {"school_id": None, "xlsx": content},
        {"xlsx": None},
    ]
    loads.build_term_statements(spark, landed(fee_workbooks=workbooks), out)

    section_dirs = Path(out).glob(
        "exports/term_statements_by_class/*/school_id=*/section=*"
    )
    assert [
        [file.suffix for file in section_dir.iterdir()] for section_dir in section_dirs
    ] == [[".csv"]] * 4
    exported_rows = read_csv_export(
        Warehouse(spark, out).export("term_statements_by_class")
    )
    actual = sorted(
        map(itemgetter("class_label", "student_name", "term1"), exported_rows)
    )
    assert actual == [("I - A", "", "")] * 3 + [("LKG - A", "ANKA", "6050")] * 3
    Warehouse(spark, out).export("later").write(spark.range(1))
    assert list(Path(out).glob("exports/later/*/.part-*.crc"))


def test_attendance_dimensions_contain_only_observed_members(spark, landed):
    files = [
        make_grid_file("Students Number,Class,1.8.2024,2.8.2024\n1,ICSE (I - A),,A")
    ]
    landing_dir = landed(csv_files=files, fee_sheet_rows=fee_sheet({"adm_no": "1"}))
    assert collect_rows(
        loads.load_attendance_dimensions(spark, landing_dir).drop("school_id")
    ) == [
        ("branch", 2, "Primary", None, None),
        ("class", 7, "I - A", 4, None),
        ("grade", 4, "I", 2, "#ADD8E6"),
        ("status", 1, "Absent", None, None),
        ("status", 3, "Not Joined", None, None),
    ]


def test_fee_sheets_with_different_schemas_are_unioned_by_name(spark, landed, out):
    body = 'banner\nbanner\nFINE,Adm. No,Student-Name,Note,fine,Class/No\n"1,200",7,BORO,x,3,7.5\n2.5,8,CIDA\n1,9,\n'
    files = [
        {"file_kind": "fee_sheet", "csv_text": text}
        for text in (body + "total\n" * 7, "banner")
    ]
    landing_dir = landed(
        csv_files=files,
        fee_sheet_rows=fee_sheet({"adm_no": " 1", "term1": "#REF!", "class_no": "7.0"}),
    )

    for _ in range(2):
        archive_df = loads.conform_fee_sheets(spark, landing_dir, out)
    assert collect_rows(
        archive_df,
        "adm_no",
        "row_no",
        "term1",
        "fine",
        "class_no",
        "n_missing",
        "n_unreadable",
    ) == [
        ("1", 1, 0, 0, 7, 0, 1),
        ("7", 4, 0, 0, None, 12, 2),
        ("8", 5, 0, 2.5, None, 12, 0),
    ]
    assert read_reject_reasons(spark, out, "fee_archive/rows") == ["blank name"]
    assert read_reject_reasons(spark, out, "fee_archive/files") == ["no header"]
    report = (
        Warehouse(spark, out)
        .rejects("fee_archive/columns")
        .read()
        .filter("source_table = 'csv_files'")
        .first()
    )
    assert (report.missing_columns[:2], report.dropped_columns) == (
        ["fb_no", "term1"],
        ["Note", "fine"],
    )

    schema_ddl = "adm_no string, student_name string, note string, fine decimal(6,1)"
    custom_df = loads.conform_fee_sheets(
        spark, landing_dir, columns=schema_ddl, defaults={"note": "-", "fine": 9}
    )
    assert collect_rows(custom_df, "adm_no", "note", "fine") == [
        ("1", "-", 9),
        ("7", "x", 9),
        ("8", "-", 2.5),
    ]


def test_attendance_audit_is_gzipped_csv_with_all_rows(spark, landed, out):
    grids = [make_grid_file("Students Number,1.8.2024,2.8.2024\n01,A,P")]
    attendance_df = loads.load_attendance(
        spark, landed(fee_sheet_rows=fee_sheet({"adm_no": "01"}), csv_files=grids), out
    )
    audit = Warehouse(spark, out).audit("attendance_report")
    files = Path(str(audit.current()).removeprefix("file:")).glob("part-*")
    records = [
        row
        for file in files
        for row in csv.DictReader(gzip.decompress(file.read_bytes()).decode().split())
    ]
    daily_statuses = sorted(
        map(itemgetter("adm_no", "mark_date", "status_id"), records)
    )
    assert daily_statuses == [("01", "2024-08-01", "1"), ("01", "2024-08-02", "2")]
    assert collect_rows(audit.read(attendance_df.schema)) == collect_rows(attendance_df)


@pytest.mark.parametrize(
    "load", [loads.load_attendance, loads.load_attendance_all_years]
)
def test_attendance_parallelism_scales_with_student_count(
    spark, landed, out, configure, monkeypatch, load
):
    configure({"spark.sql.shuffle.partitions": "1"})
    monkeypatch.setattr(attendance, "STUDENT_YEARS_PER_TASK", 10, raising=False)
    ledger_rows = fee_sheet(*({"adm_no": str(adm_no)} for adm_no in range(40)))
    grids = [
        make_grid_file(
            "Students Number,1.8.2024"
            + "".join(f"\n{adm_no},P" for adm_no in range(40))
        )
    ]
    attendance_df = load(
        spark, landed(fee_sheet_rows=ledger_rows, csv_files=grids), out
    )
    assert attendance_df.count() == 40
    assert len(attendance_df.inputFiles()) >= 4


def test_attendance_write_avoids_partition_sort_and_reread_for_audit(
    spark, landed, out, monkeypatch
):
    writes = []

    def spy_on(write):
        def wrapper(writer: DataFrameWriter, path: str, **options) -> None:
            writes.append((options.get("partitionBy"), writer._df.inputFiles()))
            write(writer, path, **options)

        return wrapper

    for file_format in ("parquet", "csv"):
        monkeypatch.setattr(
            DataFrameWriter, file_format, spy_on(getattr(DataFrameWriter, file_format))
        )
    # The admission number that needs CSV quoting and the malformed files are synthetic edge cases.
    text = 'Students Number,1.8.2024,2.12.2024\n"1,""\n2",,P\n,A,A'
    grids = [
        make_grid_file(text, file_id=1),
        make_grid_file(text, file_id=1),
        make_grid_file(text, **make_year_row(2)),
        make_grid_file(text, school_id=None),
    ]
    grids += [
        make_grid_file(text, academic_year=None),
        make_grid_file(None),
        make_grid_file(""),
    ]
    ledger_rows = fee_sheet(
        *(make_year_row(year, adm_no='1,"\n2') for year in (1, 2, 3))
    )
    attendance_df = loads.load_attendance(
        spark, landed(fee_sheet_rows=ledger_rows, csv_files=grids), out
    )

    assert collect_rows(attendance_df, "academic_year_id", "status_id") == [
        (1, 2),
        (1, 3),
        (2, 2),
        (2, 3),
    ]
    assert collect_rows(
        Warehouse(spark, out).audit("attendance_report").read(attendance_df.schema)
    ) == collect_rows(attendance_df)
    assert {Path(file).parent.name for file in attendance_df.inputFiles()} == {
        "academic_year_id=1",
        "academic_year_id=2",
    }
    assert not any(
        partition_by or set(input_files) & set(attendance_df.inputFiles())
        for partition_by, input_files in writes
    )
