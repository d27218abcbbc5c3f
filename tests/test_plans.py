"""Tests for maintenance jobs under failures, duplicates and reruns. All personal data is synthetic."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from chalkline import loads, plans
from chalkline.cli import JOBS
from chalkline.loads.fees import FEE_LEDGER, LEDGER_COLUMNS
from chalkline.plans import attendance_merge, refresh
from chalkline.sinks.tables import Table
from chalkline.sinks.warehouse import Warehouse
from chalkline.sources.landing import LandingReader
from chalkline.sources.layouts import GATEWAY_COLUMNS
from tests.support import (
    SUCCESS,
    fail_once,
    fee_sheet,
    make_html_table,
    make_mark,
    make_receipt,
    make_receipts_page,
    read_run_report,
    collect_rows,
    list_table_files,
    collect_values,
    make_xlsx_from_rows,
)


def test_interrupted_refresh_resumes_on_restart(spark, small, landed, out, monkeypatch):
    warehouse = Warehouse(spark, out)
    run_time = datetime(2026, 12, 20, 2)
    loads.load_student_master(spark, landed(roster_rows=[{"adm_no": "old"}]), out)

    fail_once(monkeypatch, refresh, "load_attendance")
    with pytest.raises(OSError, match="stopped"):
        plans.refresh_warehouse(spark, small, out, run_time=run_time)
    assert read_run_report(out, "refresh")["finished"] is False
    assert "attendance_report" not in warehouse.tables()
    ledger_before = warehouse.table(refresh.FEE_LEDGER).current()

    counts = dict(
        plans.refresh_warehouse(spark, small, out, run_time=run_time).collect()
    )
    assert counts == {
        name: read_run_report(out, name)["row_count"] for name in warehouse.tables()
    }
    assert len(counts) == 9 and all(counts.values())
    assert warehouse.table(refresh.FEE_LEDGER).current() == ledger_before

    daily_counts_df = plans.query_warehouse(
        spark, out, "SELECT mark_date, count(*) AS n FROM attendance_report GROUP BY 1"
    )
    assert sum(collect_values(daily_counts_df, "n")) == counts["attendance_report"]
    assert collect_values(plans.list_unused_folders(spark, out), "table_name") == [
        "student_list"
    ]
    assert collect_values(
        plans.restore_table(spark, out, "student_list", run_time), "adm_no"
    ) == ["old"]


def test_refresh_recounts_only_tables_not_loaded_in_current_run(spark, landed, out):
    warehouse = Warehouse(spark, out)
    run_time = datetime(2026, 12, 20, 2)
    loads.load_sectioned_receipts(
        spark,
        landed(portal_pages=[make_receipts_page(Cash=[("11", "1-8-2024", 500)])]),
        out,
    )
    landing_dir = landed(
        roster_rows=[
            {"adm_no": "11"},
            {"adm_no": "11"},
            {"adm_no": None},
            {"adm_no": "12"},
        ]
    )

    counts_df = plans.refresh_warehouse(spark, landing_dir, out, run_time=run_time)
    expected = dict.fromkeys(warehouse.tables(), 0) | {
        "students": 3,
        "student_list": 2,
        "daywise_fees_collection": 1,
    }
    assert counts_df.inputFiles() == []
    assert counts_df.dtypes == [("table_name", "string"), ("row_count", "bigint")]
    assert dict(counts_df.collect()) == expected

    master_table = warehouse.table(refresh.STUDENT_MASTER)
    master_table.replace(master_table.read().filter("adm_no = '12'"))
    rerun_counts_df = plans.refresh_warehouse(
        spark, landing_dir, out, run_time=run_time
    )
    assert dict(rerun_counts_df.collect()) == expected | {"student_list": 1}


def test_merge_is_idempotent_and_order_independent(spark, landed, out):
    day = date(2026, 7, 1)
    later = datetime(2026, 8, 1)
    first_dir = landed(
        attendance_marks=[
            make_mark("1", day, "A"),
            make_mark("2", date(2026, 9, 1)),
            make_mark(" ", day),
            make_mark("1", None),
        ]
    )
    second_dir = landed(attendance_marks=[make_mark(" 1", day, " ", landed_at=later)])
    for landing_dir in (second_dir, first_dir, first_dir):
        merged_df = plans.merge_attendance_exports(spark, landing_dir, out)
    assert collect_rows(merged_df, "adm_no", "mark") == [("1", None), ("2", "P")]
    rejects_df = Warehouse(spark, out).rejects("merged_marks/rows").read()
    assert collect_values(rejects_df, "reject_reason") == ["blank key", "no date"]


def test_merge_rewrites_only_affected_date_partitions(spark, landed, out):
    days = [date(2026, 7, day_of_month) for day_of_month in (1, 2, 3)]
    plans.merge_attendance_exports(
        spark, landed(attendance_marks=[make_mark("1", day) for day in days]), out
    )
    files_before = list_table_files(spark, out)["merged_marks"]
    plans.merge_attendance_exports(
        spark, landed(attendance_marks=[make_mark("2", days[1])]), out
    )
    (replaced_file,) = files_before - list_table_files(spark, out)["merged_marks"]
    assert "mark_date=2026-07-02" in replaced_file


def test_merge_sorts_marks_only_within_bounded_range_partitions(
    spark, landed, out, monkeypatch
):
    partition_columns = set()
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, path: str, **options) -> None:
        partition_columns.add(options.get("partitionBy"))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    monkeypatch.setattr(attendance_merge, "ROWS_PER_TASK", 20, raising=False)
    landing_dir = landed(
        attendance_marks=[make_mark(str(i), date(2026, 7, 1)) for i in range(400)]
    )
    merged_df = plans.merge_attendance_exports(spark, landing_dir, out)
    rows_per_file = [pq.read_metadata(file).num_rows for file in merged_df.inputFiles()]
    assert partition_columns == {None, "mark_date"}
    assert sum(rows_per_file) == 400 and max(rows_per_file) <= 30


def test_load_patch_and_publish_share_one_ledger_table(spark, landed, out):
    patches = [
        {"adm_no": adm_no, "fine": "70", "entered_at": datetime(2025, 1, 1)}
        for adm_no in "13"
    ]
    first_row = {"adm_no": "1", "fine": "5", "payment_status": "Total Paid"}
    other_school_row = {"adm_no": "2", "school_id": 2, "payment_status": "RTE"}
    landing_dir = landed(
        fee_sheet_rows=fee_sheet(first_row, other_school_row), fee_patches=patches
    )

    def read_ledger(columns: str = "adm_no, fine") -> list[tuple]:
        return collect_rows(
            plans.query_warehouse(spark, out, f"SELECT {columns} FROM fees_table")
        )

    assert loads.load_fee_ledger(spark, landing_dir, out).columns == LEDGER_COLUMNS
    patched_df = plans.apply_fee_patches(spark, landing_dir, out)
    assert collect_rows(patched_df) == [
        (1, 1, "1", None, 70, True),
        (2, 1, "2", None, 0, False),
    ]
    assert read_ledger() == [("1", 70), ("2", 0)]

    resent_dir = landed(
        fee_sheet_rows=fee_sheet(
            first_row, {"adm_no": "4", "payment_status": "Not Paid"}
        )
    )
    assert collect_rows(plans.publish_checked_ledger(spark, resent_dir, out)) == [
        (1, 1, 2, 0, True, 2, 0)
    ]
    assert read_ledger("adm_no, fine, payment_status_id") == [
        ("1", 5, 2),
        ("2", 0, 1),
        ("4", 0, 3),
    ]

    landing_dir = landed(
        fee_sheet_rows=fee_sheet(first_row, {"adm_no": "3"}), fee_patches=patches
    )
    loads.load_fee_ledger(spark, landing_dir, out)
    assert collect_values(
        plans.apply_fee_patches(spark, landing_dir, out), "patched"
    ) == [True, True]
    assert read_ledger() == [("1", 70), ("3", 70)]


def test_school_year_with_duplicate_student_keeps_existing_rows(
    spark, landed, out, monkeypatch
):
    def land_fee_sheets(amount_paid: str, *school_ids: int) -> str:
        rows = (
            {"school_id": school_id, "adm_no": "1", "total_fee_paid": amount_paid}
            for school_id in school_ids
        )
        return landed(fee_sheet_rows=fee_sheet(*rows))

    warehouse = Warehouse(spark, out)
    plans.publish_checked_ledger(spark, land_fee_sheets("10", 1, 2), out)
    fail_once(monkeypatch, Table, "publish", after_calls=1)
    with pytest.raises(OSError, match="stopped"):
        plans.publish_checked_ledger(spark, land_fee_sheets("20", 1, 2, 2), out)
    assert collect_values(warehouse.table(FEE_LEDGER).read(), "total_fee_paid") == [
        10,
        10,
    ]

    publish_status_df = plans.publish_checked_ledger(
        spark, land_fee_sheets("20", 1, 2, 2), out
    )
    assert collect_rows(publish_status_df, "school_id", "published", "stored_paid") == [
        (1, True, 20),
        (2, False, 10),
    ]
    assert collect_values(
        warehouse.rejects("fees_table/quarantine").read(), "school_id"
    ) == [2, 2]


def test_applies_latest_patch_and_rejects_unmatched_patches(spark, landed, out):
    patch_values = [("1", "waived", 2), ("1", "70", 1), ("9", "70", 1)]
    patches = [
        {"adm_no": adm_no, "fine": fine, "entered_at": datetime(2025, month, 1)}
        for adm_no, fine, month in patch_values
    ]
    ledger_rows = fee_sheet(
        {"adm_no": "1", "fine": "5", "permission_upto": "May"},
        {"adm_no": "2", "fine": "5"},
    )
    # The second run has no fee sheets, so its result must come from patching the stored ledger.
    for sheet_rows in (ledger_rows, []):
        patched_df = plans.apply_fee_patches(
            spark, landed(fee_sheet_rows=sheet_rows, fee_patches=patches), out
        )
        assert [row[2:] for row in collect_rows(patched_df)] == [
            ("1", None, 0, True),
            ("2", None, 5, False),
        ]
    assert collect_values(
        Warehouse(spark, out).rejects("fees_table/patches").read(), "adm_no"
    ) == ["9"]


def test_cascade_removals_reports_counts_per_table(spark, landed, out):
    ledger_rows = fee_sheet(
        {"adm_no": "1", "class_no": "1"}, {"adm_no": "2", "class_no": "1"}
    )
    marks = [
        make_mark(adm_no, date(2024, 8, day), class_label="Pre KG")
        for adm_no in "12"
        for day in (1, 2, 2)
    ]
    marks.append(make_mark("1", date(2025, 4, 1), class_label="I/A"))
    landing_dir = landed(
        fee_sheet_rows=ledger_rows,
        attendance_marks=marks,
        transfer_rows=[{"adm_no": "1"}],
    )
    remaining_df = plans.cascade_removals(spark, landing_dir, out)
    assert collect_rows(remaining_df, "adm_no", "academic_year_id", "class_no") == [
        ("1", None, 7),
        *[("2", 1, None)] * 3,
    ]
    assert read_run_report(out, "remaining_ledger") == {
        "rows_removed": 1,
        "rows_cleared": 1,
    }
    assert read_run_report(out, "remaining_attendance") == {
        "rows_removed": 2,
        "rows_cleared": 2,
    }


def test_ingests_inbox_files_into_landing_tables(spark, tmp_path, out):
    headers = [
        {"txn_id": "Brand Txn ID", "settlement_date_2": "Settlement Date"}.get(n, n)
        for n in GATEWAY_COLUMNS
    ]
    payment_row = [
        {"txn_id": "007", "amount": 900, "description": SUCCESS}.get(name, name)
        for name in GATEWAY_COLUMNS
    ]
    documents = {
        "rosters/1-older.csv": "banner\nbanner\n" + "h," * 17 + "h\n1, 11,ANKA",
        "rosters/2-draft.csv": "banner\nbanner\nh\n1",
        "transfers/list.csv": "banner\nbanner\nClass,ADM NO\nI - A,11",
        "attendance_grids/1-august.csv": "Students Number,1.8.2025\n11,P",
        "flat_receipts/1-page.html": make_html_table(["x"], make_receipt("5")["cells"])
        + make_html_table([], ["legend"]),
        "collection/1-page.html": make_html_table(["x"], range(13), css_class="b-t"),
        "gateway/1-usual.xlsx": make_xlsx_from_rows([headers, payment_row]),
        "gateway/2-moved.xlsx": make_xlsx_from_rows(
            [[], ["Description", "Amount", "Txn ID", "Note"], [SUCCESS, 50, "008", "x"]]
        ),
        "gateway/3-foreign.xlsx": make_xlsx_from_rows(
            [[*"abcdefg"], [*"xxxxx", 24200, "x"]]
        ),
        "gateway/4-blank.xlsx": make_xlsx_from_rows([]),
    }
    files = {
        name.replace("/", "/school_id=3/academic_year=2025-26/"): content
        for name, content in documents.items()
    }
    files["academic_years/years.csv"] = (
        "academic_year_id,academic_year,portal_code,start_date,end_date,holidays\n"
        "2,2025-26,7,2025-06-16,2026-03-31,2025-08-15 2025-10-02\n"
    )
    for name, content in files.items():
        path = Path(tmp_path, "inbox", name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())

    counts = dict(plans.take_in_files(spark, str(tmp_path / "inbox"), out).collect())
    assert (counts["csv_files"], counts["fee_sheet_rows"], len(counts)) == (1, 0, 12)
    reader = LandingReader(spark, out, strict=True)
    assert collect_values(reader.raw("academic_years"), "holidays") == [
        [date(2025, 8, 15), date(2025, 10, 2)]
    ]
    assert collect_rows(
        reader.raw("roster_rows"), "school_id", "row_no", "adm_no", "apaar_id"
    ) == [(3, 4, "11", None)]
    assert collect_values(
        Warehouse(spark, out).rejects("roster_rows/files").read(), "file_name"
    ) == ["draft.csv"]
    assert collect_rows(reader.raw("transfer_rows"), "adm_no", "class_label") == [
        ("11", "I - A")
    ]
    assert collect_values(reader.raw("receipt_rows"), "cells") == [
        make_receipt("5")["cells"]
    ]
    assert collect_rows(
        reader.raw("gateway_rows"),
        "txn_id",
        "amount",
        "merchant_name",
        "settlement_date_2",
    ) == [
        ("007", "900", "merchant_name", "settlement_date_2"),
        ("008", "50", None, None),
    ]
    rejects_df = Warehouse(spark, out).rejects("gateway_rows/files").read()
    assert collect_rows(rejects_df, "workbook_id", "reject_reason") == [
        (3, "no txn_id"),
        (4, "blank sheet"),
    ]
    assert collect_values(
        loads.load_fee_collection(spark, out), "academic_year_id"
    ) == [2]
