"""Tests for streaming jobs under late-arriving data and mid-batch failures."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chalkline import streaming
from chalkline.sinks.tables import Table
from chalkline.sinks.warehouse import Warehouse
from tests.support import (
    YEARS,
    make_arrow_table,
    make_payment_attempt,
    make_mark,
    make_page,
    make_receipt,
    collect_rows,
    list_table_files,
    collect_values,
)


@pytest.fixture
def deliver(tmp_path):
    """Return a function that appends a Parquet file to each given table and returns the landing directory."""
    pq.write_table(
        make_arrow_table("academic_years", YEARS), tmp_path / "academic_years.parquet"
    )

    def append_files(**tables: list[dict]) -> str:
        for name, rows in tables.items():
            table_dir = Path(tmp_path, f"{name}.parquet")
            table_dir.mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(name, rows),
                table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
            )
        return str(tmp_path)

    return append_files


def absence_on(school_id: int, day: date, adm_no: str) -> dict:
    return make_mark(adm_no, day, "A", school_id=school_id)


def receipt_on(school_id: int, day: date, adm_no: str) -> dict:
    return make_receipt(
        f"{day}/{adm_no}", adm_no, f"{day:%d-%m-%Y}", school_id=school_id
    )


def payment_on(school_id: int, day: date, adm_no: str) -> dict:
    return make_payment_attempt(
        f"{day}/{adm_no}",
        udfex5=adm_no,
        txn_date=f"{day:%d-%b-%Y} 10:00:00",
        school_id=school_id,
    )


@pytest.mark.parametrize(
    ("job", "table", "entry"),
    [
        (streaming.stream_daily_attendance, "attendance_marks", absence_on),
        (
            partial(streaming.stream_absence_alerts, threshold=0),
            "attendance_marks",
            absence_on,
        ),
        (streaming.stream_daily_collections, "receipt_rows", receipt_on),
        (streaming.stream_gateway_transactions, "gateway_rows", payment_on),
        (streaming.stream_payment_sessions, "gateway_rows", payment_on),
    ],
)
def test_on_time_and_late_rows_rewrite_only_affected_partitions(
    spark, deliver, out, job, table, entry
):
    # Schools 1 and 2 fall into different buckets.
    oldest_day, _, latest_day = days = (
        date(2024, 8, 1),
        date(2025, 8, 1),
        date(2026, 8, 1),
    )
    job(
        spark,
        deliver(
            **{
                table: [
                    entry(school_id, day, "1") for school_id in (1, 2) for day in days
                ]
            }
        ),
        out,
    )
    files_before = list_table_files(spark, out)

    landing_dir = deliver(
        **{table: [entry(1, oldest_day, "2"), entry(2, latest_day, "2")]}
    )
    assert collect_rows(job(spark, landing_dir, out)) == collect_rows(
        job(spark, landing_dir, batches=1)
    )

    for name, files in list_table_files(spark, out).items():
        rewritten_partitions = {
            Path(file).parent.name for file in files_before[name] - files
        }
        assert len(rewritten_partitions) == (0 if name == "payment_attempts" else 2)
        assert (
            name == "payment_attempts"
            or len({Path(file).parent.name for file in files_before[name]}) == 6
        )
    with pytest.raises(ValueError, match="4 buckets"):
        job(spark, landing_dir, out, buckets=5)


def test_late_absence_overrides_present_mark(spark, deliver, out):
    day = date(2026, 7, 1)
    streaming.stream_daily_attendance(
        spark, deliver(attendance_marks=[make_mark("1", day), make_mark("2", day)]), out
    )
    landing_dir = deliver(
        attendance_marks=[make_mark(" 1", day, "A"), make_mark("2", day)]
    )
    assert collect_rows(streaming.stream_daily_attendance(spark, landing_dir, out)) == [
        (1, day, 1, 1, 0, 0)
    ]


def test_late_absence_moves_alert_date_earlier(spark, deliver, out):
    def process_absences(*days: int) -> list[tuple]:
        landing_dir = deliver(
            attendance_marks=[make_mark("1", date(2026, 7, day), "A") for day in days]
        )
        return collect_rows(
            streaming.stream_absence_alerts(spark, landing_dir, out, threshold=2),
            "crossed_on",
            "n_absent",
        )

    assert process_absences(10, 11, 11) == []
    assert process_absences(12) == [(date(2026, 7, 12), 3)]
    assert process_absences(1) == [(date(2026, 7, 11), 4)]


def test_corrected_receipt_is_retracted_from_previous_date(spark, deliver, out):
    streaming.stream_daily_collections(
        spark, deliver(receipt_rows=[make_receipt("1", page_id=5)]), out
    )
    receipts = [
        make_receipt("1", paid_on="9-10-2024", amount="70", page_id=6),
        make_receipt("1", amount="1", page_id=4),
    ]
    totals_df = streaming.stream_daily_collections(
        spark, deliver(receipt_rows=receipts), out
    )
    assert collect_rows(totals_df) == [(1, date(2024, 10, 9), 1, 70)]


def test_higher_amount_gateway_rows_update_or_delete_transactions(spark, deliver, out):
    streaming.stream_gateway_transactions(
        spark,
        deliver(gateway_rows=[make_payment_attempt("T1"), make_payment_attempt("T2")]),
        out,
    )
    updates = [
        make_payment_attempt("T1", amount="900", txn_date="unknown"),
        make_payment_attempt("T2", amount="900", outcome="FAILED"),
    ]
    transactions_df = streaming.stream_gateway_transactions(
        spark, deliver(gateway_rows=updates), out
    )
    assert collect_rows(transactions_df, "txn_id", "amount", "txn_date") == [
        ("T1", 900, None)
    ]


def test_matches_receipts_that_arrive_before_payment(spark, deliver, out):
    days = ("30-7-2024", "31-7-2024", "7-8-2024", "8-8-2024")
    receipts = [
        make_receipt(str(receipt_no), paid_on=day)
        for receipt_no, day in enumerate(days)
    ]
    assert streaming.stream_payment_matching(
        spark, deliver(receipt_rows=receipts, gateway_rows=[]), out
    ).isEmpty()
    landing_dir = deliver(
        receipt_rows=receipts,
        gateway_rows=[make_payment_attempt("T1"), make_payment_attempt("T1")],
    )
    assert collect_values(
        streaming.stream_payment_matching(spark, landing_dir, out), "receipt_no"
    ) == ["1", "2"]


def test_late_payment_attempt_merges_two_sessions(spark, deliver, out):
    attempts = [
        make_payment_attempt("T1", "23:20:00", outcome="FAILED"),
        make_payment_attempt("T2", txn_date="1-Aug-2024 00:20:00"),
    ]
    assert (
        streaming.stream_payment_sessions(
            spark, deliver(gateway_rows=attempts), out
        ).count()
        == 2
    )
    sessions_df = streaming.stream_payment_sessions(
        spark, deliver(gateway_rows=[make_payment_attempt("T1", "23:50:00")]), out
    )
    assert collect_rows(sessions_df) == [
        (1, "11", datetime(2024, 7, 31, 23, 20), datetime(2024, 8, 1, 0, 20), 2, True)
    ]


def test_pages_with_unknown_year_are_quarantined_once(spark, deliver, out):
    for _ in range(2):
        streaming.stream_receipt_pages(
            spark, deliver(portal_pages=[make_page("receipts", None, code=99)]), out
        )
    assert (
        Warehouse(spark, out).table(streaming.receipts.UNDATED_PAGES).read().count()
        == 1
    )
