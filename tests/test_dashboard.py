"""Tests for the dashboard table and database, with hand-computed expected values. All personal data is synthetic."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from chalkline import plans
from chalkline.plans import dashboard
from chalkline.records import Records
from tests.support import (
    make_collection_page,
    make_concessions_page,
    fee_sheet,
    make_grid_file,
    make_mark,
    make_receipts_page,
    collect_rows,
    collect_values,
)


def test_computes_metrics_for_every_filter_combination(spark, landed, out):
    # Student 1 is absent on 1 August (the grid takes precedence over the registers) and on all 30 days of September.
    september_marks = [
        make_mark(adm_no, date(2024, 9, 1) + timedelta(n), "A")
        for n in range(30)
        for adm_no in "19"
    ]
    pages = [
        make_receipts_page(
            CASH=[(1, "5-8-2024", 500), (1, "5-8-2024", 500), (9, "soon", 400)]
        ),
        make_concessions_page((1, "1-9-2024", 25)),
        make_collection_page((1, 1, 0, 0, 0)),
    ]
    landing_dir = landed(
        fee_sheet_rows=fee_sheet(
            {
                "adm_no": "1",
                "class_no": "7",
                "payment_status": "rte",
                "total_fee_due": "30",
            }
        ),
        csv_files=[
            make_grid_file("Students Number,1.8.2024,2.8.2024,3.8.2024\n1,A,P,")
        ],
        attendance_marks=[
            *september_marks,
            make_mark("1", date(2024, 8, 3), "A"),
            make_mark("1", date(2024, 10, 1), "H"),
        ],
        portal_pages=pages,
    )
    metrics = {
        row[2:5]: row[5:]
        for row in plans.refresh_dashboard(spark, landing_dir, out).collect()
    }

    assert {
        key[2]: values for key, values in metrics.items() if key[:2] == ("I - A", "RTE")
    } == {
        "2024-08": (0, 0, 0, 1000, 0, 1, 1, 1, 1),
        "2024-09": (0, 0, 0, 0, 25, 0, 30, 1, 1),
        "2024-10": (0, 0, 0, 0, 0, 0, 0, 0, 0),
        "All": (1, 1, 30, 1000, 25, 1, 31, 1, 1),
    }
    assert metrics["Unknown", "All", "Unknown"] == (0, 0, 0, 400, 0, 0, 0, 0, 0)
    assert metrics["All", "All", "All"] == (1, 1, 30, 1400, 25, 1, 61, 2, 1)
    assert len(metrics) == 3 * 4 + 3 * 3 + 5

    filters = {
        "year": 1,
        "class_label": "All",
        "payment_status": "RTE",
        "month": "2024-08",
    }
    filtered_df = plans.refresh_dashboard(
        spark, landing_dir, out, **filters, attendance_status="present"
    )
    assert collect_rows(filtered_df, "n_present", "n_absent") == [(1, 0)]
    assert collect_values(
        plans.dashboard_list(spark, landing_dir, name="chronic_absentees", year=1),
        "adm_no",
    ) == ["1"]
    assert collect_values(
        plans.dashboard_list(
            spark, landing_dir, name="absentees", class_label="Unknown"
        ),
        "adm_no",
    ) == ["9"]


def test_aggregation_parallelism_scales_with_row_count(
    spark, landed, configure, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "1"})
    monkeypatch.setattr(dashboard, "ROWS_PER_TASK", 20, raising=False)
    marks = [
        make_mark(str(adm_no), date(2024, month, 1), "A")
        for adm_no in range(60)
        for month in (8, 9)
    ]
    metrics_df = dashboard.compute_student_metrics(
        Records(spark, landed(attendance_marks=marks))
    )
    partition_totals_df = (
        metrics_df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(F.sum("n_absent").alias("n"))
    )
    absences_per_partition = collect_values(partition_totals_df, "n")
    assert sum(absences_per_partition) == 2 * len(marks)
    assert max(absences_per_partition) < len(marks)
