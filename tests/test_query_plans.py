"""Physical plan checks for performance regressions that small test data would not reveal."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from chalkline import identity, loads, models, quality, reports
from chalkline.cli import JOBS
from chalkline.loads.fees import build_ledger_rows
from chalkline.records import Records
from chalkline.records.grids import aggregate_grid_students, build_yearly_day_sets
from chalkline.records.keys import SCHOOL_YEAR
from chalkline.sources import landing
from tests.support import (
    REQUIRED_OPTIONS,
    make_grid_file,
    get_physical_plan,
    collect_rows,
)


@pytest.fixture(autouse=True)
def as_if_large(configure, monkeypatch):
    """Disable size-based broadcast joins so that queries are planned as for large tables."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(landing, "SMALL_DIMENSION_BYTES", -1)


@pytest.fixture
def all_plans(spark, empty, monkeypatch):
    """Return a job runner that captures the physical plan of each checkpoint, Parquet write and result."""
    plans = []
    original_checkpoint = DataFrame.checkpoint
    original_parquet = DataFrameWriter.parquet

    def record_and_checkpoint(df: DataFrame) -> DataFrame:
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    def run_job(name: str, **options) -> list[str]:
        result_df = JOBS[name](
            spark, empty, **REQUIRED_OPTIONS.get(name, {}), **options
        )
        return [*plans, get_physical_plan(result_df)]

    monkeypatch.setattr(DataFrame, "checkpoint", record_and_checkpoint)
    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return run_job


@pytest.mark.parametrize(
    "name",
    [
        *quality.__all__,
        *reports.__all__,
        *loads.__all__,
        *identity.__all__,
        *models.__all__,
        "refresh_dashboard",
    ],
)
def test_plans_avoid_cross_joins_single_partitions_and_python_udfs(all_plans, name):
    assert (
        re.findall(
            "Cartesian|NestedLoop|SinglePartition|BatchEvalPython",
            "".join(all_plans(name)),
        )
        == []
    )


@pytest.mark.parametrize(
    ("name", "options", "table", "pushed"),
    [
        (
            "attendance_trend",
            {"month": date(2026, 9, 9)},
            "attendance_marks",
            "LessThanOrEqual(mark_date,2026-09-30)",
        ),
        *(
            (
                name,
                {"year": 2},
                "attendance_marks",
                "GreaterThanOrEqual(mark_date,2025-06-16)",
            )
            for name in ("attendance_trend", "chronic_absentees", "absentee_list")
        ),
        *(
            (name, {"year": 2}, table, "StringContains(academic_year,2025-26)")
            for table, job_names in {
                "csv_files": "grid_attendance_by_day grid_attendance_by_student",
                "fee_sheet_rows": "fee_summary payments_by_branch students_by_payment_status term_dues",
                "receipt_rows": "collections_by_date student_fee_history",
            }.items()
            for name in job_names.split()
        ),
    ],
)
def test_year_and_month_filters_are_pushed_down(
    all_plans, name, options, table, pushed
):
    scan_filters = re.findall(
        rf"{table}\.parquet\]\nPushedFilters: (.*)", "".join(all_plans(name, **options))
    )
    assert any(pushed in filters for filters in scan_filters)


def test_fee_history_does_not_checkpoint(all_plans):
    (plan,) = all_plans("student_fee_history")
    assert "rangepartitioning" not in plan


def test_staff_join_filters_out_null_staff_names(spark, empty):
    plan = get_physical_plan(build_ledger_rows(Records(spark, empty).fee_lines))
    assert re.findall(r"Left keys.*staff_name.*\n.*\nJoin type: (\w+)", plan) == [
        "Inner"
    ]
    assert "isnotnull(staff_name" in plan


def test_student_marks_are_merged_without_sort_aggregate(spark, landed):
    # The ragged, blank and duplicate records are synthetic.
    dated_csv = (
        "Students Number,Class,1.8.2024,2.12.2024\n1,,,P\n1,X/A,A\n2\n,I/A,,H,surplus"
    )
    undated_csv = "Class,Students Number\nI/A,1\nI/A,3"
    files = [
        make_grid_file(dated_csv, file_id=1),
        make_grid_file(dated_csv, file_id=1),
        make_grid_file(undated_csv),
        make_grid_file(None),
    ]
    records = Records(spark, landed(csv_files=files))
    students_df = aggregate_grid_students(
        build_yearly_day_sets(records.csv_files("attendance"), records.years),
        SCHOOL_YEAR,
    )
    assert collect_rows(
        students_df.selectExpr("adm_no", "class_label", "first_marked", "size(marks)")
    ) == [
        ("1", "X - A", date(2024, 8, 1), 2),
        ("2", None, None, 2),
        ("3", "I - A", None, 0),
        (None, "I - A", date(2024, 12, 2), 2),
    ]
    assert "SortAggregate" not in get_physical_plan(students_df)


def test_scans_prune_unused_columns(spark, empty):
    (schema,) = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_physical_plan(reports.gateway_outcomes(spark, empty)),
    )
    assert schema.count(":") == 8


def test_date_filters_are_pushed_down(spark, empty):
    yesterday_df = reports.yesterday_absentees(spark, empty, run_date=date(2026, 12, 1))
    assert "EqualTo(mark_date,2026-11-30)" in get_physical_plan(yesterday_df)
    absentees_df = reports.absentee_list(spark, empty, from_day=date(2026, 9, 1))
    assert "GreaterThanOrEqual(mark_date,2026-09-01)" in get_physical_plan(absentees_df)
