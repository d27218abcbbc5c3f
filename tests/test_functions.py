from __future__ import annotations

import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chalkline.functions.cells import cell, find_header_positions
from chalkline.functions.classes import grade_branch, label_grade, plain_label
from chalkline.functions.dates import date_range, parse_date, parse_time
from chalkline.functions.fees import allocate_terms, status_group
from chalkline.functions.numbers import (
    parse_integer,
    parse_money,
    parse_number,
    parse_whole_money,
)
from chalkline.functions.text import (
    WHITESPACE,
    clean_cell,
    clean_text,
    extract_labelled_value,
    name_key,
    without_markers,
)

few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def evaluate_column_function(spark, function, values, dtype="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {dtype}")
    return [result for (result,) in df.select(function("value")).collect()]


def assert_parses(spark, function, cases: dict, dtype="string") -> None:
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, cases, dtype)))
        == cases
    )


@few_examples
@given(st.lists(st.text(WHITESPACE + "!~a0é😀\x00\x1f\x7f", max_size=5), min_size=150))
def test_cleaning_strips_only_unicode_whitespace(spark, texts):
    expected = [text.strip(WHITESPACE) or None for text in texts]
    assert evaluate_column_function(spark, clean_cell, texts) == expected
    assert evaluate_column_function(spark, clean_text, texts) == expected


@few_examples
@given(st.lists(st.text("0123456789" * 2 + ".-+e,", max_size=12), min_size=150))
def test_parse_number_matches_python_decimal(spark, texts):
    def parse_with_decimal(text: str) -> Decimal | None:
        if (
            not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", text)
            or abs(float(text)) > 1e11
        ):
            return None
        rounded = Decimal(text if float(text) else 0).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
        return rounded if abs(rounded) < 10**10 else None

    assert evaluate_column_function(spark, parse_number, texts) == list(
        map(parse_with_decimal, texts)
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_number_parsing_edge_cases(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    too_large = ["1e99999999999", "9999999999.995"]
    invalid_cases = dict.fromkeys(
        ["1,200", "nan", "Infinity", "1d", "१२", "12\n", None, *too_large]
    )
    valid_cases = {
        "1e3": 1000,
        ".5": Decimal("0.5"),
        "-0.005": Decimal("-0.01"),
        "1e-99999999": 0,
        "0e99": 0,
    }
    assert_parses(
        spark, parse_number, {**valid_cases, **invalid_cases, "0" * 50 + "7": 7}
    )
    assert_parses(spark, parse_money, {"24.0": 24, **dict.fromkeys(invalid_cases, 0)})
    assert_parses(
        spark,
        parse_integer,
        {"007": 7, "7.0": 7, "7.001": 7, "-3": -3, "7.5": None, "10000000000": None},
    )
    assert_parses(
        spark,
        parse_whole_money,
        {"1,20,000": 120000, "12.9": 12, "-12.9": -12, "None": 0},
    )


def test_parse_date_defaults_to_day_first_and_rejects_invalid_dates(spark):
    invalid_cases = dict.fromkeys(
        [
            "31-02-2020",
            "29-2-2023",
            "01-02-20",
            "2020-02-01",
            "1-1-1899",
            "0-1-2020",
            "",
            None,
        ]
    )
    assert_parses(
        spark,
        parse_date,
        {
            "01-02-2020": date(2020, 2, 1),
            "29-2-2024": date(2024, 2, 29),
            **invalid_cases,
        },
    )
    multi_format_cases = {
        "2025-1-9": date(2025, 1, 9),
        "9.1.2025": date(2025, 1, 9),
        "9x1x2025": None,
        "9-1-2025": None,
    }
    assert_parses(
        spark, lambda text: parse_date(text, "yyyy-M-d", "d.M.yyyy"), multi_format_cases
    )


def test_parse_time_preserves_local_time_in_dst_gap(spark):
    invalid_cases = dict.fromkeys(
        [
            "1-Jan-2025 24:00:00",
            "31-Apr-2025 10:00:00",
            "1-Anf-2025 10:00:00",
            "1-Jan-2025",
        ]
    )
    assert_parses(
        spark,
        parse_time,
        {"09-mAR-2025 02:30:00": datetime(2025, 3, 9, 2, 30), **invalid_cases},
    )


def test_date_range_includes_end_date(spark):
    cases = {
        date(2025, 2, 1): [date(2025, 1, 1), date(2025, 2, 1)],
        date(2024, 12, 31): None,
    }
    assert_parses(
        spark, lambda end: date_range(F.lit(date(2025, 1, 1)), end, 31), cases, "date"
    )


def test_parses_class_labels(spark):
    label_cases = {
        "ICSE (VIII - A)": "VIII - A",
        "I/B": "I - B",
        "ICSE (Pre KG - )": "Pre KG",
        "ICSE ()": None,
    }
    assert_parses(spark, plain_label, label_cases)
    assert_parses(
        spark,
        label_grade,
        {"I - A": 4, "VIII - A": 11, "IX - C": 12, "V - I": 4, "XI": 0, None: 0},
    )
    assert_parses(spark, grade_branch, {3: 1, 4: 2, 8: 2, 13: 3, 0: 0, None: 0}, "int")


def test_normalizes_names_and_payment_statuses(spark):
    assert_parses(spark, name_key, {"an\xa0ka  ro": "ANKARO", None: None})
    assert_parses(spark, without_markers, {"nan": None, "None": None, "Nan": "Nan"})
    status_cases = {
        "total PAID": "Paid",
        "2 Terms Paid": "Partially Paid",
        "rte": "RTE",
    }
    assert_parses(
        spark, status_group, {**status_cases, "4 Terms": "Unknown", None: "Unknown"}
    )


def test_extract_labelled_value_uses_last_matching_line(spark):
    lines = [["Mode: CASH", "other", "Mode: paid by: CARD "], ["Mode:"], []]
    assert evaluate_column_function(
        spark,
        lambda column: extract_labelled_value(column, "Mode"),
        lines,
        "array<string>",
    ) == ["CARD", None, None]


def test_duplicate_headers_resolve_to_distinct_positions(spark):
    target_headers = ["Amount", "Adm No.", "Amount"]
    header_rows = [["x", "AMOUNT", "adm_no", "Amount"], ["Amount"], [], None]
    positions = evaluate_column_function(
        spark,
        lambda column: find_header_positions(column, target_headers, "loose"),
        header_rows,
        "array<string>",
    )
    assert positions == [[1, 2, 3], [0, -1, -1], [-1, -1, -1], [-1, -1, -1]]


def test_out_of_bounds_cells_are_null(spark):
    df = spark.createDataFrame([([" a ", "", "c"],)], "cells array<string>")
    assert tuple(df.select(*map(cell, (0, 1, 3, -1, -4))).first()) == (
        "a",
        None,
        None,
        "c",
        None,
    )


def test_term_allocation(spark):
    cases = {
        ("LKG - A", 24200, 24200, 0): (6050, 6050, 6050, 6050),
        ("LKG - A", 24200, 3000, 0): (0, 0, 0, 0),
        ("LKG - A", 24200, 9000, None): (6050, 2950, 0, 0),
        ("I - A", 29000, 14700, 0): (7150, 7550, 0, 0),
        ("I - A", 29000, 20000, 0): (7150, 7550, 5300, 0),
        ("I - A", 29000, 21851, 0): (7150, 7550, 7150, 7150),
        ("I - A", 29000, 28000, 1000): (7150, 7550, 7150, 6150),
        ("I - A", 29000, 22000, 8000): (7150, 7550, 7150, -850),
        ("IX - A", 42200, 42200, 0): (10450, 10850, 10450, 10450),
        ("X - A", 1003, 1003, 0): (250, 250, 250, 250),
        ("I - A", 0, 0, 0): (-100, 100, 0, 0),
        ("I - A", 29000, None, 0): (0, 0, 0, 0),
    }
    df = spark.createDataFrame(
        list(cases), "label string, fees int, paid int, discount int"
    )
    allocated_rows = df.withColumns(allocate_terms(*df.columns)).collect()
    assert {row[:4]: row[4:] for row in allocated_rows} == cases
