"""Build a deliberately corrupted copy of a landing directory for tests. All dirty values are synthetic."""

from __future__ import annotations

import csv
import io
import random
import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq

from chalkline.sources.layouts import SCHEMAS
from tests.support import write_landing_tables

DIRTY_VALUES = [
    *(
        "",
        " ",
        "\xa0\t",
        "nan",
        "None",
        "NaT",
        "#REF!",
        "-",
        "786",
        "0412",
        "412A",
        "test",
        "T9",
        "Total",
        "TERM 1",
    ),
    *(
        "1,200",
        "7.0",
        "7.5",
        "-12.905",
        ".5",
        "1e3",
        "+4",
        "9999999999.994",
        "9999999999.996",
        "100000000",
        "१२",
    ),
    *(
        "999999999999999999",
        "007",
        "1-2-2020",
        "31-02-2020",
        "01-02-20",
        "1-1-1899",
        "2025-1-9",
        "9/1/2025",
    ),
    *(
        "09-mar-2025 02:30:00",
        "2-NOV-2025 01:30:00",
        "31-Apr-2025 10:00:00",
        "A",
        "P",
        "H",
        "TC",
        "p",
    ),
    *(
        "ICSE (I/B)",
        "ICSE ()",
        "Pre KG -",
        "V - I",
        "XI",
        "not paid",
        "2 TERMS",
        "FeMale",
        "అనూష రావు",
        "😀",
    ),
    *('say "hi", \\ twice', "two\r\nlines", "tab\there", "long " * 400),
]
PADDINGS = [" ", "\t", "\xa0", "\u2003", "\n", "\u3000 "]

# Per-table overrides that simulate data skew. Each is applied to about a third of the rows.
HOT_KEYS = {
    "roster_rows": [{"dob": "1-1-2015"}, {"father_aadhar": "1234 5678 9012"}],
    "fee_sheet_rows": [{"staff_name": "ONE TEACHER"}],
    "gateway_rows": [{"udfex5": "17100"}, {"txn_id": "1"}],
    "attendance_marks": [{"mark": "A"}],
}


def _corrupt_text(text: str | None, rng: random.Random, rate: float) -> str | None:
    random_value = rng.random()
    if random_value < rate:
        return rng.choice([None, *DIRTY_VALUES])
    if random_value < 2 * rate and text is not None:
        return rng.choice(PADDINGS) + text + rng.choice(PADDINGS)
    return text


def _corrupt_csv(text: str, rng: random.Random) -> str:
    buffer = io.StringIO()
    records = csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
    csv.writer(buffer).writerows(
        [_corrupt_text(cell, rng, 0.02) for cell in record] for record in records
    )
    return buffer.getvalue()


def _corrupt_html(html: str, rng: random.Random) -> str:
    return re.sub(
        r"(<t[dh]>)([^<]*)",
        lambda match: match[1] + (_corrupt_text(match[2], rng, 0.02) or ""),
        html,
    )


def _corrupt_row(table_name: str, row: dict, rng: random.Random) -> dict:
    for column, data_type in SCHEMAS[table_name].items():
        if column in ("academic_year", "file_kind", "file_name", "report_kind", "url"):
            row[column] += rng.choice(["", "", *PADDINGS])
        elif column == "csv_text":
            row[column] = row[column] and _corrupt_csv(row[column], rng)
        elif column == "html":
            row[column] = row[column] and _corrupt_html(row[column], rng)
        elif column == "cells":
            row[column] = (
                [_corrupt_text(cell, rng, 0.01) for cell in row[column]]
                if rng.random() < 0.99
                else []
            )
        elif column == "mark_date" and rng.random() < 0.01:
            row[column] = rng.choice(
                [None, date(1969, 12, 31), date(2025, 3, 20), date(2026, 5, 1)]
            )
        elif data_type == "string":
            row[column] = _corrupt_text(row[column], rng, 0.04)
    for overrides in HOT_KEYS.get(table_name, ()):
        if rng.random() < 1 / 3:
            row.update(overrides)
    return row


def make_dirty_copy(source_dir: str, target_dir: Path, seed: int = 1) -> str:
    """Copy the landing tables with shuffled rows, dirty values, hot keys and ambiguous year and class lookups."""
    rng = random.Random(seed)
    tables = {
        table_name: pq.read_table(f"{source_dir}/{table_name}.parquet").to_pylist()
        for table_name in SCHEMAS
    }
    years, classes = tables.pop("academic_years"), tables.pop("class_sections")
    for table_name, rows in tables.items():
        tables[table_name] = [
            _corrupt_row(table_name, row, rng) for row in rng.sample(rows, len(rows))
        ]

    years = [
        {**year, "academic_year_id": 10 * year["academic_year_id"]} for year in years
    ]
    years[1]["holidays"] = None
    years.append({**years[0], "academic_year_id": 15, "end_date": date(2025, 7, 1)})
    inverted_date_range = {
        "start_date": date(2027, 6, 1),
        "end_date": date(2027, 5, 30),
    }
    years.append(
        {
            "academic_year_id": 40,
            "academic_year": " 2027-28",
            "portal_code": 17,
            **inverted_date_range,
        }
    )
    classes.append(
        {
            **classes[5],
            "class_no": 412,
            "class_label": f" {classes[5]['class_label']}",
            "total_fees": None,
        }
    )
    return write_landing_tables(
        target_dir, academic_years=years, class_sections=classes, **tables
    )
