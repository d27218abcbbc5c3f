"""Test the source readers against the standard library's parsers. Malformed documents are synthetic."""

from __future__ import annotations

import csv
import io
import random
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from chalkline.functions.text import WHITESPACE
from chalkline.plans import extract_html_tables, scan_workbook_cells
from chalkline.records import Records
from chalkline.session import build_session
from chalkline.sinks.warehouse import Warehouse
from chalkline.sources.csv_records import parse_csv_records
from chalkline.sources.folders import write_landing_files, read_csv_files
from chalkline.sources.html_tables import (
    split_html_sections,
    parse_html_tables,
    explode_table_rows,
)
from chalkline.sources.intake import gateway_rows, validate_gateway_workbooks
from chalkline.sources.landing import LandingReader, SchemaMismatchError
from chalkline.sources.workbooks import parse_workbook_rows
from chalkline.storage import SharedPath, checkpoint
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_page,
    get_physical_plan,
    collect_rows,
    collect_values,
    make_xlsx_from_xml,
    read_xlsx_cells,
    make_xlsx_from_rows,
)


def test_parse_csv_records_matches_csv_module(spark):
    rng, files, expected = random.Random(1), [], []
    for file_id in range(60):
        records = [
            [
                "".join(rng.choices('a ,"\n\r\\é', k=rng.randrange(4)))
                for _ in range(rng.randrange(1, 5))
            ]
            for _ in range(rng.randrange(6))
        ]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=rng.choice(["\r\n", "\n\r\n"])).writerows(
            records
        )
        files.append(
            (file_id, rng.choice(["", "\N{BYTE ORDER MARK}"]) + buffer.getvalue())
        )
        expected += [
            (file_id, row_no, cells) for row_no, cells in enumerate(records, start=1)
        ]
    files_df = spark.createDataFrame(
        [*files, (-1, None)], "file_id int, csv_text string"
    )
    assert collect_rows(parse_csv_records(files_df)) == expected


@pytest.mark.parametrize("footer_rows", [0, 7])
def test_row_numbers_are_continuous_across_file_chunks(spark, footer_rows):
    row_counts = [0, 7, 8, 1000, 1007, 2003]
    files = [
        (row_count, "\n".join(map(str, range(1, row_count + 1))))
        for row_count in row_counts
    ]
    records_df = parse_csv_records(
        spark.createDataFrame(files, "file_id int, csv_text string"), footer_rows
    )
    assert collect_rows(records_df) == [
        (row_count, n, [str(n)])
        for row_count in row_counts
        for n in range(1, row_count - footer_rows + 1)
    ]


def test_parse_csv_records_tolerates_long_fields_and_malformed_quotes(spark):
    long_field = 'a"b\n' * 50_000
    files = [
        (1, '"' + long_field.replace('"', '""') + '",end'),
        (2, 'a,"never closed\nb,c"d"e'),
    ]
    records = parse_csv_records(
        spark.createDataFrame(files, "file_id int, csv_text string")
    ).collect()
    assert records[0].cells == [long_field, "end"]


class ReferenceTableParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.tables, self.cells, self.piece = [], None, ""

    def handle_starttag(self, tag, attrs):
        self.end_piece()
        if tag == "table":
            self.tables.append(((dict(attrs).get("class") or "").strip() or None, []))
        elif tag == "tr":
            self.tables[-1][1].append({"th": [], "td": []})
        elif tag in ("th", "td"):
            self.cells = self.tables[-1][1][-1][tag]
            self.cells.append("")

    def handle_endtag(self, tag):
        self.end_piece()
        if tag in ("th", "td"):
            self.cells = None

    def handle_data(self, data):
        self.piece += data

    def end_piece(self):
        if self.cells:
            self.cells[-1] += self.piece.strip(WHITESPACE)
        self.piece = ""


def test_extract_html_tables_matches_reference_parser(spark, medium, landed):
    edge_case_html = """<script>"<table><tr><td>no"</script><TaBle data-class=no title='a>b' CLASS = " x &amp; y ">
        <!-- <tr><td>hidden</td></tr> --><thead><tr><th> A <br/> B</th><td>mixed</td></tr></thead>
        <tr id=1><td colspan=2>&nbsp;&lt;b&gt; &#x20B9;&apos;&check; </td><td>1 < 2</td><td></td></tr></table>"""
    pages = [
        *pq.read_table(f"{medium}/portal_pages.parquet").to_pylist(),
        make_page("other", edge_case_html, page_id=-1),
    ]
    expected = []
    for page in pages:
        parser = ReferenceTableParser()
        parser.feed(page["html"] or "")
        for table_no, (css_class, rows) in enumerate(parser.tables, start=1):
            data_rows = (
                (row_no, row["td"])
                for row_no, row in enumerate(rows, start=1)
                if row["td"]
            )
            expected += [
                (page["page_id"], table_no, n, css_class, rows[0]["th"], cells)
                for n, cells in data_rows
            ]
    assert_same_rows(
        extract_html_tables(spark, landed(portal_pages=pages)).collect(), expected
    )


def test_unclosed_elements_end_at_next_tag_of_same_type(spark):
    pages_df = spark.createDataFrame(
        [("<table><tr><td>a<td>b<tr><td>c<table><tr><td>d",)], "html string"
    )
    assert collect_rows(
        explode_table_rows(parse_html_tables(pages_df)), "table_no", "cells"
    ) == [(1, ["a", "b"]), (1, ["c"]), (2, ["d"])]


def test_split_html_sections_stops_at_end_marker_and_ignores_comments(spark):
    html = "top<!-- Part: x END --><p>Part: one</p><table></table><i>Note: late</i>Part: two<table></table>END Part: 3"
    sections_df = split_html_sections(
        spark.createDataFrame([(1, html), (2, None)], "id int, html string"),
        "Part:",
        "END",
    )
    assert collect_rows(sections_df, "id", "section_no") == [(1, 1), (1, 2), (2, None)]
    tables_df = parse_html_tables(sections_df, labels={"part": "Part", "note": "Note"})
    assert collect_rows(tables_df, "part", "note") == [("one", "late"), ("two", None)]


def test_parse_workbook_rows_handles_all_cell_types(spark):
    shared_strings_xml = "<si><t>plain</t></si><si><r><t>ri</t></r><r><t>ch &amp;</t></r><rPh><t>sound</t></rPh></si>"
    sheet_xml = """<row r="2"><c r="B2" t="s"><v>1</v></c><c t="inlineStr"><is><t> inline </t></is></c></row>
        <row><c r="A3"><f>1+1</f><v>2.0</v></c></row><row r="9"><c r="AA9" t="str"><v> </v></c></row>"""
    rows_df = parse_workbook_rows(
        spark.createDataFrame(
            [(1, make_xlsx_from_xml(sheet_xml, shared_strings_xml))],
            "id int, xlsx binary",
        )
    )
    assert collect_rows(rows_df, "row_no", "last_row_no", "cells") == [
        (2, 3, [None, "rich &", "inline"]),
        (3, 3, ["2.0"]),
    ]


def test_workbook_scan_extracts_cells_and_rejects_corrupt_files(
    spark, medium, landed, out
):
    workbooks = pq.read_table(f"{medium}/fee_workbooks.parquet").to_pylist()
    valid_xlsx = make_xlsx_from_xml('<row r="1"><c r="A1"><v>1</v></c></row>')
    contents = [None, b"", valid_xlsx[:99], valid_xlsx, valid_xlsx]
    workbooks += [
        {"workbook_id": workbook_id, "xlsx": content}
        for workbook_id, content in enumerate(contents)
    ]
    expected_cells = {
        workbook["workbook_id"]: read_xlsx_cells(workbook["xlsx"])
        for workbook in workbooks
    }

    cells_df = scan_workbook_cells(spark, landed(fee_workbooks=workbooks), out)
    assert_same_rows(
        cells_df.collect(),
        [
            (key, *position, text)
            for key in expected_cells
            for position, text in expected_cells[key].items()
        ],
    )
    rejects_df = Warehouse(spark, out).rejects("workbook_rows/files").read()
    assert collect_values(rejects_df, "workbook_id") == sorted(
        key for key in expected_cells if not expected_cells[key]
    )


def test_special_file_names_round_trip_through_landing_folder(spark, tmp_path):
    file_names = [
        "a.csv",
        "a.csv",
        "../up.csv",
        "_x y+%41:[*].csv",
        "9-lives.csv",
        "అ" * 120 + ".csv",
        "b.CSV",
        "c.txt",
    ]
    rows = [
        (n, 7, "2024/25", name, f"text {n}")
        for n, name in enumerate(file_names, start=-1)
    ]
    schema = "file_id bigint, school_id bigint, academic_year string, file_name string, csv_text string"
    documents_df = spark.createDataFrame(rows, schema)
    assert write_landing_files(
        documents_df, SharedPath(spark, str(tmp_path)), "file_id", "csv_text"
    ) == len(file_names)
    assert (
        collect_rows(read_csv_files(spark, str(tmp_path)), *documents_df.columns)
        == rows[:-2]
    )


def test_read_fails_on_file_outside_school_partition(spark, tmp_path):
    (tmp_path / "stray.csv").write_text("a")
    with pytest.raises(PySparkException, match="stray.csv"):
        read_csv_files(spark, str(tmp_path)).collect()


def test_session_tuning_and_reads_preserve_user_config(spark, configure, empty):
    configure({"spark.sql.files.openCostInBytes": "1234"})
    assert build_session().conf.get("spark.sql.files.openCostInBytes") == "1234"

    new_session = spark.newSession()
    conf_before = new_session.conf.getAll
    LandingReader(new_session, empty, strict=True).raw("roster_rows")
    assert new_session.conf.getAll == conf_before


def test_schema_mismatch_reports_missing_and_unexpected_columns(spark, landed):
    landing_dir = landed()
    mismatched_table = make_arrow_table("transfer_rows", []).rename_columns(
        {"adm_no": "number"}
    )
    pq.write_table(mismatched_table, f"{landing_dir}/transfer_rows.parquet")
    with pytest.raises(
        SchemaMismatchError, match="missing: adm_no; unexpected: number"
    ):
        LandingReader(spark, landing_dir, strict=True).raw("transfer_rows")


def test_page_year_comes_from_first_exactly_matching_query_parameter(spark, empty):
    expected_years = {
        "r?academic_years_id=7&academic_years_id=1": 2,
        "r?old_academic_years_id=1&academic_years_id=12#top": 3,
        "r?academic_years_id=71": None,
        "r?academic_years_id=&academic_years_id=1": None,
    }
    pages_df = spark.range(1).select(
        F.explode(F.lit(list(expected_years))).alias("url")
    )
    assert (
        dict(Records(spark, empty).years.by_url(pages_df, "left").collect())
        == expected_years
    )


def test_gateway_rows_join_headers_without_broadcast(spark, landed):
    # The payments are synthetic.
    gateway_xlsx = make_xlsx_from_rows(
        [("Amount", "Txn ID", "Description"), (500, "7", "paid"), (400, "8", "refused")]
    )
    workbooks_df = LandingReader(
        spark, landed(fee_workbooks=[{"xlsx": gateway_xlsx}])
    ).raw("fee_workbooks")
    rows_df = checkpoint(parse_workbook_rows(workbooks_df))
    gateway_df = gateway_rows(rows_df, validate_gateway_workbooks(rows_df))
    assert collect_rows(gateway_df, "txn_id", "amount") == [("7", "500"), ("8", "400")]
    assert "Broadcast" not in get_physical_plan(gateway_df)
