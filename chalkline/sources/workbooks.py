"""Parse XLSX workbooks into ordered rows of cells. Spark has no ZIP reader, so each task unzips its own files."""

from __future__ import annotations

import io
import posixpath
import zipfile
from xml.etree import ElementTree

from pyspark.sql import DataFrame

from chalkline.functions.text import WHITESPACE
from chalkline.operators.screening import REJECT_REASON, filter_rejected
from chalkline.sources.documents import explode_documents, register_pickle_by_value

register_pickle_by_value(__name__)

_MAX_ROWS, _MAX_COLUMNS = 1_048_576, 16_384
_ROW_SCHEMA = (
    f"row_no bigint, last_row_no bigint, cells array<string>, {REJECT_REASON} string"
)


def _namespace(element: ElementTree.Element) -> str:
    return element.tag[: element.tag.find("}") + 1]


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the target paths of a package part's relationships, keyed by both relationship id and type."""
    folder, name = posixpath.split(part)
    paths = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        path = posixpath.normpath(
            posixpath.join("/", folder, rel.attrib["Target"])
        ).lstrip("/")
        paths[rel.attrib["Id"]] = paths[posixpath.basename(rel.get("Type", ""))] = path
    return paths


def _parse_string_item(item: ElementTree.Element) -> str:
    """Return the text of a plain or rich-text string item, excluding phonetic runs."""
    ns = _namespace(item)
    return "".join(
        element.findtext(f"{ns}t", "") for element in (item, *item.findall(f"{ns}r"))
    )


def _cell_text(cell: ElementTree.Element, ns: str, shared_strings: list[str]) -> str:
    inline_string = cell.find(f"{ns}is")
    if inline_string is not None:
        return _parse_string_item(inline_string)
    raw_value = cell.findtext(f"{ns}v", "")
    return (
        shared_strings[int(raw_value)]
        if raw_value and cell.get("t") == "s"
        else raw_value
    )


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789").upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _read_first_sheet(content: bytes) -> dict[int, list[str | None]]:
    """Return the non-blank rows of the first sheet listed in the workbook, keyed by row number."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        relationships = _read_relationships(archive, "xl/workbook.xml")
        sheet = ElementTree.fromstring(archive.read("xl/workbook.xml")).findall(
            ".//{*}sheet"
        )[0]
        rel_id = next(value for name, value in sheet.items() if name.endswith("}id"))
        strings_path = relationships.get("sharedStrings", "xl/sharedStrings.xml")
        items = (
            ElementTree.fromstring(archive.read(strings_path))
            if strings_path in archive.namelist()
            else ()
        )
        shared_strings = [_parse_string_item(item) for item in items]

        rows, row_no = {}, 0
        for _, row in ElementTree.iterparse(archive.open(relationships[rel_id])):
            if row.tag.rpartition("}")[2] != "row":
                continue
            row_no, column_no, values, ns = (
                int(row.get("r", row_no + 1)),
                0,
                {},
                _namespace(row),
            )
            for cell in row.findall(f"{ns}c"):
                column_no = _column_number(cell.get("r", "")) or column_no + 1
                if not (0 < row_no <= _MAX_ROWS and 0 < column_no <= _MAX_COLUMNS):
                    raise ValueError("a cell lies outside the sheet")
                if text := _cell_text(cell, ns, shared_strings).strip(WHITESPACE):
                    values[column_no] = text
            if values:
                rows[row_no] = [
                    values.get(number) for number in range(1, max(values) + 1)
                ]
            row.clear()
        return rows


def _sheet_rows(content: bytes | None) -> list[tuple]:
    if not content:
        return [(None, None, None, "empty file")]
    try:
        rows = _read_first_sheet(content)
    except MemoryError:
        raise
    except Exception as exc:
        # Catch broadly: a corrupt file can raise ZIP, zlib, XML, lookup or conversion errors.
        return [(None, None, None, f"{type(exc).__name__}: {exc}")]
    last_row_no = max(rows, default=0)
    return [(row_no, last_row_no, cells, None) for row_no, cells in rows.items()] or [
        (None, None, None, "blank sheet")
    ]


def parse_workbook_rows(workbooks_df: DataFrame, content: str = "xlsx") -> DataFrame:
    """Explode each workbook into one row per non-blank row of its first sheet, keeping the other input columns first.

    ``cells`` holds the trimmed values starting at column A, with nulls for blank cells. ``last_row_no`` is the
    sheet's last non-blank row. An unreadable or blank workbook yields one row with only ``reject_reason`` set.
    """
    return explode_documents(workbooks_df, content, _sheet_rows, _ROW_SCHEMA)


def find_unreadable_workbooks(parsed_df: DataFrame) -> DataFrame:
    """Return the workbooks that ``parse_workbook_rows`` rejected, with the reject reason."""
    return filter_rejected(parsed_df).drop("row_no", "last_row_no", "cells")
