"""Parse the tables in HTML report pages into ordered rows of cells.

Spark has no function for decoding HTML text, so tags are stripped in Python on the executors. Sections, headers
and types are handled in the JVM. The portal's tables are never nested, so no DOM is needed: an unclosed element
ends at the next element of the same kind.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from html import unescape

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.functions.cells import map_cells_by_header, find_header_positions
from chalkline.functions.text import WHITESPACE, extract_labelled_value
from chalkline.sources.documents import explode_documents, register_pickle_by_value

register_pickle_by_value(__name__)

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_ATTRIBUTE_RE = re.compile(r"""([^\s=]+)\s*=\s*("[^"]*"|'[^']*'|\S*)""")
_TAG_RE = re.compile(rf"</?[A-Za-z]{_ATTRIBUTES_PATTERN}>")
_COMMENT_OR_SCRIPT_RE = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|script\b.*?(?:</script\s*>|\Z))", re.IGNORECASE | re.DOTALL
)


def _compile_element_pattern(
    tag: str, sibling_tags: str, attributes_pattern: str = _ATTRIBUTES_PATTERN
) -> re.Pattern:
    """Compile a regex whose last group captures the element's content."""
    content_pattern = rf"[^<]*+(?:<(?!/?{sibling_tags}[\s/>])[^<]*+)*+"
    return re.compile(
        rf"<{tag}(?:>|(?=[\s/]){attributes_pattern}>)({content_pattern})", re.IGNORECASE
    )


_TABLE_RE = _compile_element_pattern("table", "table", f"({_ATTRIBUTES_PATTERN})")
_ROW = _compile_element_pattern("tr", "tr")
_HEADER = _compile_element_pattern("th", "t[dh]")
_CELL = _compile_element_pattern("td", "t[dh]")

_TABLE_SCHEMA = "table_no int, css_class string, headers array<string>, rows array<array<string>>, lines array<string>"


def _extract_cell_texts(cell_re: re.Pattern, row_html: str) -> list[str]:
    """Return the text of each cell in a row by unescaping, stripping and joining its text nodes."""
    return [
        (
            "".join(
                unescape(text_node).strip(WHITESPACE)
                for text_node in _TAG_RE.split(content)
            )
            if "<" in content or "&" in content
            else content.strip(WHITESPACE)
        )
        for content in cell_re.findall(row_html)
    ]


def _extract_css_class(attributes: str) -> str:
    class_values = (
        value
        for name, value in _ATTRIBUTE_RE.findall(attributes)
        if name.lower() == "class"
    )
    return unescape(next(class_values, "").strip("\"'")).strip(WHITESPACE)


def _find_labelled_lines(page: str, labels: Sequence[str]) -> list[str]:
    # Labels usually precede the table rows, so stopping after the last label avoids splitting the rows into lines.
    next_tag = _TAG_RE.search(page, max(map(page.rfind, labels), default=0))
    text_nodes = _TAG_RE.split(page[: next_tag.start()] if next_tag else page)
    lines = (
        line for text_node in text_nodes for line in unescape(text_node).splitlines()
    )
    return [line for line in lines if any(label in line for label in labels)]


def _parse_tables(
    html: str | None, wanted_class: str | None, labels: Sequence[str], with_rows: bool
) -> Iterator[tuple]:
    page = _COMMENT_OR_SCRIPT_RE.sub("", html or "")
    lines = _find_labelled_lines(page, labels)
    for table_no, (attributes, content) in enumerate(_TABLE_RE.findall(page), start=1):
        css_class = _extract_css_class(attributes)
        if wanted_class is None or wanted_class in css_class.split():
            first_row = _ROW.search(content)
            rows = (
                [_extract_cell_texts(_CELL, row) for row in _ROW.findall(content)]
                if with_rows
                else None
            )
            yield table_no, css_class or None, (
                _extract_cell_texts(_HEADER, first_row[1]) if first_row else []
            ), rows, lines


def parse_html_tables(
    pages_df: DataFrame,
    css_class: str | None = None,
    labels: Mapping[str, str] | None = None,
    with_rows: bool = True,
) -> DataFrame:
    """Return one row per table, with ``table_no``, ``css_class``, ``headers``, ``rows`` and the other input columns.

    ``css_class`` keeps only the tables that have that class. Each entry in ``labels`` (column name to label)
    adds a column with the value that follows that label on the page.
    """
    labels = labels or {}
    parser = partial(
        _parse_tables,
        wanted_class=css_class,
        labels=list(labels.values()),
        with_rows=with_rows,
    )
    label_columns = (
        extract_labelled_value("lines", label).alias(name)
        for name, label in labels.items()
    )
    return (
        explode_documents(pages_df, "html", parser, _TABLE_SCHEMA)
        .select("*", *label_columns)
        .drop("lines")
    )


def _strip_comments(html: str) -> Column:
    return F.regexp_replace(html, r"<!--(?s:.*?)(?:-->|\z)", "")


def has_table(html: str = "html") -> Column:
    """Return whether a page contains a table, ignoring HTML comments."""
    return _strip_comments(html).rlike(r"(?i)<table[\s/>]").eqNullSafe(True)


def split_html_sections(
    pages_df: DataFrame, start_marker: str, end_marker: str
) -> DataFrame:
    """Truncate each page at ``end_marker`` and split it into sections at every ``start_marker``.

    Returns one row per section, with a 1-based ``section_no`` and the section's ``html``. A page without
    sections produces one row in which both are null.
    """
    fragments = F.split(
        F.substring_index(_strip_comments("html"), end_marker, 1),
        re.escape(start_marker),
    )
    sections = F.posexplode_outer(
        F.filter(fragments, lambda _, index: index > 0)
    ).alias("section_no", "_section")
    section_columns = {
        "section_no": F.col("section_no") + 1,
        "html": F.concat(F.lit(start_marker), "_section"),
    }
    return pages_df.select("*", sections).withColumns(section_columns).drop("_section")


def explode_table_rows(tables_df: DataFrame) -> DataFrame:
    """Explode each table into one row per ``tr``, with a 1-based ``row_no`` and the ``td`` texts as ``cells``."""
    exploded_df = tables_df.select(
        "*", F.posexplode("rows").alias("row_no", "cells")
    ).drop("rows")
    return exploded_df.withColumn("row_no", F.col("row_no").cast("bigint") + 1)


def extract_rows_by_header(
    tables_df: DataFrame, headers_by_column: Mapping[str, str]
) -> DataFrame:
    """Return the rows after each table's header row, with a string column per entry in ``headers_by_column``."""
    positions_df = tables_df.withColumn(
        "positions", find_header_positions("headers", headers_by_column.values())
    ).drop("headers")
    return (
        explode_table_rows(positions_df)
        .filter("row_no > 1")
        .withColumns(map_cells_by_header(headers_by_column))
        .drop("positions")
    )
