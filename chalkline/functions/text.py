"""Expressions for cleaning, comparing and classifying text."""

from __future__ import annotations

import string
from collections.abc import Collection, Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The characters that have Unicode's White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_CLEAN_END_CHARS = f"{string.digits}{string.ascii_uppercase}).-{string.ascii_lowercase}"

# Sentinel strings that spreadsheet tools write for missing values.
MISSING_MARKERS = ("nan", "NaN", "NaT", "None")


def as_column(column: Column | str) -> Column:
    """Return a Column given either a column or its name, as Spark's built-in functions accept."""
    return F.col(column) if isinstance(column, str) else column


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def clean_text(text: Column | str) -> Column:
    """Strip whitespace and convert empty strings to null."""
    return F.nullif(strip(text), F.lit(""))


def _clean_cell_sql(cell: str) -> str:
    last_byte = f"string(substring(binary({cell}), -1))"
    stripped = f"btrim({cell}, '{WHITESPACE}')"
    is_trimmed = f"{cell} >= '!' AND {cell} <= '~' AND contains('{_CLEAN_END_CHARS}', {last_byte})"
    return (
        f"CASE WHEN {is_trimmed} THEN {cell} WHEN {stripped} != '' THEN {stripped} END"
    )


def clean_cell(cell: str) -> Column:
    """Clean a column or a cheap SQL expression like ``clean_text``, optimized for large tables.

    A fast path skips the trim for text that is clearly trimmed already, since trimming would dominate scan time.
    """
    return F.expr(_clean_cell_sql(cell))


def clean_string_columns(df: DataFrame, skip: Collection[str] = ()) -> DataFrame:
    """Apply ``clean_cell`` to every string column except those in ``skip``."""
    clean_flags = {
        f"`{name}`": dtype == "string" and name not in skip for name, dtype in df.dtypes
    }
    return df.selectExpr(
        *(
            f"{_clean_cell_sql(name)} AS {name}" if should_clean else name
            for name, should_clean in clean_flags.items()
        )
    )


def without_markers(text: Column | str) -> Column:
    """Replace missing-value markers such as ``NaN`` with null."""
    text = as_column(text)
    return F.when(~text.isin(*MISSING_MARKERS), text)


def remove_whitespace(text: Column | str) -> Column:
    """Remove all whitespace from the text."""
    return F.regexp_replace(text, r"\p{IsWhite_Space}", "")


def name_key(name: Column | str) -> Column:
    """Normalize a person's cleaned name for matching: uppercase, with no whitespace."""
    return F.upper(remove_whitespace(name))


def case_when(rules: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the value of the first matching ``(condition, value)`` rule, or ``default`` if none matches."""
    (condition, value), *rest = rules
    expr = F.when(condition, value)
    for condition, value in rest:
        expr = expr.when(condition, value)
    return expr.otherwise(default)


def recode(
    value: Column | str, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Replace values using a small mapping. Pass the column as ``default`` to keep unmapped values."""
    value = as_column(value)
    return case_when(((value == old, new) for old, new in mapping.items()), default)


def extract_labelled_value(lines: Column | str, label: str) -> Column:
    """Extract the text after the last colon of the last line containing ``label``, or null if blank or missing."""
    line = F.try_element_at(
        F.filter(lines, lambda line: line.contains(label)), F.lit(-1)
    )
    return clean_text(F.substring_index(line, ":", -1))
