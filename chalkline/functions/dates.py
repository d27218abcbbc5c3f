"""Expressions for parsing dates and timestamps and generating date ranges. The parsers expect stripped text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from chalkline.functions.text import as_column

DAY_FIRST_FORMAT = "d-M-yyyy"

# Regex for each date format field. Years outside 1900 to 2099 are treated as typos.
_FIELD_PATTERNS = {
    "d": "[0-9]{1,2}",
    "M": "[0-9]{1,2}",
    "MMM": "[A-Za-z]{3}",
    "yyyy": "(?:19|20)[0-9]{2}",
}
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_MONTH_NAMES = "january february march april may june july august september october november december".split()
_MONTH_ABBREVIATIONS = ",".join(name[:3] for name in _MONTH_NAMES)


def _format_to_regex(date_format: str) -> str:
    return "".join(
        _FIELD_PATTERNS.get(part, re.escape(part))
        for part in re.split(r"(\w+)", date_format)
    )


def _to_iso_date_sql(text: str, date_format: str) -> str:
    """Build SQL that reorders date fields for a cast, which is faster than a formatter and ignores time zones."""
    separator = re.search(r"\W", date_format)[0]

    def substring_sql(expr: str, count: int) -> str:
        return f"substring_index({expr}, '{separator}', {count})"

    fields = dict(
        zip(
            date_format.split(separator),
            (
                substring_sql(text, 1),
                substring_sql(substring_sql(text, 2), -1),
                substring_sql(text, -1),
            ),
        )
    )
    month = (
        fields.get("M")
        or f"string(find_in_set(lower({fields['MMM']}), '{_MONTH_ABBREVIATIONS}'))"
    )
    return f"concat({fields['yyyy']}, '-', {month}, '-', {fields['d']})"


def _parse_date_sql(text: str, formats: tuple[str, ...]) -> str:
    when_clauses = (
        rf"WHEN {text} RLIKE r'^{_format_to_regex(date_format)}\z' THEN try_cast({_to_iso_date_sql(text, date_format)} AS DATE)"
        for date_format in formats or (DAY_FIRST_FORMAT,)
    )
    return f"CASE {' '.join(when_clauses)} END"


def parse_date(text: str, *formats: str) -> Column:
    """Parse a date in one of ``formats`` (``d-M-yyyy`` by default). Invalid dates become null."""
    return F.expr(_parse_date_sql(text, formats))


def parse_dates(array_expr: str, *formats: str) -> Column:
    """Apply ``parse_date`` to each element of an array."""
    return F.expr(
        f"transform({array_expr}, written -> {_parse_date_sql('written', formats)})"
    )


def parse_time(text: str, date_format: str = "d-MMM-yyyy") -> Column:
    """Parse a date followed by ``HH:mm:ss`` as a local timestamp, null if invalid. Ignores the session time zone."""
    date_sql = _to_iso_date_sql(f"substring_index({text}, ' ', 1)", date_format)
    timestamp_sql = f"try_cast(concat({date_sql}, ' ', substring_index({text}, ' ', -1)) AS TIMESTAMP_NTZ)"
    return F.expr(
        rf"CASE WHEN {text} RLIKE r'^{_format_to_regex(date_format)} {_TIME_PATTERN}\z' THEN {timestamp_sql} END"
    )


def parse_month(text: str) -> Column:
    """Parse an English month and year to the first day of that month, or null if invalid.

    Accepts forms such as ``August 2024``, ``Aug. 2024`` and ``SEPT-2024``.
    """
    month_pattern = "|".join([*_MONTH_NAMES, *_MONTH_ABBREVIATIONS.split(","), "sept"])
    date_sql = f"make_date(int(right({text}, 4)), find_in_set(lower(left({text}, 3)), '{_MONTH_ABBREVIATIONS}'), 1)"
    return F.expr(
        rf"CASE WHEN {text} RLIKE r'(?i)^(?:{month_pattern})[ .,/-]*{_format_to_regex('yyyy')}\z' THEN {date_sql} END"
    )


def to_local_epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a local timestamp to seconds since 1970-01-01 00:00, ignoring daylight saving time."""
    return (as_column(timestamp) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "bigint"
    )


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(as_column(date).cast("date"), "month")


def month_key(date: Column | str) -> Column:
    """Return the date's month as ``yyyyMM``, the key used for monthly partitions."""
    return F.year(date) * 100 + F.month(date)


def date_range(start: Column | str, end: Column | str, step: int = 1) -> Column:
    """Return an array of every ``step``-th date in an inclusive range, or null if ``end`` is before ``start``."""
    num_days = F.datediff(end, start)
    offsets = F.when(num_days >= 0, F.sequence(F.lit(0), num_days, F.lit(step)))
    return F.transform(offsets, lambda offset: F.date_add(start, offset))
