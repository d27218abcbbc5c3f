"""Row validation and optional filters."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.functions.text import case_when

REJECT_REASON = "reject_reason"


def with_reject_reason(rows: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add ``reject_reason``: the name of the first rejection rule that matches, or null for a valid row."""
    return rows.withColumn(
        REJECT_REASON,
        case_when((condition, reason) for reason, condition in rules.items()),
    )


def filter_valid(validated_df: DataFrame) -> DataFrame:
    """Return the valid rows, without the ``reject_reason`` column."""
    return validated_df.filter(F.col(REJECT_REASON).isNull()).drop(REJECT_REASON)


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rejected rows, with their ``reject_reason``."""
    return validated_df.filter(F.col(REJECT_REASON).isNotNull())


def filter_by_values(rows: DataFrame, **filters: Any) -> DataFrame:
    """Keep rows in which each named column equals the given value. Filters set to ``None`` are ignored."""
    for name, value in filters.items():
        if value is not None:
            rows = rows.filter(F.col(name) == F.lit(value))
    return rows


def filter_by_month(rows: DataFrame, date_col: str, month: date | None) -> DataFrame:
    """Keep rows whose ``date_col`` falls in the same month as ``month``, or all rows if ``month`` is ``None``."""
    if month is None:
        return rows
    return rows.filter(
        F.col(date_col).between(month.replace(day=1), F.last_day(F.lit(month)))
    )
