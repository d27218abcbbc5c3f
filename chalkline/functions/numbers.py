"""Expressions for parsing and aggregating amounts. The parsers expect stripped text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chalkline.functions.text import as_column

MONEY_TYPE = "decimal(18,2)"

_NUMBER_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def _parse_number_sql(text: str) -> str:
    # Short-circuit tiny values: rescaling something like 1e-99999999 as a decimal would stall the task.
    rounded = f"if(abs(double({text})) < 0.001, 0, try_cast({text} AS DECIMAL(12, 2)))"
    return f"CAST(CASE WHEN {text} RLIKE r'{_NUMBER_PATTERN}' THEN {rounded} END AS {MONEY_TYPE})"


def parse_number(text: str) -> Column:
    """Parse a number, rounded to two decimals. Non-numeric text and magnitudes of 10^10 or more become null."""
    return F.expr(_parse_number_sql(text))


def parse_integer(text: str) -> Column:
    """Parse a whole number, accepting ``7.0`` as 7. Other values become null."""
    digits = rf"if({text} RLIKE r'^[0-9]{{1,10}}\z', {text}, replace(string({_parse_number_sql(text)}), '.00'))"
    return F.expr(f"try_cast({digits} AS BIGINT)")


def parse_grouped_number(text: str) -> Column:
    """Parse a number that may contain comma separators, such as ``1,20,000``."""
    return parse_number(f"replace({text}, ',')")


def parse_money(text: str) -> Column:
    """Parse an amount, treating blank and invalid values as 0."""
    return F.expr(f"coalesce({_parse_number_sql(text)}, 0)")


def parse_whole_money(text: str) -> Column:
    """Parse an amount with optional commas and truncate it toward zero. Blank and invalid values become 0."""
    return zero_if_null(parse_grouped_number(text)).cast("bigint")


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_money(amount: Column | str) -> Column:
    """Aggregate function: return the total amount, or 0 if there are no non-null values."""
    return zero_if_null(F.sum(amount)).cast(MONEY_TYPE)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def null_if_zero(amount: Column | str) -> Column:
    """Replace 0 with null, so that a printed statement shows an empty cell."""
    return F.nullif(amount, F.lit(0))
