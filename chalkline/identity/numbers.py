"""Parse and validate the identity numbers on roster lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chalkline.functions.text import as_column, remove_whitespace


def parse_identity_number(
    text: Column | str, min_digits: int = 12, max_digits: int = 12
) -> Column:
    """Return the digits with whitespace removed, or null for invalid values and repeated-digit placeholders."""
    pattern = rf"^(?!(.)\1*+\z)[0-9]{{{min_digits},{max_digits}}}\z"
    raw = as_column(text)
    normalized = remove_whitespace(text)
    return F.when(raw.rlike(pattern), raw).when(normalized.rlike(pattern), normalized)
