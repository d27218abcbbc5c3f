"""Data quality checks on landed data. Each returns its findings as rows; clean data yields no rows or zero counts."""

from chalkline.quality.constraints import (
    check_column_rules,
    check_references,
    check_unique_keys,
    orphan_class_numbers,
)
from chalkline.quality.profiles import (
    profile_missing_values,
    repeated_gateway_rows,
    report_layout_drift,
    unreadable_birth_dates,
)

__all__ = [
    "check_column_rules",
    "check_references",
    "check_unique_keys",
    "orphan_class_numbers",
    "profile_missing_values",
    "repeated_gateway_rows",
    "report_layout_drift",
    "unreadable_birth_dates",
]
