"""Expressions for class labels and their hierarchy: class section, grade and branch (school stage)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chalkline.functions.text import as_column, clean_text, case_when

# Grades 1 to 13 in order, each with its dashboard colour.
GRADE_COLORS = {
    "Pre KG": "#FFC0CB",
    "LKG": "#FFD700",
    "UKG": "#FFA07A",
    "I": "#ADD8E6",
    "II": "#90EE90",
    "III": "#FFA500",
    "IV": "#87CEEB",
    "V": "#32CD32",
    "VI": "#6A5ACD",
    "VII": "#008080",
    "VIII": "#4682B4",
    "IX": "#8B0000",
    "X": "#4B0082",
}
GRADE_NAMES = dict(enumerate(GRADE_COLORS, start=1))

# Branches 1 to 3, and the inclusive grade range of each.
BRANCH_NAMES = {1: "Kindergarten", 2: "Primary", 3: "Higher"}
BRANCH_GRADES = {1: (1, 3), 2: (4, 8), 3: (9, 13)}


def hyphenate_section(label: Column | str) -> Column:
    """Reformat ``I/B`` as ``I - B``."""
    return F.replace(label, F.lit("/"), F.lit(" - "))


def plain_label(label: Column | str) -> Column:
    """Normalize a label to the class table's format: ``ICSE (I - A)`` and ``I/A`` both become ``I - A``."""
    unwrapped = F.regexp_replace(label, r"(?d)ICSE \((.*?)\)", "$1")
    return F.regexp_replace(
        clean_text(hyphenate_section(unwrapped)), r"^Pre KG -\z", "Pre KG"
    )


def _contains_word(label: Column | str, pattern: str) -> Column:
    return as_column(label).rlike(rf"(?U)\b(?:{pattern})\b")


def contains_grade_name(label: Column | str) -> Column:
    """Return whether the label contains any grade name as a whole word."""
    return _contains_word(label, "|".join(GRADE_NAMES.values()))


def label_grade(label: Column | str) -> Column:
    """Return the ID of the lowest grade that appears in the label as a whole word, or 0 if there is none."""
    return case_when(
        (
            (_contains_word(label, name), grade_id)
            for grade_id, name in GRADE_NAMES.items()
        ),
        0,
    )


def grade_branch(grade_id: Column | str, default: int = 0) -> Column:
    """Return the branch ID for a grade, or ``default`` if the grade is unknown or null."""
    grade_id = as_column(grade_id)
    return case_when(
        (
            (grade_id.between(*bounds), branch_id)
            for branch_id, bounds in BRANCH_GRADES.items()
        ),
        default,
    )
