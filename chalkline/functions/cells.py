"""Expressions that map a report row, stored as an array of cells, to named columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from chalkline.functions.text import clean_cell


def cell(index: int) -> Column:
    """Return the cleaned element of ``cells`` at a Python-style index, or null if it is blank or missing."""
    return clean_cell(
        f"get(cells, {index})" if index >= 0 else f"try_element_at(cells, {index})"
    )


def map_cells_by_position(column_names: Iterable[str | None]) -> dict[str, Column]:
    """Map column names to cells by position, ignoring the report's headers. ``None`` skips a cell."""
    return {name: cell(index) for index, name in enumerate(column_names) if name}


def squash_header(header: Column | str) -> Column:
    """Normalize a header to lowercase letters and digits, so that ``Adm No.`` matches ``adm_no``."""
    return F.lower(F.regexp_replace(header, r"[^\p{L}\p{N}]+", ""))


# Normalization applied to both the stripped header and the expected name, by match mode.
HEADER_NORMALIZERS = {
    "exact": lambda header: header,
    "any_case": lambda header: F.lower(header),
    "any_separators": lambda header: F.lower(
        F.regexp_replace(header, r"[\p{IsWhite_Space}./_-]+", "")
    ),
    "loose": squash_header,
}


def find_header_positions(
    headers: Column | str, names: Iterable[str], match_mode: str = "any_case"
) -> Column:
    """Return an array with the zero-based position of each name in ``headers``, negative if it is not found.

    A name resolves to its first occurrence; listing it again resolves to the next one. Compute this once
    per table or file, before exploding its rows.
    """
    normalize = HEADER_NORMALIZERS[match_mode]

    def find_positions(normalized_headers: Column) -> Column:
        positions, last_position = [], {}
        for name in names:
            target = normalize(F.lit(name))
            if name in last_position:
                offset = F.array_position(
                    F.slice(
                        normalized_headers,
                        last_position[name] + 2,
                        F.size(normalized_headers),
                    ),
                    target,
                ).cast("int")
                last_position[name] = F.when(offset > 0, last_position[name] + offset)
            else:
                last_position[name] = (
                    F.array_position(normalized_headers, target).cast("int") - 1
                )
            positions.append(F.coalesce(last_position[name], F.lit(-1)))
        return F.array(*positions)

    # The one-element array binds the normalized headers to a variable, so they are computed only once.
    return F.get(
        F.transform(F.array(F.transform(headers, normalize)), find_positions), 0
    )


def map_cells_by_header(column_names: Iterable[str]) -> dict[str, Column]:
    """Map column names to the cells at the row's ``positions``. The names must follow the header lookup order."""
    return {
        name: clean_cell(f"get(cells, positions[{index}])")
        for index, name in enumerate(column_names)
    }
