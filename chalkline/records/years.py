"""Academic year lookups by label, URL, date or day block."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from chalkline.functions.dates import date_range
from chalkline.functions.text import as_column
from chalkline.operators.day_sets import (
    BLOCK_COLUMN,
    ALL_DAYS_MASK,
    mask_union,
    mask_intersection,
    pack_days,
    mask_difference,
)
from chalkline.records.keys import YEAR


def _explode_date_range() -> Column:
    return F.explode(date_range("start_date", "end_date"))


class AcademicYears:
    """Adds ``academic_year_id`` to a DataFrame. If several years match, the smallest ID is used.

    Unmatched rows are dropped, or kept with a null ID when ``how`` is ``left``.
    """

    def __init__(self, table: DataFrame):
        self.table = table

    def by_label(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Look up the year by the ``academic_year`` label."""
        return self._attach(df, F.col("academic_year"), F.col("academic_year"), how)

    def by_url(self, pages: DataFrame, how: str = "inner") -> DataFrame:
        """Look up the year by the portal code in the first ``academic_years_id`` query parameter of ``url``."""
        portal_code = F.regexp_extract(
            "url", r"^[^#]*?[?&]academic_years_id=([^&#]*)", 1
        )
        return self._attach(
            pages, portal_code, F.col("portal_code").cast("string"), how
        )

    def by_day(
        self, df: DataFrame, date_col: Column | str = "mark_date", how: str = "inner"
    ) -> DataFrame:
        """Look up the year by date. Date ranges are exploded to one row per day so that this is an equi-join."""
        return self._attach(
            df, as_column(date_col).cast("date"), _explode_date_range(), how
        )

    def by_block(
        self, packed: DataFrame, masks: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Split each day set row into one row per overlapping year, restricting ``masks`` to that year's days."""
        year_masks = pack_days(
            self._ids_by(_explode_date_range()),
            [YEAR],
            "_year_key",
            {"_days": F.lit(True)},
        )
        if how == "left":
            null_year = F.lit(None).cast("bigint").alias(YEAR)
            unmatched_part = F.struct(
                null_year,
                mask_difference(F.lit(ALL_DAYS_MASK), F.bit_or("_days")).alias("_days"),
            )
            block_parts = F.array_append(
                F.collect_list(F.struct(YEAR, "_days")), unmatched_part
            )
            default_parts = F.array(
                F.struct(null_year, F.lit(ALL_DAYS_MASK).alias("_days"))
            )
            joined = packed.join(
                year_masks.groupBy(BLOCK_COLUMN).agg(block_parts.alias("_parts")),
                BLOCK_COLUMN,
                "left",
            )
            with_year = joined.select(
                "*", F.inline(F.coalesce("_parts", default_parts))
            )
        else:
            with_year = packed.join(year_masks, BLOCK_COLUMN)
        masked = with_year.withColumns(
            {name: mask_intersection(name, "_days") for name in masks}
        )
        return masked.filter(mask_union(*masks) > 0).drop("_parts", "_days")

    def with_details(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add the given columns from the academic year table, joining on the year ID."""
        return df.join(self.table.select(YEAR, *columns), YEAR)

    def shift(self, df: DataFrame, offset: int) -> DataFrame:
        """Shift each row's year by ``offset`` years, dropping rows whose target year does not exist."""
        year_ids = F.lit(self.ids()).cast("array<bigint>")
        index = F.array_position(year_ids, F.col(YEAR)).cast("int") - 1
        return df.withColumn(YEAR, F.get(year_ids, index + offset)).filter(
            F.isnotnull(YEAR)
        )

    def ids(self) -> list[int]:
        """Return all year IDs in chronological order."""
        return list(self._by_id)

    def id_of(self, label: str) -> int | None:
        """Return the ID of the year with the given label, or ``None`` if it is unknown."""
        return next(
            (
                year_id
                for year_id, year in self._by_id.items()
                if year.academic_year == label
            ),
            None,
        )

    def detail(self, year_id: int, column: str) -> Column:
        """Return one year's ``column`` as a literal, which allows predicate pushdown; null if the year is unknown."""
        return F.lit(self._by_id[year_id][column] if year_id in self._by_id else None)

    @cached_property
    def _by_id(self) -> dict[int, Row]:
        return {
            year[YEAR]: year
            for year in sorted(self.table.collect(), key=lambda year: year[YEAR])
        }

    def _ids_by(self, year_key: Column) -> DataFrame:
        return (
            self.table.select(year_key.alias("_year_key"), YEAR)
            .groupBy("_year_key")
            .agg(F.min(YEAR).alias(YEAR))
        )

    def _attach(
        self, df: DataFrame, row_key: Column, year_key: Column, how: str
    ) -> DataFrame:
        return (
            df.withColumn("_year_key", row_key)
            .join(self._ids_by(year_key), "_year_key", how)
            .drop("_year_key")
        )
