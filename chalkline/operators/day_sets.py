"""Sets of days encoded as bitmasks, with one 63-day block per row.

Attendance has one row per student and day. Packing it map-side greatly reduces the shuffle size and also
deduplicates it. Most queries can then run directly on the masks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.functions.text import as_column

BLOCK_COLUMN = "day_block"

# Leave the sign bit unused so that a mask is never negative and arithmetic on it cannot overflow.
_DAYS_PER_BLOCK = 63
ALL_DAYS_MASK = (1 << _DAYS_PER_BLOCK) - 1


def to_day_block(day: Column | str) -> Column:
    """Return the index of the block that contains ``day``."""
    return F.floor(F.unix_date(day) / _DAYS_PER_BLOCK).cast("int")


def _bit_position(day: Column | str) -> Column:
    return F.pmod(F.unix_date(day), F.lit(_DAYS_PER_BLOCK))


def _day_bit(day: Column | str) -> Column:
    return F.call_function("shiftleft", F.expr("1L"), _bit_position(day))


def _position_to_date(position: Column) -> Column:
    return F.date_from_unix_date(F.col(BLOCK_COLUMN) * _DAYS_PER_BLOCK + position)


def pack_days(
    df: DataFrame,
    keys: Sequence[str],
    day_col: str,
    conditions: Mapping[str, Column],
    *aggregates: Column,
) -> DataFrame:
    """Aggregate to one row per key and ``day_block``, with a bitmask of the days on which each condition is true."""
    bit = _day_bit(day_col)
    masks = (
        F.bit_or(F.when(condition, bit).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    )
    return df.groupBy(*keys, to_day_block(day_col).alias(BLOCK_COLUMN)).agg(
        *masks, *aggregates
    )


def merge_day_masks(
    packed_df: DataFrame,
    keys: Sequence[str],
    mask_cols: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Aggregate each of ``mask_cols`` with a bitwise OR per key and block."""
    return packed_df.groupBy(*keys, BLOCK_COLUMN).agg(
        *(F.bit_or(name).alias(name) for name in mask_cols), *aggregates
    )


def unpack_days(packed_df: DataFrame, mask_col: str, day_col: str) -> DataFrame:
    """Explode ``mask_col`` into one row per day, with the date in ``day_col``."""
    return (
        packed_df.withColumn(
            "_place", F.expr(f"explode(sequence(0, {_DAYS_PER_BLOCK - 1}))")
        )
        .filter(F.bit_get(mask_col, "_place") == 1)
        .withColumn(day_col, _position_to_date(F.col("_place")))
        .drop("_place")
    )


def count_by_day(
    packed_df: DataFrame, keys: Sequence[str], day_col: str, counts: Mapping[str, str]
) -> DataFrame:
    """Count the rows with each mask's bit set, per key and day. ``counts`` maps output columns to mask columns.

    Days that appear in no mask are omitted. Rows are rebalanced by key and block while still packed, so the days are
    pre-aggregated before the next shuffle. Adaptive query execution splits any key that is too large for one task.
    """
    mask_cols = list(counts.values())
    rebalanced_df = packed_df.select(
        *dict.fromkeys([*keys, BLOCK_COLUMN, *mask_cols])
    ).hint("rebalance", *keys, BLOCK_COLUMN)
    daily_df = unpack_days(
        rebalanced_df.withColumn("_any", mask_union(*mask_cols)), "_any", day_col
    ).withColumn("_place", _bit_position(day_col))
    totals = (
        F.sum(F.bit_get(mask_col, "_place")).alias(name)
        for name, mask_col in counts.items()
    )
    return daily_df.groupBy(*keys, day_col).agg(*totals)


def mask_union(*masks: Column | str) -> Column:
    """Return the days that are in at least one of the masks."""
    return reduce(lambda left, right: left.bitwiseOR(right), map(as_column, masks))


def mask_intersection(mask: Column | str, other: Column | str) -> Column:
    """Return the days that are in both masks."""
    return as_column(mask).bitwiseAND(as_column(other))


def mask_difference(mask: Column | str, other: Column | str) -> Column:
    """Return the days in ``mask`` that are not in ``other``."""
    return mask_intersection(mask, F.bitwise_not(other))


def mask_before(day: Column | str) -> Column:
    """Return a mask of the days in the row's block that precede ``day``. The mask is empty if ``day`` is null."""
    block_offset = to_day_block(day) - F.col(BLOCK_COLUMN)
    return (
        F.when(block_offset > 0, ALL_DAYS_MASK)
        .when(block_offset == 0, _day_bit(day) - 1)
        .otherwise(0)
    )


def mask_between(start_date: Column | str, end_date: Column | str) -> Column:
    """Return a mask of the days in the row's block that fall within an inclusive date range."""
    return mask_difference(
        mask_before(F.date_add(end_date, 1)), mask_before(start_date)
    )


def filter_day_range(
    packed_df: DataFrame, mask_cols: Sequence[str], start_date: Column, end_date: Column
) -> DataFrame:
    """Restrict ``mask_cols`` to an inclusive date range and drop rows whose masks are all empty."""
    overlapping_df = packed_df.filter(
        F.col(BLOCK_COLUMN).between(to_day_block(start_date), to_day_block(end_date))
    )
    return overlapping_df.withColumns(
        {
            name: mask_intersection(name, mask_between(start_date, end_date))
            for name in mask_cols
        }
    ).filter(mask_union(*mask_cols) > 0)


def has_day(mask: Column | str, day_col: str) -> Column:
    """Return whether the date in ``day_col`` is set in the mask. The date must be in the row's block."""
    return F.bit_get(mask, _bit_position(day_col)) == 1


def first_day(mask: Column | str) -> Column:
    """Return the earliest day in the mask, or null if it is empty."""
    mask = as_column(mask)
    return F.when(
        mask > 0, _position_to_date(F.bit_count(mask_difference(mask - 1, mask)))
    )


def last_day(mask: Column | str) -> Column:
    """Return the latest day in the mask, or null if it is empty."""
    return F.when(as_column(mask) > 0, _position_to_date(F.length(F.bin(mask)) - 1))


def count_days(mask: Column | str) -> Column:
    """Return an aggregate expression that counts the days set across a group's masks."""
    return F.sum(F.bit_count(mask))
