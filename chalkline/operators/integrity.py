"""Uniqueness, foreign key and check constraints, implemented as queries that return the violations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row count in ``n_rows``."""
    return df.groupBy(*keys).agg(F.count("*").alias("n_rows")).filter("n_rows > 1")


def count_rows_and_keys(df: DataFrame, keys: Sequence[str]) -> tuple[int, int]:
    """Return the row count and the distinct key count, which are equal if the key is unique.

    If the last key column is a date or bigint, keys are counted with bitmaps so that a run of consecutive
    values is shuffled as a single row.
    """
    *prefix_keys, last_key = keys
    ordinal = {"date": F.unix_date(last_key), "bigint": F.col(last_key)}.get(
        dict(df.dtypes)[last_key]
    )
    if ordinal is None:
        grouped, n_keys = df.groupBy(*keys), F.lit(1)
    else:
        bit = F.call_function(
            "shiftleft",
            F.expr("1L"),
            F.coalesce(ordinal.bitwiseAND(63).cast("int"), F.lit(0)),
        )
        grouped = df.groupBy(*prefix_keys, F.shiftright(ordinal, 6))
        n_keys = F.bit_count(F.bit_or(bit))
    counts = grouped.agg(F.count("*").alias("n_rows"), n_keys.alias("n_keys"))
    return tuple(
        counts.selectExpr("ifnull(sum(n_rows), 0)", "ifnull(sum(n_keys), 0)").first()
    )


def find_orphans(
    child_df: DataFrame, parent_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return child rows with no matching parent key. ``child_df`` should already be reduced to a few rows per key.

    Unlike with ``NOT IN``, a null parent key does not suppress any results.
    """
    return child_df.join(
        parent_df.select(*keys).distinct(), list(keys), "left_anti"
    ).select(*child_df.columns)


def find_rule_violations(
    df: DataFrame,
    keys: Sequence[str],
    rules: Iterable[tuple[Column, Mapping[str, Any]]],
) -> DataFrame:
    """Evaluate all rules in a single pass and return one row per input row and violated rule.

    Each rule pairs a violation condition with the output columns that describe the violation.
    """
    violations = [
        F.when(
            is_violated,
            F.struct(*(F.lit(value).alias(name) for name, value in details.items())),
        )
        for is_violated, details in rules
    ]
    exploded_df = df.select(*keys, F.explode(F.array(*violations)).alias("finding"))
    return exploded_df.filter(F.col("finding").isNotNull()).select(*keys, "finding.*")
