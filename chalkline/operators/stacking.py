"""Table unions and aggregation at multiple grains."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.functions.text import recode


def union_tables(source_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables by column name, recording each row's source table in ``source_col``. Missing columns are null."""
    tagged_dfs = (
        df.select(F.lit(name).alias(source_col), "*") for name, df in tables.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )


def count_table_rows(
    tables: Mapping[str, DataFrame], known_counts: Mapping[str, int] | None = None
) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table, even if empty. Tables in ``known_counts`` are not scanned."""

    def count_rows(name: str, df: DataFrame) -> DataFrame:
        if known_counts and name in known_counts:
            return df.sparkSession.range(1, numPartitions=1).select(
                F.lit(known_counts[name]).cast("bigint")
            )
        return df.agg(F.count("*"))

    return union_tables(
        "table_name",
        {name: count_rows(name, df).toDF("row_count") for name, df in tables.items()},
    )


def aggregate_grouping_sets(
    df: DataFrame,
    keys: Sequence[str],
    grains: Mapping[str, Sequence[str]],
    *measures: Column,
) -> DataFrame:
    """Aggregate at several grains in one pass.

    Each grain groups by ``keys`` plus its own columns; the other grouping columns are null. The ``grain`` column
    holds the grain's name, which distinguishes a subtotal from a group whose value is null.
    """
    columns = list(
        dict.fromkeys(name for grain_cols in grains.values() for name in grain_cols)
    )
    grain_by_grouping_id = {
        sum(
            1 << bit
            for bit, name in enumerate(reversed(columns))
            if name not in grain_cols
        ): grain
        for grain, grain_cols in grains.items()
    }
    grouped = df.groupingSets(
        [[*keys, *grain_cols] for grain_cols in grains.values()], *keys, *columns
    )
    return grouped.agg(
        recode(F.grouping_id(), grain_by_grouping_id).alias("grain"), *measures
    )
