"""Deduplication and top-N selection by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chalkline.operators.ordering import sort_keys


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key in ``order``, with their row number in ``rank_col``.

    Spark applies the limit within each task before the shuffle, so even a key with millions of rows shuffles
    at most ``n`` rows per task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*sort_keys(order))
    )
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def deduplicate_by_order(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key in ``order``, which should end with a tie-breaker."""
    return top_n_per_key(df, keys, order, 1, "_rank").drop("_rank")


def deduplicate_keep_last(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Keep the last row per key by ``order_cols``, so that later entries take precedence."""
    return deduplicate_by_order(df, keys, [F.desc(name) for name in order_cols])
