"""Join helpers for fact tables with skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline.session import get_shuffle_partitions

NUM_SALT_BUCKETS = 32

BROADCAST_LIMIT_BYTES = 32 << 20


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Estimate a flat DataFrame's size and add a broadcast hint if it fits the limit. Larger ones are shuffled."""
    size_exprs = (
        f"8 + ifnull(octet_length(`{name}`), 0)" if dtype == "string" else "16"
        for name, dtype in rows.dtypes
    )
    size_bytes = rows.selectExpr(
        f"ifnull(sum(bigint({' + '.join(size_exprs)})), 0)"
    ).first()[0]
    return F.broadcast(rows) if size_bytes <= BROADCAST_LIMIT_BYTES else rows


def adaptive_skew_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup_df`` to ``fact_df`` so that adaptive query execution (AQE) can split skewed partitions.

    Spark only splits a skewed join if both sides come directly from a shuffle and its output partitioning is not
    reused, but the lookup side is usually an aggregate on the same keys. Adding a hash of the keys as an extra join
    key forces dedicated shuffles. The key columns must have the same types on both sides.
    """
    key_hash = F.xxhash64(*keys)
    joined_df = fact_df.withColumn("_route", key_hash).join(
        lookup_df.withColumn("_route", key_hash), ["_route", *keys], how
    )
    return joined_df.drop("_route")


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join a lookup table to a fact table on a low-cardinality key, such as a school or a page, using salting.

    Fact rows are distributed across salt buckets by a hash of ``salt_cols``, and lookup rows are replicated to
    every bucket. AQE can split the resulting partitions further.
    """
    salted_df = fact_df.withColumn(
        "_salt", F.pmod(F.hash(*salt_cols), F.lit(NUM_SALT_BUCKETS))
    )
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1)))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def selective_salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join a large lookup table to a fact table that has a few hot keys.

    As in ``salted_join``, fact rows are salted by ``salt_cols``, but each lookup row is replicated only to the
    salts that occur for its key. ``fact_df`` is read twice. Both sides grow with the data, often far beyond
    Spark's size estimate, so neither is ever broadcast.
    """
    num_salts = get_shuffle_partitions(fact_df.sparkSession)
    salted_df = fact_df.withColumn(
        "_salt", F.pmod(F.hash(*salt_cols), F.lit(num_salts))
    )
    replicated_df = (
        salted_df.select(*keys, "_salt")
        .distinct()
        .join(lookup_df.hint("merge"), list(keys))
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def flag_matches(
    fact_df: DataFrame, other_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the row's key exists in ``other_df``."""
    distinct_keys_df = (
        other_df.select(*keys).distinct().withColumn(flag_col, F.lit(True))
    )
    return adaptive_skew_join(fact_df, distinct_keys_df, keys).withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def anti_join(
    fact_df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key does not exist in ``other_df``. Null keys never match, so those rows are kept."""
    return adaptive_skew_join(
        fact_df, other_df.select(*keys).distinct(), keys, "left_anti"
    ).select(*fact_df.columns)


def update_by_key(
    rows: DataFrame, updates_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Update matching rows with the column values in ``updates_df``, including nulls. No rows are inserted.

    ``updates_df`` must have one row per key. ``flag_col`` indicates which rows matched.
    """
    update_cols = [name for name in updates_df.columns if name not in keys]
    is_matched = F.col("_patch").isNotNull()
    new_values = {
        name: F.when(is_matched, F.col(f"_patch.{name}")).otherwise(F.col(name))
        for name in update_cols
    }
    joined_df = adaptive_skew_join(
        rows, updates_df.select(*keys, F.struct(*update_cols).alias("_patch")), keys
    )
    return joined_df.withColumns({**new_values, flag_col: is_matched}).drop("_patch")
