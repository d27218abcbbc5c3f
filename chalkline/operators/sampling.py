"""Exact-size stratified sampling."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKET_BITS = 12


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    key: Sequence[str],
    fraction: Decimal | float,
    seed: int,
) -> DataFrame:
    """Sample ``fraction`` of each stratum, rounded up, and add the stratum's row count as ``group_size``.

    Rows are selected in order of a seeded hash of ``key``, which must be unique within a stratum. The sample
    is therefore independent of input order and partitioning, and stable across task retries.
    To avoid sorting a whole stratum, hashes are counted per bucket and the lowest buckets each fill a quota.
    """
    fraction = Decimal(str(fraction))
    if not 0 <= fraction <= 1:
        raise ValueError(f"the share must lie between 0 and 1, not {fraction}")
    bucket_keys = [*strata, "_bucket"]
    hashed_df = df.withColumn("_lot", F.xxhash64(F.lit(seed), *strata, *key))
    hashed_df = hashed_df.withColumn("_bucket", F.shiftright("_lot", 64 - _BUCKET_BITS))

    stratum_window = Window.partitionBy(*strata)
    size = F.sum("count").over(stratum_window)
    preceding_count = F.sum("count").over(stratum_window.orderBy("_bucket")) - F.col(
        "count"
    )
    quota = F.ceil(size * fraction) - preceding_count
    quotas = (
        hashed_df.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, size.alias("group_size"), quota.alias("_quota"))
    )

    rank = F.row_number().over(Window.partitionBy(*bucket_keys).orderBy("_lot", *key))
    ranked_df = hashed_df.join(quotas.filter("_quota > 0"), bucket_keys).withColumn(
        "_draw", rank
    )
    return ranked_df.filter("_draw <= _quota").select(*df.columns, "group_size")
