"""Hilbert curve sharding, so that a filter on any of several metadata columns can skip most files."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.llm.frames import settle, unwrap_rows, wrap_rows
from chalkline.operators.ordering import (
    running_sum,
    serial_number,
    with_running_aggregates,
)
from chalkline.session import ConcurrentActions


def hilbert_index(coordinates: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute Hilbert indices from one array of ``bits``-bit coordinates per axis (Skilling, AIP 707, 2004)."""
    axes = [np.array(axis, np.int64) for axis in coordinates]
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = axis >> bit & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    index = np.zeros_like(axes[0])
    for bit in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits form a Gray code, which is decoded in the same pass.
            index = index << 1 | (index ^ axis >> bit) & 1
    return index


def _compute_quantile_boundaries(
    values: DataFrame, rows: int, bits: int
) -> list[tuple]:
    """Return (minimum ``value``, bucket id) for each non-empty bucket, bucketing by exact mid-rank quantile."""
    value_counts = values.filter(F.col("value").isNotNull()).groupBy("value").count()
    cumulative_counts = with_running_aggregates(
        value_counts, [], ["value"], so_far=running_sum("count")
    )
    bucket_col = F.expr(f"(2 * so_far - count) * {1 << bits}L div {2 * rows}L")
    boundaries = (
        cumulative_counts.groupBy(bucket_col.alias("cell"))
        .agg(F.min("value"))
        .collect()
    )
    return [(value, bucket_id) for bucket_id, value in sorted(boundaries)]


def _bucketize(values: pa.Array, boundaries: list[tuple], bits: int) -> np.ndarray:
    buckets = np.full(len(values), (1 << bits) - 1)
    if boundaries:
        min_values, bucket_ids = zip(*boundaries)
        lower_bounds = pa.array(min_values, values.type).to_numpy(zero_copy_only=False)
        indices = np.searchsorted(
            lower_bounds[1:], values.drop_null().to_numpy(zero_copy_only=False), "right"
        )
        buckets[values.is_valid().to_numpy(zero_copy_only=False)] = np.array(
            bucket_ids
        )[indices]
    return buckets


def shard_by_hilbert_curve(
    rows: DataFrame,
    dimensions: Sequence[Column | str],
    num_shards: int,
    tie_breakers: Sequence[Column | str],
    bits: int = 8,
) -> DataFrame:
    """Sort rows along a Hilbert curve over ``dimensions`` and split them into shards whose sizes differ by at most one.

    Each string or numeric dimension is quantised into ``2 ** bits`` equal-frequency buckets, with nulls in the
    last. Rows in the same grid cell are ordered by ``tie_breakers``, nulls last, and a large cell can span shards.
    All input rows and columns are preserved, including duplicate rows. Adds or replaces ``curve_index``,
    ``shard`` (zero-based) and ``slot`` (the consecutive, zero-based position within the shard).
    """
    if num_shards < 1 or not 0 < bits <= 16 or not 0 < bits * len(dimensions) <= 63:
        raise ValueError(
            "there must be a shard and a dimension, at most 16 bits for each and 63 in all"
        )
    dimension_names = [f"dimension_{i}" for i in range(len(dimensions))]
    metadata_df = settle(rows.select(*dimensions).toDF(*dimension_names))
    row_count = max(metadata_df.count(), 1)
    with ConcurrentActions(rows.sparkSession) as actions:
        futures = [
            actions.start(
                _compute_quantile_boundaries,
                metadata_df.select(F.col(name).alias("value")),
                row_count,
                bits,
            )
            for name in dimension_names
        ]
    boundaries = [future.result() for future in futures]

    def curve_index(*values: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(
                [_bucketize(*dimension, bits) for dimension in zip(values, boundaries)],
                bits,
            )
        )

    tie_breaker_names = [f"tie_{i}" for i in range(len(tie_breakers))]
    keyed_df = wrap_rows(
        rows, F.arrow_udf(curve_index, "long")(*dimensions), *tie_breakers
    )
    # Materialise before sorting, which reads its input twice (first to sample the range boundaries).
    indexed_df = settle(keyed_df.toDF("row", "curve_index", *tie_breaker_names))
    sharded_df = (
        serial_number(indexed_df, "number", ["curve_index", *tie_breaker_names])
        .withColumn(
            "shard", F.expr(f"int((number - 1) * {num_shards} div {row_count}L)")
        )
        .withColumn(
            "slot",
            F.expr(
                f"number - 1 - (shard * {row_count}L + {num_shards - 1}) div {num_shards}"
            ),
        )
    )
    return unwrap_rows(
        sharded_df, **{name: F.col(name) for name in ("curve_index", "shard", "slot")}
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet partitioned by shard and sorted in curve order, so file statistics enable data skipping."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)
