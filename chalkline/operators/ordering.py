"""Row numbers and running aggregates that avoid sending a whole table or large group to a single task.

Rows are range-partitioned by the sort order. Each range is computed independently, then combined with the
aggregate of all preceding ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chalkline.functions.numbers import zero_if_null
from chalkline.operators.joins import broadcast_if_small
from chalkline.storage import checkpoint

# Maximum number of rows from one group to sort in a single task.
ROWS_PER_WINDOW = 100_000


def sort_keys(order: Sequence[Column | str]) -> list[Column]:
    """Convert bare column names to ascending, nulls-last sort keys, matching the school office's convention."""
    return [F.asc_nulls_last(key) if isinstance(key, str) else key for key in order]


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate and the function that combines two of its partial results."""

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    value: Column | str
    includes_own_row: bool = True

    def after(self, offset: Column, piece: WindowSpec) -> Column:
        """Combine the running aggregate over the ordered window ``piece`` with ``offset``, that of all prior rows."""
        frame = piece.rowsBetween(
            Window.unboundedPreceding, 0 if self.includes_own_row else -1
        )
        return self.combine(offset, self.aggregate(self.value).over(frame))


def running_sum(value: Column | str) -> RunningAggregate:
    """Return a cumulative sum that includes the current row and treats nulls as 0."""
    return RunningAggregate(
        F.sum, lambda offset, local: zero_if_null(offset) + zero_if_null(local), value
    )


def running_count() -> RunningAggregate:
    """Return a cumulative count, equivalent to a 1-based row number."""
    return running_sum(F.lit(1))


def running_min(value: Column | str) -> RunningAggregate:
    """Return a cumulative minimum that includes the current row and ignores nulls."""
    return RunningAggregate(F.min, F.least, value)


def running_max(
    value: Column | str, include_current_row: bool = True
) -> RunningAggregate:
    """Return a cumulative maximum that ignores nulls."""
    return RunningAggregate(F.max, F.greatest, value, include_current_row)


def with_running_aggregates(
    rows: DataFrame,
    within: Sequence[str],
    order: Sequence[Column | str],
    block: Column | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over each group in ``order``, splitting large groups across tasks.

    ``block`` is an expression that is non-decreasing along ``order`` and splits a group into blocks of bounded
    size. If omitted, the blocks are range partitions that Spark chooses by sampling. These are checkpointed to
    keep their boundaries stable, because they are read twice.
    """
    order = sort_keys(order)
    if block is None:
        blocks = checkpoint(
            rows.repartitionByRange(*within, *order).withColumn(
                "_block", F.spark_partition_id()
            )
        )
    else:
        blocks = rows.withColumn("_block", block)
    blocks = blocks.withColumn("_piece", F.struct(*within, "_block")).drop("_block")

    block_totals = blocks.groupBy("_piece").agg(
        *(r.aggregate(r.value).alias(name) for name, r in aggregates.items())
    )
    preceding = (
        Window.partitionBy(*(f"_piece.{name}" for name in within))
        .orderBy("_piece._block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = block_totals.select(
        "_piece",
        F.count("*").over(preceding).alias("_pieces_before"),
        F.struct(
            *(
                r.aggregate(name).over(preceding).alias(name)
                for name, r in aggregates.items()
            )
        ).alias("_carried"),
    ).filter("_pieces_before > 0")
    if block is None:
        # Safe to broadcast: only groups that span a partition boundary have an offset, so at most one row per range.
        offsets = F.broadcast(offsets)

    block_window = Window.partitionBy("_piece").orderBy(*order)
    return (
        blocks.join(offsets, "_piece", "left")
        .withColumns(
            {
                name: agg.after(F.col(f"_carried.{name}"), block_window)
                for name, agg in aggregates.items()
            }
        )
        .drop("_piece", "_pieces_before", "_carried")
    )


def with_skew_aware_running_aggregates(
    rows: DataFrame,
    within: Sequence[str],
    order: Sequence[Column | str],
    among: DataFrame,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates with a plain window, using ``with_running_aggregates`` only for skewed groups.

    Suited to data in which nearly all groups are small. Group sizes are measured on ``among``, a superset of
    ``rows`` that is cheaper to compute.
    """
    window = Window.partitionBy(*within).orderBy(*sort_keys(order))
    window_cols = {
        name: agg.after(F.lit(None), window) for name, agg in aggregates.items()
    }
    group_sizes = among.groupBy(F.struct(*within).alias("_group")).count()
    skewed_keys = group_sizes.filter(F.col("count") > ROWS_PER_WINDOW).select("_group")
    if skewed_keys.isEmpty():
        return rows.withColumns(window_cols)
    skewed_keys = broadcast_if_small(checkpoint(skewed_keys))
    join_cond = F.struct(*within) == F.col("_group")
    skewed_df = with_running_aggregates(
        rows.join(skewed_keys, join_cond, "left_semi"), within, order, **aggregates
    )
    return (
        rows.join(skewed_keys, join_cond, "left_anti")
        .withColumns(window_cols)
        .unionByName(skewed_df)
    )


def serial_number(
    rows: DataFrame,
    name: str,
    order: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive row numbers 1..N in ``order``, either globally or per ``within`` group."""
    if within:
        return with_running_aggregates(rows, within, order, **{name: running_count()})
    sorted_df = checkpoint(
        rows.orderBy(*sort_keys(order)).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    # Collects only one row per partition. The generated IDs are consecutive within a partition.
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets, next_number = {}, 1
    for partition_id, min_id, row_count in sorted(partition_stats):
        offsets[partition_id] = next_number - min_id
        next_number += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return sorted_df.withColumn(
        name, F.expr(f"_place + array({offsets_sql})[_range]")
    ).drop("_range", "_place")
