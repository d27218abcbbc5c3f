"""Gap-based sessionization of events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chalkline.operators.joins import adaptive_skew_join


def with_session_start(
    events: DataFrame, keys: Sequence[str], time_col: str, gap_seconds: int
) -> DataFrame:
    """Add ``session_start``: the earliest ``time_col`` (in seconds) of the event's session.

    Consecutive events at most ``gap_seconds`` apart share a session, as do all events in a time bucket of that
    width. Events are therefore pre-aggregated, so the window sorts one row per bucket however many events a key has.
    """
    bucketed_df = events.withColumn("_slot", F.floor(F.col(time_col) / gap_seconds))
    buckets = bucketed_df.groupBy(*keys, "_slot").agg(
        F.min(time_col).alias("_first"), F.max(time_col).alias("_last")
    )
    window = Window.partitionBy(*keys).orderBy("_slot")
    is_same_session = (
        F.col("_first") - F.lag("_last").over(window) <= gap_seconds
    ).eqNullSafe(True)
    session_starts = buckets.withColumn(
        "_start", F.when(~is_same_session, F.col("_first"))
    ).select(*keys, "_slot", F.max("_start").over(window).alias("session_start"))
    return adaptive_skew_join(
        bucketed_df, session_starts, [*keys, "_slot"], "inner"
    ).drop("_slot")
