"""Helpers for parsing formatted reports with footers, summaries and section headings.

``row_no`` holds each row's position within its source (a sheet, page or file).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.operators.joins import adaptive_skew_join
from chalkline.operators.ordering import running_max, with_running_aggregates
from chalkline.operators.survivors import top_n_per_key

_ROWS_PER_BLOCK = 8192


def drop_footer_rows(
    df: DataFrame, source_col: str, length: int, full_df: DataFrame | None = None
) -> DataFrame:
    """Drop each source's last ``length`` rows, counted in ``full_df`` if ``df`` is a subset. ``row_no`` may have gaps."""
    position_cols = [source_col, "row_no"]
    footers = top_n_per_key(
        (full_df or df).select(*position_cols),
        [source_col],
        [F.desc("row_no")],
        length,
        "_from_end",
    )
    return df.join(footers, position_cols, "left_anti")


def with_source_metadata(
    df: DataFrame, source_col: str, is_summary_start: Column
) -> DataFrame:
    """Add ``source_width`` and ``in_summary`` to each row.

    ``source_width`` is the number of cells in the source's first row. ``in_summary`` is true from the first row
    that matches ``is_summary_start`` onwards, and false for all rows of a source with no summary.
    """
    metadata_df = df.groupBy(source_col).agg(
        F.min_by(F.size("cells"), "row_no").alias("source_width"),
        F.min(F.when(is_summary_start, F.col("row_no"))).alias("_summary_from"),
    )
    in_summary = F.coalesce(F.col("row_no") >= F.col("_summary_from"), F.lit(False))
    return (
        adaptive_skew_join(df, metadata_df, [source_col], "inner")
        .withColumn("in_summary", in_summary)
        .drop("_summary_from")
    )


def forward_fill(
    df: DataFrame,
    source_col: str,
    output_col: str,
    heading: Column,
    default: str | None = None,
) -> DataFrame:
    """Forward-fill the last non-null ``heading`` within each source. Rows before the first heading get ``default``."""
    indexed_heading = F.when(
        heading.isNotNull(), F.struct("row_no", heading.alias("text"))
    )
    block = F.floor(F.col("row_no") / _ROWS_PER_BLOCK)
    filled_df = with_running_aggregates(
        df, [source_col], ["row_no"], block, _heading=running_max(indexed_heading)
    )
    return filled_df.withColumn(
        output_col, F.coalesce("_heading.text", F.lit(default))
    ).drop("_heading")
