"""Co-locate identical byte strings of a corpus in one shard, without shuffling text that occurs only once.

A *window* is a byte string of the target length. Its *anchor* is its minimizer: the smallest hash among its
substrings of a shorter length (Schleimer, Wilkerson and Aiken, SIGMOD 2003), so equal windows have equal anchors.
A *segment* is a run of consecutive windows with the same anchor. Hash collisions can add candidate segments but
never drop one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chalkline.llm.arrays import (
    build_binary_array,
    unpack_binary_array,
    has_equal_neighbour,
    is_run_start,
)
from chalkline.llm.frames import slice_by_bytes, map_batches, settle
from chalkline.operators.joins import selective_salted_join
from chalkline.session import compute_task_count

# Columns that locate a passage's ``data`` in the corpus, in the sort order that decides which copy is earlier.
POSITION_COLUMNS = ("doc_id", "variant", "start")

MIN_ANCHOR_LENGTH = 8

_SEGMENT_DTYPE = np.dtype(
    [
        ("anchor", "<i8"),
        ("passage", "<i8"),
        ("offset", "<i2"),
        ("windows", "<i2"),
        ("shared", "?"),
    ]
)
_SEGMENTS_PER_TASK = 2_000_000
_HASH_BATCH_BYTES = 1 << 16
_COMBINE_BATCH_BYTES = 4 << 20


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ hashes >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15)


def _extend_window_aggregates(
    values: np.ndarray, width: int, target_width: int, combine
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` items by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _split_into_segments(
    passages: pa.RecordBatch, length: int, anchor_length: int, seed: int
) -> np.ndarray:
    data, offsets = unpack_binary_array(passages["data"])
    words = np.ndarray(
        len(data) - MIN_ANCHOR_LENGTH + 1, "<u8", data, strides=1
    ) + np.uint64(seed)
    hashes = _mix_hashes(
        _extend_window_aggregates(
            words,
            MIN_ANCHOR_LENGTH,
            anchor_length,
            lambda left, right: _mix_hashes(left) + right,
        )
    )
    anchors = _extend_window_aggregates(
        hashes, 1, length - anchor_length + 1, np.minimum
    )

    is_start = is_run_start(anchors)
    # If the anchor is unchanged after its substring leaves the window, it occurs twice in the segment,
    # so the segment may contain a repeat of its own.
    recurring = np.flatnonzero(
        ~is_start[1:] & (hashes[: len(anchors) - 1] == anchors[:-1])
    )
    is_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_start)
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(anchors)), offsets[row_indices + 1] - length + 1
    )
    starts, ends, row_indices = (
        values[starts < ends] for values in (starts, ends, row_indices)
    )

    segments = np.empty(len(starts), _SEGMENT_DTYPE)
    segments["anchor"], segments["passage"] = (
        anchors[starts].view(np.int64),
        passages["passage"].to_numpy()[row_indices],
    )
    segments["offset"], segments["windows"] = (
        starts - offsets[row_indices],
        ends - starts,
    )
    segments["shared"] = np.searchsorted(recurring, starts) < np.searchsorted(
        recurring, ends - 1
    )
    return segments


def _partition_segments(segments: np.ndarray, num_tasks: int) -> pa.RecordBatch:
    """Pack segments into one binary value per task. One segment per anchor is routed by anchor, the rest by passage."""
    segments = segments.take(np.argsort(segments["anchor"]))
    segments["shared"] |= has_equal_neighbour(segments["anchor"])
    task_ids = (
        np.where(
            is_run_start(segments["anchor"]),
            segments["anchor"] >> 16,
            segments["passage"],
        )
        % num_tasks
    )
    order = np.argsort(task_ids)
    task_starts = np.flatnonzero(is_run_start(task_ids[order]))
    packed = build_binary_array(
        segments.take(order),
        np.append(task_starts, len(segments)) * _SEGMENT_DTYPE.itemsize,
    )
    return pa.record_batch(
        {
            "task": task_ids[order[task_starts]].astype(np.int32),
            "pieces": packed.cast(pa.binary()),
        }
    )


def _find_shared_segments(
    passages: DataFrame, length: int, anchor_length: int, seed: int
) -> DataFrame:
    """Return the segments whose anchor occurs more than once."""
    total_bytes = passages.agg(F.sum(F.length("data"))).first()[0] or 0
    num_tasks = compute_task_count(
        passages.sparkSession,
        2 * total_bytes / (length - anchor_length + 2),
        _SEGMENTS_PER_TASK,
    )

    def pack_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch[rows]
                for rows in slice_by_bytes(batch["data"], _COMBINE_BATCH_BYTES)
            ):
                sub_batches = (
                    chunk[rows]
                    for rows in slice_by_bytes(chunk["data"], _HASH_BATCH_BYTES)
                )
                yield _partition_segments(
                    np.concatenate(
                        [
                            _split_into_segments(sub_batch, length, anchor_length, seed)
                            for sub_batch in sub_batches
                        ]
                    ),
                    num_tasks,
                )

    def filter_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = np.frombuffer(
            b"".join(unpack_binary_array(batch["pieces"])[0] for batch in batches),
            _SEGMENT_DTYPE,
        )
        order = np.argsort(segments["anchor"])
        shared = segments.take(
            order[
                segments["shared"][order]
                | has_equal_neighbour(segments["anchor"][order])
            ]
        )
        yield pa.record_batch(
            {name: shared[name].copy() for name in _SEGMENT_DTYPE.names[:-1]}
        )

    packed_df = map_batches(
        passages.select("passage", "data"), pack_segments, "task int, pieces binary"
    )
    schema = "anchor long, passage long, offset short, windows short"
    return settle(
        map_batches(packed_df.repartitionById(num_tasks, "task"), filter_shared, schema)
    )


def partition_passages(
    passages: DataFrame, length: int, anchor_length: int, crowd: int, seed: int = 0
) -> DataFrame:
    """Extract the parts of ``passages`` that may contain a repeated window and assign each a ``home`` partition key.

    An anchor's key is the id of one of the passages that contain it, so the segments of a duplicated passage are
    co-located and merged again. To bound skew, an anchor with more than ``crowd`` segments gets its own key, and
    one with over four times as many is salted across several keys. Only salted segments, flagged by
    ``is_salted``, can be separated from a duplicate of one of their windows.
    """
    passages = passages.withColumn("passage", F.xxhash64(*POSITION_COLUMNS))
    segments = _find_shared_segments(passages, length, anchor_length, seed)
    anchor_stats = segments.groupBy("anchor").agg(
        F.count("*").alias("n_pieces"), F.min("passage").alias("first")
    )
    num_salts = F.ceil(F.col("n_pieces") / (4 * crowd))
    partition_key = F.when(F.col("n_pieces") <= crowd, F.col("first")).otherwise(
        F.xxhash64("anchor", F.pmod("passage", num_salts))
    )

    end = F.col("offset") + F.col("windows")
    cumulative_gap = end - F.sum("windows").over(
        Window.partitionBy("passage", "home").orderBy("offset")
    )
    runs = (
        selective_salted_join(segments, anchor_stats, ["anchor"], ["passage"], "inner")
        .select(
            "passage",
            "offset",
            "windows",
            partition_key.alias("home"),
            (num_salts > 1).alias("is_salted"),
        )
        .repartition("passage")
        .withColumn("skipped", cumulative_gap)
        .groupBy("passage", "home", "is_salted", "skipped")
        .agg(F.min("offset").alias("offset"), F.max(end).alias("end"))
    )
    slice_columns = {
        "start": F.col("start") + F.col("offset"),
        "data": F.substring(
            "data", F.col("offset") + 1, F.col("end") - F.col("offset") + (length - 1)
        ),
    }
    return (
        passages.join(runs, "passage")
        .withColumns(slice_columns)
        .select(*POSITION_COLUMNS, "data", "home", "is_salted")
    )
