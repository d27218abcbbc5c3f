"""Histogram-based best-fit packing of documents into training sequences (Krell et al., 2021).

Planning needs only the number of chunks of each length, so the plan's size depends on the sequence length rather
than the corpus size. Each chunk is then assigned a slot by its rank among chunks of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline.llm.arrays import build_binary_array
from chalkline.llm.frames import (
    slice_by_bytes,
    map_batches,
    settle,
    text_bytes,
    unwrap_rows,
    wrap_rows,
)
from chalkline.llm.tokens import BATCH_BYTES, distribute_encoder
from chalkline.operators.ordering import running_count, with_running_aggregates
from chalkline.session import get_shuffle_partitions


class SlotRange(NamedTuple):
    """Slots for ``n_pieces`` equal-length chunks from ``first_rank`` on, ``per_sequence`` per consecutive sequence."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    first_offset: int
    per_sequence: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Plan best-fit decreasing packing from a chunk length histogram, processing equally full sequences as a run."""
    if any(length is None or not 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have between 1 and {capacity} tokens")
    plan, n_sequences = [], 0
    # (free space, first sequence id, sequence count) for each run, sorted by ascending free space.
    runs: list[tuple[int, int, int]] = []
    for length in sorted(histogram, reverse=True):
        rank = 0
        while remaining := histogram[length] - rank:
            best_fit = bisect_left(runs, (length,))
            is_new = best_fit == len(runs)
            free_space, first_seq, available = (
                (capacity, n_sequences, remaining) if is_new else runs.pop(best_fit)
            )
            per_sequence = min(free_space // length, remaining)
            used = min(available, remaining // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    used * per_sequence,
                    first_seq,
                    capacity - free_space,
                    per_sequence,
                )
            )
            rank += used * per_sequence
            insort(runs, (free_space - per_sequence * length, first_seq, used))
            if is_new:
                n_sequences += used
            elif used < available:
                insort(runs, (free_space, first_seq + used, available - used))
    return plan


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into chunks of ``capacity`` tokens plus any remainder.

    Output columns: ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document), ``length``
    and ``ids`` (binary: little-endian unsigned 32-bit integers). A null or empty text yields only ``end_id``. Every
    row is tokenized, including rows with a duplicate or null id. Other input columns are ignored.
    """
    get_encoder = distribute_encoder(docs.sparkSession, tokenizer_path)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["data"], BATCH_BYTES):
                ids, offsets = get_encoder().encode(batch["data"][row_slice], end_id)
                chunk_counts = -(-np.diff(offsets) // capacity)
                doc_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
                chunk_indices = (
                    np.arange(len(doc_indices))
                    - (np.cumsum(chunk_counts) - chunk_counts)[doc_indices]
                )
                boundaries = np.append(
                    offsets[doc_indices] + chunk_indices * capacity, len(ids)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                        "piece": chunk_indices.astype(np.int32),
                        "start": chunk_indices * capacity,
                        "length": np.diff(boundaries),
                        "ids": build_binary_array(
                            ids.astype("<u4"), 4 * boundaries
                        ).cast(pa.binary()),
                    }
                )

    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("data"))
    return map_batches(
        texts,
        chunk_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk (``doc_id``, ``piece``, ``length``) a slot in a sequence of at most ``capacity`` tokens.

    Adds ``sequence_id`` (consecutive from 0) and ``offset``, replacing any existing columns with those names.
    Duplicate rows each get their own slot. Ranking within a length is salted to handle skew, so that a length
    shared by, say, a third of the chunks is spread across tasks.
    """
    spark = chunks.sparkSession
    wrapped_df = wrap_rows(settle(chunks), "doc_id", "piece", "length")
    plan = plan_slots(dict(wrapped_df.groupBy("length").count().collect()), capacity)
    plan_columns = np.array(plan, np.int64).reshape(-1, len(SlotRange._fields)).T
    slots_df = spark.createDataFrame(
        pa.table(list(plan_columns), list(SlotRange._fields))
    )

    salt = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(get_shuffle_partitions(spark)))
    ranked_df = with_running_aggregates(
        wrapped_df, ["length"], ["doc_id", "piece"], salt, number=running_count()
    )
    assigned_df = (
        ranked_df.join(F.broadcast(slots_df), "length")
        .withColumn("place", F.expr("number - 1 - first_rank"))
        .filter("place >= 0 AND place < n_pieces")
    )
    return unwrap_rows(
        assigned_df,
        sequence_id=F.expr("first_sequence + place div per_sequence"),
        offset=F.expr("first_offset + place % per_sequence * length"),
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``: ``length``, chunk ``doc_ids`` and ``offsets``, and concatenated ``ids``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            "length",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )
