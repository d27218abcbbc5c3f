"""Suffix-array deduplication: remove long byte strings that occur earlier in the corpus.

``anchors`` partitions potentially duplicated text into shards so that all copies of a string are colocated, and
``induced_sort`` builds each shard's suffix array, in which those copies are adjacent. A string too frequent for one
shard is salted across several, and its first occurrences in those shards are compared in a later pass.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from functools import partial, reduce
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from chalkline.llm.anchors import (
    POSITION_COLUMNS,
    MIN_ANCHOR_LENGTH,
    partition_passages,
)
from chalkline.llm.arrays import is_run_start, merge_spans, remove_spans
from chalkline.llm.frames import (
    map_batches,
    settle,
    unique_column_name,
    text_bytes,
    text_hash,
    with_text_analysis,
)
from chalkline.llm.induced_sort import sort_suffixes
from chalkline.llm.spill import SpillWorkspace
from chalkline.session import compute_task_count

# Texts are split into overlapping passages of this many windows, so that no step depends on document length.
_WINDOWS_PER_PASSAGE = 4096

_SEPARATOR = b"\xff"

# Type of the window starting at each byte of a shard; 0 if the rest of the passage is too short for a window.
_WINDOW, _SALTED_WINDOW = 1, 2

# Shard output schema: a duplicate span or, if ``data`` is set, a passage still to be compared across shards.
_MATCH_TYPE = pa.struct(
    {**dict.fromkeys((*POSITION_COLUMNS, "end"), pa.int64()), "data": pa.binary()}
)


def _split_into_passages(docs: DataFrame, length: int) -> DataFrame:
    texts = docs.where(
        F.col("doc_id").isNotNull() & (F.length(text_bytes()) >= length)
    ).select(
        F.col("doc_id").cast("long"),
        text_hash().alias("variant"),
        text_bytes().alias("data"),
    )
    starts = F.sequence(
        F.lit(0).cast("long"), F.length("data") - length, F.lit(_WINDOWS_PER_PASSAGE)
    )
    data = F.substring(
        "data",
        (F.col("start") + 1).cast("int"),
        F.lit(_WINDOWS_PER_PASSAGE + length - 1),
    )
    return texts.withColumn("start", F.explode(starts)).select(
        *POSITION_COLUMNS, data.alias("data")
    )


def _flag_duplicate_windows(
    text: np.ndarray, window_types: np.ndarray, length: int, workspace: SpillWorkspace
) -> np.ndarray:
    """Flag all but the earliest window in each run of suffixes with a common prefix of ``length`` bytes."""
    is_duplicate = workspace.array(len(text), bool)
    carryover = np.empty(0, np.int64)
    for positions, lcps in sort_suffixes(text, length, workspace):
        all_run_ids = np.cumsum(lcps < length)
        is_window = window_types[positions] > 0
        positions = np.concatenate([carryover, positions[is_window]])
        run_ids = np.concatenate([np.zeros_like(carryover), all_run_ids[is_window]])
        starts = is_run_start(run_ids)
        earliest = np.minimum.reduceat(positions, np.flatnonzero(starts))
        is_duplicate[positions[positions > earliest[np.cumsum(starts) - 1]]] = True
        carryover = earliest[run_ids[starts] == all_run_ids[-1]]
    return is_duplicate


class _Shard(ExitStack):
    """Disk-backed buffer of passages in corpus order: their text, per-byte window types and source locations."""

    def __init__(self, length: int, workspace: SpillWorkspace):
        super().__init__()
        self._length, self._workspace = length, workspace
        self._text, self._kinds, self._places = (
            self.enter_context(workspace.file()) for _ in range(3)
        )

    def spool(self, passages: Iterable[tuple]) -> Iterator[tuple]:
        """Write passages to disk, skipping windows already added for the same document.

        Exact copies of a recent passage need no sorting and are yielded immediately as duplicate spans.
        """
        cache = set()
        cache_start = 0
        last_doc_key = None
        next_window = 0
        for *doc_key, start, data, is_salted in passages:
            if doc_key == last_doc_key and start < next_window:
                start, data = next_window, data[next_window - start :]
            if (n_windows := len(data) - self._length + 1) < 1:
                continue
            last_doc_key = doc_key
            next_window = start + n_windows
            if data in cache:
                yield *doc_key, start, start + len(data), None
                continue
            offset = self._text.tell()
            if offset - cache_start > self._workspace.resident_bytes:
                cache, cache_start = set(), offset
            cache.add(data)
            self._places.write(struct.pack("=4q", *doc_key, start, offset))
            self._text.write(data + _SEPARATOR)
            self._kinds.write(
                bytes([_SALTED_WINDOW if is_salted else _WINDOW]) * n_windows
                + bytes(self._length)
            )

    def findings(self) -> Iterator[tuple]:
        """Yield spans of duplicate windows, plus spans (with data) of salted windows that come first in this shard."""
        if not self._text.tell():
            return
        files = (
            (self._text, np.uint8),
            (self._kinds, np.uint8),
            (self._places, np.int64),
        )
        text, window_types, locations = (
            np.asarray(np.memmap(file, dtype, "r")) for file, dtype in files
        )
        is_duplicate = _flag_duplicate_windows(
            text, window_types, self._length, self._workspace
        )
        locations = locations.reshape(-1, 4)
        offsets = self._workspace.array(len(locations), np.int64)
        offsets[:] = locations[:, -1]
        for low, high in self._workspace.blocks(len(text)):
            is_unresolved = (window_types[low:high] == _SALTED_WINDOW) & ~is_duplicate[
                low:high
            ]
            for mask in (is_duplicate[low:high], is_unresolved):
                spans = low + np.flatnonzero(
                    np.diff(mask, prepend=False, append=False)
                ).reshape(-1, 2)
                spans[:, 1] += self._length - 1
                span_locations = locations[
                    np.searchsorted(offsets, spans[:, 0], "right") - 1
                ]
                for (span_start, span_end), (*doc_key, start, offset) in zip(
                    spans.tolist(), span_locations.tolist()
                ):
                    data = (
                        text[span_start:span_end].tobytes()
                        if mask is is_unresolved
                        else None
                    )
                    yield *doc_key, start + span_start - offset, start + span_end - offset, data


def _search_shard(
    batches: Iterator[pa.RecordBatch], length: int, workspace: SpillWorkspace
) -> Iterator[pa.RecordBatch]:
    columns = (*POSITION_COLUMNS, "data", "is_salted")
    passages = (
        row
        for batch in batches
        for row in zip(*(batch[name].to_pylist() for name in columns))
    )
    with _Shard(length, workspace) as shard:
        matches = chain(shard.spool(passages), shard.findings())
        while rows := list(islice(matches, workspace.block)):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, _MATCH_TYPE))


def _find_duplicate_spans(
    docs: DataFrame,
    length: int,
    shard_bytes: int,
    crowd: int,
    workspace: SpillWorkspace,
) -> DataFrame:
    """Return possibly overlapping ``[start, end)`` spans that together cover all duplicate windows.

    Windows with a salted anchor that come first in their shard are repartitioned, this time by their full content.
    Only exact duplicates then share a key, at most one from each shard, so the extra passes are small and converge
    quickly.
    """
    passages = _split_into_passages(docs, length)
    anchor_length = max(MIN_ANCHOR_LENGTH, length // 2)
    span_dfs = []
    search = partial(_search_shard, length=length, workspace=workspace)
    while True:
        routed_df = settle(
            partition_passages(
                passages, length, anchor_length, crowd, seed=len(span_dfs)
            )
        )
        n_shards = compute_task_count(
            docs.sparkSession,
            routed_df.agg(F.sum(F.length("data"))).first()[0] or 0,
            shard_bytes,
        )
        sharded_df = routed_df.repartition(n_shards, "home").sortWithinPartitions(
            *POSITION_COLUMNS
        )
        matches_df = settle(
            map_batches(sharded_df, search, from_arrow_type(_MATCH_TYPE))
        )
        span_dfs.append(matches_df.where(F.isnull("data")).drop("data"))
        passages = matches_df.where(F.isnotnull("data")).drop("end")
        anchor_length = length
        if passages.isEmpty():
            return reduce(DataFrame.union, span_dfs)


def _align_to_utf8_boundaries(data: bytes, start: int, end: int) -> tuple[int, int]:
    """Shrink a span so that it does not split a UTF-8 sequence."""
    while start < end and data[start] & 0xC0 == 0x80:
        start += 1
    while start < end < len(data) and data[end] & 0xC0 == 0x80:
        end -= 1
    return start, end


def _remove_duplicate_spans(
    texts: pa.Array, starts: pa.Array, ends: pa.Array
) -> Iterator[tuple]:
    for data, span_starts, span_ends in zip(
        texts.to_pylist(), starts.to_pylist(), ends.to_pylist()
    ):
        if span_starts:
            spans = merge_spans(zip(span_starts, span_ends))
            utf8_bytes = remove_spans(
                data, (_align_to_utf8_boundaries(data, *span) for span in spans)
            )
            yield spans, remove_spans(data, spans), utf8_bytes.decode(errors="replace")
        else:
            yield [], None, None


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = 100,
    shard_bytes: int = 8 << 20,
    crowd: int = 64,
    workspace: SpillWorkspace = SpillWorkspace(),
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that also occurs earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same document. Substrings may
    overlap but never cross documents, and are matched against the original input. ``shard_bytes``, ``crowd`` and
    ``workspace`` tune task sizes and don't affect the result. Adds these columns, replacing any with the same name:

    - ``removed_spans``: the maximal removed byte ranges, each as ``[start, end)``;
    - ``kept_bytes``: the exact remaining bytes;
    - ``kept_text``: the remainder as valid text, in which a character is dropped only if all its bytes are removed.

    A null text has no bytes and stays null. Rows with a null id are left unchanged and never match. Rows with the
    same id and text count as one document; other rows that share an id are ordered by text hash.
    """
    if not MIN_ANCHOR_LENGTH <= length <= _WINDOWS_PER_PASSAGE or crowd < 2:
        raise ValueError(
            f"length must be between {MIN_ANCHOR_LENGTH} and {_WINDOWS_PER_PASSAGE}, and crowd at least 2"
        )
    key_col = unique_column_name(docs, "document")
    spans_col = unique_column_name(docs, "found")
    spans_by_doc = (
        _find_duplicate_spans(docs, length, shard_bytes, crowd, workspace)
        .groupBy(F.struct("doc_id", "variant").alias(key_col))
        .agg(F.collect_list(F.struct("start", "end")).alias(spans_col))
    )
    join_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), text_hash().alias("variant")
    )
    deduplicated_df = with_text_analysis(
        docs.withColumn(key_col, join_key).join(spans_by_doc, key_col, "left"),
        _remove_duplicate_spans,
        "removed_spans array<struct<start: long, end: long>>, kept_bytes binary, kept_text string",
        F.col(spans_col)["start"],
        F.col(spans_col)["end"],
        text=F.when(F.col(spans_col).isNotNull(), text_bytes()).otherwise(F.lit(b"")),
    )
    fallback_cols = {
        "kept_bytes": F.coalesce("kept_bytes", text_bytes()),
        "kept_text": F.coalesce("kept_text", "text"),
    }
    return deduplicated_df.withColumns(fallback_cols).drop(key_col, spans_col)
