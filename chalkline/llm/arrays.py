"""Small NumPy and Arrow steps that run inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa


def unpack_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The concatenated bytes of a binary array without nulls, and the offsets of its values, end included."""
    _, offsets, data = (values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The binary values that byte ``offsets`` cut out of ``data``, without a copy."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(data.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first, or differs from the one before it."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def has_equal_neighbour(values: np.ndarray) -> np.ndarray:
    """Whether each value is part of a run of two or more."""
    starts = is_run_start(values)
    return ~(starts & np.roll(starts, -1))


def merge_spans(spans: Iterable[Sequence[int]]) -> list[tuple[int, int]]:
    """The maximal runs that half-open spans cover, in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def remove_spans(data: bytes, spans: Iterable[Sequence[int]]) -> bytes:
    """The bytes outside ordered, disjoint spans."""
    edges = [0, *(edge for span in spans for edge in span), len(data)]
    return b"".join(data[start:end] for start, end in zip(edges[::2], edges[1::2]))
