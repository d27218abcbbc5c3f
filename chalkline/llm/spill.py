"""Arrays and a priority queue that spill to disk when they exceed a task's memory budget."""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np


@dataclass(frozen=True)
class SpillWorkspace:
    """A task's memory budget: ``block`` items at a time, and ``resident_bytes`` per array or queue.

    Anything larger spills to anonymous temporary files in Spark's local directory. The files are private to the
    task and deleted when it ends, so a retry rebuilds everything after an executor is lost.
    """

    block: int = 1 << 17
    resident_bytes: int = 16 << 20

    def file(self) -> BinaryIO:
        """Create a temporary spill file."""
        return tempfile.TemporaryFile(
            dir=os.environ.get("SPARK_LOCAL_DIRS", "").partition(",")[0] or None
        )

    def array(self, length: int, dtype: type) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it exceeds ``resident_bytes``."""
        if length * np.dtype(dtype).itemsize <= self.resident_bytes:
            return np.zeros(length, dtype)
        with self.file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))

    def blocks(self, length: int) -> Iterator[tuple[int, int]]:
        """Yield the ``(start, end)`` range of each block covering ``length`` items."""
        return (
            (start, min(start + self.block, length))
            for start in range(0, length, self.block)
        )


class BucketQueue:
    """A disk-backed monotone priority queue of records with an integer field ``key``.

    ``bounds`` partitions the keys into buckets, which are drained in ascending order. Each bucket is FIFO.
    Spilled records are written and read in contiguous extents.
    """

    def __init__(self, workspace: SpillWorkspace, bounds: np.ndarray, dtype: np.dtype):
        self.bounds = bounds
        self._workspace = workspace
        self._dtype = dtype
        self._buffers: dict[int, bytearray] = defaultdict(bytearray)
        self._extents: dict[int, deque[tuple[int, int]]] = defaultdict(deque)
        self._resident = 0
        self._file: BinaryIO | None = None

    def push(self, records: np.ndarray) -> None:
        """Add records, which must already be sorted by key."""
        byte_offsets = (
            np.searchsorted(records["key"], self.bounds) * self._dtype.itemsize
        )
        data = memoryview(records.view(np.uint8))
        for bucket in np.flatnonzero(np.diff(byte_offsets)).tolist():
            self._buffers[bucket] += data[
                byte_offsets[bucket] : byte_offsets[bucket + 1]
            ]
        self._resident += records.nbytes
        if self._resident > self._workspace.resident_bytes:
            self._spill()

    def pop(self, bucket: int) -> np.ndarray:
        """Remove and return up to one block of the oldest records in a bucket."""
        max_bytes = self._workspace.block * self._dtype.itemsize
        data = bytearray()
        extents = self._extents[bucket]
        buffer = self._buffers[bucket]
        while extents and len(data) < max_bytes:
            offset, size = extents.popleft()
            read_size = min(size, max_bytes - len(data))
            self._file.seek(offset)
            data += self._file.read(read_size)
            if read_size < size:
                extents.appendleft((offset + read_size, size - read_size))
        read_size = min(len(buffer), max_bytes - len(data))
        data += buffer[:read_size]
        del buffer[:read_size]
        self._resident -= read_size
        return np.frombuffer(data, self._dtype)

    def _spill(self) -> None:
        self._file = self._file or self._workspace.file()
        self._file.seek(0, os.SEEK_END)
        for bucket, buffer in self._buffers.items():
            if buffer:
                self._extents[bucket].append((self._file.tell(), len(buffer)))
                self._file.write(buffer)
        self._buffers.clear()
        self._resident = 0

    def __enter__(self) -> BucketQueue:
        return self

    def __exit__(self, *exc_info) -> None:
        if self._file:
            self._file.close()
