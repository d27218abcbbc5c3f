"""Elias-Fano encoding of a non-decreasing sequence, with random access (Vigna, WSDM 2013).

A value's low bits are stored verbatim. Its high bits are unary-coded as the number of zeros before its set bit in
a bit vector. This takes at most ``2 + log2(largest / count)`` bits per value, rounded up, plus an eighth of a bit
for the select samples.
"""

from __future__ import annotations

import struct

import numpy as np

# Value count, low-bit width, and the number of 64-bit words in the low and high parts.
_HEADER_FORMAT = "<4I"
_ONES_PER_SAMPLE = 256
_UINT64_MASK = np.uint64((1 << 64) - 1)


def _pack_bits(bits: np.ndarray) -> bytes:
    data = np.packbits(bits, bitorder="little").tobytes()
    return data + bytes(-len(data) % 8)


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        words.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )


def encode_sequence(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of fewer than a billion unsigned 64-bit values."""
    values = np.asarray(values, np.uint64)
    if (values[1:] < values[:-1]).any():
        raise ValueError("the values must not decrease")
    low_bits = (
        max((int(values[-1]) // len(values)).bit_length() - 1, 0) if len(values) else 0
    )
    set_positions = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(
        len(values)
    )
    bit_vector = np.zeros(set_positions.max(initial=0) + 1, bool)
    bit_vector[set_positions] = True
    low = _pack_bits(_unpack_bits(values)[:, :low_bits].ravel()) or bytes(8)
    high = _pack_bits(bit_vector)
    header = struct.pack(
        _HEADER_FORMAT, len(values), low_bits, len(low) // 8, len(high) // 8
    )
    return (
        header + low + high + set_positions[::_ONES_PER_SAMPLE].astype("<u4").tobytes()
    )


class EliasFano:
    """A view of the sequence encoded at ``offset`` in ``data``. ``end`` is the byte offset just past it."""

    def __init__(self, data: bytes, offset: int = 0):
        self._count, self._low_bits, low_words, high_words = struct.unpack_from(
            _HEADER_FORMAT, data, offset
        )
        offset += struct.calcsize(_HEADER_FORMAT)
        words = np.frombuffer(data, "<u8", low_words + high_words, offset)
        self._low = words[:low_words]
        self._high = words[low_words:]
        offset += words.nbytes
        self._samples = np.frombuffer(
            data, "<u4", -(-self._count // _ONES_PER_SAMPLE), offset
        )
        self.end = offset + self._samples.nbytes

    def __len__(self) -> int:
        return self._count

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices`` without decoding the rest of the sequence."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self._count)).any():
            raise IndexError(f"the sequence has {self._count} values")
        word_indices, shift = np.divmod(indices * self._low_bits, 64)
        shift = shift.astype(np.uint64)
        next_word_bits = (
            self._low.take(word_indices + 1, mode="clip")
            << (np.uint64(63) - shift)
            << np.uint64(1)
        )
        low = self._low[word_indices] >> shift | next_word_bits
        high = (self._select(indices) - indices).astype(np.uint64)
        return high << np.uint64(self._low_bits) | low & np.uint64(
            (1 << self._low_bits) - 1
        )

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the set bit of each rank, using word-by-word popcounts from the preceding sample."""
        sample_positions = self._samples[ranks // _ONES_PER_SAMPLE].astype(np.int64)
        word_indices = sample_positions // 64
        to_skip = ranks % _ONES_PER_SAMPLE
        words = self._high[word_indices] & _UINT64_MASK << (
            sample_positions % 64
        ).astype(np.uint64)
        pending = np.arange(len(ranks))
        while len(
            pending := pending[np.bitwise_count(words[pending]) <= to_skip[pending]]
        ):
            to_skip[pending] -= np.bitwise_count(words[pending])
            word_indices[pending] += 1
            words[pending] = self._high[word_indices[pending]]
        return 64 * word_indices + (
            _unpack_bits(words).cumsum(axis=1, dtype=np.uint8) > to_skip[:, None]
        ).argmax(axis=1)
