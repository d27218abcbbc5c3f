"""Suffix and LCP array construction by external induced sorting (Bingmann, Fischer and Osipov, ALENEX 2013).

A suffix is S-type if it is smaller than the next suffix, and L-type otherwise. An S-type suffix that follows an
L-type suffix is a leftmost S-type (LMS) suffix, called a *valley* in method names. Given the sorted LMS suffixes,
an ascending sweep induces the order of the L-type suffixes, and a descending sweep from those induces the order of
the S-type suffixes. The LMS suffixes are sorted by recursing on a reduced text with one symbol per LMS substring.
Pending suffixes are held in disk-backed priority queues as tuples of first symbol, position and longest common
prefix (LCP) length with their neighbour. Texts are read through memory maps.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np

from chalkline.llm.arrays import has_equal_neighbour, is_run_start
from chalkline.llm.spill import BucketQueue, SpillWorkspace

# Positions of consecutive suffixes, and the LCP length of each with the previous one.
SuffixBlock = tuple[np.ndarray, np.ndarray]

_UP, _DOWN = 1, -1
_SMALL_PAIR_COUNT = 256


def sort_suffixes(
    text: np.ndarray, max_lcp: int, workspace: SpillWorkspace
) -> Iterator[SuffixBlock]:
    """Return the suffixes of a byte array in descending order, with LCP lengths capped at ``max_lcp``."""
    return (
        _RecursionLevel(text, 256, workspace).suffixes(max_lcp)
        if len(text)
        else iter(())
    )


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    if keys.itemsize <= 2:
        return np.argsort(keys, kind="stable")
    bits = len(keys).bit_length()
    return np.sort(keys << bits | np.arange(len(keys))) & ((1 << bits) - 1)


def _run_start_indices(values: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.arange(len(values)) * is_run_start(values))


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    levels = np.frexp(ends - starts)[1] - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    row_offsets = levels * np.int64(len(values))
    return np.minimum(
        table.take(row_offsets + starts), table.take(row_offsets + ends - (1 << levels))
    )


def _sort_by_pointer_doubling(keys: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Argsort items by key, breaking ties by the order of their successors using pointer doubling."""
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = _run_start_indices(keys[order])
    tied = order[has_equal_neighbour(keys[order])]
    while len(tied):
        pairs = ranks[tied] * len(keys) + ranks[successors[tied]]
        pair_order = np.argsort(pairs)
        tied, pairs = tied[pair_order], pairs[pair_order]
        ranks[tied] += _run_start_indices(pairs) - _run_start_indices(ranks[tied])
        successors[tied] = successors[successors[tied]]
        tied = tied[has_equal_neighbour(pairs)]
    order[ranks] = np.arange(len(keys))
    return order


class _RecursionLevel:
    """One level of the recursion. Keys are symbols times the sweep direction, so both sweeps use ascending keys."""

    def __init__(self, text: np.ndarray, alphabet_size: int, workspace: SpillWorkspace):
        self._text = text
        self._workspace = workspace
        self._key_type = np.int16 if alphabet_size < 1 << 14 else np.int64
        self._tuple_type = np.dtype(
            [("position", np.int64), ("key", self._key_type), ("lcp", np.uint16)]
        )
        self._bounds = self._bucket_bounds(alphabet_size).astype(self._key_type)

    def suffixes(self, max_lcp: int) -> Iterator[SuffixBlock]:
        """Yield all suffixes in descending order."""
        for positions, lcps, _ in self._induce(self._sorted_valleys(max_lcp), max_lcp):
            yield positions, lcps

    def _bucket_bounds(self, alphabet_size: int) -> np.ndarray:
        """Partition the alphabet into buckets: single symbols, or symbol ranges with at most one block of suffixes."""
        counts = self._workspace.array(alphabet_size, np.int64)
        block_size = self._workspace.block
        for start, end in self._workspace.blocks(len(self._text)):
            np.add.at(counts, self._text[start:end], 1)
        bounds, total = [np.array([0, alphabet_size])], 0
        for start, end in self._workspace.blocks(alphabet_size):
            block_counts = counts[start:end]
            ends = total + np.cumsum(block_counts)
            singletons = start + np.flatnonzero(
                (block_counts > block_size // 32)
                | (ends // block_size > (ends - block_counts) // block_size)
            )
            bounds += [singletons, singletons + 1]
            total = ends[-1]
        return np.unique(np.concatenate(bounds))

    def _valleys(self) -> np.ndarray:
        """Return the LMS positions, followed by the text length as a sentinel."""
        lms_positions = self._workspace.array(len(self._text) // 2 + 1, np.int64)
        count = 0
        last_run_start, last_is_rising = [0], [True]
        for start, end in self._workspace.blocks(len(self._text)):
            chunk = self._text[start : end + 1]
            changes = np.flatnonzero(chunk[1:] != chunk[:-1])
            run_starts = np.concatenate([last_run_start, start + 1 + changes])
            is_rising = np.concatenate(
                [last_is_rising, (chunk[1:] > chunk[:-1])[changes]]
            )
            chunk_lms = run_starts[:-1][is_rising[1:] & ~is_rising[:-1]]
            lms_positions[count : count + len(chunk_lms)] = chunk_lms
            count = count + len(chunk_lms)
            last_run_start = run_starts[-1:]
            last_is_rising = is_rising[-1:]
        lms_positions[count] = len(self._text)
        return lms_positions[: count + 1]

    def _sorted_valleys(self, max_lcp: int) -> Iterator[SuffixBlock]:
        """Yield the LMS suffixes in ascending order, with LCP lengths converted from LMS substrings to symbols."""
        lms_positions = self._valleys()
        if len(lms_positions) == 1:
            return
        # LMS positions are at least two symbols apart, so half the LCP cap is enough for the reduced text.
        descending = self._reduced(lms_positions).suffixes((max_lcp + 1) // 2)
        last = lms_positions[-1:]
        for lms_indices, reduced_lcps in self._reversed(descending, len(lms_positions)):
            positions = lms_positions[lms_indices]
            previous = np.concatenate([last, positions[:-1]])
            last = positions[-1:]
            known_lcps = np.minimum(
                lms_positions[lms_indices + reduced_lcps] - positions, max_lcp
            )
            yield positions, known_lcps + self._common_prefixes(
                positions + known_lcps, previous + known_lcps, max_lcp - known_lcps
            )

    def _reduced(self, lms_positions: np.ndarray) -> _RecursionLevel:
        """Build the reduced text of LMS substring ranks. Inducing from LMS suffixes in any order sorts the substrings."""
        text, count = self._text, len(lms_positions) - 1
        lms_index_lookup = self._workspace.array(len(text) // 2 + 1, np.int64)

        def generate_seed_blocks() -> Iterator[SuffixBlock]:
            for start, end in self._workspace.blocks(count):
                chunk = lms_positions[start:end]
                lms_index_lookup[chunk >> 1] = np.arange(start, end)
                yield chunk[_stable_argsort(self._keys(chunk, _UP))], np.zeros(
                    len(chunk), np.uint16
                )

        ranks = self._workspace.array(count, np.int64)
        num_distinct = 0
        last, last_length = [0], [0]
        for positions, _, is_l_type in self._induce(generate_seed_blocks(), 0):
            positions = positions[~is_l_type & (positions > 0)]
            positions = positions[text[positions - 1] > text[positions]]
            if len(positions):
                lms_indices = lms_index_lookup[positions >> 1]
                lengths = lms_positions[lms_indices + 1] - positions + 1
                limits = lengths * (
                    lengths == np.concatenate([last_length, lengths[:-1]])
                )
                lcps = self._common_prefixes(
                    positions, np.concatenate([last, positions[:-1]]), limits
                )
                ranks[lms_indices] = descending_ranks = num_distinct + np.cumsum(
                    lcps < lengths
                )
                num_distinct = int(descending_ranks[-1])
                last = positions[-1:]
                last_length = lengths[-1:]
        return _RecursionLevel(
            np.subtract(num_distinct, ranks, out=ranks), num_distinct, self._workspace
        )

    def _induce(
        self, lms_blocks: Iterable[SuffixBlock], max_lcp: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Run both sweeps and return all suffixes in descending order, with LCP lengths and an L-type mask."""
        ascending = self._sweep(lms_blocks, _UP, max_lcp)
        l_type_blocks = (
            (positions[~is_seed], lcps[~is_seed])
            for positions, lcps, is_seed in ascending
        )
        return self._sweep(
            self._reversed(l_type_blocks, len(self._text)), _DOWN, max_lcp
        )

    def _reversed(
        self, blocks: Iterable[SuffixBlock], capacity: int
    ) -> Iterator[SuffixBlock]:
        positions = self._workspace.array(capacity, np.int64)
        lcps = self._workspace.array(capacity + 1, np.uint16)
        count = 0
        for block in blocks:
            start, count = count, count + len(block[0])
            positions[start:count], lcps[start:count] = block
        positions = positions[:count][::-1]
        lcps = lcps[1 : count + 1][::-1]
        for start, end in self._workspace.blocks(count):
            yield positions[start:end], lcps[start:end]

    def _sweep(
        self, seed_blocks: Iterable[SuffixBlock], direction: int, max_lcp: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Merge the seeds with the suffixes they induce, yielding positions, LCP lengths and a seed mask."""
        bounds = self._bounds if direction == _UP else 1 - self._bounds[::-1]
        with (
            BucketQueue(self._workspace, bounds, self._tuple_type) as seed_queue,
            BucketQueue(self._workspace, bounds, self._tuple_type) as induced_queue,
        ):
            for positions, lcps in seed_blocks:
                seed_queue.push(
                    self._tuples(positions, self._keys(positions, direction), lcps)
                )
            if direction == _UP:
                final_suffix = np.array([len(self._text) - 1])
                induced_queue.push(
                    self._tuples(final_suffix, self._keys(final_suffix, _UP), 0)
                )

            last = len(self._text)
            for positions, lcps, is_seed, lowest_open_key in self._drain(
                induced_queue, seed_queue, direction
            ):
                if max_lcp:
                    # Tuples queued without their neighbour have a placeholder LCP of 0; compute the real value now.
                    unknown = np.flatnonzero(lcps == 0)
                    previous, last = (
                        np.where(unknown > 0, positions[unknown - 1], last),
                        positions[-1],
                    )
                    lcps[unknown] = self._common_prefixes(
                        positions[unknown], previous, max_lcp
                    )
                induced_queue.push(
                    self._predecessors(
                        positions, lcps, direction, lowest_open_key, max_lcp
                    )
                )
                yield positions, lcps, is_seed

    def _drain(
        self, induced_queue: BucketQueue, seed_queue: BucketQueue, direction: int
    ) -> Iterator[tuple]:
        """Pop both queues in key order, yielding each block with the lowest key at which to queue its predecessors."""
        for bucket, (low, high) in enumerate(pairwise(induced_queue.bounds.tolist())):
            if high - low == 1:
                for queue, lowest_open_key in (
                    (induced_queue, low),
                    (seed_queue, high),
                ):
                    while len(tuples := queue.pop(bucket)):
                        is_seed = np.full(len(tuples), queue is seed_queue)
                        yield tuples["position"].copy(), tuples[
                            "lcp"
                        ].copy(), is_seed, lowest_open_key
            else:
                induced = induced_queue.pop(bucket)
                seeds = seed_queue.pop(bucket)
                if len(induced) or len(seeds):
                    yield *self._complete_bucket(induced, seeds, direction, high), high

    def _complete_bucket(
        self, induced: np.ndarray, seeds: np.ndarray, direction: int, high: int
    ) -> tuple:
        """Sort a multi-symbol bucket in memory, including the suffixes it induces into the same bucket."""
        positions, keys, lcps = (
            np.concatenate([induced[name], seeds[name]]) for name in induced.dtype.names
        )
        num_queued = total = len(positions)
        indices = np.arange(num_queued)
        is_seed = indices >= len(induced)
        # Tie-break for equal symbols: previously induced suffixes first, then those induced here, then the seeds.
        rounds = [
            (positions, keys * np.int64(num_queued + 1) + indices + is_seed, indices)
        ]
        lowest_keys = keys + is_seed
        while len(positions):
            keys = self._keys(positions - 1, direction)
            in_bucket = np.flatnonzero(
                (positions > 0) & (keys >= lowest_keys) & (keys < high)
            )
            positions = positions[in_bucket] - 1
            lowest_keys = keys[in_bucket]
            rounds.append(
                (
                    positions,
                    lowest_keys * np.int64(num_queued + 1) + len(induced),
                    indices[in_bucket],
                )
            )
            indices = np.arange(total, total + len(in_bucket))
            total = total + len(in_bucket)
        positions, sort_keys, successors = map(np.concatenate, zip(*rounds))
        order = _sort_by_pointer_doubling(sort_keys, successors)
        lcps = np.concatenate([lcps, np.zeros(total - num_queued, lcps.dtype)])
        return (
            positions[order],
            lcps[order],
            (order >= len(induced)) & (order < num_queued),
        )

    def _predecessors(
        self,
        positions: np.ndarray,
        lcps: np.ndarray,
        direction: int,
        lowest_key: int,
        max_lcp: int,
    ) -> np.ndarray:
        """Return the tuples a block induces. Two with the same first symbol have their successors' LCP plus one."""
        keys = self._keys(positions - 1, direction)
        inducing = np.flatnonzero((positions > 0) & (keys >= lowest_key))
        inducing = inducing[_stable_argsort(keys[inducing])]
        keys = keys[inducing]
        induced_lcps = np.zeros(len(inducing), np.uint16)
        if max_lcp:
            repeats = np.flatnonzero(~is_run_start(keys))
            induced_lcps[repeats] = np.minimum(
                _range_minima(lcps, inducing[repeats - 1] + 1, inducing[repeats] + 1)
                + 1,
                max_lcp,
            )
        return self._tuples(positions[inducing] - 1, keys, induced_lcps)

    def _common_prefixes(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray | int
    ) -> np.ndarray:
        """Compute the LCP lengths of suffix pairs one symbol at a time, using growing strides once few pairs remain."""
        limits = np.minimum(limits, len(self._text) - np.maximum(left, right))
        lengths = np.zeros(len(left), np.int64)
        active = np.flatnonzero(limits > 0)
        offset = 0
        while len(active):
            shifted_text, sides = self._text[offset:], (
                left.take(active),
                right.take(active),
            )
            if len(active) > _SMALL_PAIR_COUNT:
                stride, matched = 1, shifted_text.take(sides[0]) == shifted_text.take(
                    sides[1]
                )
            else:
                stride = min(4 * offset + 4, self._workspace.block // len(active) + 1)
                symbols = [
                    shifted_text.take(side[:, None] + np.arange(stride), mode="clip")
                    for side in sides
                ]
                matched = np.logical_and.accumulate(
                    symbols[0] == symbols[1], axis=1
                ).sum(axis=1)
            lengths[active] = matched + offset
            offset += stride
            active = active.compress(
                (matched == stride) & (limits.take(active) > offset)
            )
        return np.minimum(lengths, limits.clip(0))

    def _keys(self, positions: np.ndarray, direction: int) -> np.ndarray:
        return self._text.take(positions, mode="clip") * self._key_type(direction)

    def _tuples(
        self, positions: np.ndarray, keys: np.ndarray, lcps: np.ndarray | int
    ) -> np.ndarray:
        tuples = np.empty(len(positions), self._tuple_type)
        tuples["position"], tuples["key"], tuples["lcp"] = positions, keys, lcps
        return tuples
