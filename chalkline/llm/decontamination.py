"""Benchmark decontamination: find and remove the word n-grams of test items in a corpus.

Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lower-cased. The items' n-gram
hashes are broadcast, so the corpus is scanned without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline.llm.arrays import merge_spans, remove_spans
from chalkline.llm.frames import (
    settle,
    text_bytes,
    unwrap_rows,
    with_text_analysis,
    wrap_rows,
)
from chalkline.operators.ordering import running_sum, with_running_aggregates

_WORD_PATTERN = re.compile(rb"[0-9a-zA-Z\x80-\xff]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(bytes([byte])) else ord(" ") for byte in range(256)
).lower()

_SPANS_TYPE = "array<struct<start: long, end: long>>"


def _words(data: bytes) -> list[bytes]:
    return data.translate(_NORMALIZATION_TABLE).split()


def _hash_ngrams(
    words: Sequence[bytes], sizes: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram size in ``sizes`` with the hash of the n-gram starting at every position."""
    word_hashes = np.fromiter(map(crc32, words), np.uint64, len(words))
    hashes = np.ones(len(words) + 1, np.uint64)
    for size in range(1, min(max(sizes, default=0), len(words)) + 1):
        hashes = (hashes[:-1] + word_hashes[size - 1 :]) * np.uint64(0x9E3779B97F4A7C15)
        if size in sizes:
            yield size, hashes


def _build_ngram_index(items: Sequence[tuple[str | None, bytes]], window: int) -> dict:
    """Index the items' n-grams: sorted hashes, a bitmap filter on their leading bits, and each n-gram's location."""
    item_words = [_words(data) for _, data in items]
    words = list(chain.from_iterable(item_words))
    counts = np.array([len(tokens) for tokens in item_words], np.int64)
    item_indices = np.repeat(np.arange(len(item_words)), counts)
    ngram_sizes = np.minimum(counts, window)[item_indices]
    remaining = np.cumsum(counts)[item_indices] - np.arange(len(words))
    starts = np.flatnonzero(ngram_sizes <= remaining)
    sizes = np.unique(ngram_sizes).tolist()
    hashes = np.zeros(len(starts), np.uint64)
    for size, all_hashes in _hash_ngrams(words, sizes):
        has_size = ngram_sizes[starts] == size
        hashes[has_size] = all_hashes[starts[has_size]]

    order = np.argsort(hashes)
    bits = max(len(hashes).bit_length() + 3, 20)
    starts = starts[order]
    offsets = np.cumsum([0, *(len(word) + 1 for word in words)])
    bitmap = np.zeros(1 << bits, bool)
    bitmap[hashes >> np.uint64(64 - bits)] = True
    locations = np.stack(
        [
            item_indices[starts],
            offsets[starts],
            offsets[starts + ngram_sizes[starts]] - 1,
        ],
        axis=1,
    )
    return {
        "sizes": sizes,
        "hashes": hashes[order],
        "bitmap": bitmap,
        "shift": np.uint64(64 - bits),
        "places": locations.astype(np.uint32),
        "words": b" ".join(words),
        "item_ids": [item_id for item_id, _ in items],
    }


def _find_ngram_matches(
    words: list[bytes], index: dict
) -> Iterator[tuple[int, int, frozenset]]:
    """Yield the start, end and item ids of each indexed n-gram in ``words``. Hash hits are verified against the text."""
    verified: dict[bytes, frozenset] = {}
    for size, hashes in _hash_ngrams(words, index["sizes"]):
        starts = np.flatnonzero(
            index["bitmap"][(hashes >> index["shift"]).view(np.int64)]
        )
        lows, highs = (
            np.searchsorted(index["hashes"], hashes[starts], side)
            for side in ("left", "right")
        )
        for start, low, high in np.stack([starts, lows, highs], axis=1)[
            lows < highs
        ].tolist():
            ngram = b" ".join(words[start : start + size])
            if ngram not in verified:
                locations = index["places"][low:high].tolist()
                items = (
                    item
                    for item, byte_start, byte_end in locations
                    if index["words"][byte_start:byte_end] == ngram
                )
                verified[ngram] = frozenset(index["item_ids"][item] for item in items)
            if verified[ngram]:
                yield start, start + size, verified[ngram]


def _scan_texts(
    index: Broadcast, texts: pa.Array, earlier_spans: pa.Array, earlier_items: pa.Array
) -> Iterator[tuple]:
    documents = [_words(data) for data in texts.to_pylist()]
    offsets = np.cumsum([0, *map(len, documents)])
    spans = [
        [(span["start"], span["end"]) for span in doc_spans]
        for doc_spans in earlier_spans.to_pylist()
    ]
    items = [{frozenset(item_ids)} for item_ids in earlier_items.to_pylist()]
    for start, end, matched_ids in _find_ngram_matches(
        list(chain.from_iterable(documents)), index.value
    ):
        doc_index = offsets.searchsorted(start, "right") - 1
        if end <= offsets[doc_index + 1]:
            spans[doc_index].append(
                (start - offsets[doc_index], end - offsets[doc_index])
            )
            items[doc_index].add(matched_ids)
    for words, doc_spans, doc_items in zip(documents, map(merge_spans, spans), items):
        n_hit = sum(end - start for start, end in doc_spans)
        yield len(words), n_hit, doc_spans, sorted(
            frozenset().union(*doc_items) - {None}
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_bytes: int = 16 << 20,
) -> DataFrame:
    """Find every occurrence of ``window`` consecutive words of a ``benchmark`` item (``item_id``, ``text``).

    A shorter, non-empty item is treated as a single n-gram. The benchmark is split at item boundaries into chunks
    of about ``broadcast_bytes`` of text; each chunk costs one corpus scan, and chunking does not affect the result.
    Every input row is returned, including duplicates and regardless of id, with these columns added or replaced:

    - ``n_words``, which is 0 for null or empty text, and ``n_hit``, the number of words covered by any match;
    - ``hit_spans``: the merged spans of matched words, from ``start`` (inclusive) to ``end`` (exclusive);
    - ``item_ids``: the distinct ids of the matched items, as sorted strings. Items with a null id still match but
      are not listed.
    """
    if window < 1:
        raise ValueError("a window needs a word")
    items = benchmark.select(
        F.col("item_id").cast("string"), text_bytes().alias("data")
    ).distinct()
    items = with_running_aggregates(
        items, [], ["item_id", "data"], so_far=running_sum(F.length("data") + 1)
    )
    items = settle(
        items.withColumn("part", F.expr(f"(so_far - 1) div {broadcast_bytes}"))
    )
    chunk_ids = [
        chunk_id for (chunk_id,) in items.select("part").distinct().collect()
    ] or [0]

    scanned_df = docs.withColumns(
        {
            "hit_spans": F.array().cast(_SPANS_TYPE),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    for scan_index, chunk_id in enumerate(chunk_ids):
        chunk_items = (
            items.filter(F.col("part") == chunk_id).select("item_id", "data").collect()
        )
        scanned_df = with_text_analysis(
            settle(scanned_df) if scan_index else scanned_df,
            partial(
                _scan_texts,
                docs.sparkSession.sparkContext.broadcast(
                    _build_ngram_index(chunk_items, window)
                ),
            ),
            f"n_words long, n_hit long, hit_spans {_SPANS_TYPE}, item_ids array<string>",
            F.col("hit_spans"),
            F.col("item_ids"),
        )
    return scanned_df


def _remove_word_spans(texts: pa.Array, word_spans: pa.Array) -> Iterator[tuple]:
    for data, spans in zip(texts.to_pylist(), word_spans.to_pylist()):
        word_offsets = [word.span() for word in _WORD_PATTERN.finditer(data)]
        cleaned = remove_spans(
            data,
            (
                (word_offsets[span["start"]][0], word_offsets[span["end"] - 1][1])
                for span in spans
            ),
        )
        yield (cleaned.decode(errors="replace") if spans else None,)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    whole_documents: bool = True,
) -> DataFrame:
    """Remove the matches reported by ``find_contamination``. The result has the same columns as ``docs``.

    With ``whole_documents``, rows with any match are dropped. Otherwise every row is kept and the matched spans
    are removed from its ``text``. Matching runs on the input only, not on the cleaned text. Null text stays null.
    """
    scanned_df = find_contamination(wrap_rows(docs, "text"), benchmark, window)
    if whole_documents:
        return unwrap_rows(scanned_df.filter("n_hit = 0"))
    contaminated_text = F.when(F.col("n_hit") > 0, text_bytes()).otherwise(F.lit(b""))
    cleaned_df = with_text_analysis(
        scanned_df,
        _remove_word_spans,
        "kept_text string",
        F.col("hit_spans"),
        text=contaminated_text,
    )
    return unwrap_rows(cleaned_df, text=F.coalesce("kept_text", "text"))
