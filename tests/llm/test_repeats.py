from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chalkline.llm.anchors import partition_passages
from chalkline.llm.induced_sort import sort_suffixes
from chalkline.llm.queries import suffix_array_dedup
from chalkline.llm.repeats import remove_duplicate_substrings
from chalkline.llm.spill import BucketQueue, SpillWorkspace
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_same_rows, collect_rows

PASSAGE_SCHEMA = "doc_id long, variant long, start long, data binary"


def brute_force_deduplicate(
    rows: list[tuple[int, str]], length: int
) -> list[tuple[int, bytes, int]]:
    """Return the ID, retained bytes and number of removed spans for each document."""
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed_mask[start : start + length] = True
            seen.add(data[start : start + length])
        n_spans = int(np.diff(removed_mask, prepend=False, append=False).sum()) // 2
        results.append(
            (doc_id, np.frombuffer(data, np.uint8)[~removed_mask].tobytes(), n_spans)
        )
    return results


@settings(max_examples=150, deadline=None)
@given(
    parts=st.lists(
        st.binary(max_size=12) | st.text("ab", max_size=30).map(str.encode),
        min_size=1,
        max_size=4,
    ),
    order=st.lists(st.integers(0, 3), max_size=10),
    depth=st.sampled_from([1, 5, 500]),
    block=st.sampled_from([3, 64, 4096]),
)
def test_induced_sort_returns_suffix_and_lcp_arrays(parts, order, depth, block):
    data = b"".join(parts[index % len(parts)] for index in order)
    blocks = list(
        sort_suffixes(
            np.frombuffer(data, np.uint8),
            depth,
            SpillWorkspace(block, resident_bytes=128),
        )
    )

    expected = sorted(range(len(data)), key=lambda start: data[start:], reverse=True)
    expected_lcps = [
        len(os.path.commonprefix([data[a:], data[b:]]))
        for a, b in zip([len(data), *expected], expected)
    ]
    assert [position for positions, _ in blocks for position in positions] == expected
    assert [lcp for _, lcps in blocks for lcp in lcps] == [
        min(length, depth) for length in expected_lcps
    ]


def test_sort_peak_memory_is_under_half_the_suffix_array_size():
    data = (generate_text(1, 70_000) * 2).encode()
    workspace = SpillWorkspace(block=4096, resident_bytes=32 << 10)
    count = 0
    last_position = None
    tracemalloc.start()
    for positions, _ in sort_suffixes(np.frombuffer(data, np.uint8), 100, workspace):
        assert (
            last_position is None
            or data[last_position : last_position + 200]
            >= data[positions[0] : positions[0] + 200]
        )
        count = count + len(positions)
        last_position = positions[-1]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()

    assert count == len(data)
    assert peak_bytes < 8 * len(data) / 2


def test_bucket_queue_preserves_order_across_spills():
    dtype = np.dtype([("key", np.int64), ("arrival", np.int64)])
    with BucketQueue(
        SpillWorkspace(block=7, resident_bytes=100), np.array([0, 1, 5]), dtype
    ) as queue:
        for arrival in range(20):
            queue.push(np.array([(0, arrival), (3, arrival)], dtype))
        popped = [queue.pop(bucket).tolist() for bucket in (0, 1) for _ in range(4)]
    assert list(map(len, popped)) == [7, 7, 6, 0] * 2
    assert sum(popped, []) == [
        (key, arrival) for key in (0, 3) for arrival in range(20)
    ]


@pytest.mark.parametrize(("length", "crowd"), [(100, 64), (20, 3)])
def test_deduplication_of_synthetic_repeats_matches_brute_force(spark, length, crowd):
    rng = random.Random(length)
    passage = generate_text(1, 60)
    line = generate_text(2, 12)[:70]
    texts = [generate_text(3, 80)] * 90 + [
        generate_text(seed, 20) + passage + generate_text(-seed, 9)
        for seed in range(10, 90)
    ]
    texts += [
        generate_text(seed, 15) + line + generate_text(seed + 500, 15)
        for seed in range(100, 180)
    ]
    texts += [
        "a" * 9000,
        "ab" * 70,
        "tic tac " * 40 + generate_text(4, 30),
        "x" * length,
        "y" * (length + 1),
    ]
    texts += [
        generate_text(5, 2000),
        generate_text(5, 2000).replace("sch ", "s "),
        generate_text(6, 900) * 2,
    ]
    texts += ["q" * (length - 1)] * 2 + [
        passage[: length // 2],
        passage[length // 2 : length],
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))

    deduped_df = remove_duplicate_substrings(
        make_documents_df(spark, rows),
        length,
        crowd=crowd,
        workspace=SpillWorkspace(1024, 4096),
    )

    assert collect_rows(
        deduped_df, "doc_id", "kept_bytes", F.size("removed_spans")
    ) == brute_force_deduplicate(rows, length)


def test_line_shared_by_all_documents_is_salted_across_partitions(spark):
    rows = [
        (
            n,
            0,
            0,
            (
                generate_text(n, 30)
                + generate_text(0, 30)[:90]
                + generate_text(n + 999, 30)
            ).encode(),
        )
        for n in range(1, 301)
    ]
    passages_df = spark.createDataFrame(rows, PASSAGE_SCHEMA)
    partitioned_rows = partition_passages(passages_df, 100, 50, crowd=4).collect()
    assert len({row.doc_id for row in partitioned_rows if row.is_salted}) > 250
    assert max(Counter(row.home for row in partitioned_rows).values()) <= 32


def test_partitioning_skips_unique_text_and_keeps_duplicates_intact(spark):
    texts = [generate_text(seed, 300).encode() for seed in (1, 2, 3, 3)]
    passages_df = spark.createDataFrame(
        [(n, 0, 0, data) for n, data in enumerate(texts)], PASSAGE_SCHEMA
    )
    assert collect_rows(
        partition_passages(passages_df, 100, 50, crowd=4), "doc_id", "data"
    ) == [(2, texts[2]), (3, texts[3])]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    shared_text = "é" + "0123456789 abcdefghij" + "é"
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"<{shared_text}>"),
        (2, "©" + shared_text[1:-1] + "è"),
        (None, f"<{shared_text}>"),
    ]
    docs_df = make_documents_df(
        spark,
        rows,
        ["start", "data", "variant", "document", "found", "results", "kept_text"],
    )

    deduped_df = remove_duplicate_substrings(docs_df, 21 + 2)

    assert deduped_df.columns == [
        *docs_df.columns[:-1],
        "removed_spans",
        "kept_bytes",
        "kept_text",
    ]
    actual = deduped_df.filter(~F.col("doc_id").eqNullSafe(9005)).collect()
    expected = [
        (doc_id, "©è" if doc_id == 2 else text)
        for doc_id, text in rows
        if doc_id != 9005
    ]
    assert_same_rows([(row.doc_id, row.kept_text) for row in actual], expected)
    assert [
        (row.kept_bytes, row.removed_spans) for row in actual if row.doc_id == 2
    ] == [(b"\xc2\xa8", [(1, 24)])]
    assert {row.start for row in actual} == {row.found for row in actual} == {"mine"}


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).count() == 0


def test_corpus_deduplication_matches_brute_force(spark, small):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{small}/documents.parquet").to_pylist()
    ]
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            n_spans,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, kept_bytes, n_spans in brute_force_deduplicate(rows, 100)
    ]
    assert collect_rows(suffix_array_dedup(spark, small)) == expected
