from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chalkline.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
    plan_slots,
)
from chalkline.llm.queries import packed_pieces
from chalkline.llm.tokens import get_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df
from tests.llm.test_tokens import reference_token_ids
from tests.support import assert_same_rows, collect_rows

TOKENIZER = "word_bpe_49k.json"


def reference_chunks(rows: list[tuple], capacity: int) -> list[tuple]:
    encoded = [(doc_id, reference_token_ids(text, TOKENIZER)) for doc_id, text in rows]
    return [
        (doc_id, start // capacity, start, ids[start : start + capacity].tobytes())
        for doc_id, ids in encoded
        for start in range(0, len(ids), capacity)
    ]


def collect_and_check_sequences(packed_chunks: list, capacity: int) -> list[list]:
    sequences = defaultdict(list)
    for chunk in sorted(packed_chunks, key=lambda chunk: chunk.offset):
        assert (
            chunk.offset
            == sum(previous.length for previous in sequences[chunk.sequence_id])
            <= capacity - chunk.length
        )
        sequences[chunk.sequence_id].append(chunk)
    assert sorted(sequences) == list(range(len(sequences)))
    return [sequences[sequence_id] for sequence_id in range(len(sequences))]


@given(st.dictionaries(st.integers(1, 30), st.integers(1, 25)))
def test_plan_matches_best_fit_decreasing(histogram):
    expected_lengths = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        best_fit = max(
            (used for used in expected_lengths if used + length <= 30), default=0
        )
        if best_fit:
            expected_lengths.remove(best_fit)
        expected_lengths.append(best_fit + length)

    planned_lengths = Counter()
    for slots in plan_slots(histogram, 30):
        for chunk_index in range(slots.n_pieces):
            planned_lengths[
                slots.first_sequence + chunk_index // slots.per_sequence
            ] += slots.length
    assert sorted(planned_lengths.values()) == sorted(expected_lengths)


def test_plan_size_is_bounded_and_oversized_chunks_are_rejected():
    assert (
        len(
            plan_slots(
                {length: 10**12 // length + length for length in range(1, 2049)}, 2048
            )
        )
        < 20_000
    )
    with pytest.raises(ValueError, match="between 1 and 30"):
        plan_slots({31: 1}, 30)


def test_handles_edge_case_rows_skewed_lengths_and_conflicting_columns(
    spark, many_partitions
):
    rows = [*EDGE_CASE_ROWS, *((doc_id, "all of one length") for doc_id in range(300))]
    chunks_df = tokenize_and_chunk(
        make_documents_df(spark, rows, ["data", "length", "ids"]),
        get_tokenizer_path(TOKENIZER),
        64,
        0,
    )
    packed_df = pack_chunks(
        chunks_df.withColumns(
            dict.fromkeys(["offset", "number", "row", "place"], F.lit("mine"))
        ),
        64,
    )

    actual = packed_df.collect()
    assert_same_rows(
        [(row.doc_id, row.piece, row.start, row.ids) for row in actual],
        reference_chunks(rows, 64),
    )
    expected = [
        b"".join(chunk.ids for chunk in sequence)
        for sequence in collect_and_check_sequences(actual, 64)
    ]
    assert collect_rows(assemble_sequences(packed_df), "sequence_id", "ids") == list(
        enumerate(expected)
    )


def test_handles_empty_input(spark):
    assert (
        pack_chunks(
            tokenize_and_chunk(
                make_documents_df(spark, []), get_tokenizer_path(TOKENIZER), 64, 0
            ),
            64,
        ).count()
        == 0
    )


def test_corpus_packing_is_lossless_and_near_optimal(spark, medium):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in pq.read_table(f"{medium}/documents.parquet").to_pylist()
    ]
    actual = packed_pieces(spark, medium).collect()

    expected = [
        (*chunk_key, len(ids) // 4, zlib.crc32(ids))
        for *chunk_key, ids in reference_chunks(rows, 2048)
    ]
    assert_same_rows([row[:5] for row in actual], expected)
    assert len(collect_and_check_sequences(actual, 2048)) <= 1.01 * math.ceil(
        sum(row.length for row in actual) / 2048
    )
