from __future__ import annotations

import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from chalkline.llm.elias_fano import EliasFano, encode_sequence
from chalkline.llm.queries import token_file_index
from chalkline.llm.token_files import TokenFile, read_token_files, write_token_files
from chalkline.llm.tokens import Encoder, get_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import collect_rows

FRAGMENTS = [
    *"aS1.,!'é文ΣΑ🙂 \n\t\r\x1c\x85\u00a0\u0301\u2003\u2028\u3000",
    "the",
    "'ll",
    "  ",
    "<|endoftext|>",
]


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


@cache
def encoder(name: str) -> Encoder:
    return Encoder(Path(get_tokenizer_path(name)).read_text(encoding="utf-8"))


def reference_token_ids(
    text: str | None, name: str = "byte_bpe_50k.json"
) -> np.ndarray:
    return np.array(
        [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), max_size=4
    )
)
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    ids, offsets = encoder(name).encode(
        pa.array([text.encode() for text in texts], pa.binary()), 0
    )
    assert encoder(name).by_word
    assert [tokens.tolist() for tokens in np.split(ids, offsets)[1:-1]] == [
        reference_token_ids(text, name).tolist() for text in texts
    ]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    prefix_space_tokenizer = Tokenizer.from_file(
        get_tokenizer_path("byte_bpe_50k.json")
    )
    prefix_space_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True
    )
    ids, _ = Encoder(prefix_space_tokenizer.to_str()).encode(
        pa.array([b"first, second\nthird"]), 70_000
    )
    assert ids.tolist() == [
        *prefix_space_tokenizer.encode("first, second\nthird").ids,
        70_000,
    ]


@given(
    st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)), st.sampled_from([1, 300])
)
def test_elias_fano_round_trip(values, repeats):
    values = sorted(values * repeats)
    data = b"pad" + encode_sequence(values)
    sequence = EliasFano(data, 3)
    assert sequence.take(np.arange(len(values))[::-1]).tolist() == values[::-1]
    assert sequence.end == len(data)


def test_elias_fano_encodes_boundaries_compactly():
    boundaries = np.cumsum(np.random.default_rng(0).integers(1, 2000, 50_000))
    data = encode_sequence(boundaries)
    assert 8 * len(data) / len(boundaries) < 2 + 10 + 0.2
    assert (EliasFano(data).take(np.arange(len(boundaries))) == boundaries).all()
    with pytest.raises(IndexError):
        EliasFano(data).take([len(boundaries)])


def test_edge_case_rows_round_trip_in_order_across_multiple_files(
    spark, tmp_path, many_partitions
):
    rows = [*((n * 7 % 101, generate_text(n, n)) for n in range(101)), *EDGE_CASE_ROWS]
    docs_df = make_documents_df(spark, rows, ["data", "name", "start"])
    output_dir = tmp_path / "token files"
    write_token_files(
        docs_df,
        str(output_dir),
        get_tokenizer_path("byte_bpe_50k.json"),
        0,
        tokens_per_file=2000,
    )

    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is None, row[0], (row[1] or "").encode())
    )
    ids = [reference_token_ids(text) for _, text in sorted_rows]
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (start, row[0], len(tokens), tokens.tobytes())
        for start, row, tokens in zip(starts, sorted_rows, ids)
    ]
    assert (
        collect_rows(
            read_token_files(spark, str(output_dir)),
            "start",
            "doc_id",
            "n_tokens",
            "ids",
        )
        == expected
    )

    files = sorted(output_dir.glob("*.ids"))
    assert len(files) > 8
    assert (
        b"".join(file.read_bytes() for file in files)
        == np.concatenate(ids).astype("<u2").tobytes()
    )
    assert TokenFile(files[0].with_suffix("").as_uri())[2].tolist() == ids[2].tolist()
    with pytest.raises(FileExistsError):
        write_token_files(
            docs_df, str(output_dir), get_tokenizer_path("byte_bpe_50k.json"), 0
        )


def test_handles_empty_input(spark, out):
    write_token_files(
        make_documents_df(spark, []), out, get_tokenizer_path("byte_bpe_50k.json"), 0
    )
    assert read_token_files(spark, out).count() == 0


def test_corpus_round_trip(spark, small):
    docs = pq.read_table(f"{small}/documents.parquet").sort_by("doc_id").to_pylist()
    ids = [reference_token_ids(doc["text"]) for doc in docs]
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (doc["doc_id"], start, len(tokens), zlib.crc32(tokens))
        for doc, start, tokens in zip(docs, starts, ids)
    ]
    assert collect_rows(token_file_index(spark, small)) == expected
