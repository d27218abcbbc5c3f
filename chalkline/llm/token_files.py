"""Binary token files: a corpus's concatenated token ids, with Elias-Fano encoded document boundaries.

A directory contains file pairs, whose names sort in document order, and a Parquet ``manifest`` that lists them::

    part-0000000-00000.ids    raw token ids as little-endian unsigned integers, suitable for memory mapping
    part-0000000-00000.index  a header, the encoded document offsets (including the end), and the encoded doc_ids

The manifest is committed last, so a directory without a complete manifest is not a valid corpus.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_files
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chalkline.llm.arrays import build_binary_array, is_run_start
from chalkline.llm.elias_fano import EliasFano, encode_sequence
from chalkline.llm.frames import slice_by_bytes, text_bytes
from chalkline.llm.tokens import BATCH_BYTES, distribute_encoder
from chalkline.operators.ordering import running_sum, with_running_aggregates
from chalkline.session import get_shuffle_partitions
from chalkline.storage import SharedPath

# Magic bytes, bytes per token id, and the first doc_id (the others are stored relative to it).
_HEADER_FORMAT = "<4sIq"
_MAGIC_BYTES = b"EFT1"

_MANIFEST_SCHEMA = (
    "name string, n_documents long, n_tokens long, first_doc_id long, last_doc_id long"
)
_DOCUMENTS_PER_READ = 1 << 14
_TOKENS_PER_READ = 1 << 21


@contextmanager
def _atomic_write(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file. Task retries are idempotent, as they write the same bytes."""
    filesystem, path = arrow_files.FileSystem.from_uri(uri)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _write_file_pair(
    uri: str, chunks: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]]
) -> dict:
    """Write ordered (doc_ids, token ids, offsets) chunks to a file pair and return its manifest statistics."""
    boundaries, doc_ids = [np.zeros(1, np.int64)], []
    with _atomic_write(f"{uri}.ids") as stream:
        for chunk_doc_ids, token_ids, offsets in chunks:
            stream.write(token_ids.astype(f"<u{token_ids.itemsize}", copy=False).data)
            boundaries.append(boundaries[-1][-1] + offsets[1:])
            doc_ids.append(chunk_doc_ids.drop_null().to_numpy())
    boundaries = np.concatenate(boundaries)
    doc_ids = np.concatenate(doc_ids)
    first_doc_id, last_doc_id = (
        (int(doc_ids[0]), int(doc_ids[-1])) if len(doc_ids) else (None, None)
    )
    with _atomic_write(f"{uri}.index") as stream:
        stream.write(
            struct.pack(
                _HEADER_FORMAT, _MAGIC_BYTES, token_ids.itemsize, first_doc_id or 0
            )
        )
        stream.write(
            encode_sequence(boundaries)
            + encode_sequence((doc_ids - doc_ids[:1]).view(np.uint64))
        )
    return {
        "n_documents": len(boundaries) - 1,
        "n_tokens": boundaries[-1],
        "first_doc_id": first_doc_id,
        "last_doc_id": last_doc_id,
    }


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    eos_id: int,
    tokens_per_file: int = 1 << 28,
) -> None:
    """Tokenize each text, append ``eos_id``, and write to a new ``output_dir`` in ascending ``doc_id`` order.

    Tasks write ``doc_id`` ranges in parallel and roll over to a new file pair after about ``tokens_per_file`` tokens.
    A null or empty text is encoded as just ``eos_id``. Every row is written: duplicate ids are ordered by text, and
    null ids come last. Other columns are ignored. The directory must be on a file system that PyArrow supports.
    """
    spark = docs.sparkSession
    target = SharedPath(spark, output_dir)
    if target.names():
        raise FileExistsError(f"{target} is not empty")
    uri = target.uri
    get_encoder = distribute_encoder(spark, tokenizer_path)
    manifest_schema = to_arrow_schema(StructType.fromDDL(_MANIFEST_SCHEMA))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        tokens_written = 0
        for batch in batches:
            for row_slice in slice_by_bytes(
                batch["data"], min(BATCH_BYTES, tokens_per_file)
            ):
                token_ids, offsets = get_encoder().encode(
                    batch["data"][row_slice], eos_id
                )
                yield tokens_written // tokens_per_file, (
                    batch["doc_id"][row_slice],
                    token_ids,
                    offsets,
                )
                # Count a minimum number of tokens per document to bound the size of the index file.
                tokens_written += max(len(token_ids), 128 * (len(offsets) - 1))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_index, (_, chunks) in enumerate(
            groupby(encode_batches(batches), key=lambda item: item[0])
        ):
            name = f"part-{TaskContext.get().partitionId():07d}-{file_index:05d}"
            entry = _write_file_pair(f"{uri}/{name}", (chunk for _, chunk in chunks))
            yield pa.RecordBatch.from_pylist([{"name": name, **entry}], manifest_schema)

    texts_df = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("data"))
    doc_id_order = F.asc_nulls_last("doc_id")
    sorted_df = texts_df.repartitionByRange(doc_id_order).sortWithinPartitions(
        doc_id_order, "data"
    )
    sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        str(target / "manifest")
    )


class TokenFile:
    """Random-access reader for the documents in a file pair, given as a path or URI without the extension."""

    def __init__(self, uri: str):
        self._files, self._path = arrow_files.FileSystem.from_uri(uri)
        with self._files.open_input_file(f"{self._path}.index") as stream:
            index = stream.read()
        magic, self._id_bytes, self._first_doc_id = struct.unpack_from(
            _HEADER_FORMAT, index
        )
        if magic != _MAGIC_BYTES:
            raise ValueError(f"{uri}.index is not a token index")
        self._boundaries = EliasFano(index, struct.calcsize(_HEADER_FORMAT))
        self._doc_ids = EliasFano(index, self._boundaries.end)

    def __len__(self) -> int:
        return len(self._boundaries) - 1

    def __getitem__(self, number: int) -> np.ndarray:
        """Return the token ids of the file's n-th document."""
        return self._read(*self._boundaries.take([number, number + 1]).tolist())

    def batches(self, token_offset: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield all documents as record batches with the schema of ``read_token_files``."""
        for batch_start in range(0, len(self), _DOCUMENTS_PER_READ):
            indices = np.arange(
                batch_start, min(batch_start + _DOCUMENTS_PER_READ, len(self)) + 1
            )
            offsets = self._boundaries.take(indices).astype(np.int64)
            split_points = [
                *np.flatnonzero(is_run_start(offsets[:-1] // _TOKENS_PER_READ)),
                len(indices) - 1,
            ]
            for low, high in zip(split_points, split_points[1:]):
                chunk_offsets = offsets[low : high + 1]
                token_ids = build_binary_array(
                    self._read(chunk_offsets[0], chunk_offsets[-1]).astype("<u4"),
                    4 * (chunk_offsets - chunk_offsets[0]),
                ).cast(pa.binary())
                columns = [
                    self._doc_ids_at(indices[low:high]),
                    token_offset + chunk_offsets[:-1],
                    np.diff(chunk_offsets),
                    token_ids,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    def _doc_ids_at(self, indices: np.ndarray) -> pa.Array:
        non_null_ids = (
            self._doc_ids.take(indices[indices < len(self._doc_ids)]).view(np.int64)
            + self._first_doc_id
        )
        return pa.concat_arrays(
            [
                pa.array(non_null_ids),
                pa.nulls(len(indices) - len(non_null_ids), pa.int64()),
            ]
        )

    def _read(self, start: int, end: int) -> np.ndarray:
        with self._files.open_input_file(f"{self._path}.ids") as stream:
            data = stream.read_at(
                (end - start) * self._id_bytes, start * self._id_bytes
            )
        return np.frombuffer(data, f"<u{self._id_bytes}", end - start)


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (its token offset in the corpus), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers.
    """
    source = SharedPath(spark, input_dir)
    uri = source.uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from TokenFile(f"{uri}/{entry['name']}").batches(
                    entry["so_far"] - entry["n_tokens"]
                )

    manifest_df = spark.read.parquet(str(source / "manifest"))
    cumulative_df = with_running_aggregates(
        manifest_df, [], ["name"], so_far=running_sum("n_tokens")
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return cumulative_df.repartition(get_shuffle_partitions(spark)).mapInArrow(
        read_partition, schema
    )
