"""Document quality classifier: a small byte-level convolutional network implemented in NumPy.

Each text is split into overlapping chunks, which pass through a byte embedding, a convolution, max pooling and a
hidden layer. The chunk logits are averaged to give one probability per text, regardless of its length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from chalkline.llm.arrays import unpack_binary_array
from chalkline.llm.descent import AdamOptimizer
from chalkline.llm.frames import with_text_analysis
from chalkline.llm.labels import sample_labelled_docs

CHUNK_BYTES = 96
FILTER_BYTES = 6
CHANNELS, FILTERS, HIDDEN_UNITS = 6, 32, 24

# Chunks overlap so that every filter-sized window is fully contained in at least one chunk.
_STRIDE = CHUNK_BYTES - FILTER_BYTES + 1
_PAD_TOKEN_ID = 256
_CHUNKS_PER_BATCH = 1024
_DOCUMENTS_PER_CLASS = 32


def chunk_texts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of chunks with each chunk's source text index. Only texts shorter than a chunk are padded."""
    data, offsets = unpack_binary_array(texts)
    windows = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)
    lengths = np.diff(offsets)
    last_starts = np.maximum(lengths - CHUNK_BYTES, 0)
    chunk_counts = -(-last_starts // _STRIDE) + 1
    doc_indices = np.repeat(np.arange(len(texts)), chunk_counts)
    chunk_indices = (
        np.arange(len(doc_indices))
        - (np.cumsum(chunk_counts) - chunk_counts)[doc_indices]
    )
    starts = offsets[doc_indices] + np.minimum(
        chunk_indices * _STRIDE, last_starts[doc_indices]
    )
    for batch_start in range(0, len(doc_indices), _CHUNKS_PER_BATCH):
        batch_slice = slice(batch_start, batch_start + _CHUNKS_PER_BATCH)
        chunks = windows[starts[batch_slice]].astype(np.int16)
        chunks[np.arange(CHUNK_BYTES) >= lengths[doc_indices[batch_slice], None]] = (
            _PAD_TOKEN_ID
        )
        yield chunks, doc_indices[batch_slice]


@dataclass(frozen=True)
class ByteNetwork:
    """Byte-level CNN, with its weights declared in layer order."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> ByteNetwork:
        """Create a network with random weights and a zero output layer, so every text scores 0.5."""

        def random_normal(n_inputs: int, n_outputs: int, std: float) -> np.ndarray:
            return rng.normal(0, std, (n_inputs, n_outputs)).astype(np.float32)

        def zeros(size: int) -> np.ndarray:
            return np.zeros(size, np.float32)

        fan_in = FILTER_BYTES * CHANNELS
        return cls(
            random_normal(_PAD_TOKEN_ID + 1, CHANNELS, 1),
            random_normal(fan_in, FILTERS, fan_in**-0.5),
            zeros(FILTERS),
            random_normal(FILTERS, HIDDEN_UNITS, FILTERS**-0.5),
            zeros(HIDDEN_UNITS),
            zeros(HIDDEN_UNITS),
            zeros(1),
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, using all of its chunks."""
        logit_sums = np.zeros(len(texts))
        chunk_counts = np.zeros(len(texts))
        for chunks, doc_indices in chunk_texts(texts):
            logit_sums += np.bincount(
                doc_indices,
                self._activations(self.pooled(chunks)) @ self.output,
                len(texts),
            )
            chunk_counts += np.bincount(doc_indices, minlength=len(texts))
        return _sigmoid(logit_sums / chunk_counts + self.output_bias)

    def pooled(self, chunks: np.ndarray) -> np.ndarray:
        """Return the max-pooled response of each filter for each chunk."""
        max_response = np.full((len(chunks), FILTERS), -np.inf, self.filters.dtype)
        for window in self._windows(chunks):
            np.maximum(max_response, window @ self.filters, out=max_response)
        return max_response + self.filter_bias

    def gradients(
        self, chunks: np.ndarray, doc_indices: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradient of the mean per-document cross-entropy loss with respect to each weight array."""
        windows = self._windows(chunks)
        max_positions = (windows @ self.filters).argmax(axis=0)
        rows = np.arange(len(chunks))[:, None]
        max_windows = windows[max_positions, rows]
        pooled = np.einsum("cfw,wf->cf", max_windows, self.filters) + self.filter_bias
        activations = self._activations(pooled)
        chunk_counts = np.bincount(doc_indices)
        predicted = _sigmoid(
            np.bincount(doc_indices, activations @ self.output) / chunk_counts
            + self.output_bias
        )
        grad_logits = (predicted - labels) / len(labels)

        grad_chunks = (grad_logits / chunk_counts)[doc_indices].astype(
            self.output.dtype
        )
        grad_hidden = np.outer(grad_chunks, self.output) * (activations > 0)
        grad_pooled = grad_hidden @ self.hidden.T
        grad_windows = (grad_pooled[:, :, None] * self.filters.T).reshape(-1, CHANNELS)
        window_bytes = (
            sliding_window_view(chunks, FILTER_BYTES, axis=1)[rows, max_positions]
            .ravel()
            .astype(np.intp)
        )
        return [
            np.stack(
                [
                    np.bincount(window_bytes, channel, _PAD_TOKEN_ID + 1)
                    for channel in grad_windows.T
                ],
                axis=1,
            ),
            np.einsum("cfw,cf->wf", max_windows, grad_pooled),
            grad_pooled.sum(axis=0),
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_chunks @ activations,
            grad_logits.sum(keepdims=True),
        ]

    def _windows(self, chunks: np.ndarray) -> np.ndarray:
        """Return a view of the filter-sized sliding windows over the embedded bytes, indexed by position and chunk."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        return sliding_window_view(embedded, FILTER_BYTES * CHANNELS, axis=1)[
            :, ::CHANNELS
        ].swapaxes(0, 1)

    def _activations(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _train_network(
    docs_by_label: list[list[np.ndarray]], steps: int, seed: int
) -> ByteNetwork:
    """Train on class-balanced mini-batches, then correct the output bias for the true class prior."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    optimizer = AdamOptimizer(list(vars(network).values()), rate=0.02, steps=steps)
    labels = np.repeat([0, 1], _DOCUMENTS_PER_CLASS)
    for step in range(steps if all(docs_by_label) else 0):
        batch = [
            docs[i]
            for docs in docs_by_label
            for i in rng.integers(len(docs), size=_DOCUMENTS_PER_CLASS)
        ]
        chunks = np.concatenate(batch)
        if step == 0:
            network.filter_bias[:] = -network.pooled(chunks).mean(axis=0)
        optimizer.step(
            network.gradients(
                chunks, np.repeat(np.arange(len(batch)), list(map(len, batch))), labels
            )
        )
    network.output_bias[:] += math.log(
        (len(docs_by_label[1]) + 1) / (len(docs_by_label[0]) + 1)
    )
    return network


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8_000,
    max_chunks: int = 8,
    steps: int = 400,
    seed: int = 0,
) -> ByteNetwork:
    """Train the network on ``labels`` (``doc_id``, ``label``; 1 means good quality).

    The training sample is limited to ``max_rows`` documents, selected by ``sample_labelled_docs``, and to
    ``max_chunks`` evenly spaced chunks per document. If either class is missing from the sample, the network
    predicts the smoothed frequency of label 1 for every text.
    """

    def sample_chunks(texts: pa.Array) -> Iterator[tuple]:
        chunks, doc_indices = map(np.concatenate, zip(*chunk_texts(texts)))
        for doc_chunks in np.split(chunks, np.cumsum(np.bincount(doc_indices))[:-1]):
            n_samples = min(len(doc_chunks), max_chunks)
            yield (
                doc_chunks[
                    (2 * np.arange(n_samples) + 1) * len(doc_chunks) // (2 * n_samples)
                ].tobytes(),
            )

    sample_df = with_text_analysis(
        sample_labelled_docs(docs, labels, max_rows), sample_chunks, "chunks binary"
    )
    docs_by_label: list[list[np.ndarray]] = [[], []]
    for _, label, chunks in sorted(
        sample_df.select("doc_id", "label", "chunks").collect()
    ):
        docs_by_label[label].append(
            np.frombuffer(chunks, np.int16).reshape(-1, CHUNK_BYTES)
        )
    return _train_network(docs_by_label, steps, seed)


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Score the full text of each document, without a shuffle.

    Adds ``quality`` (0 to 1), replacing any existing column with that name. All rows are kept, including duplicates
    and rows with a null id. A null text is treated as empty, and an empty text is scored as one chunk of padding.
    """
    return with_text_analysis(
        docs, lambda texts: zip(network.probabilities(texts).tolist()), "quality double"
    )
