"""Text encoding with a ``tokenizers`` file, using a word-level cache to avoid re-encoding repeated words."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator
from itertools import compress, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from chalkline.llm.arrays import build_binary_array, unpack_binary_array

# Preferred batch size for encoding, in bytes of text.
BATCH_BYTES = 4 << 20

_MAX_CACHE_BYTES = 64 << 20
_WORDS_PER_CALL = 256

# The character that represents a space in byte-level vocabularies.
_SPACE_MARKER = "\u0120"

# Covers every kind of word boundary at which texts are split.
_PROBE_TEXT = "It's a, b.c  d!? É; 12 3\n\ne:\n f.\ng, (h) i.e. \u00a0 j \u0301k... 's "


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_BREAK = _build_byte_mask(b" \n")
_IS_STOP = _build_byte_mask(b".,:;!?")
_IS_LETTER = _build_byte_mask(bytes(byte for byte in range(128) if chr(byte).isalpha()))


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _find_word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find word boundaries: before a space or newline after a visible character, and between a letter and punctuation."""
    candidates = np.flatnonzero((_IS_BREAK | _IS_STOP).take(data[3:])) + 3
    # In UTF-8, all non-ASCII whitespace starts with byte C2 or a byte from E1 to E3.
    follows_visible = (
        (data[candidates - 1] > 32)
        & (data[candidates - 2] != 0xC2)
        & (data[candidates - 3] - np.uint8(0xE1) > 2)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = np.where(
        _IS_BREAK[data[candidates]], follows_visible, _IS_LETTER[data[candidates - 1]]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class Encoder:
    """Caching encoder that produces the same ids as tokenizing whole texts without adding special tokens.

    If the tokenizer never merges across word boundaries, each distinct word is encoded once and cached.
    Otherwise, the encoder falls back to tokenizing whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        vocabulary = self._tokenizer.get_vocab()
        vocab_size = max(vocabulary.values(), default=0) + 1
        self.id_type = np.dtype("H" if vocab_size <= 1 << 16 else "I")
        self.by_word = self._respects_words()
        # A vocabulary marks either a word's last token with a suffix, or its first token with a leading space.
        self._suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._is_edge = np.zeros(vocab_size, bool)
        for token, token_id in vocabulary.items():
            self._is_edge[token_id] = (
                token.endswith(self._suffix)
                if self._suffix
                else token.startswith(_SPACE_MARKER)
            )

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode binary texts, appending ``eos_id`` to each, and return the concatenated ids and per-text offsets."""
        data, text_offsets = unpack_binary_array(texts)
        word_offsets = (
            _find_word_offsets(data, text_offsets)
            if self.by_word
            else np.unique(text_offsets)
        )
        ids, id_offsets = unpack_binary_array(
            self._encode_words(build_binary_array(data, word_offsets))
        )
        offsets = (
            id_offsets[np.searchsorted(word_offsets, text_offsets)]
            // self.id_type.itemsize
        )
        ids = ids.view(self.id_type).astype(
            np.promote_types(self.id_type, np.min_scalar_type(eos_id)), copy=False
        )
        ids = np.insert(ids, offsets[1:], eos_id)
        # Workers are reused across tasks and would otherwise hold on to hash table memory that other stages need.
        pa.default_memory_pool().release_unused()
        return ids, offsets + np.arange(len(offsets))

    def _forget(self) -> None:
        # The cache uses Arrow arrays, which take a fifth of the memory of a dict.
        self._words = self._ids = pa.array([], pa.large_binary())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        dict_encoded = words.dictionary_encode()
        matches = pc.index_in(self._words, dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        uncached_words = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._ids = pa.concat_arrays([self._ids, *self._encode_new(uncached_words)])
        self._words = pa.concat_arrays([self._words, uncached_words])
        return self._ids.take(cache_indices).take(dict_encoded.indices)

    def _encode_new(self, words: pa.Array) -> Iterator[pa.Array]:
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words.slice(start, _WORDS_PER_CALL).to_numpy(zero_copy_only=False)
            texts = [word.decode(errors="replace") for word in batch]
            batchable_mask = [
                self.by_word and text[0] == " " and text[1:].isalpha() for text in texts
            ]
            batched_ids = iter(
                self._encode_together(list(compress(texts, batchable_mask)))
            )
            ids = [
                next(batched_ids) if is_batchable else self._encode_text(text)
                for text, is_batchable in zip(texts, batchable_mask)
            ]
            yield pa.array(ids, pa.large_binary())

    def _encode_together(self, words: list[str]) -> list[bytes]:
        """Encode space-prefixed alphabetic words as one text, which is much faster, then split the ids by word."""
        data = self._encode_text("".join(words))
        boundaries = np.flatnonzero(self._is_edge[np.frombuffer(data, self.id_type)])
        if len(boundaries) != len(words):
            return list(map(self._encode_text, words))
        byte_offsets = (
            boundaries[:-1] + 1 if self._suffix else boundaries[1:]
        ) * self.id_type.itemsize
        return [
            data[start:end]
            for start, end in pairwise([0, *byte_offsets.tolist(), len(data)])
        ]

    def _encode_text(self, text: str) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return array(self.id_type.char, encoding.ids).tobytes()

    def _respects_words(self) -> bool:
        tokenizer = self._tokenizer

        def split_words(text: str) -> list[str]:
            data = np.frombuffer(text.encode(), np.uint8)
            return (
                build_binary_array(
                    data, _find_word_offsets(data, np.array([0, len(data)]))
                )
                .cast(pa.string())
                .to_pylist()
            )

        def pre_tokenize(text: str) -> list[str]:
            text = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer is not None
                else text
            )
            return [
                piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
            ]

        added_tokens = tokenizer.get_added_tokens_decoder().values()
        return (
            tokenizer.pre_tokenizer is not None
            and not getattr(tokenizer.model, "dropout", None)
            and not any(
                token.rstrip
                or token.single_word
                or set(token.content) & set(" \n.,:;!?")
                for token in added_tokens
            )
            and pre_tokenize(_PROBE_TEXT)
            == [
                piece
                for word in split_words(_PROBE_TEXT)
                for piece in pre_tokenize(word)
            ]
        )


def distribute_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Broadcast a tokenizer file and return a function that tasks call to get their worker's encoder for this job."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        # Workers keep their copy of a broadcast value between tasks, so storing the encoder there preserves its cache.
        if "encoder" not in broadcast.value:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder
