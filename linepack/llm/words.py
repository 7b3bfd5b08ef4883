"""Tokenize text batches with a word-level cache, so each distinct word is encoded only once."""

import os
import string
from collections.abc import Callable, Collection, Iterable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from linepack.llm.tasks import from_byte_buffer, to_byte_buffer
from linepack.sources import files

# Per-worker memory budget for the word cache, and the overhead of each cache entry.
MEMORY_BYTES = 160 << 20
_ENTRY_BYTES = 130


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the URI of a local tokenizer file in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return "file://" + os.path.abspath(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    )


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a tokenizer file. Its size is bounded by the vocabulary."""
    return spark.sparkContext.broadcast(files.read_bytes(spark, path).decode())


class WordEncoder:
    """Caching wrapper for ``encode_words``, which returns each word's token IDs as packed uint32.

    Texts are split before the last whitespace character preceding a word, and between a letter and
    a punctuation mark. Common BPE pre-tokenization patterns split at both, regardless of context.
    Texts are never split inside or immediately before any of the ``special_tokens``.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], Iterable[bytes]],
        special_tokens: Collection[str],
    ) -> None:
        special_token_bytes = set("".join(special_tokens).encode())
        self._encode_words = encode_words
        self._space = _byte_class(string.whitespace.encode(), special_token_bytes)
        self._letter = _byte_class(string.ascii_letters.encode(), set())
        self._mark = _byte_class(string.punctuation.encode(), special_token_bytes)
        # UTF-8 lead bytes that never start a whitespace character.
        non_space_bytes = [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
        self._solid = _byte_class(
            non_space_bytes, {token.encode()[0] for token in special_tokens}
        )
        self._known: dict[bytes, bytes] = {}
        self._spent = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the ``n + 1`` offsets that delimit the texts."""
        data, text_offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        space_indices = np.flatnonzero(self._space[data[:-1]] & ~is_boundary[1:-1])
        is_boundary[space_indices[self._solid[data[space_indices + 1]]]] = True
        punct_indices = np.flatnonzero(self._mark[data[1:]]) + 1
        is_boundary[punct_indices[self._letter[data[punct_indices - 1]]]] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = from_byte_buffer(data, word_offsets).dictionary_encode()
        unique_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids, id_offsets = to_byte_buffer(
            pa.array(self._look_up(unique_words), pa.binary()).take(words.indices)
        )
        return (
            ids.view(np.uint32),
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // 4,
        )

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        encodings = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(encodings) if ids is None]
        new_encodings = self._encode_words(
            [words[i].decode(errors="replace") for i in cache_misses]
        )
        for i, ids in zip(cache_misses, new_encodings):
            encodings[i] = self._known[words[i]] = ids
            self._spent += len(words[i]) + len(ids) + _ENTRY_BYTES
        # Evict the newest entries first, since frequent words tend to be cached early.
        if self._spent > MEMORY_BYTES:
            while self._spent > 0.8 * MEMORY_BYTES:
                self._spent -= sum(map(len, self._known.popitem())) + _ENTRY_BYTES
        return encodings


def _byte_class(include: Iterable[int], exclude: set[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(set(include) - exclude))
