"""Tokenize a corpus using a tokenizer file from the ``tokenizers`` library.

Each document's token IDs are packed into one binary value of little-endian unsigned 32-bit integers.
"""

import os
from collections.abc import Callable
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from quarterhouse.llm.batches import (
    Batches,
    to_binary_array,
    sizes_to_bounds,
    flatten_bytes,
    map_in_arrow,
    cache_per_worker,
    split_batches,
)
from quarterhouse.llm.corpus import select_texts
from quarterhouse.llm.word_cache import ID_TYPE, WordCache

_BATCH_BYTES = 4 << 20
_WORDS_PER_TEXT = 128
# A Unicode noncharacter that delimits words encoded in a single call.
_SEPARATOR = chr(0xFDD0)
# Covers every boundary type from ``_find_word_boundaries``, in places where token merges are likely.
_PROBE_TEXT = (
    "One of the best.\nIn the U.S., it's as well,\n\nthat is  to say...\nThe end.\n"
)


def tokenize(
    docs: DataFrame,
    tokenizer_file: str,
    eos_token_id: int | None = None,
    then: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None,
    schema: str = "doc_id long, ids binary",
) -> DataFrame:
    """Return ``doc_id`` and ``ids`` for each row, adding no special tokens except ``eos_token_id``.

    If given, ``then`` post-processes each batch on the worker. Its output must match ``schema``.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        get_encoder = cache_per_worker(docs.sparkSession, TextEncoder, file.read())
    eos_bytes = (
        b"" if eos_token_id is None else np.array(eos_token_id, ID_TYPE).tobytes()
    )

    def encode(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            ids = pc.binary_join_element_wise(
                get_encoder().encode(batch["text"]), eos_bytes, b""
            )
            encoded = pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})
            yield then(encoded) if then else encoded

    return map_in_arrow(select_texts(docs), encode, schema)


class TextEncoder:
    """Tokenizer wrapper that matches full-text encoding but only encodes uncached words.

    Word-level caching is valid for tokenizers that never merge across spaces, newlines or word
    boundaries. Other tokenizers are detected with a probe text and fall back to full-text encoding.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._unchanged = cache(lambda: _load_tokenizer(tokenizer_json))
        self._separating = _load_tokenizer(tokenizer_json)
        self._separating.add_special_tokens([_SEPARATOR])
        self._cache = WordCache(self._encode_together)
        self.by_word = self._encode_by_word(pa.array([_PROBE_TEXT])).equals(
            self._encode_each([_PROBE_TEXT])
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        return (
            self._encode_by_word(texts)
            if self.by_word
            else self._encode_each(texts.to_pylist())
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        data, bounds = flatten_bytes(texts)
        return self._cache.encode(data, bounds, _find_word_boundaries(data))

    def _encode_each(self, texts: list[str]) -> pa.Array:
        has_separator = any(_SEPARATOR in text for text in texts)
        tokenizer = self._unchanged() if has_separator else self._separating
        return to_binary_array(*_encode_with_tokenizer(tokenizer, texts))

    def _encode_together(self, words: list[str]) -> pa.Array:
        """Encode like ``_encode_each``, but concatenate the words to avoid per-text overhead."""
        if _SEPARATOR in "".join(words):
            return self._encode_each(words)
        texts = [
            _SEPARATOR.join(words[start : start + _WORDS_PER_TEXT]) + _SEPARATOR
            for start in range(0, len(words), _WORDS_PER_TEXT)
        ]
        ids, _ = _encode_with_tokenizer(self._separating, texts)
        sep_indices = np.flatnonzero(ids == self._separating.token_to_id(_SEPARATOR))
        return to_binary_array(
            np.delete(ids, sep_indices),
            np.append(0, sep_indices - np.arange(len(sep_indices))),
        )


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_with_tokenizer(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    return np.fromiter(chain.from_iterable(ids), ID_TYPE), sizes_to_bounds(
        list(map(len, ids))
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where text can be split without changing its tokens."""
    lowercased = data | 0x20
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_newline = data == ord("\n")
    # In UTF-8, all non-ASCII whitespace starts with byte C2, E1, E2 or E3.
    is_non_space = data > ord(" ")
    is_non_space[1:] &= data[:-1] != 0xC2
    is_non_space[2:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)

    is_boundary = np.zeros(len(data), bool)
    is_boundary[1:] = is_non_space[:-1] & ((data[1:] == ord(" ")) | is_newline[1:])
    is_boundary[1:] |= is_letter[:-1] & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    is_boundary[2:] |= is_non_space[:-2] & is_newline[1:-1] & is_letter[2:]
    return is_boundary
