"""Cache token IDs by word to avoid re-encoding, since most words in a corpus are repeats."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quarterhouse.llm.batches import to_binary_array, flatten_bytes

ID_TYPE = np.dtype("<u4")

_CAPACITY_BYTES = 64 << 20
_SLOT_BITS = 23
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORDS_PER_CALL = 4096


def flatten_token_ids(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token IDs and the offset of each value, including the end offset."""
    data, bounds = flatten_bytes(values)
    return data.view(ID_TYPE), bounds // ID_TYPE.itemsize


class WordCache:
    """A direct-mapped cache from words to token IDs (as ``ID_TYPE`` bytes), cleared when full.

    Each word hashes to one slot, which points to the entry last stored there. Lookups always
    compare the stored word, so a hash collision only causes the word to be re-encoded.
    """

    def __init__(self, encode_words: Callable[[list[str]], pa.Array]):
        self._encode_words = encode_words
        self._clear()

    def encode(
        self, data: np.ndarray, bounds: np.ndarray, is_boundary: np.ndarray
    ) -> pa.Array:
        """Encode each text in ``data``. No token may span an offset marked in ``is_boundary``."""
        if self._words.nbytes + self._ids.nbytes > _CAPACITY_BYTES:
            self._clear()
        is_boundary = np.append(is_boundary, True)
        is_boundary[bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_bounds)
        slots = _hash_to_slots(data, word_bounds)
        entries = self._entry_in[slots]
        misses = pc.indices_nonzero(
            pc.not_equal(self._words.take(entries), words)
        ).to_numpy()
        entries[misses] = self._entry_in[slots[misses]] = self._add(words.take(misses))
        ids, id_bounds = flatten_bytes(self._ids.take(entries))
        return to_binary_array(ids, id_bounds[np.searchsorted(word_bounds, bounds)])

    def _add(self, words: pa.Array) -> np.ndarray:
        """Encode and cache the distinct words, and return the entry index of each input word."""
        dict_array = words.dictionary_encode()
        first_entry = len(self._words)
        new_words = (
            dict_array.dictionary.cast(pa.string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        starts = range(0, len(new_words), _WORDS_PER_CALL)
        encoded = [
            self._encode_words(new_words[start : start + _WORDS_PER_CALL])
            for start in starts
        ]
        self._words = pa.concat_arrays([self._words, dict_array.dictionary])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        return first_entry + dict_array.indices.to_numpy()

    def _clear(self) -> None:
        # Entry 0 is an empty sentinel that never matches a word.
        self._words = self._ids = pa.array([b""])
        self._entry_in = np.zeros(1 << _SLOT_BITS, np.int32)


def _hash_to_slots(data: np.ndarray, word_bounds: np.ndarray) -> np.ndarray:
    """Map each word to a cache slot by hashing its first and last eight bytes."""
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    starts = word_bounds[:-1]
    suffix_starts = word_bounds[1:] - 8
    excess_bits = np.maximum(starts - suffix_starts, 0).view(np.uint64) << 3
    hashes = (
        uint64_view[starts] * _HASH_MULTIPLIER
        + uint64_view[np.maximum(starts, suffix_starts)] * 2
    )
    return (
        (hashes << excess_bits >> excess_bits) * _HASH_MULTIPLIER >> 64 - _SLOT_BITS
    ).view(np.int64)
