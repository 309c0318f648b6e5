"""Shingling, MinHash LSH banding, and odd sketches of MinHash samples.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit per sample. Samples shared by two
sets cancel when their sketches are XORed, so the remaining bits estimate how many samples differ.
For similar sets, a 128-byte sketch is nearly as precise as the full 2,048-byte signature.
"""

import math

import numpy as np
import xxhash

NUM_SAMPLES = 512
SKETCH_BITS = 1024

# The maximum LSH false negative rate for a pair exactly at the threshold, and the sketch test's
# tolerance in standard deviations. Pairs with higher similarity are missed far less often.
_BAND_MISS_RATE = 1e-5
_SKETCH_DEVIATIONS = 5
_MAX_BANDS = 48
_SHINGLE_BATCH_SIZE = 256
_SHINGLE_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the text's ``width``-word shingles.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width`` words
    yields a single shingle, or none if it has no words.
    """
    words = text.lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    shingles = word_hashes[: max(len(words) - width + 1, 1)].copy()
    for offset in range(1, min(width, len(words))):
        shingles = (
            shingles * _SHINGLE_HASH_MULTIPLIER
            + word_hashes[offset : offset + len(shingles)]
        )
    shingles.sort()
    return np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])


def meets_jaccard_threshold(
    left: np.ndarray, right: np.ndarray, threshold_percent: int
) -> bool:
    """Return whether the Jaccard similarity of two shingle sets is at least ``threshold_percent``."""
    intersection_size = np.count_nonzero(
        left.take(left.searchsorted(right), mode="clip") == right
    )
    return 100 * intersection_size >= threshold_percent * (
        len(left) + len(right) - intersection_size
    )


class MinHasher:
    """MinHash functions, with LSH banding and a sketch test tuned to a similarity threshold."""

    def __init__(self, threshold_percent: int):
        if not 25 <= threshold_percent <= 100:
            raise ValueError("the similarity threshold must be from 25 to 100 percent")
        self._bands, self._rows = _choose_lsh_params(min(threshold_percent / 100, 0.99))
        self._max_odd_bits = _max_odd_bits(threshold_percent / 100)
        odd_multipliers = (
            np.random.default_rng(0).integers(
                1 << 63, size=(3, NUM_SAMPLES), dtype=np.uint64
            )
            * 2
            + 1
        )
        self._permutations = odd_multipliers[0].astype(np.uint32)
        self._band_mixers, self._bit_mixers = odd_multipliers[1:]

    def sign(self, shingles: np.ndarray) -> tuple[np.ndarray, bytes]:
        """Return the LSH band keys and odd sketch of a shingle set."""
        values = (shingles >> 32).astype(np.uint32) | 1
        signature = np.full(NUM_SAMPLES, 0xFFFFFFFF, np.uint32)
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = (
                values[start : start + _SHINGLE_BATCH_SIZE, None] * self._permutations
            )
            np.minimum(signature, permuted.min(axis=0), out=signature)
        bands = (signature * self._band_mixers)[: self._bands * self._rows].reshape(
            self._bands, -1
        )
        bit_positions = (signature * self._bit_mixers) // ((1 << 64) // SKETCH_BITS)
        parities = (
            np.bincount(bit_positions.view(np.int64), minlength=SKETCH_BITS).astype(
                np.uint8
            )
            & 1
        )
        return bands.sum(axis=1).view(np.int64), np.packbits(parities).tobytes()

    def may_be_alike(self, sketch: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of the candidate sketches that may meet the threshold, by Hamming distance."""
        return np.bitwise_count(candidates ^ sketch).sum(axis=1) <= self._max_odd_bits


def _choose_lsh_params(similarity: float) -> tuple[int, int]:
    """Return the most selective band count and rows per band that satisfy ``_BAND_MISS_RATE``."""
    for rows_per_band in range(NUM_SAMPLES // _MAX_BANDS, 0, -1):
        num_bands = math.ceil(
            math.log(_BAND_MISS_RATE) / math.log1p(-(similarity**rows_per_band))
        )
        if num_bands <= _MAX_BANDS:
            break
    return num_bands, rows_per_band


def _max_odd_bits(similarity: float) -> int:
    """Return an upper bound on the Hamming distance between two sketches at this similarity."""
    expected_flips = 2 * NUM_SAMPLES * (1 - similarity)
    parity_bias = math.exp(-2 * expected_flips / SKETCH_BITS)
    sampling_variance = 2 * expected_flips * similarity * parity_bias**2
    collision_variance = (
        SKETCH_BITS / 4 * (1 - parity_bias**2) - expected_flips * parity_bias**2
    )
    std_dev = math.sqrt(sampling_variance + collision_variance)
    return math.ceil(SKETCH_BITS / 2 * (1 - parity_bias) + _SKETCH_DEVIATIONS * std_dev)
