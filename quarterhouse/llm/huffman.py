"""Canonical, length-limited Huffman coding of token ids, in blocks that decode independently."""

import numpy as np

from quarterhouse.llm.batches import sizes_to_bounds, concat_ranges, find_run_starts
from quarterhouse.llm.word_cache import ID_TYPE

IDS_PER_BLOCK = 256
# The decoder loads 32 bits from a byte boundary, of which up to 7 belong to earlier codes.
MAX_CODE_BITS = 25


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return the code length per id that minimizes the encoded corpus size, or 0 for unused ids.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990).
    """
    used = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used) > 1 << max_bits:
        raise ValueError(
            f"cannot give {len(used)} ids codes of at most {max_bits} bits"
        )
    ids_by_count = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[ids_by_count]
    items, levels = leaves[:0], []
    for _ in range(max_bits):
        merged = np.concatenate([leaves, items[:-1:2] + items[1::2]])
        order = np.argsort(merged, kind="stable")
        items = merged[order]
        levels.append(order < len(leaves))

    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(leaves) - 2, 1)
    for is_leaf in reversed(levels):
        num_selected_leaves = np.count_nonzero(is_leaf[:num_selected])
        lengths[ids_by_count[:num_selected_leaves]] += 1
        num_selected = 2 * (num_selected - num_selected_leaves)
    return lengths


def count_blocks(num_ids: np.ndarray) -> np.ndarray:
    return -(-num_ids // IDS_PER_BLOCK)


class CanonicalCode:
    """A canonical Huffman code built from code lengths. Codes are ordered by length, then by id."""

    def __init__(self, lengths: np.ndarray):
        self._lengths = lengths
        self._width = int(lengths.max(initial=1))
        used = np.flatnonzero(lengths)
        sorted_ids = used[np.argsort(lengths[used], kind="stable")]
        # Each id gets a lookup table entry for every maximum-length bit pattern prefixed by its code.
        pattern_counts = 1 << (self._width - lengths[sorted_ids].astype(np.int64))
        self._left_aligned = np.zeros(len(lengths), np.uint64)
        first_patterns = sizes_to_bounds(pattern_counts)[:-1].astype(np.uint64)
        self._left_aligned[sorted_ids] = first_patterns << (64 - self._width)
        entries = sorted_ids << 5 | lengths[sorted_ids]
        self._table = np.resize(
            np.repeat(entries, pattern_counts), 1 << self._width
        ).astype(np.uint32)

    def encode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Encode the documents delimited by ``bounds``, byte-aligned and most significant bit first.

        Returns the encoded bytes, the documents' byte bounds, and each block's checkpoint: its
        starting bit offset within its document.
        """
        sizes = np.diff(bounds)
        offsets = sizes_to_bounds(self._lengths[ids])
        byte_bounds = sizes_to_bounds((np.diff(offsets[bounds]) + 7) // 8)
        start_bits = offsets[bounds[:-1]]
        block_counts = count_blocks(sizes)
        checkpoints = offsets[
            concat_ranges(bounds[:-1], block_counts, IDS_PER_BLOCK)
        ] - start_bits.repeat(block_counts)

        offsets = offsets[:-1] + np.repeat(8 * byte_bounds[:-1] - start_bits, sizes)
        word_indices = offsets >> 5
        run_starts = find_run_starts(word_indices)
        shifted_codes = self._left_aligned[ids] >> (offsets & 31).view(np.uint64)
        word_pairs = np.bitwise_or.reduceat(shifted_codes, run_starts)
        words = np.zeros(byte_bounds[-1] // 4 + 2, np.uint32)
        words[word_indices[run_starts]] = word_pairs >> 32
        words[word_indices[run_starts] + 1] |= word_pairs.astype(np.uint32)
        return words.astype(">u4").view(np.uint8), byte_bounds, checkpoints

    def decode(
        self, data: np.ndarray, start_bits: np.ndarray, num_ids: np.ndarray
    ) -> np.ndarray:
        """Decode the first ``num_ids`` token ids of each block starting at ``start_bits``.

        Decoding is vectorized across blocks, with one table lookup per id.
        """
        padded = np.append(data, np.zeros(4 * IDS_PER_BLOCK + 4, np.uint8))
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        bit_offsets = start_bits.astype(np.int64)
        entries = np.empty((IDS_PER_BLOCK, len(bit_offsets)), np.uint32)
        for step_entries in entries:
            lookahead = windows[bit_offsets >> 3] << (bit_offsets & 7).astype(np.uint32)
            step_entries[:] = self._table[lookahead >> (32 - self._width)]
            bit_offsets += step_entries & 31
        return (entries.T[np.arange(IDS_PER_BLOCK) < num_ids[:, None]] >> 5).astype(
            ID_TYPE, copy=False
        )
