"""Split texts into fragments so that identical windows fall in fragments with the same anchor.

A window's anchor is its minimizer: the smallest hash among its fixed-length n-grams. Adjacent
windows usually share a minimizer, and a fragment is a run of consecutive windows that do.
"""

from typing import NamedTuple

import numpy as np

from quarterhouse.llm.batches import concat_ranges, find_run_starts

_HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_WINDOWS_AT_ONCE = 1 << 15


class Fragments(NamedTuple):
    """Parallel arrays of each fragment's text index, offset in the text, window count and anchor."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def split_into_fragments(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_percent: int = 40
) -> Fragments:
    """Split the texts delimited by ``offsets`` into fragments that cover each window exactly once.

    If a window occurs twice, at least two fragments share its anchor. If both occurrences are in
    one fragment, the fragments with that anchor are not all identical. The n-gram size is
    ``anchor_percent`` percent of the window: longer n-grams produce more fragments, but fewer
    anchor collisions between different windows.
    """
    ngram_size = max(window * anchor_percent // 100, 1)
    ngrams_per_window = window - ngram_size + 1
    start_chunks = [np.empty(0, np.int64)]
    anchor_chunks = [np.empty(0, np.uint64)]
    for chunk_start in range(0, len(data) - window + 1, _WINDOWS_AT_ONCE):
        hashes = _hash_ngrams(
            data[chunk_start : chunk_start + _WINDOWS_AT_ONCE + window - 1], ngram_size
        )
        minimizers = _sliding_minimum(hashes, ngrams_per_window)
        text_starts = (
            offsets[
                slice(
                    *offsets.searchsorted([chunk_start, chunk_start + len(minimizers)])
                )
            ]
            - chunk_start
        )
        split_points = np.sort(
            np.concatenate([find_run_starts(minimizers), text_starts])
        )
        # Also split each run at the first recurrence of its anchor.
        repeats = np.flatnonzero(
            (hashes[ngrams_per_window:] == minimizers[1:])
            & (minimizers[:-1] == minimizers[1:])
        )
        repeats = repeats[find_run_starts(split_points.searchsorted(repeats, "right"))]
        split_points = np.sort(np.concatenate([split_points, repeats + 1]))
        start_chunks.append(chunk_start + split_points)
        anchor_chunks.append(minimizers[split_points])

    run_starts = np.concatenate(start_chunks)
    text_indices = offsets.searchsorted(run_starts, "right") - 1
    run_ends = np.minimum(
        np.append(run_starts[1:], len(data))[: len(run_starts)],
        offsets[text_indices + 1] - window + 1,
    )
    # Runs whose windows span two texts yield no fragments; runs in periodic text yield several.
    fragment_counts = -(-np.maximum(run_ends - run_starts, 0) // ngrams_per_window)
    fragment_starts = concat_ranges(run_starts, fragment_counts, ngrams_per_window)
    text_indices = text_indices.repeat(fragment_counts)
    anchors = (
        _mix_hashes(_mix_hashes(np.concatenate(anchor_chunks)))
        .view(np.int64)
        .repeat(fragment_counts)
    )
    window_counts = np.minimum(
        run_ends.repeat(fragment_counts) - fragment_starts, ngrams_per_window
    )
    return Fragments(
        text_indices, fragment_starts - offsets[text_indices], window_counts, anchors
    )


def _hash_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    span = min(8, 1 << ngram_size.bit_length() - 1)
    packed_bytes = np.ndarray(len(data) - span + 1, f"<u{span}", data, strides=1)
    hashes = _mix_hashes(packed_bytes.astype(np.uint64))
    while span < ngram_size:
        step = min(span, ngram_size - span)
        hashes = (
            hashes[:-step] * (_HASH_MULTIPLIERS[1] + np.uint64(2 * span))
            + hashes[step:]
        )
        span += step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIERS[0]
    return values ^ values >> 32
