"""External-memory suffix sorting for a collection of strings, built column by column.

Implements the Burrows-Wheeler transform (BWT) construction of Bauer, Cox and Rosone (2013), with
the longest common prefix (LCP) extension of Cox et al. (2016). Strings are left-aligned and their
columns are processed from right to left: each round takes one symbol from every string that is
long enough, and inserts the suffix starting at that symbol.

A round is one sequential pass: it reads the previous round's file of BWT symbols and LCP values,
merges in the new rows, and writes the next file. The same pass computes the symbol counts and LCP
minima that determine the next round's insertions. Only one chunk of rows is in memory at a time.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from quarterhouse.llm.batches import sizes_to_bounds, find_run_starts

CHUNK_ROWS = 1 << 16

_ALPHABET_SIZE = (
    256  # 0 is the start sentinel, and byte b maps to b + 1. UTF-8 never uses byte 255.
)
_UNSEEN = -1
_POSITION_BITS = 24
_FIRST_KEYS = np.arange(_ALPHABET_SIZE, dtype=np.uint32) << _POSITION_BITS


class _Changes(NamedTuple):
    """The suffix insertions and LCP updates of one round, sorted by row."""

    rows: np.ndarray
    strings: np.ndarray
    lcp_rows: np.ndarray
    lcps: np.ndarray

    def with_empty_suffixes(
        self, string_ids: np.ndarray, num_started: int
    ) -> "_Changes":
        """Add the empty suffixes of ``string_ids``, shifting existing rows past all empty suffixes."""
        rows = num_started + np.arange(len(string_ids))
        shift = num_started + len(string_ids)
        return _Changes(
            np.append(rows, self.rows + shift),
            np.append(string_ids, self.strings).astype(np.int32),
            np.append(rows, self.lcp_rows + shift),
            np.append(np.zeros_like(rows), self.lcps),
        )


class RoundFiles:
    """Temporary files for the previous and current rounds, in a new directory under ``folder``.

    If no folder is given, both are kept in memory.
    """

    def __init__(self, folder: str | None):
        self._round = 0
        self._buffer = b""
        self._system = None
        if folder:
            self._system, self._path = FileSystem.from_uri(
                f"{folder}/{uuid.uuid4().hex}"
            )

    def __enter__(self) -> "RoundFiles":
        if self._system:
            self._system.create_dir(self._path)
            self._system.open_output_stream(f"{self._path}/0").close()
        return self

    def __exit__(self, *error: object) -> None:
        if self._system:
            self._system.delete_dir(self._path)

    def read(self) -> pa.NativeFile:
        if self._system:
            return self._system.open_input_stream(f"{self._path}/{self._round}")
        return pa.BufferReader(self._buffer)

    @contextmanager
    def write_next(self) -> Iterator[pa.NativeFile]:
        if self._system:
            with self._system.open_output_stream(
                f"{self._path}/{self._round + 1}"
            ) as sink:
                yield sink
            self._system.delete_file(f"{self._path}/{self._round}")
            self._round += 1
        else:
            yield (sink := pa.BufferOutputStream())
            self._buffer = sink.getvalue()


class CollectionIndex:
    """The Burrows-Wheeler transform and LCP array of the UTF-8 strings delimited by ``bounds``.

    Each row represents one suffix: the low byte holds the preceding symbol, and the higher bits
    hold the LCP with the previous row. Equal suffixes are ordered by descending string length,
    then by string index.
    """

    def __init__(
        self, data: np.ndarray, bounds: np.ndarray, files: RoundFiles, min_length: int
    ):
        """Build the index. ``locate`` supports suffixes of at least ``min_length`` bytes."""
        lengths = np.diff(bounds)
        max_length = lengths.max(initial=0)
        self._files = files
        self._row_type = np.dtype("<u2" if max_length < 256 else "<u4")
        self._size, self._insertions = 0, []
        changes = _Changes(*np.empty((4, 0), np.int64))
        num_started = 0
        for column in range(max_length, -1, -1) if len(lengths) else ():
            new_string_ids = np.flatnonzero(lengths == column)
            changes = changes.with_empty_suffixes(new_string_ids, num_started)
            num_started += len(new_string_ids)
            string_ids = changes.strings
            if column <= max_length - min_length:
                self._insertions.append(
                    (column, changes.rows.astype(np.int32), string_ids)
                )
            symbols = (
                data[bounds[string_ids] + column - 1] + 1
                if column
                else np.zeros_like(string_ids)
            )
            changes = self._run_round(changes, symbols)

    def chunks(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of BWT symbols and LCP values in row order."""
        with self._files.read() as source:
            while len(rows := self._read(source, CHUNK_ROWS)):
                yield rows.astype(np.uint8), rows >> 8

    def locate(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the string index and offset of each row's suffix by undoing the last rounds."""
        string_ids, offsets = np.empty((2, len(rows)), np.int64)
        pending = np.arange(len(rows))
        for column, inserted_rows, inserted_ids in reversed(self._insertions):
            ranks = inserted_rows.searchsorted(rows)
            is_match = inserted_rows.take(ranks, mode="clip") == rows
            string_ids[pending[is_match]], offsets[pending[is_match]] = (
                inserted_ids[ranks[is_match]],
                column,
            )
            rows = (rows - ranks)[~is_match]
            pending = pending[~is_match]
        return string_ids, offsets

    def _run_round(self, changes: _Changes, symbols: np.ndarray) -> _Changes:
        self._size += len(symbols)
        scan = _Scan()
        with self._files.write_next() as sink, self._files.read() as source:
            for start in range(0, self._size, CHUNK_ROWS):
                end = min(start + CHUNK_ROWS, self._size)
                insert_slice = slice(*changes.rows.searchsorted([start, end]))
                insert_positions = changes.rows[insert_slice] - start
                is_existing = np.ones(end - start, bool)
                is_existing[insert_positions] = False
                rows = np.empty(end - start, self._row_type)
                rows[is_existing] = self._read(
                    source, len(rows) - len(insert_positions)
                )
                rows[insert_positions] = symbols[insert_slice]

                lcp_slice = slice(*changes.lcp_rows.searchsorted([start, end]))
                lcp_positions = changes.lcp_rows[lcp_slice] - start
                rows[lcp_positions] = (
                    rows[lcp_positions] & 0xFF | changes.lcps[lcp_slice] << 8
                )
                sink.write(rows)
                scan.add(rows, insert_positions, changes.strings[insert_slice])
        return scan.next_changes()

    def _read(self, source: pa.NativeFile, rows: int) -> np.ndarray:
        return np.frombuffer(
            source.read_buffer(rows * self._row_type.itemsize), self._row_type
        )


class _Scan:
    """Computes the next round's changes by applying the LF mapping to each chunk of a round.

    The n-th row with a given symbol maps to the n-th suffix starting with that symbol. That
    suffix's LCP is one plus the minimum LCP since the symbol's previous occurrence.
    """

    def __init__(self):
        self._counts = np.zeros(_ALPHABET_SIZE, np.int64)
        self._least_since = np.full(_ALPHABET_SIZE, _UNSEEN)
        self._places = np.arange(CHUNK_ROWS, dtype=np.uint32)
        self._insertions, self._lcps = [], []

    def add(self, rows: np.ndarray, new: np.ndarray, string_ids: np.ndarray) -> None:
        # Pack each row's symbol and chunk position into a sort key. The shift drops the LCP.
        keys = rows.astype(np.uint32)
        keys <<= _POSITION_BITS
        keys |= self._places[: len(rows)]
        symbol_order = rows[new].astype(np.uint8).argsort(kind="stable")
        new_keys = keys[new[symbol_order]]
        keys.sort()
        bucket_starts = keys.searchsorted(_FIRST_KEYS)
        counts = np.append(bucket_starts[1:], len(rows)) - bucket_starts
        present_symbols = np.flatnonzero(counts)
        rank_offsets = self._counts - bucket_starts

        indices = keys.searchsorted(new_keys)
        symbols = _unpack_symbols(new_keys)
        self._insertions.append(
            (symbols, indices + rank_offsets.take(symbols), string_ids[symbol_order])
        )

        # Inserting a suffix also changes the LCP of its successor, which may be in a later chunk.
        indices = np.sort(
            np.concatenate(
                [
                    bucket_starts[present_symbols],
                    indices,
                    indices[indices < len(rows) - 1] + 1,
                ]
            )
        )
        indices = indices[find_run_starts(indices)]
        symbols = _unpack_symbols(changed_keys := keys[indices])
        first_occurrences = indices.searchsorted(bucket_starts[present_symbols])
        # Query the ranges ending at these rows, and from each symbol's last row to the chunk's end.
        range_starts = _position_after(
            keys[np.append(indices, (bucket_starts + counts)[present_symbols]) - 1]
        )
        range_starts[first_occurrences] = 0
        range_ends = np.append(
            _position_after(changed_keys), np.full_like(present_symbols, len(rows))
        )
        min_lcps = _range_minima(rows, range_starts, range_ends)
        min_lcps[first_occurrences] = np.minimum(
            min_lcps[first_occurrences], self._least_since[present_symbols]
        )
        self._lcps.append(
            (
                symbols,
                indices + rank_offsets.take(symbols),
                min_lcps[: len(indices)] + 1,
            )
        )

        np.minimum(self._least_since, rows.min() >> 8, out=self._least_since)
        self._least_since[present_symbols] = min_lcps[len(indices) :]
        self._counts += counts

    def next_changes(self) -> _Changes:
        bucket_starts = sizes_to_bounds(self._counts)

        def merge_by_row(chunk_results: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
            symbols, ranks, values = map(np.concatenate, zip(*chunk_results))
            order = symbols.argsort(kind="stable")
            return (bucket_starts[symbols] + ranks)[order], values[order]

        return _Changes(*merge_by_row(self._insertions), *merge_by_row(self._lcps))


def _unpack_symbols(keys: np.ndarray) -> np.ndarray:
    return (keys >> _POSITION_BITS).astype(np.uint8)


def _position_after(keys: np.ndarray) -> np.ndarray:
    return (keys & (1 << _POSITION_BITS) - 1).astype(np.int64) + 1


def _range_minima(rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the minimum LCP in each range. Descending order makes ``reduceat`` skip the gaps."""
    order = np.sort(starts << 32 | np.arange(len(starts)))[::-1] & 0xFFFFFFFF
    bounds = np.column_stack([starts[order], ends[order]]).ravel()
    min_lcps = np.empty(len(starts), np.int64)
    min_lcps[order] = (
        np.minimum.reduceat(np.append(rows, ~rows.dtype.type(0)), bounds)[::2] >> 8
    )
    return min_lcps
