"""Bin packing of pieces into sequences: dominance reduction followed by best-fit decreasing.

Both steps operate on the length histogram and process identical sequences in bulk, so time and
memory depend on the sequence capacity rather than the corpus size.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import islice, repeat
from typing import NamedTuple


class PackingPattern(NamedTuple):
    """A layout of piece ``lengths``, longest first, and the number of ``sequences`` that use it."""

    lengths: tuple[int, ...]
    sequences: int


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that cover exactly the pieces in the histogram."""
    fixed_patterns, remaining = reduce_by_dominance(histogram, capacity)
    return fixed_patterns + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[PackingPattern], dict[int, int]]:
    """Return patterns guaranteed to be in some optimal packing, and the remaining histogram.

    Implements the reduction of Martello and Toth (1990). A set of up to three pieces is dominant,
    and is fixed in the plan, if any other combination that could share a sequence with its first
    piece would fit into the slots of its other pieces. Fixing a set only removes alternatives, so
    the set stays dominant until its pieces run out. Passes repeat until no new set is fixed.
    """
    pool, fixed_patterns = _PiecePool(histogram), []
    while True:
        previous_count = len(fixed_patterns)
        for length in pool.lengths[::-1]:
            while pool.counts[length] and (
                dominant_set := _find_dominant_set(pool, length, capacity)
            ):
                fixed_patterns.append(
                    PackingPattern(
                        tuple(sorted(dominant_set, reverse=True)),
                        pool.take_all(dominant_set),
                    )
                )
        if len(fixed_patterns) == previous_count:
            return fixed_patterns, dict(+pool.counts)


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign each piece, longest first, to the fullest sequence with enough free space."""
    by_free_space: list[tuple[int, PackingPattern]] = []
    for length in sorted(histogram, reverse=True):
        remaining = histogram[length]
        while remaining:
            index = bisect_left(by_free_space, (length,))
            empty_entry = (capacity, PackingPattern((), remaining))
            free_space, (packed_lengths, n_sequences) = (
                by_free_space.pop(index) if index < len(by_free_space) else empty_entry
            )
            # The chosen sequence stays the best fit for this length until it runs out of space.
            per_sequence = min(free_space // length, remaining)
            n_filled = min(n_sequences, remaining // per_sequence)
            insort(
                by_free_space,
                (
                    free_space - per_sequence * length,
                    PackingPattern(packed_lengths + (length,) * per_sequence, n_filled),
                ),
            )
            if packed_lengths and n_filled < n_sequences:
                insort(
                    by_free_space,
                    (
                        free_space,
                        PackingPattern(packed_lengths, n_sequences - n_filled),
                    ),
                )
            remaining -= per_sequence * n_filled
    return [pattern for _, pattern in by_free_space]


class _PiecePool:
    """A multiset of unassigned piece lengths. Lookups skip one piece per entry in ``excluded``."""

    def __init__(self, histogram: Mapping[int, int]):
        self.counts = +Counter(histogram)
        self.lengths = sorted(self.counts)

    def longest(self, max_length: int, *excluded: int) -> int:
        """Return the largest available length up to ``max_length``, or 0 if there is none."""
        for index in reversed(range(bisect_right(self.lengths, max_length))):
            if self.counts[self.lengths[index]] > excluded.count(self.lengths[index]):
                return self.lengths[index]
        return 0

    def can_fit(
        self, n_pieces: int, longer_than: int, free_space: int, *excluded: int
    ) -> bool:
        """Check whether ``n_pieces`` pieces, each above ``longer_than``, fit in ``free_space``."""
        shortest = list(islice(self.ascending(longer_than, *excluded), n_pieces))
        return len(shortest) == n_pieces and sum(shortest) <= free_space

    def ascending(self, longer_than: int, *excluded: int) -> Iterator[int]:
        for index in range(bisect_right(self.lengths, longer_than), len(self.lengths)):
            length = self.lengths[index]
            yield from repeat(length, self.counts[length] - excluded.count(length))

    def take_all(self, piece_lengths: tuple[int, ...]) -> int:
        """Remove as many complete sets of these pieces as possible and return the number of sets."""
        required_counts = Counter(piece_lengths)
        n_sets = min(
            self.counts[length] // count for length, count in required_counts.items()
        )
        for length, count in required_counts.items():
            self.counts[length] -= n_sets * count
            if not self.counts[length]:
                self.lengths.remove(length)
        return n_sets


def _find_dominant_set(
    pool: _PiecePool, first: int, capacity: int
) -> tuple[int, ...] | None:
    free_space = capacity - first
    second = pool.longest(free_space, first)
    if not second:
        return (first,)
    if second == free_space:
        return first, second
    if pool.can_fit(3, 0, free_space, first):
        return None
    if third := pool.longest(free_space - second, first, second):
        # (second, third) dominates every feasible pair unless both its pieces exceed third.
        return (
            None
            if pool.can_fit(2, third, free_space, first)
            else (first, second, third)
        )
    for shorter in pool.lengths[: bisect_right(pool.lengths, free_space // 2)]:
        is_available = pool.counts[shorter] > (shorter == first)
        if (
            is_available
            and shorter + pool.longest(free_space - shorter, first, shorter) > second
        ):
            return None
    return first, second
