"""Tests for the bin-packing plan, checked against brute force, and the resulting sequences."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quarterhouse.llm import packing, packing_plan, queries
from quarterhouse.llm.queries import WORD_TOKENIZER, tokenizer_path
from tests.helpers import to_multiset, make_df, collect_rows
from tests.llm.helpers import (
    make_documents_df,
    make_edge_case_rows,
    packed_ids,
    with_conflicting_columns,
)
from tests.llm.test_tokenization import get_reference_token_ids

LENGTHS = st.lists(st.integers(1, 30) | st.integers(6, 14), max_size=10)


def compute_min_sequence_count(lengths: list[int], capacity: int = 30) -> int:
    """Compute the exact minimum number of sequences by dynamic programming over subsets."""
    best = [(0, capacity)]
    for subset in range(1, 1 << len(lengths)):
        candidates = [
            (best[subset ^ 1 << i], n) for i, n in enumerate(lengths) if subset >> i & 1
        ]
        best.append(
            min(
                (bins, used + n) if used + n <= capacity else (bins + 1, n)
                for (bins, used), n in candidates
            )
        )
    return best[-1][0]


def expand_patterns(patterns) -> list[tuple[int, ...]]:
    return [
        lengths for lengths, num_sequences in patterns for _ in range(num_sequences)
    ]


def assert_contiguous_packing(packed, capacity: int) -> int:
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(
        collect_rows(packed, "sequence_id", "offset", "length")
    ):
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        *offsets, end = accumulate((length for _, length in pieces), initial=0)
        assert offsets == [offset for offset, _ in pieces] and end <= capacity
    assert list(sequences) == list(range(len(sequences)))
    return len(sequences)


@settings(max_examples=400)
@given(LENGTHS)
def test_dominance_reduction_preserves_optimal_sequence_count(lengths):
    fixed, remaining = packing_plan.reduce_by_dominance(Counter(lengths), 30)
    fixed, remaining = expand_patterns(fixed), list(Counter(remaining).elements())
    assert sorted([*remaining, *sum(fixed, ())]) == sorted(lengths)
    assert all(sum(sequence) <= 30 for sequence in fixed)
    assert len(fixed) + compute_min_sequence_count(
        remaining
    ) == compute_min_sequence_count(lengths)


def test_dominance_reduction_packs_singles_pairs_and_triples():
    lengths = [99, 94, 79, 64, 50, 46, 43, 37, 32, 19, 18, 7, 6, 3]
    fixed, _ = packing_plan.reduce_by_dominance(Counter(lengths), 100)
    assert expand_patterns(fixed)[:2] == [(99,), (94, 6)]
    fixed, remaining = packing_plan.reduce_by_dominance(
        {50: 10**9, 30: 10**9, 19: 10**9}, 99
    )
    assert fixed == [((50, 30, 19), 10**9)] and not remaining


@settings(max_examples=200)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12)))
def test_histogram_best_fit_matches_naive_best_fit(histogram):
    bin_loads = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if candidates := [load for load in bin_loads if load + length <= 30]:
            bin_loads[bin_loads.index(max(candidates))] += length
        else:
            bin_loads.append(length)
    planned = expand_patterns(packing_plan.best_fit_decreasing(histogram, 30))
    assert sorted(map(sum, planned)) == sorted(bin_loads)
    assert Counter(sum(planned, ())) == histogram


def test_packed_pieces_match_reference_tokens_with_near_optimal_packing(
    spark, corpus_dir, corpus
):
    packed = queries.packed_pieces(spark, corpus_dir)
    expected = []
    for doc_id, text in corpus.items():
        ids = get_reference_token_ids(WORD_TOKENIZER, text) + [0]
        for piece_index, start in enumerate(range(0, len(ids), 2048)):
            piece = ids[start : start + 2048]
            expected.append(
                (doc_id, piece_index, start, len(piece), zlib.crc32(packed_ids(piece)))
            )
    assert sorted(collect_rows(packed.drop("sequence_id", "offset"))) == expected
    assert (
        assert_contiguous_packing(packed, 2048)
        <= sum(row[3] for row in expected) // 2048 + 2
    )


def test_packs_and_assembles_edge_case_rows(cluster_like):
    rows = make_edge_case_rows(long_words=20_000) + [(7, "one two three")] * 500
    input_df = with_conflicting_columns(make_documents_df(cluster_like, rows))
    packed = packing.pack_documents(
        input_df, tokenizer_path(WORD_TOKENIZER), end_id=0, capacity=64
    )

    encoded = [
        (doc_id, get_reference_token_ids(WORD_TOKENIZER, text) + [0])
        for doc_id, text in rows
    ]
    assert to_multiset(packed.select("doc_id", "start", "ids")) == to_multiset(
        (doc_id, start, packed_ids(ids[start : start + 64]))
        for doc_id, ids in encoded
        for start in range(0, len(ids), 64)
    )
    assert_contiguous_packing(packed, 64)
    sequences = dict(
        collect_rows(packing.assemble_sequences(packed), "sequence_id", "ids")
    )
    for sequence_id, offset, ids in collect_rows(
        packed, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert packing.pack_documents(
        make_documents_df(spark, []), tokenizer_path(WORD_TOKENIZER), 0
    ).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack_pieces(
            make_df(spark, "length bigint", zip([0, 5, 11, None])), capacity=10
        )
