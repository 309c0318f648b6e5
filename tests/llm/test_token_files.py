"""Tests for Huffman coding and token file round trips."""

import heapq
import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quarterhouse.llm import queries
from quarterhouse.llm.huffman import IDS_PER_BLOCK, CanonicalCode, compute_code_lengths
from quarterhouse.llm.queries import BYTE_TOKENIZER, tokenizer_path
from quarterhouse.llm.token_files import read_token_files, write_token_files
from quarterhouse.llm.tokenization import tokenize
from tests.helpers import to_multiset, collect_rows
from tests.llm.helpers import (
    make_documents_df,
    make_edge_case_rows,
    packed_ids,
    with_conflicting_columns,
)
from tests.llm.test_tokenization import get_reference_token_ids


@settings(max_examples=60)
@given(
    st.lists(st.sampled_from([1, 2, 3, 10, 100, 10**4, 10**12]), min_size=2, max_size=7)
)
def test_length_limited_codes_are_optimal(counts):
    lengths = compute_code_lengths(np.array(counts), 3).tolist()
    valid_codes = [
        c for c in product((1, 2, 3), repeat=len(counts)) if sum(2**-n for n in c) <= 1
    ]
    assert tuple(lengths) in valid_codes
    assert np.dot(counts, lengths) == min(np.dot(counts, code) for code in valid_codes)


def test_large_length_limit_matches_huffman_cost_and_infeasible_limit_raises():
    counts = np.random.default_rng(1).integers(0, 1000, 500)
    heap = sorted(counts[counts > 0].tolist())
    cost = 0
    while len(heap) > 1:
        cost += (merged := heapq.heappop(heap) + heapq.heappop(heap))
        heapq.heappush(heap, merged)
    assert counts @ compute_code_lengths(counts, 25) == cost
    with pytest.raises(ValueError, match="at most 8 bits"):
        compute_code_lengths(counts, 8)


def test_codes_are_canonical_and_written_msb_first():
    code = CanonicalCode(np.array([3, 1, 0, 3, 2], np.uint8))
    data, _, _ = code.encode(np.array([1, 4, 0, 3]), np.array([0, 4]))
    assert (
        "".join(map(str, np.unpackbits(data[:2])))
        == "0" + "10" + "110" + "111" + "0" * 7
    )


def test_block_decodes_independently_from_its_checkpoint():
    ids = np.random.default_rng(2).zipf(1.3, 5 * IDS_PER_BLOCK) % 3000
    code = CanonicalCode(compute_code_lengths(np.bincount(ids), 9))
    data, _, checkpoints = code.encode(ids, np.array([0, len(ids)]))
    data[: checkpoints[3] // 8] = 0
    block = code.decode(data, checkpoints[3:4], np.array([IDS_PER_BLOCK]))
    assert block.tolist() == ids[3 * IDS_PER_BLOCK : 4 * IDS_PER_BLOCK].tolist()


def test_round_trip_query_returns_reference_ids_in_order(
    cluster_like, corpus_dir, corpus, tmp_path
):
    result_df = queries.token_file_round_trip(
        cluster_like, corpus_dir, folder=str(tmp_path)
    )

    sequences = [
        get_reference_token_ids(BYTE_TOKENIZER, text) + [2] for text in corpus.values()
    ]
    offsets = accumulate(map(len, sequences), initial=0)
    checksums = [zlib.crc32(packed_ids(ids)) for ids in sequences]
    assert sorted(collect_rows(result_df)) == list(
        zip(corpus, offsets, map(len, sequences), checksums)
    )
    shards = [pq.read_table(file) for file in sorted(tmp_path.glob("shards/*.parquet"))]
    assert len(shards) > 1
    assert [
        doc_id for shard in shards for doc_id in shard["doc_id"].to_pylist()
    ] == list(corpus)
    assert sum(shard["payload"].nbytes for shard in shards) < 1.4 * sum(
        map(len, sequences)
    )


@pytest.mark.parametrize(
    "rows, end_id",
    [(make_edge_case_rows(), None), ([(1, None), (2, "")], 7), ([], 7)],
    ids=["odd", "one id", "none"],
)
def test_token_file_round_trip_preserves_all_rows(cluster_like, tmp_path, rows, end_id):
    input_df = with_conflicting_columns(make_documents_df(cluster_like, rows))
    write_token_files(
        tokenize(input_df, tokenizer_path(BYTE_TOKENIZER), end_id), str(tmp_path)
    )
    actual = sorted(
        collect_rows(read_token_files(cluster_like, str(tmp_path))),
        key=lambda row: row[1:3],
    )

    eos_ids = [] if end_id is None else [end_id]
    assert to_multiset((row[0], row[3]) for row in actual) == to_multiset(
        (doc_id, packed_ids(get_reference_token_ids(BYTE_TOKENIZER, text) + eos_ids))
        for doc_id, text in rows
    )
    assert [row[1] for row in actual] == list(
        accumulate((row[2] for row in actual), initial=0)
    )[:-1]
    sort_keys = [(row[0] is None, row[0] or 0) for row in actual if row[2]]
    assert sort_keys == sorted(sort_keys)
