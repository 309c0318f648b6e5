"""Compare the prefix-table encoder and the decoder with the SentencePiece library."""

from functools import cache
from pathlib import Path

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from quarterhouse.llm import queries, sentence_pieces
from quarterhouse.llm.queries import PIECE_MODEL, tokenizer_path
from tests.helpers import to_multiset
from tests.llm.helpers import (
    make_documents_df,
    make_edge_case_rows,
    packed_ids,
    sha256,
    with_conflicting_columns,
)


@cache
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        tokenizer_path(PIECE_MODEL), add_bos=True, add_eos=True
    )


@cache
def model() -> sentence_pieces.SentencePieceModel:
    return sentence_pieces.SentencePieceModel(
        Path(tokenizer_path(PIECE_MODEL)).read_bytes()
    )


def assert_encoding_matches_reference(texts: list[str]) -> None:
    expected = list(map(packed_ids, library().encode(texts)))
    assert model().encode(pa.array(texts)).to_pylist() == expected


@settings(max_examples=200)
@given(st.lists(st.text() | st.text(" ▁\n\r;}-=.abet"), min_size=1))
def test_encoding_matches_reference_for_arbitrary_text(texts):
    assert_encoding_matches_reference(texts)


def test_encoding_matches_reference_for_tied_merges():
    runs = [
        pattern * length
        for pattern in [" ", "-", "=", "*", ".", "a", "ab"]
        for length in range(70)
    ]
    assert_encoding_matches_reference(
        [f"{padding}{run}{padding}" for run in runs for padding in ("", "x")]
    )


def test_encoding_matches_reference_for_single_and_concatenated_pieces():
    pieces = [library().id_to_piece(piece_id) for piece_id in range(len(library()))]
    assert_encoding_matches_reference(
        [a + b for a, b in zip(pieces, pieces[::-1])] + pieces
    )


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.integers(0, 265) | st.sampled_from([0, 1, 2, 35, 28705])),
        min_size=1,
    )
)
def test_decoding_matches_reference_for_arbitrary_ids(sequences):
    decoded = model().decode(pa.array(list(map(packed_ids, sequences))))
    assert decoded.to_pylist() == [library().decode(ids) or "" for ids in sequences]


def test_round_trip_query_matches_reference(spark, corpus_dir, corpus):
    encoded = dict(zip(corpus, library().encode(list(corpus.values()))))
    assert to_multiset(
        queries.sentence_piece_round_trip(spark, corpus_dir)
    ) == to_multiset(
        (doc_id, len(ids), sha256(packed_ids(ids)), sha256(library().decode(ids)))
        for doc_id, ids in encoded.items()
    )


def test_edge_case_rows_round_trip(spark):
    rows = [*make_edge_case_rows(), (8, "ab" * 50_000)]
    model_file = tokenizer_path(PIECE_MODEL)
    result_df = sentence_pieces.encode_and_decode(
        with_conflicting_columns(make_documents_df(spark, rows)), model_file
    )
    texts = [(doc_id, text or "") for doc_id, text in rows]
    assert to_multiset(result_df) == to_multiset(
        (doc_id, packed_ids(library().encode(text)), text) for doc_id, text in texts
    )
    assert to_multiset(sentence_pieces.decode(result_df, model_file)) == to_multiset(
        texts
    )
    assert sentence_pieces.encode_and_decode(
        make_documents_df(spark, []), model_file
    ).isEmpty()
