"""Tests for word-cached tokenization (against the tokenizers library) and token length histograms."""

import math
from collections import Counter
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from quarterhouse.llm import queries, token_counts, word_cache
from quarterhouse.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_path
from quarterhouse.llm.tokenization import TextEncoder, tokenize
from tests.helpers import to_multiset, make_df, collect_rows
from tests.llm.helpers import (
    make_documents_df,
    make_edge_case_rows,
    packed_ids,
    generate_text,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [*" \n\t\r.,'aZ1é\u00a0\u0085\u2003\u3000\u1680\u0301\ufdd0\x1cΣİ"]
TEXT_FRAGMENTS += ["'s", "<|endoftext|>", "the"]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join) | st.text(),
    min_size=1,
)


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def encoder(name: str) -> TextEncoder:
    return TextEncoder(library(name).to_str())


def get_reference_token_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(max_examples=300)
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert encoder(name).by_word
    expected = [packed_ids(get_reference_token_ids(name, text)) for text in texts]
    assert encoder(name).encode(pa.array(texts)).to_pylist() == expected


def test_encoding_is_correct_after_cache_eviction(monkeypatch):
    monkeypatch.setattr(word_cache, "_CAPACITY_BYTES", 2000)
    for text in [generate_text(seed % 3, 300) for seed in range(6)]:
        [ids] = encoder(BYTE_TOKENIZER).encode(pa.array([text])).to_pylist()
        assert ids == packed_ids(get_reference_token_ids(BYTE_TOKENIZER, text))


def test_falls_back_to_full_text_when_per_word_encoding_is_unsupported():
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    [ids] = TextEncoder(tokenizer.to_str()).encode(pa.array(["One, two."])).to_pylist()
    assert ids == packed_ids(tokenizer.encode("One, two.").ids)


def test_invalid_utf8_is_tokenized_as_replacement_characters(spark):
    # Synthetic text containing an invalid UTF-8 byte.
    malformed_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    expected = packed_ids(get_reference_token_ids(BYTE_TOKENIZER, "a\ufffdb"))
    assert collect_rows(tokenize(malformed_df, tokenizer_path(BYTE_TOKENIZER))) == [
        (1, expected)
    ]


def test_length_histogram_counts_every_row(spark):
    rows = make_edge_case_rows()
    input_df = with_conflicting_columns(make_documents_df(spark, rows))
    histogram_df = token_counts.length_histogram(
        input_df, tokenizer_path(BYTE_TOKENIZER)
    )
    expected = Counter(
        len(get_reference_token_ids(BYTE_TOKENIZER, text)) for _, text in rows
    )
    assert dict(collect_rows(histogram_df, "length", "documents")) == expected
    assert token_counts.length_histogram(
        make_documents_df(spark, []), tokenizer_path(BYTE_TOKENIZER)
    ).isEmpty()


def test_histogram_query_returns_truncated_total_for_each_length(
    spark, corpus_dir, corpus
):
    lengths = [
        len(get_reference_token_ids(BYTE_TOKENIZER, text)) for text in corpus.values()
    ]
    result_df = queries.token_length_histogram(spark, corpus_dir)
    assert to_multiset(
        result_df.select("length", "total_tokens", "quantile", "truncated_tokens")
    ) == to_multiset(
        (
            limit,
            sum(lengths),
            sum(length <= limit for length in lengths) / len(lengths),
            sum(min(length, limit) for length in lengths),
        )
        for limit in set(lengths)
    )


def test_suffix_sums_support_arbitrary_limits_and_quantiles(cluster_like):
    lengths = [0, 0, 3, 3, 3, 1023, 1024, 5000, 5001, 90_000]
    histogram_df = token_counts.with_suffix_sums(
        make_df(
            cluster_like, "length bigint, documents bigint", Counter(lengths).items()
        )
    )
    limits = [0, 2, 3, 2048, 10**6]
    quantiles = [0, 0.2, 0.3, 0.7, 0.95, 1]
    assert to_multiset(
        token_counts.truncated_totals(histogram_df, limits)
    ) == to_multiset(
        (limit, sum(n > limit for n in lengths), sum(min(n, limit) for n in lengths))
        for limit in limits
    )
    assert dict(
        collect_rows(token_counts.length_quantiles(histogram_df, quantiles))
    ) == {
        quantile: lengths[max(math.ceil(round(quantile * 10, 6)) - 1, 0)]
        for quantile in quantiles
    }
