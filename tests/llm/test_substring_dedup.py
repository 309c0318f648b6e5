"""Compare column-wise suffix sorting and substring deduplication with brute-force implementations."""

import random
from contextlib import nullcontext
from itertools import compress, groupby
from os.path import commonprefix
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarterhouse.llm import anchors, collection_bwt, queries, substring_dedup
from quarterhouse.llm.batches import flatten_bytes
from quarterhouse.llm.collection_bwt import CollectionIndex, RoundFiles
from tests.helpers import to_multiset, collect_rows
from tests.llm.helpers import (
    assert_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    sha256,
    with_conflicting_columns,
)

STRINGS = st.lists(
    st.text("ab", max_size=25) | st.text("\x00aé", max_size=9), min_size=1
)


def brute_force_substring_dedup(rows, window: int):
    """Yield each document's ID, size, removed spans and retained bytes. ``rows`` must be sorted by ID."""
    seen = set()
    for doc_id, text in rows:
        data = (text or "").encode()
        keep_mask = [True] * len(data)
        for offset in range(len(data) - window + 1):
            if data[offset : offset + window] in seen:
                keep_mask[offset : offset + window] = [False] * window
            seen.add(data[offset : offset + window])
        removed_runs = [
            list(run)
            for keep, run in groupby(range(len(data)), keep_mask.__getitem__)
            if not keep
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in removed_runs]
        yield doc_id, len(data), spans, bytes(compress(data, keep_mask))


def assert_suffix_index_correct(texts: list[str], folder: str | None) -> None:
    strings = [text.encode() for text in texts]
    suffixes = [
        (s[offset:], i, offset)
        for i, s in enumerate(strings)
        for offset in range(len(s) + 1)
    ]
    suffixes.sort(key=lambda suffix: (suffix[0], -suffix[2]))
    with RoundFiles(folder) as files:
        index = CollectionIndex(*flatten_bytes(pa.array(strings)), files, min_length=0)
        symbols, lcps = (
            np.concatenate(column).tolist() for column in zip(*index.chunks())
        )
    assert symbols == [
        strings[i][offset - 1] + 1 if offset else 0 for _, i, offset in suffixes
    ]
    assert lcps == [0] + [
        len(commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:])
    ]
    assert list(zip(*index.locate(np.arange(len(suffixes))))) == [
        row[1:] for row in suffixes
    ]


@settings(max_examples=60)
@given(STRINGS, st.sampled_from([3, 16, 1000]))
def test_index_matches_naive_suffix_sort(texts, chunk_rows):
    with patch.object(collection_bwt, "CHUNK_ROWS", chunk_rows):
        assert_suffix_index_correct([*texts, "a"], None)


def test_external_index_handles_long_prefixes_and_cleans_up_spill_files(tmp_path):
    assert_suffix_index_correct(
        ["a" * 300, "ba" * 150, "b" + "a" * 280], tmp_path.as_uri()
    )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("percent", [40, 90])
@settings(max_examples=200)
@given(STRINGS, st.integers(1, 12), st.booleans())
def test_duplicate_windows_share_anchor_across_fragments(
    percent, texts, window, use_small_batches
):
    strings = [text.encode() for text in texts]
    with (
        patch.object(anchors, "_WINDOWS_AT_ONCE", 5)
        if use_small_batches
        else nullcontext()
    ):
        fragments = anchors.split_into_fragments(
            *flatten_bytes(pa.array(strings)), window, percent
        )
    windows = [
        (i, offset + k, anchor)
        for i, offset, count, anchor in zip(*fragments)
        for k in range(count)
    ]
    assert [row[:2] for row in windows] == [
        (i, offset)
        for i, string in enumerate(strings)
        for offset in range(len(string) - window + 1)
    ]
    anchor_by_content = {}
    for i, offset, anchor in windows:
        if (content := strings[i][offset : offset + window]) in anchor_by_content:
            assert (
                anchor_by_content[content] == anchor
                and np.count_nonzero(fragments.anchor == anchor) > 1
            )
        anchor_by_content[content] = anchor


def test_passage_removal_query_matches_brute_force(spark, corpus_dir, corpus):
    assert to_multiset(
        queries.repeated_passage_removal(spark, corpus_dir)
    ) == to_multiset(
        (doc_id, size, size - len(retained), len(spans), sha256(retained))
        for doc_id, size, spans, retained in brute_force_substring_dedup(
            corpus.items(), 100
        )
    )


@pytest.mark.parametrize("window", [100, 7])
def test_dedup_matches_brute_force_for_periodic_texts_and_skewed_anchors(
    as_if_large, monkeypatch, window
):
    monkeypatch.setattr(substring_dedup, "MAX_FRAGMENTS_PER_ANCHOR", 20)
    rng = random.Random(1)
    base_text = "".join(random.Random(2).choices("cdefgh", k=200))
    texts = [
        f"{generate_text(seed, 20)} {generate_text(0, 30)} {generate_text(1000 + seed, 20)}"
        for seed in range(1, 60)
    ]
    texts += ["".join(rng.choices("ab", k=n)) * (400 // n) for n in range(1, 70)]
    texts += [
        "x" * 101,
        "y" * 100,
        "z" * 5000,
        base_text,
        base_text[:99],
        base_text[50:150],
        base_text[150:],
    ]
    texts += [base_text[:60], base_text[60:], None, ""]
    rows = list(enumerate(texts))
    shuffled_df = make_documents_df(
        as_if_large, rng.sample(rows, len(rows))
    ).repartition(3)

    result_df = substring_dedup.find_repeated_passages(
        shuffled_df, window, external=window == 100
    )

    assert sorted(collect_rows(result_df)) == list(
        brute_force_substring_dedup(rows, window)
    )


def test_removes_shared_phrases_only_if_at_least_window_length(spark):
    rng, texts = random.Random(4), []
    for length in range(35, 125):
        phrase = "".join(rng.choices("abcdefgh", k=length))
        for alphabet in ("ijklmnop", "qrstuvwx"):
            prefix, suffix = ("".join(rng.choices(alphabet, k=80)) for _ in range(2))
            texts.append(prefix + phrase + suffix)
    rows = list(enumerate(texts))

    result = sorted(
        collect_rows(
            substring_dedup.find_repeated_passages(make_documents_df(spark, rows))
        )
    )

    assert result == list(brute_force_substring_dedup(rows, 100))
    assert [
        size - len(retained) for _, size, spans, retained in result if spans
    ] == list(range(100, 125))


def test_drop_repeated_passages_preserves_rows_and_utf8_boundaries(spark):
    shared_text = "s" + generate_text(8, 30)
    rows = [
        *make_edge_case_rows(),
        (8, f"{shared_text}é"),
        (9, f"to{shared_text}è!"),
        (None, generate_text(3, 40)),
    ]
    input_df = with_conflicting_columns(
        make_documents_df(spark, rows).withColumn("n_chars", F.lit(-1))
    )
    cleaned_df = substring_dedup.drop_repeated_passages(input_df)

    changed = [(2**63 - 2, "", 0), (9, "to!", 3), (None, "", 0)]
    unchanged = [(*row, -1) for row in [*rows[:10], rows[11]]]
    assert to_multiset(cleaned_df.select("doc_id", "text", "n_chars")) == to_multiset(
        changed + unchanged
    )
    assert_columns_preserved(cleaned_df, input_df)


def test_empty_input_returns_no_rows(spark):
    assert substring_dedup.find_repeated_passages(
        make_documents_df(spark, [])
    ).isEmpty()
