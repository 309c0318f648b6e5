"""Tests for near-duplicate detection, checked against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from quarterhouse.llm import components, near_dedup
from quarterhouse.llm.minhash import MinHasher
from tests.helpers import to_multiset, make_df, collect_rows
from tests.llm.helpers import (
    assert_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def brute_force_near_dedup(rows: list[tuple], shingle_size: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
        shingles[doc_id] = {tuple(words[i : i + shingle_size]) for i in starts}
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    return [
        (n, len(shingles[n]), min(clusters[n]), n == min(clusters[n])) for n in shingles
    ]


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def test_matches_brute_force_on_large_clusters_chains_and_borderline_pairs(
    as_if_large, monkeypatch
):
    monkeypatch.setattr(near_dedup, "SKETCHES_PER_BLOCK", 16)
    monkeypatch.setattr(near_dedup, "TEXTS_PER_BLOCK", 8)
    chain_words = generate_text(3, 400).split()
    borderline_words = generate_text(4, 104).split()
    texts = [apply_random_edits(generate_text(1, 150), seed, 1) for seed in range(90)]
    texts += [
        apply_random_edits(generate_text(2, 100), seed, 1 + seed % 4)
        for seed in range(90)
    ]
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 8)]
    texts += [
        " ".join(borderline_words[:103]),
        " ".join(borderline_words[:83]),
        " ".join(borderline_words[21:]),
    ]
    texts += [generate_text(5, 30)] * 40
    texts += ["One  two", "one\x0bTWO", "one two three", "É", "é", "", " ", None]
    rows = list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))

    result = near_dedup.find_near_duplicates(
        make_documents_df(as_if_large, rows).repartition(3), shingle_words=4
    )

    assert to_multiset(result) == to_multiset(brute_force_near_dedup(rows, 4))


def test_assigns_expected_components_to_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (None, generate_text(4, 41)),
        (0, generate_text(1, 55_000)),
    ]
    result = near_dedup.find_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    expected = [1, 2, 3, 0, 5, 5, 5, None, None, -(2**63), 5, None, 0]
    assert to_multiset(result.drop("n_shingles")) == to_multiset(
        (doc_id, component, doc_id == component)
        for (doc_id, _), component in zip(rows, expected)
    )


def test_keeps_one_row_per_component(spark):
    rows = [*make_edge_case_rows(100), (7, generate_text(4, 41))]
    input_df = with_conflicting_columns(make_documents_df(spark, rows))
    deduped_df = near_dedup.drop_near_duplicates(input_df)
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        rows[i] for i in (0, 1, 2, 3, 4, 6, 8, 9, 11)
    )
    assert_columns_preserved(deduped_df, input_df)


def test_empty_input_returns_no_rows(spark):
    assert near_dedup.find_near_duplicates(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "own, passing", [(25, 300), (100, 0)], ids=["at 80%", "at 50%"]
)
def test_minhash_accepts_pairs_at_threshold_and_rejects_dissimilar_pairs(own, passing):
    hasher = MinHasher(80)
    rng = np.random.default_rng(5)
    num_accepted = 0
    for _ in range(300):
        hashes = rng.integers(1 << 64, size=200 + 2 * own, dtype=np.uint64)
        (bands_a, sketch_a), (bands_b, sketch_b) = map(
            hasher.sign, [hashes[own:], hashes[:-own]]
        )
        sketches = np.frombuffer(sketch_a + sketch_b, np.uint64).reshape(2, -1)
        num_accepted += (
            any(bands_a == bands_b)
            and hasher.may_be_alike(sketches[0], sketches[1:])[0]
        )
    assert num_accepted == passing


def test_finds_connected_components_when_edges_span_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 100)
    chain = random.Random(3).sample(range(120), 120)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, node) for node in range(200, 260)],
        (500, 501),
    ]
    result = components.connected_components(
        make_df(spark, "node bigint, root bigint", edges)
    )
    expected = dict.fromkeys(range(1, 120), 0) | dict.fromkeys(
        [*range(201, 260), 999], 200
    )
    assert sorted(collect_rows(result)) == sorted((expected | {501: 500}).items())
