"""Tests for homomorphic fingerprints."""

import pytest

from quarterhouse.llm import fingerprints
from tests.helpers import make_df, collect_rows
from tests.llm.helpers import (
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)


def lines(numbers) -> str:
    return "\n".join(f"paragraph {number}" for number in numbers)


def compute_fingerprints(spark, *texts) -> list[bytes]:
    result = fingerprints.fingerprint_documents(
        make_documents_df(spark, enumerate(texts))
    )
    return [fingerprint for _, fingerprint in sorted(collect_rows(result))]


def test_fingerprint_ignores_order_but_not_content_or_multiplicity(spark):
    original, reordered, *others = compute_fingerprints(
        spark, "a\nb", "b\n\na\n", "a\nb\nb", "a\nB", "a b", "ab", "a", ""
    )
    assert original == reordered
    assert len({original, *others}) == 7 and others[-1] == bytes(768)


def test_repeated_paragraphs_do_not_overflow_fingerprint(spark):
    rows = [("a\n" * (2**16 + 1), "a\n" * 2**15, "a")]
    input_df = make_df(spark, "text string, edited string, other string", rows)
    comparison = fingerprints.compare_revisions(
        input_df, "text", "edited", "other"
    ).first()
    assert comparison.fingerprint not in compute_fingerprints(spark, "a", "")
    assert comparison.near_edited > 0.5 and comparison.near_other < 0.001


def test_incremental_update_matches_full_recompute(spark):
    before, after, new = compute_fingerprints(
        spark, lines(range(9000)), lines(range(2, 9003)), "x"
    )
    edits = [(before, lines([1, 0]), lines(range(9000, 9003))), (None, None, "x")]
    edits_df = spark.createDataFrame(
        edits, "fingerprint binary, deleted string, inserted string"
    )
    updated = fingerprints.update_fingerprint("fingerprint", "deleted", "inserted")
    assert collect_rows(edits_df.select(updated)) == [(after,), (new,)]
    similar, dissimilar = collect_rows(
        edits_df.select(fingerprints.fingerprint_similarity("fingerprint", updated))
    )
    assert 0.99 < similar[0] < 1 and dissimilar == (0,)


def test_similarity_estimates_paragraph_jaccard_index(spark):
    text = lines(range(90))
    edited = lines(range(30, 120))
    other = lines(range(200, 290))
    rows = [(text, edited, other, 1), (None, "", "\n", 2)]
    input_df = make_df(
        spark, "text string, edited string, other string, fingerprint int", rows
    )
    text_row, empty_row = fingerprints.compare_revisions(
        input_df, "text", "edited", "other"
    ).collect()
    assert [text_row.fingerprint, text_row.edited_fingerprint] == compute_fingerprints(
        spark, text, edited
    )
    assert (
        text_row.near_edited == pytest.approx(0.5, abs=0.15)
        and text_row.near_other < 0.15
    )
    assert (empty_row.near_edited, empty_row.near_other) == (1, 1)


def test_edge_case_fingerprints_map_one_to_one_to_texts(spark):
    rows = make_edge_case_rows()
    result = collect_rows(
        fingerprints.fingerprint_documents(
            with_conflicting_columns(make_documents_df(spark, rows))
        )
    )
    assert [doc_id for doc_id, _ in result] == [doc_id for doc_id, _ in rows]
    pairs = {
        (text or "", fingerprint) for (_, text), (_, fingerprint) in zip(rows, result)
    }
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )
    assert fingerprints.fingerprint_documents(make_documents_df(spark, [])).isEmpty()
