"""Tests for exact deduplication and its Bloom filter."""

import re

import pytest
from pyspark.sql import functions as F

from quarterhouse.llm import exact_dedup
from tests.helpers import to_multiset, get_physical_plan, collect_rows
from tests.llm.helpers import (
    assert_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    sha256,
    with_conflicting_columns,
)


def test_keeps_one_row_per_text_with_highest_id(cluster_like):
    rows = [
        (1, "a"),
        (3, "a"),
        (3, "a"),
        (None, "a"),
        (4, "A"),
        (5, "a "),
        (6, None),
        (7, ""),
    ]
    rows += [(None, "b"), (None, "b")]
    result = exact_dedup.find_exact_duplicates(
        with_conflicting_columns(make_documents_df(cluster_like, rows))
    )
    assert to_multiset(result) == to_multiset(
        [
            (1, 3, 4, False, sha256("a")),
            (3, 3, 4, True, sha256("a")),
            (3, 3, 4, False, sha256("a")),
            (None, 3, 4, False, sha256("a")),
            (4, 4, 1, True, sha256("A")),
            (5, 5, 1, True, sha256("a ")),
            (6, 7, 2, False, sha256("")),
            (7, 7, 2, True, sha256("")),
            (None, None, 2, True, sha256("b")),
            (None, None, 2, False, sha256("b")),
        ]
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(result)
    )


def test_drop_exact_duplicates_leaves_remaining_rows_unchanged(spark):
    rows = make_edge_case_rows()
    input_df = with_conflicting_columns(make_documents_df(spark, rows))
    deduped_df = exact_dedup.drop_exact_duplicates(input_df)
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        rows[i] for i in (1, 2, 3, 6, 7, 9, 10)
    )
    assert_columns_preserved(deduped_df, input_df)


@pytest.mark.parametrize("max_bytes, most_suspects", [(1 << 20, 20_300), (1, 40_000)])
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, max_bytes, most_suspects
):
    text = F.expr("string(if(id < 20000, id div 2, id))")
    hashed_df = spark.range(40_000).withColumn("text_sha256", F.sha2(text, 256))
    unique_df, candidates_df = exact_dedup.split_by_duplicate_filter(
        hashed_df, max_bytes
    )
    candidate_ids = {row_id for (row_id,) in collect_rows(candidates_df, "id")}
    assert candidate_ids >= set(range(20_000)) and len(candidate_ids) <= most_suspects
    assert unique_df.count() == 40_000 - len(candidate_ids)


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.find_exact_duplicates(make_documents_df(spark, [])).isEmpty()
    assert exact_dedup.drop_exact_duplicates(make_documents_df(spark, [])).isEmpty()
