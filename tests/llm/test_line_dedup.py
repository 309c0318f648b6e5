"""Tests for line-level deduplication."""

import re

from pyspark.sql import functions as F

from quarterhouse.llm import line_dedup
from tests.helpers import to_multiset, get_physical_plan
from tests.llm.helpers import (
    assert_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)


def test_ignores_ascii_case_and_padding_and_counts_distinct_documents(as_if_large):
    rows = [
        (1, "Menu\nfirst\n\nÉ"),
        (2, "\x0b menu\r\nsecond\n\né\nMENU"),
        (3, "menu"),
        (4, "menu\u00a0\ntwice\ntwice\n"),
        (5, "one row twice"),
        (5, "one row twice"),
        (None, None),
    ]
    result = line_dedup.deduplicate_lines(
        make_documents_df(as_if_large, rows), min_documents=2
    )
    assert to_multiset(result) == to_multiset(
        [
            (1, 4, 1, "first\n\nÉ"),
            (2, 5, 2, "second\n\né"),
            (3, 1, 1, ""),
            (4, 4, 0, rows[3][1]),
            *[(5, 1, 0, "one row twice")] * 2,
            (None, 1, 0, ""),
        ]
    )
    assert not re.search("Python|Pandas|Arrow|Broadcast", get_physical_plan(result))


def test_drop_common_lines_changes_only_text_and_length(spark):
    long_text = "\n".join(f"line {i}\nshared" for i in range(50_000))
    rows = [*make_edge_case_rows(), (None, "Shared\nown"), (9, long_text)]
    input_df = with_conflicting_columns(
        make_documents_df(spark, rows).withColumn("n_chars", F.lit(-1).cast("long"))
    )
    cleaned_df = line_dedup.drop_common_lines(input_df, min_documents=2, min_length=6)

    remaining = long_text.replace("\nshared", "")
    changed = [
        (5, "", 0),
        (5, "", 0),
        (2**63 - 2, "", 0),
        (None, "own", 3),
        (9, remaining, len(remaining)),
    ]
    unchanged = [(*rows[i], -1) for i in (0, 1, 2, 3, 6, 7, 8, 9)]
    assert to_multiset(cleaned_df.select("doc_id", "text", "n_chars")) == to_multiset(
        changed + unchanged
    )
    assert_columns_preserved(cleaned_df, input_df)


def test_empty_input_returns_no_rows(spark):
    assert line_dedup.deduplicate_lines(make_documents_df(spark, [])).isEmpty()
