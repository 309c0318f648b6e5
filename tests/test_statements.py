"""Flattening documents into wide tables, with full and incremental loads."""

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarterhouse.jobs import statements as job
from quarterhouse.layout import QUARTERLY_INCOME, STATEMENTS
from quarterhouse.operators import statements
from quarterhouse.operators.documents import parse_documents
from quarterhouse.plans.steps import flatten_statement
from quarterhouse.sources.warehouse import Warehouse
from tests.helpers import (
    ExpectedResults,
    Stopped,
    to_multiset,
    make_document,
    collect_rows,
    make_stored_documents_df,
)


def flatten(spark, bodies):
    return statements.build_statement_table(
        parse_documents(make_stored_documents_df(spark, bodies)), QUARTERLY_INCOME
    )


def make_income_document(label="2023-12", **metrics):
    return make_document(
        [label], income_statement={key: [value] for key, value in metrics.items()}
    )


def test_aligns_arrays_by_position(spark):
    labels = ["2023-06", "2023-09", "2023-12"]
    df = flatten(
        spark,
        {
            "AAA": make_document(
                labels, income_statement={"Revenue": ["100.50", "-", "x" * 21]}
            ),
            "BBB": make_document(
                labels, [0, None], income_statement={"EPS": [1.1, None, 3, 4]}
            ),
            "BRK.B": make_document(
                ["1999-12"], ["1.0"], income_statement={"Revenue": 5, "Tax": {}}
            ),
            "NO FLAGS": json.dumps(
                {"financials": {"quarterly": {"Fiscal Year": labels}}}
            ),
            "NO SECTION": make_document(["TTM", "TTM"]),
            "ERROR": '{"error": "quota"}',
            "CUT": make_income_document(Lost="1")[:-1],
        },
    )
    assert df.columns == [
        "ticker",
        "Fiscal Year",
        "Preliminary",
        "EPS",
        "Revenue",
        "Tax",
    ]
    assert to_multiset(df) == to_multiset(
        [
            ("AAA", "2023-06", 0, None, "100.50", None),
            ("AAA", "2023-09", 0, None, "-", None),
            ("AAA", "2023-12", 0, None, "x" * 21, None),
            ("BBB", "2023-06", 0, "1.1", None, None),
            ("BBB", "2023-09", None, None, None, None),
            ("BRK.B", "1999-12", 1, None, None, None),
            *[("NO SECTION", "TTM", 0, None, None, None)] * 2,
        ]
    )


TEXTS = st.lists(st.none() | st.text(max_size=3), max_size=5)
RAGGED_SERIES = st.tuples(
    TEXTS,
    st.lists(st.none() | st.integers(0, 1), max_size=5),
    st.dictionaries(st.sampled_from(["a", "b.c", "d e", "f`"]), TEXTS),
)


@given(st.lists(RAGGED_SERIES, min_size=30))
def test_flattening_matches_positional_join_of_arrays(spark, documents):
    def get_or_none(series, idx):
        return series[idx] if idx < len(series) else None

    keys = sorted({key for _, _, metrics in documents for key in metrics})
    expected = [
        (
            str(doc_id),
            label,
            flag,
            *[get_or_none(metrics.get(key, []), idx) for key in keys],
        )
        for doc_id, (labels, flags, metrics) in enumerate(documents)
        for idx, (label, flag) in enumerate(zip(labels, flags))
    ]
    bodies = {
        str(doc_id): make_document(labels, flags, income_statement=metrics)
        for doc_id, (labels, flags, metrics) in enumerate(documents)
    }
    assert to_multiset(flatten(spark, bodies)) == to_multiset(expected)


def test_colliding_keys_get_unique_names_and_most_common_key_is_not_renamed(
    spark, warehouse
):
    edge_case_keys = [
        "REVENUE",
        "ticker",
        "fiscal year",
        "_layer",
        "İ",
        "i",
        "ı",
        "",
        "a`b.c",
        "{x}",
    ]
    bodies = {
        "A": make_income_document(Revenue="1"),
        "B": make_income_document(Revenue="2", **{key: key for key in edge_case_keys}),
    }
    job.build_tables(
        warehouse,
        parse_documents(make_stored_documents_df(spark, bodies)),
        [QUARTERLY_INCOME],
    )

    metric_columns = statements.get_metric_columns(
        warehouse.read(QUARTERLY_INCOME.table)
    )
    row = (
        spark.table(warehouse.catalog_name(QUARTERLY_INCOME.table))
        .filter("ticker = 'B'")
        .first()
    )
    assert metric_columns["Revenue"] == "Revenue" and metric_columns["a`b.c"] == "a`b.c"
    assert [row[metric_columns[key]] for key in edge_case_keys] == edge_case_keys


def test_normalized_column_names_are_unique_identifiers(spark):
    keys = ["P/E", "P-E", "Tax Rate %", "52 Weeks", "", "Fiscal_Year"]
    df = statements.with_plain_names(
        flatten(spark, {"A": make_income_document(**{key: key for key in keys})})
    )
    assert df.drop("ticker", "fiscal_year", "preliminary").first().asDict() == {
        "metric_": "",
        "metric_52_weeks": "52 Weeks",
        "fiscal_year_": "Fiscal_Year",
        "p_e": "P-E",
        "p_e_": "P/E",
        "tax_rate_pct": "Tax Rate %",
    }


def test_flatten_statement_matches_materialized_table(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = ExpectedResults(data_dir)["quarterly_income_statement"]
    df = flatten_statement(spark, data_dir)
    assert to_multiset(df.select(*expected.columns)) == to_multiset(expected.fetchall())


def test_supports_hundreds_of_metric_columns(spark):
    metrics = {f"m{idx:03}": str(idx) for idx in range(400)}
    tables = {QUARTERLY_INCOME: flatten(spark, {"A": make_income_document(**metrics)})}
    assert collect_rows(tables[QUARTERLY_INCOME]) == [
        ("A", "2023-12", 0, *metrics.values())
    ]
    assert collect_rows(statements.summarize_tickers(tables), "filled") == [(400,)]
    assert (
        dict(collect_rows(statements.summarize_columns(tables), "metric", "max_text"))
        == metrics
    )


def test_summarizes_columns_of_empty_table(spark):
    df = flatten(spark, {"A": make_document([], income_statement={"Revenue": ["1"]})})
    assert collect_rows(statements.summarize_columns({QUARTERLY_INCOME: df})) == [
        (QUARTERLY_INCOME.table, "Revenue", 0, 0, None, None)
    ]


def test_build_reports_invalid_documents_and_keeps_fixed_columns(spark, warehouse):
    parsed_df = parse_documents(
        make_stored_documents_df(spark, {"A": make_document(["2023-12"]), "B": "{"})
    )
    [income_df] = job.build_tables(warehouse, parsed_df, [QUARTERLY_INCOME]).values()
    assert collect_rows(income_df) == [("A", "2023-12", 0)]
    assert collect_rows(warehouse.read(job.INVALID_DOCUMENTS)) == [
        ("B", "invalid_json")
    ]
    assert warehouse.tables() == [job.INVALID_DOCUMENTS, QUARTERLY_INCOME.table]


def test_strict_mode_fails_after_writing_violations(spark, warehouse):
    valid_df = make_stored_documents_df(spark, {"A": make_income_document(a="x" * 20)})
    assert job.validate_load(warehouse, valid_df, strict=True).isEmpty()
    with pytest.raises(job.StrictLoadError):
        job.validate_load(
            warehouse,
            make_stored_documents_df(
                spark, {"A": make_income_document("TTM", a="x" * 21)}
            ),
            strict=True,
        )
    violations = collect_rows(warehouse.read(job.LOAD_VIOLATIONS), "problem")
    assert sorted(violations) == [("label_not_date",), ("value_too_long",)]


def test_interrupted_incremental_load_matches_full_rebuild_after_retry(
    spark, warehouse, monkeypatch
):
    initial = {
        "KEPT": make_income_document(Revenue="1"),
        "CHANGED": make_income_document(Revenue="2"),
        "GONE": make_income_document(),
    }
    batch = {
        "CHANGED": make_income_document("2024-03", REVENUE="3"),
        "GONE": "{",
        "NEW": make_income_document(Tax="4"),
    }
    job.build_tables(
        warehouse, parse_documents(make_stored_documents_df(spark, initial))
    )
    original_upsert = Warehouse.upsert

    def fail_on_quarterly_upsert(self, table, *args, **kwargs):
        if table.startswith("quarterly"):
            raise Stopped
        return original_upsert(self, table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Warehouse, "upsert", fail_on_quarterly_upsert)
        job.load_incremental(
            warehouse, parse_documents(make_stored_documents_df(spark, batch))
        )
    assert to_multiset(warehouse.read(QUARTERLY_INCOME.table)) == to_multiset(
        flatten(spark, initial)
    )

    tables = job.load_incremental(
        warehouse, parse_documents(make_stored_documents_df(spark, batch))
    )

    def collect_with_sorted_metrics(df):
        metric_columns = sorted(statements.get_metric_columns(df).items())
        return to_multiset(
            df.select(*df.columns[:3], *[F.col(name) for _, name in metric_columns])
        )

    assert collect_with_sorted_metrics(
        tables[QUARTERLY_INCOME]
    ) == collect_with_sorted_metrics(flatten(spark, initial | batch))
    assert (
        statements.get_metric_columns(tables[QUARTERLY_INCOME])["Revenue"] == "Revenue"
    )
    assert sorted(collect_rows(tables[STATEMENTS[-1]], "ticker")) == [
        ("CHANGED",),
        ("KEPT",),
        ("NEW",),
    ]
