"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest

from quarterhouse.layout import QUARTERLY_INCOME
from quarterhouse.operators import (
    audits,
    documents,
    fundamentals,
    reconciliation,
    skew,
    statements,
    versions,
)
from quarterhouse.plans.catalog import QUERIES
from quarterhouse.sources.inputs import API_RESPONSES, STORED_DOCUMENTS, TICKER_LIST
from tests.helpers import ExpectedResults, to_multiset, get_physical_plan


def flatten(stored):
    sections = statements.split_sections(
        documents.parse_documents(stored), [QUARTERLY_INCOME]
    )
    return statements.flatten_statement(
        sections, QUARTERLY_INCOME, {"Revenue": "Revenue"}
    )


def get_shuffled_columns(df):
    """Return the input column names of each shuffle exchange."""
    plan = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    inputs = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return [re.findall(r"(\w+)#", columns) for columns in inputs]


@pytest.mark.parametrize(
    "operator",
    [
        flatten,
        documents.period_axis,
        documents.statement_facts,
        audits.load_violations,
        audits.misaligned_series,
        fundamentals.quarterly_panel,
        fundamentals.trailing_twelve_months,
        fundamentals.year_over_year_growth,
        reconciliation.annual_against_quarters,
        reconciliation.unbalanced_sheets,
        reconciliation.missing_quarters,
    ],
)
def test_per_document_operators_parse_once_without_shuffling(
    spark, awkward_dir, operator
):
    plan = get_physical_plan(operator(STORED_DOCUMENTS.read(spark, awkward_dir)))
    assert (
        sum("from_json(ArrayType(VariantType" in line for line in plan.splitlines())
        == 1
    )
    assert not re.search("Exchange|Join|Python", plan)


@pytest.mark.parametrize("broadcast_rows", [0, 1000], ids=["long list", "short list"])
def test_pages_are_filtered_in_scan_and_html_is_not_shuffled(
    cluster_like, awkward_dir, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "_MAX_BROADCAST_ROWS", broadcast_rows)
    result = QUERIES["scrape_annual_observations"](cluster_like, awkward_dir)
    assert not any("html" in columns for columns in get_shuffled_columns(result))
    # The only broadcast is the size-checked list of selected fetches, or its bitmap.
    assert re.findall("Cartesian|BroadcastExchange", get_physical_plan(result)) == [
        "BroadcastExchange"
    ]
    assert to_multiset(result) == to_multiset(
        ExpectedResults(awkward_dir)["scrape_annual_observations"].fetchall()
    )


@pytest.mark.parametrize(
    "name", ["freshness_report", "freshness_history", "statements_as_of"]
)
def test_payload_columns_are_not_shuffled(cluster_like, awkward_dir, name):
    result = QUERIES[name](cluster_like, awkward_dir)
    shuffled = {
        column for columns in get_shuffled_columns(result) for column in columns
    }
    assert shuffled and not shuffled & {"html", "body", "value"}
    assert not re.search("Cartesian|Broadcast", get_physical_plan(result))


def test_latest_responses_are_selected_without_bodies_and_fetched_by_id(
    cluster_like, awkward_dir
):
    responses = API_RESPONSES.read(cluster_like, awkward_dir)
    store = versions.to_store_schema(STORED_DOCUMENTS.read(cluster_like, awkward_dir))
    ticker_list = TICKER_LIST.read(cluster_like, awkward_dir)

    latest_versions = versions.get_latest_versions(responses, ticker_list, store)
    assert "body" not in get_physical_plan(latest_versions)
    # Responses are partially aggregated before the first shuffle, so a hot ticker emits one row per task.
    assert not any(
        "response_id" in columns for columns in get_shuffled_columns(latest_versions)
    )

    fetch_plan = get_physical_plan(
        versions.get_latest_responses(responses, ticker_list, store)
    )
    assert re.findall(r"hashpartitioning\((\w+)", fetch_plan) == ["response_id"]
    assert set(re.findall(r"Sort \[(\w+)", fetch_plan)) <= {"response_id"}


def test_document_lookup_returns_same_rows_above_broadcast_threshold(
    cluster_like, awkward_dir, monkeypatch
):
    monkeypatch.setattr(skew, "_MAX_BROADCAST_ROWS", 0)
    result = QUERIES["lookup_documents"](cluster_like, awkward_dir)
    assert to_multiset(result) == to_multiset(
        ExpectedResults(awkward_dir)["lookup_documents"].fetchall()
    )


def test_observations_are_pruned_and_partially_aggregated_before_single_shuffle(
    spark, awkward_dir
):
    result = QUERIES["latest_published_period"](spark, awkward_dir)
    assert "ReadSchema: struct<ticker:string,date_label:string>" in get_physical_plan(
        result
    )
    assert (
        "partial_max" in get_physical_plan(result)
        and len(get_shuffled_columns(result)) == 1
    )


def test_page_lookup_prunes_html_column(spark, awkward_dir):
    assert "html" not in get_physical_plan(
        QUERIES["lookup_ticker_pages"](spark, awkward_dir)
    )


def test_http_status_filter_is_pushed_down(spark, awkward_dir):
    plan = get_physical_plan(QUERIES["page_table_cells"](spark, awkward_dir))
    assert re.search(r"PushedFilters: \[[^]]*\(http_status,200\)", plan)
