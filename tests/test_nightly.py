"""Tests for the nightly pipeline and document store: cold starts, recovery and idempotency."""

import pytest

from quarterhouse.jobs import nightly, scrape, statements, store
from quarterhouse.layout import QUARTERLY_INCOME, STATEMENTS
from quarterhouse.operators.statements import summarize_columns, summarize_tickers
from quarterhouse.operators.versions import get_latest_files
from quarterhouse.plans.catalog import QUERIES
from quarterhouse.plans.documents import catch_up_missed_nights
from quarterhouse.plans.work_list import latest_held_period
from quarterhouse.sources.inputs import (
    API_RESPONSES,
    DOCUMENT_FILES,
    OBSERVATIONS,
    STORED_DOCUMENTS,
    TICKER_PAGES,
)
from quarterhouse.sources.warehouse import Warehouse
from tests.helpers import (
    ExpectedResults,
    Stopped,
    parse_timestamp,
    to_multiset,
    make_document,
    make_df,
    make_html_table,
    collect_rows,
    make_stored_documents_df,
)

NOW = parse_timestamp("2024-02-01 23:30")
OLD = make_document(["2023-09"])
NEW = make_document(["2023-12"])


def make_api_responses_df(spark, *api_calls):
    rows = [
        (n, ticker, NOW, status, body)
        for n, (ticker, status, body) in enumerate(api_calls)
    ]
    return make_df(spark, API_RESPONSES, rows)


def assert_matches_full_rebuild(warehouse):
    def summarize(tables):
        return to_multiset(summarize_tickers(tables)), to_multiset(
            summarize_columns(tables).filter("filled > 0")
        )

    loaded = {statement: warehouse.read(statement.table) for statement in STATEMENTS}
    rebuilt = statements.build_tables(warehouse, store.refresh_staging(warehouse))
    assert summarize(loaded) == summarize(rebuilt)


def inject_failure_before_commit(patch, table):
    """Fail the job after the table's files are written but before they are committed."""
    original_commit = Warehouse._commit

    def failing_commit(self, name, state):
        if name == table:
            raise Stopped
        return original_commit(self, name, state)

    patch.setattr(Warehouse, "_commit", failing_commit)


@pytest.mark.parametrize("incremental", [False, True], ids=["rebuild", "incremental"])
def test_pipeline_recovers_from_failure_at_each_stage(
    spark, warehouse, monkeypatch, incremental
):
    page_html = make_html_table() + make_html_table(["", "Dec23"], ["Shares", 1])
    html_by_ticker = dict.fromkeys(
        ["CURRENT", "STALE", "NEW", "UNANSWERED"], page_html
    ) | {"BROKEN": "<p>"}
    pages = [
        (n, f"page/{ticker}", NOW, 200, html_by_ticker[ticker])
        for n, ticker in enumerate(html_by_ticker)
    ]
    ticker_list = make_df(
        spark,
        "line_no bigint, ticker string",
        enumerate([*html_by_ticker, "UNCRAWLED"]),
    )
    api_calls = [("CURRENT", 200, OLD), ("STALE", 200, NEW), ("NEW", 200, NEW)]
    api_calls += [("UNANSWERED", 503, NEW)]
    store.seed_store(
        warehouse,
        make_stored_documents_df(spark, {"CURRENT": NEW, "STALE": OLD, "BROKEN": OLD}),
    )
    if incremental:
        statements.sync_tables_with_store(warehouse)

    def run_pipeline():
        fetches = make_df(spark, TICKER_PAGES, pages)
        responses = make_api_responses_df(spark, *api_calls)
        options = {"url_template": "page/%s", "incremental": incremental}
        tables = nightly.run_nightly_pipeline(
            warehouse, ticker_list, fetches, [], responses, **options
        )
        return sorted(collect_rows(tables[QUARTERLY_INCOME])), to_multiset(
            store.read_store(warehouse)
        )

    for table in (nightly.WORK_LIST, store.STORE, STATEMENTS[-1].table):
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            inject_failure_before_commit(patch, table)
            run_pipeline()
        assert store.read_store(warehouse).count() >= 3
    income, documents = run_pipeline()

    expected_periods = {
        "BROKEN": "2023-09",
        "CURRENT": "2023-12",
        "NEW": "2023-12",
        "STALE": "2023-12",
    }
    assert income == [(ticker, label, 0) for ticker, label in expected_periods.items()]
    assert sorted(collect_rows(warehouse.read(STATEMENTS[-1].table))) == income
    work_list = warehouse.read(nightly.WORK_LIST).select("ticker")
    assert to_multiset(work_list) == to_multiset(zip(["STALE", "NEW", "UNANSWERED"]))
    assert spark.table(warehouse.catalog_name(scrape.LATEST_OBSERVATIONS)).count() == 4
    assert collect_rows(warehouse.read(store.FAILED_FETCHES), "ticker") == [
        ("UNANSWERED",)
    ]
    assert sorted(collect_rows(warehouse.read(scrape.REJECTS), "ticker", "reason")) == [
        ("BROKEN", "no_table"),
        ("UNCRAWLED", "never_fetched"),
    ]
    staging = spark.table(warehouse.catalog_name(store.STAGING))
    assert staging.filter("value IS NOT NULL").count() == 4
    assert run_pipeline() == (income, documents)
    assert collect_rows(warehouse.read(nightly.WORK_LIST), "ticker") == [
        ("UNANSWERED",)
    ]


def test_cold_start_work_list_includes_all_observed_tickers(spark, warehouse):
    observations = [
        ("A", "Dec23", "1", NOW),
        ("B", None, None, NOW),
        (None, "Dec23", "1", NOW),
    ]
    work_list = nightly.write_work_list(
        warehouse, make_df(spark, OBSERVATIONS, observations)
    )
    assert sorted(collect_rows(work_list, "ticker")) == [("A",), ("B",)]


def test_merge_is_last_write_wins_and_idempotent(spark, warehouse):
    stored_rows = [
        ("TIED", NOW, "stored"),
        ("NEWER", parse_timestamp("2024-03-01"), "stored"),
    ]
    store.seed_store(warehouse, make_df(spark, STORED_DOCUMENTS, stored_rows))
    responses = make_api_responses_df(
        spark,
        ("TIED", 200, "a"),
        ("TIED", 200, None),
        ("TIED", None, "c"),
        ("NEWER", 200, "d"),
    )
    for _ in range(2):
        merged = store.merge_answers(warehouse, responses.union(responses))
        assert sorted(collect_rows(merged, "ticker", "response_id", "body")) == [
            ("NEWER", None, "stored"),
            ("TIED", 1, None),
        ]


def test_loaded_files_are_persisted_to_store_for_rebuilds(spark, warehouse):
    store.seed_store(
        warehouse,
        make_stored_documents_df(spark, {"A": OLD, "B": OLD}, fetched="2024-03-01"),
    )
    files = make_df(spark, DOCUMENT_FILES, [("documents/A.json", NOW, NEW)])
    statements.load_files(warehouse, get_latest_files(files))
    assert dict(collect_rows(store.read_store(warehouse), "ticker", "body")) == {
        "A": NEW,
        "B": OLD,
    }


def test_stream_first_loads_documents_stored_by_other_jobs(spark, warehouse, data_root):
    data_dir = str(data_root / "sf0.001")
    for name in (
        "tickers_needing_load",
        "fetch_and_land_documents",
        "stream_statement_load",
    ):
        result = QUERIES[name](spark, data_dir, warehouse)
    assert to_multiset(result) == to_multiset(
        ExpectedResults(data_dir)["stream_statement_load"].fetchall()
    )
    assert_matches_full_rebuild(warehouse)


def test_incremental_load_without_store_matches_full_rebuild(
    spark, warehouse, data_root
):
    QUERIES["incremental_statement_load"](spark, str(data_root / "sf0.001"), warehouse)
    assert_matches_full_rebuild(warehouse)


def test_late_observations_are_replayed_or_reported(spark, warehouse):
    def make_observations_df(*observations):
        rows = [
            (ticker, label, "1", parse_timestamp(f"2024-02-{day} 23:30"))
            for ticker, label, day in observations
        ]
        return make_df(spark, OBSERVATIONS, rows)

    store.seed_store(warehouse, make_stored_documents_df(spark, {"A": OLD, "B": OLD}))
    responses = make_api_responses_df(spark, ("A", 200, NEW), ("B", 200, NEW))
    on_time = [("A", "Sep23", "02"), ("A", "Dec23", "09")]
    store.backfill(warehouse, make_observations_df(*on_time), responses)
    late = [("A", "Dec23", "05"), ("B", "Dec23", "05")]
    log = store.backfill(warehouse, make_observations_df(*on_time, *late), responses)

    assert sorted(collect_rows(log.selectExpr("ticker", "day(night)"))) == [
        ("A", 9),
        ("B", 5),
    ]
    assert set(collect_rows(store.read_store(warehouse), "body")) == {(NEW,)}
    reported = warehouse.read(store.LATE_OBSERVATIONS)
    assert collect_rows(reported.selectExpr("ticker", "day(night)")) == [("A", 5)]


def test_queries_read_warehouse_store_when_it_exists(spark, warehouse, awkward_dir):
    assert latest_held_period(spark, awkward_dir, warehouse).count() > 1
    store.merge_answers(warehouse, make_api_responses_df(spark, ("A", 200, NEW)))
    assert collect_rows(
        latest_held_period(spark, awkward_dir, warehouse), "ticker"
    ) == [("A",)]


def test_validated_merge_keeps_valid_documents_and_quarantines_invalid_responses(
    spark, warehouse
):
    store.seed_store(
        warehouse,
        make_stored_documents_df(
            spark, {"GOOD": OLD, "BAD": "{}"}, fetched="2024-03-01"
        ),
    )
    responses = make_api_responses_df(
        spark, ("GOOD", 200, "{"), ("BAD", 200, OLD), ("BAD", 200, "{}")
    )
    for _ in range(2):
        merged = store.merge_valid_responses(warehouse, responses)
        assert sorted(collect_rows(merged, "ticker", "body")) == [
            ("BAD", OLD),
            ("GOOD", OLD),
        ]
        rejected = collect_rows(
            warehouse.read(store.REJECTED_RESPONSES), "body", "reason"
        )
        assert sorted(rejected) == [("{", "invalid_json"), ("{}", "no_quarters")]


def test_backfill_resumed_after_failure_matches_single_run(
    spark, warehouse, awkward_dir, monkeypatch
):
    store.seed_store(warehouse, STORED_DOCUMENTS.read(spark, awkward_dir))
    january_observations = OBSERVATIONS.read(spark, awkward_dir).filter(
        "load_date < '2024-02-01 23:00'"
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        inject_failure_before_commit(patch, store.STORE)
        store.backfill(
            warehouse, january_observations, API_RESPONSES.read(spark, awkward_dir)
        )

    log = catch_up_missed_nights(spark, awkward_dir, warehouse)

    expected = ExpectedResults(awkward_dir)["catch_up_missed_nights"].fetchall()
    assert to_multiset(log) == to_multiset(expected)
    last_loaded = {row[1]: row[4] for row in sorted(expected) if row[4] is not None}
    loaded = store.read_store(warehouse).filter("response_id IS NOT NULL")
    assert dict(collect_rows(loaded, "ticker", "response_id")) == last_loaded
