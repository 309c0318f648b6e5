"""Streams must converge to the batch result regardless of arrival order or interruptions."""

import random
import threading

import pytest
from pyspark.errors import StreamingQueryException

from quarterhouse.jobs import store
from quarterhouse.plans.catalog import QUERIES
from quarterhouse.sources import inputs
from quarterhouse.sources.inputs import API_RESPONSES, OBSERVATIONS, TICKER_PAGES
from quarterhouse.sources.warehouse import Warehouse
from quarterhouse.streaming import call_monitors, loading, scraper_monitors
from tests.helpers import (
    ExpectedResults,
    Stopped,
    add_input_file,
    parse_timestamp,
    to_multiset,
    make_df,
    month,
    read_rows,
    collect_rows,
)

# Maps each stream to its streaming sources and the table whose commit triggers a simulated failure.
STREAMS = {
    "stream_statement_load": ([API_RESPONSES], "annuals_balance_sheet"),
    "stream_work_list": ([OBSERVATIONS], loading.DUE_TICKERS),
    "stream_page_observations": ([TICKER_PAGES], loading.PAGE_QUARANTINE),
    "stream_scrape_progress": ([OBSERVATIONS], scraper_monitors.RECEIVED_ROWS),
    "stream_fetch_attempts": ([TICKER_PAGES], scraper_monitors.FETCH_VISITS),
    "stream_quota_meter": ([API_RESPONSES], call_monitors.QUOTA_METER),
    "stream_call_confirmation": (
        [API_RESPONSES, OBSERVATIONS],
        call_monitors.CALL_CONFIRMATIONS,
    ),
}


@pytest.fixture(scope="module")
def expected(awkward_dir):
    return ExpectedResults(awkward_dir)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_despite_late_rows_and_mid_batch_failure(
    spark, warehouse, awkward_dir, expected, tmp_path, monkeypatch, name
):
    source_tables, fail_after_table = STREAMS[name]
    data_dir, late_rows = str(tmp_path / "data"), {}
    for table in inputs.ALL_TABLES:
        rows = read_rows(awkward_dir, table)
        if table in source_tables:
            random.Random(4).shuffle(rows)
            rows, late_rows[table] = rows[::2], rows[1::2]
        add_input_file(data_dir, table, rows)
    QUERIES[name](spark, data_dir, warehouse)
    for table, rows in late_rows.items():
        add_input_file(data_dir, table, rows)
    original_commit = Warehouse._commit

    def commit_then_fail(self, table, state):
        result = original_commit(self, table, state)
        in_micro_batch = threading.current_thread() is not threading.main_thread()
        if table == fail_after_table and in_micro_batch:
            raise Stopped
        return result

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(Warehouse, "_commit", commit_then_fail)
        QUERIES[name](spark, data_dir, warehouse)

    assert to_multiset(QUERIES[name](spark, data_dir, warehouse)) == to_multiset(
        expected[name].fetchall()
    )
    if name == "stream_statement_load":
        latest_responses = [
            (row[0], row[2]) for row in expected["upsert_raw_documents"].fetchall()
        ]
        assert to_multiset(
            store.read_store(warehouse).select("ticker", "response_id")
        ) == to_multiset(latest_responses)
    if name == "stream_page_observations":
        assert set(to_multiset(warehouse.read(loading.PAGE_QUARANTINE)).values()) == {1}


def test_late_fetch_merges_two_visits_in_running_stream(spark, warehouse, tmp_path):
    def add_fetches(*timestamps):
        add_input_file(
            tmp_path,
            TICKER_PAGES,
            [
                (0, "u", parse_timestamp(timestamp), None, None)
                for timestamp in timestamps
            ],
        )

    add_fetches(*["2024-01-01 00:00"] * 5, *["2024-01-01 00:10"] * 4)
    pages_stream = TICKER_PAGES.stream(spark, str(tmp_path))
    query = scraper_monitors.start_fetch_visits(
        warehouse, pages_stream, every="1 second"
    )
    try:
        query.processAllAvailable()
        assert warehouse.read(scraper_monitors.FETCH_VISITS).count() == 2
        add_fetches("2024-01-01 00:05")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(warehouse.read(scraper_monitors.FETCH_VISITS)) == [
        (
            "u",
            parse_timestamp("2024-01-01 00:00"),
            parse_timestamp("2024-01-01 00:10"),
            10,
            False,
            True,
        )
    ]


def test_loaded_ticker_is_removed_from_work_list(spark, warehouse, tmp_path):
    add_input_file(
        tmp_path,
        OBSERVATIONS,
        [(ticker, "Dec23", "1", parse_timestamp("2024-02-01")) for ticker in "AB"],
    )
    for stored_period, due_tickers in [("2023-09", "AB"), ("2023-12", "B")]:
        stored_periods_df = make_df(
            spark, "ticker string, held date", [("A", month(stored_period))]
        )
        observations_stream = OBSERVATIONS.stream(spark, str(tmp_path))
        loading.start_work_list(
            warehouse, observations_stream, stored_periods_df
        ).awaitTermination()
        assert to_multiset(
            warehouse.read(loading.DUE_TICKERS).select("ticker")
        ) == to_multiset(zip(due_tickers))


def test_late_call_updates_subsequent_month_to_date_totals(spark, warehouse, tmp_path):
    for call_dates in [{1: "01-05", 2: "01-09", 3: "02-01"}, {2: "01-09", 4: "01-02"}]:
        rows = [
            (response_id, "A", parse_timestamp(f"2024-{day}"), None, None)
            for response_id, day in call_dates.items()
        ]
        add_input_file(tmp_path, API_RESPONSES, rows)
    file_per_batch_stream = API_RESPONSES.stream(
        spark, str(tmp_path), max_bytes_per_batch=1
    )
    query = call_monitors.start_quota_meter(
        warehouse, file_per_batch_stream, allowance=2
    )
    query.awaitTermination()
    assert not query.lastProgress.stateOperators
    daily_usage = sorted(collect_rows(warehouse.read(call_monitors.QUOTA_METER)))
    assert [row[2:] for row in daily_usage] == [
        (1, False),
        (2, False),
        (3, True),
        (1, False),
    ]
