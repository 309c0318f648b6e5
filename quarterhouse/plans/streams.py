"""Streaming queries.

Each processes the available files and stops, or keeps running if ``every`` sets a trigger interval.
"""

from pyspark.sql import DataFrame, SparkSession

from quarterhouse.jobs import store
from quarterhouse.layout import QUARTERLY_INCOME
from quarterhouse.operators.freshness import get_latest_document_periods
from quarterhouse.operators.pages import collect_rules
from quarterhouse.operators.statements import select_metrics
from quarterhouse.plans.reading import read_documents
from quarterhouse.sources.inputs import (
    API_RESPONSES,
    OBSERVATIONS,
    REPAIR_RULES,
    STORED_DOCUMENTS,
    TICKER_LIST,
    TICKER_PAGES,
)
from quarterhouse.sources.warehouse import Warehouse
from quarterhouse.streaming import call_monitors, loading, scraper_monitors


def stream_statement_load(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream API responses into the store and the twelve tables, and return quarterly income."""
    warehouse = warehouse or Warehouse.scratch(spark)
    store.seed_store(warehouse, STORED_DOCUMENTS.read_for_parsing(spark, data_dir))
    responses_df = API_RESPONSES.stream(spark, data_dir)
    loading.start_statement_load(
        warehouse, responses_df, every=every
    ).awaitTermination()
    metrics = {
        "revenue": "Revenue",
        "net_income": "Net Income",
        "tax_expense": "Tax Expense",
    }
    return select_metrics(warehouse.read(QUARTERLY_INCOME.table), metrics)


def stream_work_list(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the work list from streaming observations, tracking when each ticker became due."""
    warehouse = warehouse or Warehouse.scratch(spark)
    stored_periods_df = get_latest_document_periods(
        read_documents(spark, data_dir, warehouse)
    )
    observations_df = OBSERVATIONS.stream(spark, data_dir)
    loading.start_work_list(
        warehouse, observations_df, stored_periods_df, every=every
    ).awaitTermination()
    return warehouse.read(loading.DUE_TICKERS)


def stream_page_observations(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Parse crawled pages as they arrive and keep the latest share count for each quarter."""
    warehouse = warehouse or Warehouse.scratch(spark)
    loading.start_page_observations(
        warehouse,
        TICKER_PAGES.stream(spark, data_dir),
        TICKER_LIST.read(spark, data_dir),
        collect_rules(REPAIR_RULES.read(spark, data_dir)),
        every=every,
    ).awaitTermination()
    return warehouse.read(loading.PAGE_OBSERVATIONS)


def stream_scrape_progress(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count incoming, duplicate and invalid observations per hour."""
    warehouse = warehouse or Warehouse.scratch(spark)
    observations_df = OBSERVATIONS.stream(spark, data_dir)
    scraper_monitors.start_scrape_progress(
        warehouse, observations_df, every=every
    ).awaitTermination()
    return warehouse.read(scraper_monitors.SCRAPE_PROGRESS)


def stream_fetch_attempts(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize incoming fetches into visits and flag those that failed after all retries."""
    warehouse = warehouse or Warehouse.scratch(spark)
    pages_df = TICKER_PAGES.stream(spark, data_dir)
    scraper_monitors.start_fetch_visits(
        warehouse, pages_df, every=every
    ).awaitTermination()
    return warehouse.read(scraper_monitors.FETCH_VISITS)


def stream_quota_meter(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count API calls as they arrive and report each day's running total against the quota."""
    warehouse = warehouse or Warehouse.scratch(spark)
    responses_df = API_RESPONSES.stream(spark, data_dir)
    call_monitors.start_quota_meter(
        warehouse, responses_df, every=every
    ).awaitTermination()
    return warehouse.read(call_monitors.QUOTA_METER)


def stream_call_confirmation(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join API responses to same-night observations to confirm they include the scraped period."""
    warehouse = warehouse or Warehouse.scratch(spark)
    call_monitors.start_call_confirmation(
        warehouse,
        API_RESPONSES.stream(spark, data_dir),
        OBSERVATIONS.stream(spark, data_dir),
        every=every,
    ).awaitTermination()
    return warehouse.read(call_monitors.CALL_CONFIRMATIONS)
