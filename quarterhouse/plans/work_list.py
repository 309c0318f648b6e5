"""Identify stale tickers and allocate the API quota to refresh them."""

from pyspark.sql import DataFrame, SparkSession

from quarterhouse.jobs.nightly import REQUEST_PLAN, get_latest_loaded_periods
from quarterhouse.jobs.statements import build_missing_tables
from quarterhouse.layout import QUARTERLY_INCOME
from quarterhouse.operators import allowance, companies, freshness, history
from quarterhouse.plans.reading import (
    read_documents,
    read_observations,
    read_parsed,
    read_work_list,
)
from quarterhouse.settings import API_URL_TEMPLATE, DOCUMENT_FOLDER, MONTHLY_ALLOWANCE
from quarterhouse.sources.inputs import API_RESPONSES, OBSERVATIONS, STORED_DOCUMENTS
from quarterhouse.sources.warehouse import Warehouse


def tickers_needing_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the work list: tickers with no stored quarter, or with a newer one published.

    Stored periods come from the quarterly income statement table, which is built first if missing.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    build_missing_tables(
        warehouse, read_parsed(spark, data_dir, warehouse), [QUARTERLY_INCOME]
    )
    observations_df = read_observations(spark, data_dir, warehouse)
    return freshness.work_list(
        observations_df, get_latest_loaded_periods(warehouse)
    ).select("ticker")


def latest_held_period(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return each ticker's latest period and row count in the quarterly tables."""
    return freshness.get_latest_quarterly_periods(
        read_documents(spark, data_dir, warehouse)
    )


def freshness_report(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compare published and stored periods for every known ticker and report the lag."""
    stored_periods_df = freshness.get_latest_document_periods(
        read_documents(spark, data_dir, warehouse)
    )
    return freshness.freshness_report(
        read_observations(spark, data_dir, warehouse), stored_periods_df
    )


def freshness_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's stored period as of each scrape night, and whether a load was due."""
    return history.freshness_history(
        OBSERVATIONS.read(spark, data_dir),
        STORED_DOCUMENTS.read_for_parsing(spark, data_dir),
        API_RESPONSES.read_for_parsing(spark, data_dir),
    )


def stuck_tickers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return tickers that remain on the work list after being fetched, with the reason."""
    return freshness.stuck_tickers(
        OBSERVATIONS.read(spark, data_dir),
        read_documents(spark, data_dir, warehouse),
        API_RESPONSES.read(spark, data_dir),
    )


def preliminary_reload_list(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return tickers with stored preliminary figures that the work list would never reload."""
    return freshness.find_preliminary_reloads(
        OBSERVATIONS.read(spark, data_dir), read_documents(spark, data_dir, warehouse)
    )


def api_request_plan(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    url_template: str = API_URL_TEMPLATE,
    document_folder: str = DOCUMENT_FOLDER,
) -> DataFrame:
    """Write the request plan: a URL (without the API key) and destination path per ticker."""
    warehouse = warehouse or Warehouse.scratch(spark)
    work_list_df = read_work_list(spark, data_dir, warehouse)
    stored_df = read_documents(spark, data_dir, warehouse)
    plan_df = allowance.build_request_plan(
        work_list_df, stored_df, url_template, document_folder
    )
    return warehouse.replace(REQUEST_PLAN, plan_df)


def budgeted_work_list(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    calls: int = MONTHLY_ALLOWANCE,
) -> DataFrame:
    """Return the highest-priority work-list tickers that fit within one month's API quota."""
    return allowance.select_most_urgent(
        read_work_list(spark, data_dir, warehouse), calls
    )


def backlog_schedule(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    calls: int = MONTHLY_ALLOWANCE,
) -> DataFrame:
    """Schedule the full work list across upcoming nightly runs, within the monthly API quota."""
    first_night = allowance.next_night(OBSERVATIONS.read(spark, data_dir))
    work_list_df = read_work_list(spark, data_dir, warehouse)
    return allowance.schedule_backlog(work_list_df, first_night, calls)


def shared_call_plan(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Plan one API call per company, giving each work-list ticker a call ticker and a fallback."""
    company_groups_df = companies.group_tickers_by_company(
        read_documents(spark, data_dir, warehouse)
    )
    responses_df = API_RESPONSES.read_for_parsing(spark, data_dir)
    return companies.assign_call_tickers(
        read_work_list(spark, data_dir, warehouse), company_groups_df, responses_df
    )


def api_quota_usage(
    spark: SparkSession, data_dir: str, calls: int = MONTHLY_ALLOWANCE
) -> DataFrame:
    """Report monthly API calls against the quota, and when the quota was exhausted."""
    return allowance.compute_monthly_usage(API_RESPONSES.read(spark, data_dir), calls)


def api_call_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each API call by outcome to show how much of the quota is wasted."""
    return allowance.classify_calls(
        API_RESPONSES.read_for_parsing(spark, data_dir),
        STORED_DOCUMENTS.read_for_parsing(spark, data_dir),
    )
