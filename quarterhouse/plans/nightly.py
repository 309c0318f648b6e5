"""Entry points for the end-to-end nightly pipeline."""

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterhouse import settings
from quarterhouse.concurrency import run_concurrently
from quarterhouse.jobs import staging, store
from quarterhouse.jobs.landed import STILL_DUE, load_landed_files
from quarterhouse.jobs.nightly import (
    NIGHT_VIOLATIONS,
    WORK_LIST,
    get_latest_loaded_periods,
    run_nightly_pipeline,
)
from quarterhouse.jobs.statements import StrictLoadError, build_missing_tables
from quarterhouse.layout import ANNUAL, INCOME, QUARTERLY_INCOME, Statement
from quarterhouse.operators.freshness import get_latest_table_periods, is_due
from quarterhouse.operators.observations import get_latest_published
from quarterhouse.operators.statements import summarize_tickers
from quarterhouse.plans.reading import read_crawl, read_parsed
from quarterhouse.sources.csv_files import read_ticker_csv
from quarterhouse.sources.inputs import (
    API_RESPONSES,
    DOCUMENT_FILES,
    OBSERVATION_FILES,
    STORED_DOCUMENTS,
    TICKER_LIST,
)
from quarterhouse.sources.landing import LandingZone
from quarterhouse.sources.warehouse import Warehouse


def nightly_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    incremental: bool = False,
    strict: bool = False,
    metric: str = settings.SCRAPED_METRIC,
    url_template: str = settings.PAGE_URL_TEMPLATE,
    ticker_file: str | None = None,
    api_url_template: str = settings.API_URL_TEMPLATE,
    document_folder: str = settings.DOCUMENT_FOLDER,
) -> DataFrame:
    """Scrape, refresh stale documents, rebuild all tables, and summarize by table and ticker.

    If given, ``ticker_file`` (a CSV file with a header) overrides the ``ticker_list`` table.
    See ``jobs.nightly.run_nightly_pipeline`` for the other options.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    store.seed_store(warehouse, STORED_DOCUMENTS.read_for_parsing(spark, data_dir))
    tables = run_nightly_pipeline(
        warehouse,
        *_read_inputs(spark, data_dir, ticker_file),
        metric=metric,
        url_template=url_template,
        incremental=incremental,
        strict=strict,
        api_url_template=api_url_template,
        document_folder=document_folder,
    )
    summary_df = summarize_tickers(tables)
    lineage_df = store.read_store(warehouse).withColumn(
        "reloaded", F.isnotnull("response_id")
    )
    return summary_df.join(lineage_df, "ticker").select(
        "table_name", "ticker", "reloaded", "row_count", "filled", "latest_period"
    )


def strict_nightly_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    metric: str = settings.SCRAPED_METRIC,
    url_template: str = settings.PAGE_URL_TEMPLATE,
    ticker_file: str | None = None,
    api_url_template: str = settings.API_URL_TEMPLATE,
    document_folder: str = settings.DOCUMENT_FOLDER,
) -> DataFrame:
    """Run the pipeline with strict validation of labels, flags and values, and return violations.

    Returns one row per stage, ticker and problem. Any violation aborts the load and leaves the
    store and all twelve tables unchanged. ``nightly_refresh`` with ``strict`` behaves the same
    way, but raises ``StrictLoadError``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    with suppress(StrictLoadError):
        nightly_refresh(
            spark,
            data_dir,
            warehouse,
            strict=True,
            metric=metric,
            url_template=url_template,
            ticker_file=ticker_file,
            api_url_template=api_url_template,
            document_folder=document_folder,
        )
    return warehouse.read(NIGHT_VIOLATIONS)


def refresh_from_staged_files(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    incremental: bool = False,
) -> DataFrame:
    """Land and stage the CSV and JSON files, then load all statement tables.

    Returns a before/after report for each observed or stored ticker: document source, periods,
    whether a load is due, and populated cell count. To load from arbitrary CSV and JSON folders,
    use ``jobs.landed.load_landed_files``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    csv_zone = LandingZone(warehouse, staging.OBSERVATION_LANDING)
    json_zone = LandingZone(warehouse, staging.DOCUMENT_LANDING)
    parsed_df = read_parsed(spark, data_dir, warehouse)
    run_concurrently(
        spark,
        partial(csv_zone.land, OBSERVATION_FILES.read_for_parsing(spark, data_dir)),
        partial(json_zone.land, DOCUMENT_FILES.read_for_parsing(spark, data_dir)),
        partial(
            store.seed_store,
            warehouse,
            STORED_DOCUMENTS.read_for_parsing(spark, data_dir),
        ),
        # Quarterly income is the only statement table that is read before the load writes it.
        partial(build_missing_tables, warehouse, parsed_df, [QUARTERLY_INCOME]),
    )
    previous_periods_df = get_latest_loaded_periods(warehouse)
    file_times_df = DOCUMENT_FILES.read(spark, data_dir)
    tables = load_landed_files(
        warehouse,
        str(csv_zone.folder),
        str(json_zone.folder),
        incremental,
        file_times=file_times_df,
    )

    def flag_tickers_in(table: str, flag_col: str) -> DataFrame:
        return (
            warehouse.read(table)
            .select("ticker", F.lit(True).alias(flag_col))
            .distinct()
        )

    cell_counts_df = (
        summarize_tickers(tables).groupBy("ticker").agg(F.sum("filled").alias("filled"))
    )
    return (
        get_latest_published(warehouse.read(staging.OBSERVATION_STAGING))
        .join(flag_tickers_in(store.STORE, "in_store"), "ticker", "full")
        .join(
            flag_tickers_in(staging.DOCUMENT_FILE_STAGING, "has_file"), "ticker", "left"
        )
        .join(flag_tickers_in(WORK_LIST, "listed"), "ticker", "left")
        .join(flag_tickers_in(STILL_DUE, "still_listed"), "ticker", "left")
        .join(previous_periods_df.toDF("ticker", "held_before"), "ticker", "left")
        .join(
            get_latest_loaded_periods(warehouse).toDF("ticker", "held_after"),
            "ticker",
            "left",
        )
        .join(cell_counts_df, "ticker", "left")
        .fillna({"listed": False, "still_listed": False, "filled": 0})
        .selectExpr(
            "ticker",
            "CASE WHEN has_file THEN 'file' WHEN in_store THEN 'stored' ELSE 'none' END AS origin",
            "published",
            "held_before",
            "held_after",
            "listed",
            "still_listed",
            "filled",
        )
    )


def first_full_load(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    strict: bool = False,
    metric: str = settings.SCRAPED_METRIC,
    url_template: str = settings.PAGE_URL_TEMPLATE,
    ticker_file: str | None = None,
    api_url_template: str = settings.API_URL_TEMPLATE,
    document_folder: str = settings.DOCUMENT_FOLDER,
) -> DataFrame:
    """Run the initial load into an empty warehouse and report which tickers are still due."""
    warehouse = warehouse or Warehouse.scratch(spark)
    tables = run_nightly_pipeline(
        warehouse,
        *_read_inputs(spark, data_dir, ticker_file),
        metric=metric,
        url_template=url_template,
        strict=strict,
        api_url_template=api_url_template,
        document_folder=document_folder,
    )
    annual_counts_df = tables[Statement(ANNUAL, INCOME)].groupBy("ticker").count()
    return (
        warehouse.read(WORK_LIST)
        .select("ticker", "published")
        .join(store.read_store(warehouse), "ticker", "left")
        .join(annual_counts_df, "ticker", "left")
        .join(get_latest_table_periods(tables[QUARTERLY_INCOME]), "ticker", "left")
        .select(
            "ticker",
            "response_id",
            F.zeroifnull("count").alias("annual_rows"),
            F.zeroifnull("statement_rows").alias("quarterly_rows"),
            "held",
            is_due(F.col("published"), F.col("held")).alias("still_listed"),
        )
    )


def _read_inputs(spark: SparkSession, data_dir: str, ticker_file: str | None) -> tuple:
    """Read the watch list, crawled pages, repair rules and API responses."""
    if ticker_file:
        tickers_df = read_ticker_csv(spark, ticker_file)
    else:
        tickers_df = TICKER_LIST.read(spark, data_dir)
    return tickers_df, *read_crawl(spark, data_dir), API_RESPONSES.read(spark, data_dir)
