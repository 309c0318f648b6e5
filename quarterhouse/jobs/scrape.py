"""Scrape job: extract observations from crawled pages for a ticker list and write them as CSV."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterhouse import settings
from quarterhouse.concurrency import run_concurrently
from quarterhouse.functions.periods import nightly_run_date
from quarterhouse.operators.pages import RepairRule
from quarterhouse.operators.retention import last_night
from quarterhouse.operators.scrape import (
    extract_observations,
    extract_rejects,
    scrape_lines,
)
from quarterhouse.operators.skew import salted_lookup
from quarterhouse.sources.csv_files import (
    OBSERVATION_COLUMNS,
    ObservationFolder,
    bad_records,
    good_records,
    parse_observation_files,
    read_ticker_csv,
)
from quarterhouse.sources.scratch import checkpoint
from quarterhouse.sources.warehouse import Warehouse

LATEST_OBSERVATIONS = "latest_observations"
REJECTS = "scrape_rejects"


def scrape(
    warehouse: Warehouse,
    pages: DataFrame,
    rules: Sequence[RepairRule],
    output_folder: str,
    ticker_file: str,
    metric: str = settings.SCRAPED_METRIC,
    url_template: str = settings.PAGE_URL_TEMPLATE,
) -> DataFrame:
    """Scrape the tickers in a CSV file and return the observations read back from the output.

    Files are written to a new subfolder of ``output_folder``, replacing the previous run's.
    The ``latest_observations`` table contains only the current run. Input lines that produce no
    observations are written to ``scrape_rejects``.
    """
    watch_list = read_ticker_csv(warehouse.spark, ticker_file)
    return scrape_watch_list(
        warehouse, watch_list, pages, rules, output_folder, metric, url_template
    )


def scrape_watch_list(
    warehouse: Warehouse,
    watch_list: DataFrame,
    pages: DataFrame,
    rules: Sequence[RepairRule],
    output_folder: str,
    metric: str = settings.SCRAPED_METRIC,
    url_template: str = settings.PAGE_URL_TEMPLATE,
) -> DataFrame:
    """Scrape a watch list provided as a DataFrame. See ``scrape`` for the outputs."""
    scrape_results = checkpoint(scrape_lines(watch_list, pages, rules, url_template))
    return _write_run(
        warehouse,
        extract_observations(scrape_results),
        scrape_results,
        output_folder,
        metric,
    )


def resume_scrape(
    warehouse: Warehouse,
    existing_files: DataFrame,
    watch_list: DataFrame,
    pages: DataFrame,
    rules: Sequence[RepairRule],
    output_folder: str,
    metric: str = settings.SCRAPED_METRIC,
    url_template: str = settings.PAGE_URL_TEMPLATE,
) -> DataFrame:
    """Resume a scrape from its partial output. Each row's ``origin`` is ``saved`` or ``scraped``.

    A file with any malformed record may be truncated, so all of its rows are discarded and its
    tickers are scraped again. Tickers whose rows are from an earlier run date are also rescraped.
    """
    records = checkpoint(
        parse_observation_files(existing_files.select("file_path", "body"))
    )
    saved_observations = (
        good_records(records)
        .join(bad_records(records), "file_path", "left_anti")
        .filter(
            F.isnotnull("ticker")
            & (nightly_run_date("load_date") == last_night(existing_files))
        )
        .selectExpr(*OBSERVATION_COLUMNS, "'saved' AS origin")
    )
    completed_tickers = saved_observations.select("ticker").distinct()
    pending_lines = checkpoint(
        salted_lookup(
            watch_list, completed_tickers, "ticker", "line_no", how="left_anti"
        )
    )
    scrape_results = checkpoint(scrape_lines(pending_lines, pages, rules, url_template))
    all_observations = saved_observations.union(
        extract_observations(scrape_results).selectExpr(
            *OBSERVATION_COLUMNS, "'scraped' AS origin"
        )
    )
    _write_run(warehouse, all_observations, scrape_results, output_folder, metric)
    return all_observations


def _write_run(
    warehouse: Warehouse,
    observations: DataFrame,
    scrape_results: DataFrame,
    folder: str,
    metric: str,
) -> DataFrame:
    written_observations, *_ = run_concurrently(
        warehouse.spark,
        partial(
            ObservationFolder(warehouse.spark, folder).replace, observations, metric
        ),
        partial(
            warehouse.replace,
            LATEST_OBSERVATIONS,
            observations.select(*OBSERVATION_COLUMNS),
        ),
        partial(warehouse.replace, REJECTS, extract_rejects(scrape_results)),
    )
    return written_observations
