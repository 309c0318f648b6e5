"""Extract reporting periods from crawled pages."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from quarterhouse.jobs import scrape as scrape_job
from quarterhouse.jobs.nightly import OBSERVATION_FOLDER
from quarterhouse.layout import ANNUAL
from quarterhouse.operators import pages, scrape
from quarterhouse.operators.irregular_pages import recover_series
from quarterhouse.plans.reading import read_crawl
from quarterhouse.settings import SCRAPER_WORKERS
from quarterhouse.sources.csv_files import write_ticker_csv
from quarterhouse.sources.inputs import OBSERVATION_FILES, TICKER_LIST, TICKER_PAGES
from quarterhouse.sources.warehouse import Warehouse


def ticker_chunks(
    spark: SparkSession, data_dir: str, workers: int = SCRAPER_WORKERS
) -> DataFrame:
    """Split the watch list into contiguous chunks, one per scraper worker."""
    return scrape.assign_chunks(TICKER_LIST.read(spark, data_dir), workers)


def lookup_ticker_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watch-list ticker's page URL, fetch attempts and the fetch used for scraping."""
    return scrape.select_latest_pages(
        TICKER_LIST.read(spark, data_dir), TICKER_PAGES.read(spark, data_dir)
    )


def repair_page_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the repair rules to each fetched page and return its HTML and replacement count."""
    fetches_df, rules = read_crawl(spark, data_dir)
    successful_df = fetches_df.filter(pages.SUCCEEDED).filter("html IS NOT NULL")
    return pages.repair_html(successful_df, rules).selectExpr(
        "fetch_id", "replacements", "html AS repaired_html"
    )


def page_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text of every table cell in the fetched pages, by table, row and column."""
    return pages.extract_table_cells(pages.extract_tables(*read_crawl(spark, data_dir)))


def page_period_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each fetched page's full annual and quarterly share-count series as typed values."""
    return pages.extract_period_series(
        pages.extract_tables(*read_crawl(spark, data_dir))
    )


def parse_irregular_page_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's series with lenient, browser-style parsing and flag recovered data."""
    return recover_series(*read_crawl(spark, data_dir))


def page_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages per night by table layout and repairs to detect markup drift."""
    return pages.count_layouts_by_night(*read_crawl(spark, data_dir))


def scrape_observations(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Scrape the five most recent quarters of each watch-list ticker into CSV files."""
    warehouse = warehouse or Warehouse.scratch(spark)
    ticker_file = warehouse.folder(f"ticker_files/{uuid.uuid4().hex}")
    write_ticker_csv(TICKER_LIST.read(spark, data_dir), ticker_file)
    output_folder = warehouse.folder(OBSERVATION_FOLDER)
    return scrape_job.scrape(
        warehouse, *read_crawl(spark, data_dir), output_folder, ticker_file
    )


def scrape_annual_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scrape each watch-list ticker's five most recent years, which the nightly run skips."""
    tickers_df = TICKER_LIST.read(spark, data_dir)
    scraped_df = scrape.scrape_lines(
        tickers_df, *read_crawl(spark, data_dir), frequency=ANNUAL
    )
    return scrape.extract_observations(scraped_df)


def scrape_rejects(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the watch-list rows that yield no observations, with their rejection reasons."""
    warehouse = warehouse or Warehouse.scratch(spark)
    scraped_df = scrape.scrape_lines(
        TICKER_LIST.read(spark, data_dir), *read_crawl(spark, data_dir)
    )
    return warehouse.replace(scrape_job.REJECTS, scrape.extract_rejects(scraped_df))


def resume_stopped_scrape(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Resume an interrupted scrape, keeping saved output and scraping the remaining tickers."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return scrape_job.resume_scrape(
        warehouse,
        OBSERVATION_FILES.read_for_parsing(spark, data_dir),
        TICKER_LIST.read(spark, data_dir),
        *read_crawl(spark, data_dir),
        warehouse.folder(OBSERVATION_FOLDER),
    )
