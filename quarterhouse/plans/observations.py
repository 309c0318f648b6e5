"""Stage scraped observations and analyze their history."""

from pyspark.sql import DataFrame, SparkSession

from quarterhouse.jobs import staging
from quarterhouse.operators import observations
from quarterhouse.sources.csv_files import OBSERVATION_COLUMNS
from quarterhouse.sources.inputs import OBSERVATION_FILES, OBSERVATIONS, TICKER_LIST
from quarterhouse.sources.warehouse import Warehouse


def stage_observation_files(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Land the scraper's CSV files, stage valid records, and quarantine invalid records."""
    warehouse = warehouse or Warehouse.scratch(spark)
    files_df = OBSERVATION_FILES.read_for_parsing(spark, data_dir)
    return staging.stage_observations(warehouse, files_df).select(
        "file_name", *OBSERVATION_COLUMNS
    )


def union_observation_batches(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append each uploaded file to the observation log once, without deduplicating rows."""
    log_df = staging.append_uploads(
        warehouse or Warehouse.scratch(spark),
        OBSERVATIONS.read(spark, data_dir),
        OBSERVATION_FILES.read_for_parsing(spark, data_dir),
    )
    return log_df.drop("file_id")


def merge_observation_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge uploaded files into a history table with one row per ticker and period."""
    return staging.merge_uploads(
        warehouse or Warehouse.scratch(spark),
        OBSERVATIONS.read(spark, data_dir),
        OBSERVATION_FILES.read_for_parsing(spark, data_dir),
    )


def latest_published_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest period observed on each ticker's page."""
    return observations.get_latest_published(OBSERVATIONS.read(spark, data_dir))


def publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each new period was first observed and the lag from the period's end."""
    return observations.publication_lag(OBSERVATIONS.read(spark, data_dir))


def expected_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ticker's next publication date to help prioritize scraping."""
    return observations.expected_publications(OBSERVATIONS.read(spark, data_dir))


def unscraped_tickers(
    spark: SparkSession, data_dir: str, nights: int = 30
) -> DataFrame:
    """Find watch-list tickers with no recent observations, whose updates the work list misses."""
    return observations.unscraped_tickers(
        OBSERVATIONS.read(spark, data_dir), TICKER_LIST.read(spark, data_dir), nights
    )


def approx_ticker_coverage(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write nightly cardinality sketches and estimate distinct tickers per night and 30 nights."""
    warehouse = warehouse or Warehouse.scratch(spark)
    sketches_df = observations.build_nightly_sketches(
        OBSERVATIONS.read(spark, data_dir)
    )
    return observations.estimate_ticker_coverage(
        warehouse.replace("nightly_ticker_sketches", sketches_df)
    )
