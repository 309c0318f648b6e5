"""Analytics queries over typed financial data, both current and point-in-time."""

from pyspark.sql import DataFrame, SparkSession

from quarterhouse.operators import (
    companies,
    fundamentals,
    history,
    profiles,
    restatements,
)
from quarterhouse.operators.value_history import build_value_history
from quarterhouse.plans.reading import read_documents
from quarterhouse.sources.inputs import API_RESPONSES, STORED_DOCUMENTS, TICKER_LIST
from quarterhouse.sources.warehouse import Warehouse


def quarterly_panel(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write one typed row per ticker and quarter, with the key metrics from all six sections."""
    warehouse = warehouse or Warehouse.scratch(spark)
    panel = fundamentals.quarterly_panel(read_documents(spark, data_dir, warehouse))
    return warehouse.replace("quarterly_panel", panel)


def latest_fundamentals(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the latest known revenue, assets and market value for each watch list ticker."""
    return fundamentals.latest_fundamentals(
        TICKER_LIST.read(spark, data_dir), read_documents(spark, data_dir, warehouse)
    )


def trailing_twelve_months(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute trailing twelve-month revenue, net income and free cash flow for each quarter."""
    return fundamentals.trailing_twelve_months(
        read_documents(spark, data_dir, warehouse)
    )


def year_over_year_growth(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute year-over-year growth for every income statement metric."""
    return fundamentals.year_over_year_growth(
        read_documents(spark, data_dir, warehouse)
    )


def sector_value_screen(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the ten cheapest stocks in each sector by latest price-to-earnings ratio."""
    return fundamentals.sector_value_screen(
        TICKER_LIST.read(spark, data_dir), read_documents(spark, data_dir, warehouse)
    )


def approx_metric_quantiles(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate each quarterly metric's quantiles across tickers, for benchmarks and range checks."""
    return profiles.estimate_metric_quantiles(
        read_documents(spark, data_dir, warehouse)
    )


def same_company_groups(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Group tickers that share one company's statements and could be served by one API call."""
    return companies.group_tickers_by_company(
        read_documents(spark, data_dir, warehouse)
    )


def restated_values(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Find stored values restated by a newer API response, which the work list cannot detect."""
    return restatements.restated_values(
        read_documents(spark, data_dir, warehouse),
        API_RESPONSES.read_for_parsing(spark, data_dir),
    )


def statement_value_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the value history of each quarterly income figure, with validity intervals."""
    warehouse = warehouse or Warehouse.scratch(spark)
    value_history = build_value_history(*_read_versions(spark, data_dir))
    return warehouse.replace("statement_value_history", value_history)


def statements_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest known quarter as of every month end, for backtesting."""
    return history.statements_as_of(*_read_versions(spark, data_dir))


def _read_versions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        STORED_DOCUMENTS.read_for_parsing(spark, data_dir),
        API_RESPONSES.read_for_parsing(spark, data_dir),
    )
