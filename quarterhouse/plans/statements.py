"""Flatten documents into statement tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quarterhouse import layout
from quarterhouse.concurrency import run_concurrently
from quarterhouse.jobs import statements as job
from quarterhouse.jobs import store
from quarterhouse.layout import QUARTERLY_INCOME, Statement
from quarterhouse.operators import documents, statements
from quarterhouse.operators.versions import get_latest_files
from quarterhouse.plans.reading import read_documents, read_parsed
from quarterhouse.sources.inputs import DOCUMENT_FILES, STORED_DOCUMENTS
from quarterhouse.sources.warehouse import Warehouse


def discover_metric_keys(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return each section's metric keys, which become the statement table columns."""
    return statements.discover_metric_keys(read_documents(spark, data_dir, warehouse))


def period_axis(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Pair each document's period labels with its preliminary flags to define the table rows."""
    return documents.period_axis(read_documents(spark, data_dir, warehouse))


def statement_facts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write all statement values to a typed, long-format fact table with a fixed schema."""
    warehouse = warehouse or Warehouse.scratch(spark)
    facts_df = documents.statement_facts(read_documents(spark, data_dir, warehouse))
    return warehouse.replace("statement_facts", facts_df)


def segment_facts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write business segment facts, which the paid API returns but the statement tables omit."""
    warehouse = warehouse or Warehouse.scratch(spark)
    facts_df = documents.segment_facts(read_documents(spark, data_dir, warehouse))
    return warehouse.replace("segment_facts", facts_df)


def build_statement_tables(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild all twelve statement tables and summarize each metric column."""
    warehouse = warehouse or Warehouse.scratch(spark)
    parsed_df = read_parsed(spark, data_dir, warehouse)
    tables = job.build_tables(
        warehouse, parsed_df, revision=store.get_store_revision(warehouse)
    )
    return statements.summarize_columns(tables)


def build_with_sampled_schema(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the tables with a schema inferred from one document and count the dropped cells."""
    stored_df = read_documents(spark, data_dir, warehouse)
    return job.build_from_sample(warehouse or Warehouse.scratch(spark), stored_df)


def incremental_statement_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load newly landed files into the twelve tables and return quarterly income, unpivoted."""
    warehouse = warehouse or Warehouse.scratch(spark)
    run_concurrently(
        spark,
        partial(
            job.build_missing_tables, warehouse, read_parsed(spark, data_dir, warehouse)
        ),
        partial(store.seed_store, warehouse, STORED_DOCUMENTS.read(spark, data_dir)),
    )
    batch_df = get_latest_files(DOCUMENT_FILES.read(spark, data_dir))
    tables = job.load_files(warehouse, batch_df)
    return statements.unpivot_metrics(tables[QUARTERLY_INCOME], reloaded=batch_df)


def annuals_balance_sheet(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the annual balance sheet table and return its standard metrics."""
    return _rebuild_statement(
        spark, data_dir, warehouse, Statement(layout.ANNUAL, layout.BALANCE_SHEET)
    )


def annuals_cashflow_statement(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the annual cash flow statement table and return its standard metrics."""
    return _rebuild_statement(
        spark, data_dir, warehouse, Statement(layout.ANNUAL, layout.CASH_FLOW)
    )


def annuals_income_statement(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the annual income statement table and return its standard metrics."""
    return _rebuild_statement(
        spark, data_dir, warehouse, Statement(layout.ANNUAL, layout.INCOME)
    )


def annuals_per_share_data_array(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the annual per-share data table and return its standard metrics."""
    return _rebuild_statement(
        spark, data_dir, warehouse, Statement(layout.ANNUAL, layout.PER_SHARE)
    )


def annuals_valuation_and_quality(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the annual valuation and quality table and return its standard metrics."""
    return _rebuild_statement(
        spark, data_dir, warehouse, Statement(layout.ANNUAL, layout.VALUATION)
    )


def annuals_valuation_ratios(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the annual valuation ratios table and return its standard metrics."""
    return _rebuild_statement(
        spark, data_dir, warehouse, Statement(layout.ANNUAL, layout.RATIOS)
    )


def quarterly_balance_sheet(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the quarterly balance sheet table and return its standard metrics."""
    return _rebuild_statement(
        spark, data_dir, warehouse, Statement(layout.QUARTERLY, layout.BALANCE_SHEET)
    )


def quarterly_cashflow_statement(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the quarterly cash flow statement table and return its standard metrics."""
    return _rebuild_statement(
        spark, data_dir, warehouse, Statement(layout.QUARTERLY, layout.CASH_FLOW)
    )


def quarterly_income_statement(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the quarterly income statement table and return its standard metrics."""
    return _rebuild_statement(
        spark, data_dir, warehouse, Statement(layout.QUARTERLY, layout.INCOME)
    )


def quarterly_per_share_data_array(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the quarterly per-share data table and return its standard metrics."""
    return _rebuild_statement(
        spark, data_dir, warehouse, Statement(layout.QUARTERLY, layout.PER_SHARE)
    )


def quarterly_valuation_and_quality(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the quarterly valuation and quality table and return its standard metrics."""
    return _rebuild_statement(
        spark, data_dir, warehouse, Statement(layout.QUARTERLY, layout.VALUATION)
    )


def quarterly_valuation_ratios(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the quarterly valuation ratios table and return its standard metrics."""
    return _rebuild_statement(
        spark, data_dir, warehouse, Statement(layout.QUARTERLY, layout.RATIOS)
    )


def _rebuild_statement(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    statement: Statement,
) -> DataFrame:
    warehouse = warehouse or Warehouse.scratch(spark)
    parsed_df = read_parsed(spark, data_dir, warehouse)
    tables = job.build_tables(
        warehouse, parsed_df, [statement], revision=store.get_store_revision(warehouse)
    )
    return statements.select_metrics(
        tables[statement], layout.STANDARD_METRICS[statement.section]
    )
