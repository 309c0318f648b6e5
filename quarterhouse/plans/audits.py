"""Data quality checks to run on the documents before the tables are used downstream."""

from pyspark.sql import DataFrame, SparkSession

from quarterhouse.jobs.statements import validate_load
from quarterhouse.operators import audits, profiles, reconciliation
from quarterhouse.plans.reading import read_documents
from quarterhouse.sources.inputs import API_RESPONSES, OBSERVATIONS
from quarterhouse.sources.warehouse import Warehouse


def strict_load_check(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write every label, flag and value that strict column types would reject.

    If ``strict`` is set, fail when any violation is found.
    """
    documents = read_documents(spark, data_dir, warehouse)
    return validate_load(warehouse or Warehouse.scratch(spark), documents, strict)


def series_alignment_audit(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Find series shorter or longer than their label array, which flattening pads or truncates."""
    return audits.misaligned_series(read_documents(spark, data_dir, warehouse))


def metric_fill_profile(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Profile each statement column's range and numeric, placeholder, other text and null counts."""
    return profiles.profile_completeness(read_documents(spark, data_dir, warehouse))


def metric_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by listing the metric keys the API added or dropped each month."""
    return audits.detect_key_drift(API_RESPONSES.read_for_parsing(spark, data_dir))


def document_path_census(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Profile every JSON path in the store at any depth, including content that no table loads."""
    return audits.profile_json_paths(read_documents(spark, data_dir, warehouse))


def annual_quarterly_reconciliation(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reconcile annual revenue, income and cash flow against the sums of their four quarters."""
    return reconciliation.annual_against_quarters(
        read_documents(spark, data_dir, warehouse)
    )


def balance_sheet_check(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Find balance sheets whose assets differ from liabilities plus equity."""
    return reconciliation.unbalanced_sheets(read_documents(spark, data_dir, warehouse))


def shares_reconciliation(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reconcile scraped and stored share counts to reveal share splits that require a reload."""
    return reconciliation.reconcile_share_counts(
        OBSERVATIONS.read(spark, data_dir), read_documents(spark, data_dir, warehouse)
    )


def share_splits(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Find tickers whose shares split after their document was stored, with the split factor."""
    return reconciliation.share_splits(
        shares_reconciliation(spark, data_dir, warehouse)
    )


def missing_quarters(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Find gaps in each ticker's history that comparing only the latest periods would miss."""
    return reconciliation.missing_quarters(read_documents(spark, data_dir, warehouse))
