"""Input readers shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession

from quarterhouse.jobs.staging import OBSERVATION_STAGING
from quarterhouse.jobs.store import STORE, read_store
from quarterhouse.operators.documents import parse_documents
from quarterhouse.operators.freshness import get_latest_document_periods, work_list
from quarterhouse.operators.pages import RepairRule, collect_rules
from quarterhouse.sources.inputs import (
    OBSERVATIONS,
    REPAIR_RULES,
    STORED_DOCUMENTS,
    TICKER_PAGES,
)
from quarterhouse.sources.warehouse import Warehouse


def read_crawl(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[RepairRule]]:
    """Read the crawled pages and the HTML repair rules."""
    rules = collect_rules(REPAIR_RULES.read(spark, data_dir))
    return TICKER_PAGES.read_for_parsing(spark, data_dir), rules


def read_documents(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None
) -> DataFrame:
    """Read current documents from the store, falling back to seed data if it does not exist."""
    if warehouse and warehouse.exists(STORE):
        return read_store(warehouse).drop("response_id")
    return STORED_DOCUMENTS.read_for_parsing(spark, data_dir)


def read_parsed(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None
) -> DataFrame:
    """Read current documents with the columns ``ticker``, ``body`` and parsed ``value``."""
    return parse_documents(read_documents(spark, data_dir, warehouse)).drop(
        "fetched_at"
    )


def read_observations(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None
) -> DataFrame:
    """Union historical observations with any staged from files in the warehouse."""
    history_df = OBSERVATIONS.read(spark, data_dir)
    if warehouse and warehouse.exists(OBSERVATION_STAGING):
        return history_df.union(
            warehouse.read(OBSERVATION_STAGING).select(history_df.columns)
        )
    return history_df


def read_work_list(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None
) -> DataFrame:
    """Return the observed tickers whose stored documents are stale or missing."""
    stored_periods_df = get_latest_document_periods(
        read_documents(spark, data_dir, warehouse)
    )
    return work_list(read_observations(spark, data_dir, warehouse), stored_periods_df)
