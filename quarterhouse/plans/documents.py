"""Ingest API responses and maintain the document store."""

from pyspark.sql import DataFrame, SparkSession

from quarterhouse.jobs import staging, store
from quarterhouse.jobs.clean_up import copy_retained_objects
from quarterhouse.jobs.nightly import write_work_list
from quarterhouse.operators import versions
from quarterhouse.plans.reading import read_observations
from quarterhouse.sources.inputs import (
    API_RESPONSES,
    DOCUMENT_FILES,
    OBSERVATION_FILES,
    OBSERVATIONS,
    STORED_DOCUMENTS,
    TICKER_LIST,
)
from quarterhouse.sources.warehouse import Warehouse


def stage_document_files(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Land JSON files, stage them by the ticker in the file name, and quarantine invalid files."""
    warehouse = warehouse or Warehouse.scratch(spark)
    staged_df = staging.stage_documents(
        warehouse, DOCUMENT_FILES.read_for_parsing(spark, data_dir)
    )
    return staged_df.select(
        "file_path",
        "ticker",
        "body_bytes",
        "state",
        "annual_labels",
        "quarterly_labels",
    )


def fetch_and_land_documents(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the latest response for each work-list ticker, leaving other tickers unchanged."""
    warehouse = warehouse or Warehouse.scratch(spark)
    stored_df = STORED_DOCUMENTS.read(spark, data_dir)
    store.seed_store(warehouse, stored_df)
    work_list_df = write_work_list(
        warehouse, read_observations(spark, data_dir, warehouse)
    )
    landed_df = store.fetch_listed(
        warehouse, work_list_df, API_RESPONSES.read(spark, data_dir)
    )
    return versions.classify_store_changes(stored_df, landed_df)


def upsert_raw_documents(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert all successful responses into the store (last write wins), ignoring the work list."""
    warehouse = warehouse or Warehouse.scratch(spark)
    stored_df = STORED_DOCUMENTS.read(spark, data_dir)
    store.seed_store(warehouse, stored_df)
    merged_df = store.merge_answers(warehouse, API_RESPONSES.read(spark, data_dir))
    return versions.classify_store_changes(stored_df, merged_df)


def guarded_document_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert responses without overwriting stored statements with error pages or malformed JSON."""
    warehouse = warehouse or Warehouse.scratch(spark)
    store.seed_store(warehouse, STORED_DOCUMENTS.read(spark, data_dir))
    merged_df = store.merge_valid_responses(
        warehouse, API_RESPONSES.read_for_parsing(spark, data_dir)
    )
    return versions.get_store_lineage(
        merged_df, warehouse.read(store.REJECTED_RESPONSES)
    )


def catch_up_missed_nights(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Backfill missed nightly runs in order after an outage, and log what each run loaded."""
    warehouse = warehouse or Warehouse.scratch(spark)
    store.seed_store(warehouse, STORED_DOCUMENTS.read(spark, data_dir))
    return store.backfill(
        warehouse,
        OBSERVATIONS.read(spark, data_dir),
        API_RESPONSES.read(spark, data_dir),
    )


def clean_up_store(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Copy the documents and landed files that are still needed, and list the rest."""
    return copy_retained_objects(
        warehouse or Warehouse.scratch(spark),
        STORED_DOCUMENTS.read(spark, data_dir),
        OBSERVATION_FILES.read(spark, data_dir),
        DOCUMENT_FILES.read(spark, data_dir),
        TICKER_LIST.read(spark, data_dir),
    )
