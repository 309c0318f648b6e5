"""Refresh the warehouse from landing folders populated by an external scraper and fetcher."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterhouse.concurrency import run_concurrently
from quarterhouse.jobs import staging, store
from quarterhouse.jobs.nightly import get_latest_loaded_periods, write_work_list
from quarterhouse.jobs.statements import StatementTables, write_tables
from quarterhouse.operators import versions
from quarterhouse.operators.freshness import work_list
from quarterhouse.operators.skew import broadcast_if_small, filter_by_keys
from quarterhouse.sources.warehouse import Warehouse

STILL_DUE = "still_due"


def load_landed_files(
    warehouse: Warehouse,
    observation_folder: str,
    document_folder: str,
    incremental: bool = False,
    keep_newer: bool = False,
    file_times: DataFrame | None = None,
) -> StatementTables:
    """Load the CSV and JSON landing folders and return the twelve statement tables.

    New and changed files are staged, and ``work_list`` is built from the staged observations.
    Each ticker's latest JSON file is then upserted as its document, regardless of its content
    or whether the ticker is on the work list. Tickers that remain stale are written to
    ``still_due``. Rerunning on the same files leaves the store and statement tables unchanged.

    With ``keep_newer``, a file replaces only an older document. With ``incremental``, existing
    tables load only the documents they are missing. ``file_times`` has one ``modified_at`` per
    ``file_path`` and restores modification times lost when the JSON files were copied.
    """
    observations, files = run_concurrently(
        warehouse.spark,
        partial(staging.stage_observations, warehouse, folder=observation_folder),
        partial(staging.stage_documents, warehouse, folder=document_folder),
    )
    write_work_list(warehouse, observations)
    _upsert_files(warehouse, files, keep_newer, file_times)
    tables = write_tables(warehouse, incremental)
    warehouse.replace(
        STILL_DUE, work_list(observations, get_latest_loaded_periods(warehouse))
    )
    return tables


def _upsert_files(
    warehouse: Warehouse,
    files: DataFrame,
    keep_newer: bool,
    file_times: DataFrame | None,
) -> None:
    """Upsert each ticker's latest file into the document store.

    Files are selected by path, timestamp and digest, so only bodies the store lacks are moved.
    """
    digest = F.sha2("body", 256).alias("digest")
    metadata = files.select(
        "file_path", "ticker", F.col("modified_at").alias("fetched_at"), digest
    )
    if file_times is not None:
        with_file_times = metadata.join(
            file_times.select("file_path", "modified_at"), "file_path", "left"
        )
        metadata = with_file_times.withColumn(
            "fetched_at", F.coalesce("modified_at", "fetched_at")
        )
    latest_files = versions.newest(metadata, order=["fetched_at", "file_path"])
    latest_files = latest_files.withColumn("response_id", F.lit(None).cast("bigint"))

    stored = store.read_store(warehouse)
    if keep_newer:
        updates = versions.filter_newer_than_stored(latest_files, stored)
    else:
        stored_versions = filter_by_keys(stored, files, ["ticker"]).select(
            "ticker", "fetched_at", digest
        )
        updates = latest_files.join(
            stored_versions, stored_versions.columns, "left_anti"
        )
    updates = broadcast_if_small(
        updates.select("file_path", "fetched_at", "response_id")
    )
    bodies = filter_by_keys(files, updates, ["file_path"], or_a_few_more=True)
    store.put_documents(warehouse, bodies.join(updates, "file_path"))
