"""Document store containing one raw API response per ticker.

Merges are idempotent and write only changed documents. Each write gets a *revision* number.
Documents record the revision that wrote them, and statement tables record the revision they
reflect, so incremental loads can read exactly the documents that changed since.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterhouse.concurrency import run_concurrently
from quarterhouse.functions.document_parts import DOCUMENT_COLUMN
from quarterhouse.functions.variants import exact_parse_sql
from quarterhouse.operators import versions
from quarterhouse.operators.documents import parse_documents
from quarterhouse.operators.history import replay_nights, split_new_and_missed_nights
from quarterhouse.operators.observations import get_published_by_night
from quarterhouse.sources.scratch import scratch_table
from quarterhouse.sources.warehouse import Warehouse

STORE = "document_store"
STAGING = "document_staging"
FAILED_FETCHES = "failed_fetches"
REJECTED_RESPONSES = "refused_answers"
BACKFILL_LOG = "catch_up_log"
LATE_OBSERVATIONS = "late_sightings"


def read_store(warehouse: Warehouse, after_revision: int | None = None) -> DataFrame:
    """Read all documents, or those written after a revision. A missing store reads as empty."""
    documents = warehouse.read(STORE, empty_as=f"{versions.STORE_SCHEMA}, revision int")
    if after_revision is not None:
        documents = documents.filter(F.col("revision") > after_revision)
    return documents.select(*versions.STORE_COLUMNS)


def get_store_revision(warehouse: Warehouse) -> int:
    """Return the current revision: the number of writes since the store was seeded."""
    return warehouse.last_batch(STORE) or 0


def seed_store(warehouse: Warehouse, documents: DataFrame) -> None:
    """Initialize the store from the given documents. An existing store is left unchanged."""
    warehouse.read_or_create(
        STORE, versions.to_store_schema(documents).withColumn("revision", F.lit(0))
    )


def put_documents(warehouse: Warehouse, documents: DataFrame) -> DataFrame:
    """Upsert documents (one per ticker) and return the updated store."""
    next_revision = get_store_revision(warehouse) + 1
    rows = documents.select(
        *versions.STORE_COLUMNS, F.lit(next_revision).alias("revision")
    )
    return warehouse.upsert(STORE, rows, key=["ticker"], batch_id=next_revision).drop(
        "revision"
    )


def merge_answers(
    warehouse: Warehouse, responses: DataFrame, tickers: DataFrame | None = None
) -> DataFrame:
    """Merge successful responses using last-write-wins, optionally limited to ``tickers``."""
    latest_responses = versions.get_latest_responses(
        responses, tickers, read_store(warehouse)
    )
    return put_documents(warehouse, latest_responses)


def fetch_listed(
    warehouse: Warehouse, work_list: DataFrame, responses: DataFrame
) -> DataFrame:
    """Merge a work list's responses. Tickers without a successful one go to ``failed_fetches``."""
    fetched_tickers = (
        versions.get_successful_responses(responses).select("ticker").distinct()
    )
    updated_store, _ = run_concurrently(
        warehouse.spark,
        partial(merge_answers, warehouse, responses, work_list),
        partial(
            warehouse.replace,
            FAILED_FETCHES,
            work_list.join(fetched_tickers, "ticker", "left_anti"),
        ),
    )
    return updated_store


def merge_valid_responses(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Merge responses that contain statements and write the rest to ``refused_answers``."""
    with scratch_table(versions.validate_responses(responses)) as validated_responses:
        upsert_candidates = versions.select_upsert_candidates(
            validated_responses.filter("reason IS NULL"), read_store(warehouse)
        )
        rejected_responses = validated_responses.filter("reason IS NOT NULL")
        updated_store, _ = run_concurrently(
            warehouse.spark,
            partial(put_documents, warehouse, upsert_candidates),
            partial(
                warehouse.upsert,
                REJECTED_RESPONSES,
                rejected_responses,
                key=["response_id"],
            ),
        )
    return updated_store


def refresh_staging(warehouse: Warehouse) -> DataFrame:
    """Publish and return ``document_staging``: the store with each body parsed into ``value``.

    This is a view because reparsing the text is cheaper than writing and reading parsed values.
    """
    columns = f"* EXCEPT (body), {exact_parse_sql('body')} AS {DOCUMENT_COLUMN}"
    warehouse.publish([STORE])
    warehouse.create_view(
        STAGING, f"SELECT {columns} FROM {warehouse.catalog_name(STORE)}"
    )
    return parse_documents(read_store(warehouse))


def backfill(
    warehouse: Warehouse, observations: DataFrame, responses: DataFrame
) -> DataFrame:
    """Replay nightly scrapes in order and return ``catch_up_log``, which records what each loaded.

    The log acts as a write-ahead log for the store. A restart first applies the logged changes,
    then resumes after each ticker's last logged run date. Late-arriving observations that miss
    this cutoff and would have triggered a fetch are written to ``late_sightings``.
    """
    published_periods = get_published_by_night(observations)
    if warehouse.exists(BACKFILL_LOG):
        backfill_log = warehouse.read(BACKFILL_LOG)
        _apply_backfill_log(warehouse, backfill_log, responses)
        published_periods, late_observations = split_new_and_missed_nights(
            published_periods, backfill_log
        )
        warehouse.replace(LATE_OBSERVATIONS, late_observations)
    new_entries = replay_nights(published_periods, read_store(warehouse), responses)
    backfill_log = warehouse.append(BACKFILL_LOG, new_entries)
    _apply_backfill_log(warehouse, backfill_log, responses)
    return backfill_log


def _apply_backfill_log(
    warehouse: Warehouse, backfill_log: DataFrame, responses: DataFrame
) -> None:
    logged_responses = responses.join(backfill_log, "response_id", "left_semi")
    latest_versions = versions.get_latest_versions(
        logged_responses, store=read_store(warehouse)
    )
    put_documents(warehouse, versions.with_bodies(latest_versions, responses))
