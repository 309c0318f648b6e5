"""Compare versions of each ticker's document and select the one to store.

A ticker's versions are its stored document and its successful API responses, regardless of body.
They are ordered by ``fetched_at``, then ``response_id``. A document with no known source response
has a null ID, so it sorts first among versions with the same timestamp.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterhouse.functions.addresses import is_document_file, ticker_from_file_name
from quarterhouse.operators.documents import with_latest_quarter
from quarterhouse.operators.skew import broadcast_if_small, filter_by_keys

STORE_SCHEMA = (
    "ticker string, fetched_at timestamp_ntz, response_id bigint, body string"
)
STORE_COLUMNS = ("ticker", "fetched_at", "response_id", "body")
VERSION_ORDER = ("fetched_at", "response_id")

_VERSION_SQL = f"struct({', '.join(VERSION_ORDER)})"


def to_store_schema(documents: DataFrame) -> DataFrame:
    """Project documents onto the store schema, adding a null ``response_id`` column if missing."""
    if "response_id" not in documents.columns:
        documents = documents.withColumn("response_id", F.lit(None).cast("bigint"))
    return documents.select(*STORE_COLUMNS)


def get_successful_responses(responses: DataFrame) -> DataFrame:
    """Return the HTTP 200 responses in the store schema, without deduplicating them."""
    return responses.filter("http_status = 200").select(*STORE_COLUMNS)


def union_versions(stored: DataFrame, responses: DataFrame) -> DataFrame:
    """Union the stored documents with the successful responses."""
    return to_store_schema(stored).union(get_successful_responses(responses))


def newest(
    rows: DataFrame,
    key: Sequence[str] = ("ticker",),
    order: Sequence[str] = VERSION_ORDER,
) -> DataFrame:
    """Return the latest row per key. Partial aggregation shuffles only one row per key and task."""
    value_columns = [name for name in rows.columns if name not in key]
    latest_row = F.max_by(F.struct(*value_columns), F.struct(*order))
    return rows.groupBy(*key).agg(latest_row.alias("last")).select(*key, "last.*")


def get_latest_responses(
    responses: DataFrame,
    tickers: DataFrame | None = None,
    store: DataFrame | None = None,
) -> DataFrame:
    """Return the latest successful response for each ticker.

    If given, ``tickers`` restricts the result to those tickers, and ``store`` restricts it to
    responses newer than the stored version.

    Versions are selected first and their bodies are then looked up by ``response_id``. This avoids
    sorting or shuffling bodies by ticker, so a ticker with many responses does not cause skew.
    """
    return with_bodies(get_latest_versions(responses, tickers, store), responses)


def with_bodies(selected_versions: DataFrame, responses: DataFrame) -> DataFrame:
    """Look up the successful responses for the selected versions, dropping duplicate deliveries."""
    response_key = ["response_id", "ticker", "fetched_at"]
    matched = filter_by_keys(
        get_successful_responses(responses), selected_versions, response_key
    )
    return matched.dropDuplicates(response_key).select(*STORE_COLUMNS)


def get_latest_versions(
    responses: DataFrame,
    tickers: DataFrame | None = None,
    store: DataFrame | None = None,
) -> DataFrame:
    """Return the ticker and version of each response that ``get_latest_responses`` selects."""
    max_versions = (
        get_successful_responses(responses)
        .groupBy("ticker")
        .agg(F.expr(f"max({_VERSION_SQL}) AS last"))
    )
    latest = max_versions.select("ticker", "last.*")
    if tickers is not None:
        # Avoid a semi join: Spark would push it below the aggregation, where tickers are skewed.
        latest = latest.join(tickers.select("ticker").distinct(), "ticker")
    return latest if store is None else filter_newer_than_stored(latest, store)


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return the most recently modified document file for each ticker."""
    document_files = files.filter(is_document_file("file_path")).withColumn(
        "ticker", ticker_from_file_name("file_path")
    )
    return newest(document_files, order=["modified_at", "file_path"])


def filter_newer_than_stored(candidates: DataFrame, store: DataFrame) -> DataFrame:
    """Keep the candidates (one per ticker) that have no stored version or are newer than it."""
    return (
        _join_stored(candidates, store)
        .filter(f"held_version IS NULL OR {_VERSION_SQL} > held_version")
        .drop("held_version")
    )


def validate_responses(responses: DataFrame) -> DataFrame:
    """Return each ticker's latest valid response, and every rejected response with its ``reason``.

    A response is valid if its body parses as JSON and contains at least one quarter.
    """
    reason_sql = """
        CASE WHEN body IS NULL THEN 'no_body'
             WHEN NOT valid THEN 'invalid_json'
             WHEN held IS NULL THEN 'no_quarters' END AS reason
    """
    # Deduplicate valid responses per ticker, but give each rejected response its own key.
    dedup_key_sql = "if(held IS NULL, response_id, NULL) AS place"
    validated = with_latest_quarter(get_successful_responses(responses)).selectExpr(
        *STORE_COLUMNS, reason_sql, dedup_key_sql
    )
    return newest(validated, key=["ticker", "place"]).drop("place")


def select_upsert_candidates(valid_responses: DataFrame, store: DataFrame) -> DataFrame:
    """Return the valid responses whose stored document is missing, older or invalid.

    A stored document is parsed only if the response is not newer, which is rare.
    """
    conflicts = (
        _join_stored(valid_responses, store)
        .filter(f"{_VERSION_SQL} <= held_version")
        .select("ticker")
    )
    stored_documents = with_latest_quarter(
        store.join(broadcast_if_small(conflicts), "ticker", "left_semi")
    )
    return valid_responses.join(
        stored_documents.filter("held IS NOT NULL"), "ticker", "left_anti"
    )


def classify_store_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the merge action and body checksum for each document in the store."""
    previous_versions = to_store_schema(before).selectExpr(
        "ticker", f"{_VERSION_SQL} AS earlier"
    )
    with_checksum = after.withColumn("body_sha256", F.sha2("body", 256))
    return with_checksum.join(previous_versions, "ticker", "left").selectExpr(
        "ticker",
        f"""CASE WHEN earlier IS NULL THEN 'inserted'
                 WHEN earlier = {_VERSION_SQL} THEN 'kept'
                 ELSE 'replaced' END AS action""",
        "response_id",
        "fetched_at",
        "body_sha256",
    )


def get_store_lineage(store: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return each ticker's document origin, latest stored quarter and rejected response count."""
    lineage = with_latest_quarter(store).selectExpr(
        "ticker",
        "if(response_id IS NULL, 'stored', 'response') AS origin",
        "response_id",
        "held",
    )
    rejected_counts = rejected.groupBy("ticker").agg(F.count("*").alias("refused"))
    return lineage.join(rejected_counts, "ticker", "full").fillna(
        {"origin": "none", "refused": 0}
    )


def _join_stored(candidates: DataFrame, store: DataFrame) -> DataFrame:
    stored_versions = store.selectExpr("ticker", f"{_VERSION_SQL} AS held_version")
    return candidates.join(stored_versions, "ticker", "left")
