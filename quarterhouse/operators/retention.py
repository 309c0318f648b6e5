"""Retention rules for stored documents and landed files. Each rule adds a ``decision`` column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterhouse.functions.addresses import (
    is_document_file,
    is_observation_file,
    ticker_from_file_name,
)
from quarterhouse.functions.periods import nightly_run_date
from quarterhouse.operators.skew import salted_lookup

KEEP = "keep"
_UNLISTED = {"decision": "unlisted"}


def mark_documents(documents: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Mark documents as ``unlisted`` if their ticker has no exact match in the watch list."""
    return documents.join(_get_watched_tickers(watch_list), "ticker", "left").fillna(
        _UNLISTED
    )


def mark_document_files(files: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Mark document files by watch list membership, and files with other names as ``stray``."""
    is_document = is_document_file("file_path")
    document_files = files.filter(is_document).withColumn(
        "ticker", ticker_from_file_name("file_path")
    )
    unrecognized_files = files.filter(~is_document).withColumn(
        "decision", F.lit("stray")
    )
    marked = salted_lookup(
        document_files,
        _get_watched_tickers(watch_list),
        "ticker",
        spread_by="file_path",
    )
    return marked.fillna(_UNLISTED).drop("ticker").unionByName(unrecognized_files)


def mark_observation_files(files: DataFrame) -> DataFrame:
    """Mark files not named like scraper output as ``stray``, and earlier runs' as ``old_run``."""
    is_observation = is_observation_file("file_path")
    decision = (
        F.when(~is_observation, "stray")
        .when(
            nightly_run_date("modified_at") < last_night(files.filter(is_observation)),
            "old_run",
        )
        .otherwise(KEEP)
    )
    return files.withColumn("decision", decision)


def last_night(files: DataFrame) -> Column:
    """Return the nightly run date of the most recently modified file."""
    return files.select(nightly_run_date(F.max("modified_at"))).scalar()


def _get_watched_tickers(watch_list: DataFrame) -> DataFrame:
    return watch_list.select("ticker").distinct().withColumn("decision", F.lit(KEEP))
