"""Detect restatements by comparing a stored document's periods with a newer API response."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterhouse.functions import document_parts as parts
from quarterhouse.functions.evaluation import with_computed
from quarterhouse.functions.numbers import to_amount
from quarterhouse.layout import FREQUENCIES
from quarterhouse.operators import versions
from quarterhouse.operators.documents import extract_frequency_parts, parse_documents
from quarterhouse.operators.versions import VERSION_ORDER


def with_newer_response(stored: DataFrame, responses: DataFrame) -> DataFrame:
    """Return stored documents with their latest valid response as ``answer``, if it is not older."""
    parsed = parse_documents(
        versions.get_successful_responses(responses), read_figures=False
    )
    valid_responses = parsed.filter(F.isnotnull(parts.DOCUMENT_COLUMN)).drop(
        parts.DOCUMENT_COLUMN
    )
    latest_responses = versions.newest(valid_responses).select(
        "ticker", F.struct(*VERSION_ORDER, "body").alias("answer")
    )
    return stored.join(latest_responses, "ticker").filter(
        "answer.fetched_at >= fetched_at"
    )


def align_versions(
    version_pairs: DataFrame,
    frequencies: Sequence[str] = FREQUENCIES,
    **extractors: Callable[[str], Column]
) -> DataFrame:
    """Apply ``extractors`` per frequency to a document (``old``) and its response (``new``).

    ``shared_rows`` holds each common period's index in both, so cells are matched without a join.
    """
    frequency_parts = extract_frequency_parts(
        frequencies, dated=parts.dated_rows, **extractors
    )
    with_old_parts = with_computed(
        parse_documents(version_pairs), old=frequency_parts
    ).selectExpr("ticker", "old", "fetched_at AS stored_at", "answer.*")
    aligned = with_computed(
        parse_documents(with_old_parts), new=frequency_parts
    ).selectExpr("ticker", "stored_at", *VERSION_ORDER, "inline(arrays_zip(old, new))")
    shared_rows_sql = """
        transform(array_intersect(map_keys(old.dated), map_keys(new.dated)), period ->
            struct(period, old.dated[period] AS old_idx, new.dated[period] AS new_idx))
    """
    return with_computed(aligned, shared_rows=F.expr(shared_rows_sql))


def restated_values(stored: DataFrame, responses: DataFrame) -> DataFrame:
    """Find stored amounts that differ from those in the ticker's latest valid response."""
    changed = with_newer_response(stored, responses).filter("body != answer.body")
    metrics = (
        align_versions(changed, flags=parts.flags, sections=parts.sections)
        .selectExpr("*", "explode(old.sections) AS (section, metrics)")
        .selectExpr("*", "explode(metrics) AS (metric, old_series)")
    )
    return (
        with_computed(metrics, new_series=F.expr("new.sections[section][metric]"))
        .selectExpr("*", "inline(shared_rows)")
        .filter("get(old_series, old_idx) != get(new_series, new_idx)")
        .select(
            "ticker",
            "old.frequency",
            "section",
            "metric",
            "period",
            to_amount(F.get("old_series", "old_idx")).alias("old_amount"),
            to_amount(F.get("new_series", "new_idx")).alias("new_amount"),
            F.get("old.flags", "old_idx").alias("old_preliminary"),
            "response_id",
        )
        .filter("old_amount != new_amount")
    )
