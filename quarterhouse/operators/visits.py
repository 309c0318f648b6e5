"""Sessionize the fetches of each URL into visits separated by an inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterhouse import settings

_VISIT_AGGREGATES = (
    "min(started_at) AS started_at",
    "max(ended_at) AS ended_at",
    "sum(attempts) AS attempts",
    "any(succeeded) AS succeeded",
)


def preaggregate_visits(
    fetches: DataFrame, gap: int = settings.VISIT_GAP_SECONDS
) -> DataFrame:
    """Aggregate each URL's fetches into tumbling windows of ``gap`` seconds.

    Fetches in the same window always belong to the same visit. The time range then bounds the
    rows per URL regardless of fetch volume, so a window function can process them in one task.
    """
    time_bucket_sql = f"timestampdiff(SECOND, timestamp_ntz'0001-01-01', fetched_at) DIV {gap} AS slot"
    bucketed = fetches.selectExpr(
        "url",
        time_bucket_sql,
        "fetched_at AS started_at",
        "fetched_at AS ended_at",
        "1 AS attempts",
        "http_status <=> 200 AS succeeded",
    )
    return (
        bucketed.groupBy("url", "slot")
        .agg(*map(F.expr, _VISIT_AGGREGATES))
        .drop("slot")
    )


def join_visits(
    pieces: DataFrame,
    gap: int = settings.VISIT_GAP_SECONDS,
    max_attempts: int = settings.MAX_FETCH_ATTEMPTS,
) -> DataFrame:
    """Merge partial or complete visits that overlap or are at most ``gap`` seconds apart."""
    url_window = Window.partitionBy("url").orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        url_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_visit = F.expr(f"started_at > reached + INTERVAL {gap} SECONDS")
    return (
        pieces.withColumn("reached", max_previous_end)
        .withColumn("visit", F.count_if(is_new_visit).over(url_window))
        .groupBy("url", "visit")
        .agg(*map(F.expr, _VISIT_AGGREGATES))
        .withColumn("gave_up", F.expr(f"attempts >= {max_attempts} AND NOT succeeded"))
        .drop("visit")
    )
