"""Request scheduling and usage tracking for the monthly API call allowance."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterhouse import settings
from quarterhouse.functions.addresses import build_api_url, build_object_key
from quarterhouse.functions.periods import (
    month_start,
    calendar_months_between,
    nightly_run_date,
)
from quarterhouse.operators.documents import with_latest_quarter
from quarterhouse.operators.skew import (
    broadcast_if_small,
    with_rank,
    with_preceding_max,
)
from quarterhouse.operators.versions import VERSION_ORDER

_MAX_DAYS_PER_MONTH = 31


def build_request_plan(
    work_list: DataFrame,
    stored: DataFrame,
    url_template: str = settings.API_URL_TEMPLATE,
    folder: str = settings.DOCUMENT_FOLDER,
) -> DataFrame:
    """Return the request URL and destination object key for each ticker on the work list."""
    return work_list.join(
        stored.selectExpr("ticker", "true AS stored"), "ticker", "left"
    ).select(
        "ticker",
        build_api_url("ticker", url_template).alias("request_url"),
        build_object_key("ticker", folder).alias("object_key"),
        F.isnotnull("stored").alias("replaces"),
    )


def select_most_urgent(
    work_list: DataFrame, budget: int = settings.MONTHLY_ALLOWANCE
) -> DataFrame:
    """Return the top ``budget`` tickers: those with no stored period first, then the most stale."""
    top_tickers = (
        _with_months_behind(work_list).orderBy(*_priority_order()).limit(budget)
    )
    priority = F.row_number().over(Window.orderBy(*_priority_order())).cast("bigint")
    return top_tickers.select(
        "ticker", priority.alias("priority"), "published", "held", "months_behind"
    )


def next_night(observations: DataFrame) -> Column:
    """Return the nightly run date following that of the latest scrape."""
    return observations.select(
        F.date_add(nightly_run_date(F.max("load_date")), 1)
    ).scalar()


def schedule_backlog(
    work_list: DataFrame,
    start_date: Column,
    allowance: int = settings.MONTHLY_ALLOWANCE,
) -> DataFrame:
    """Assign each ticker to a nightly run, spreading the allowance evenly over each month."""
    if allowance < _MAX_DAYS_PER_MONTH:
        raise ValueError("the allowance must cover at least one call a night")
    queue = with_rank(
        _with_months_behind(work_list).select("ticker", "months_behind"),
        _priority_order(),
    )
    # A month covers at most ``allowance`` ranks, so it spans at most two buckets of that size.
    # Using the bucket as the join key avoids a cross join of tickers and months.
    buckets = F.expr(
        f"explode(sequence(first_place DIV {allowance}, last_place DIV {allowance}))"
    )
    months = _build_monthly_capacity(queue, start_date, allowance).withColumn(
        "block", buckets
    )
    return (
        queue.withColumn("block", F.expr(f"place DIV {allowance}"))
        .join(broadcast_if_small(months), "block")
        .filter("place BETWEEN first_place AND last_place")
        .selectExpr(
            "ticker",
            "place AS priority",
            "date_add(first_night, int((place - first_place) DIV nightly)) AS call_night",
        )
    )


def compute_monthly_usage(
    responses: DataFrame, allowance: int = settings.MONTHLY_ALLOWANCE
) -> DataFrame:
    """Count calls per calendar month, including failures, and find when the allowance ran out."""
    calls = (
        responses.select("response_id", "ticker", "fetched_at", "http_status")
        .distinct()
        .withColumn("call_month", month_start("fetched_at"))
    )
    return (
        with_rank(calls, VERSION_ORDER, key=["call_month"])
        .groupBy("call_month")
        .agg(
            F.expr("count(*) AS calls"),
            F.expr("count_if(NOT http_status <=> 200) AS failed_calls"),
            F.expr("count(DISTINCT ticker) AS tickers"),
            F.expr(f"{allowance} - count(*) AS calls_left"),
            F.expr(f"max(if(place = {allowance}, fetched_at, NULL)) AS exhausted_at"),
        )
    )


def with_month_to_date(
    daily_calls: DataFrame, allowance: int = settings.MONTHLY_ALLOWANCE
) -> DataFrame:
    """Add each month's running total to a table of ``calls`` per ``call_day``."""
    total = F.sum("calls").over(
        Window.partitionBy(month_start("call_day")).orderBy("call_day")
    )
    return daily_calls.withColumns(
        {"month_to_date": total, "over_allowance": total > allowance}
    )


def classify_calls(responses: DataFrame, stored: DataFrame) -> DataFrame:
    """Classify each call by comparing its response with the ticker's earlier versions.

    Bodies are reduced to their latest quarter and a SHA-256 digest before any shuffle.
    """
    calls = responses.selectExpr(
        "ticker",
        *VERSION_ORDER,
        "http_status <=> 200 AS succeeded",
        "if(http_status = 200, body, NULL) AS body",
    )
    versions = calls.unionByName(
        stored.select("ticker", "fetched_at", "body"), allowMissingColumns=True
    )
    digests = (
        with_latest_quarter(versions, "latest_period")
        .withColumn("digest", F.unhex(F.sha2("body", 256)))
        .drop("body", "valid")
        .distinct()
    )
    history = with_preceding_max(
        digests,
        "ticker",
        VERSION_ORDER,
        known_period="latest_period",
        predecessor=F.when(
            F.isnotnull("latest_period"), F.struct(*VERSION_ORDER, "digest")
        ),
    )
    outcome_sql = """
        CASE WHEN NOT succeeded THEN 'failed'
             WHEN latest_period IS NULL THEN 'unusable'
             WHEN predecessor IS NULL THEN 'first'
             WHEN latest_period > known_period THEN 'new_period'
             WHEN digest = predecessor.digest THEN 'identical'
             ELSE 'changed' END AS outcome
    """
    return history.filter("response_id IS NOT NULL").selectExpr(
        "response_id", "ticker", "latest_period", outcome_sql
    )


def _with_months_behind(work_list: DataFrame) -> DataFrame:
    return work_list.withColumn(
        "months_behind", calendar_months_between("published", "held")
    )


def _priority_order() -> list[Column]:
    """Return the work list sort order. ``months_behind`` is null iff no period is stored."""
    return [F.desc_nulls_first("months_behind"), F.asc("ticker")]


def _build_monthly_capacity(
    queue: DataFrame, start_date: Column, allowance: int
) -> DataFrame:
    """Generate enough months to drain the queue, each with its nightly quota and rank range."""
    min_capacity = min(
        allowance // days * days for days in range(28, _MAX_DAYS_PER_MONTH + 1)
    )
    return (
        queue.groupBy()
        .count()
        .withColumn("start", start_date)
        .selectExpr(
            "start", f"explode(sequence(0, int(count DIV {min_capacity}) + 1)) AS later"
        )
        .selectExpr(
            "greatest(start, add_months(trunc(start, 'month'), later)) AS first_night"
        )
        .selectExpr(
            "first_night", f"{allowance} DIV day(last_day(first_night)) AS nightly"
        )
        .selectExpr(
            "*", "nightly * (datediff(last_day(first_night), first_night) + 1) AS calls"
        )
        .selectExpr("*", "sum(calls) OVER (ORDER BY first_night) AS last_place")
        .selectExpr("*", "last_place - calls + 1 AS first_place")
    )
