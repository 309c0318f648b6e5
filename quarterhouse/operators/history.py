"""Point-in-time views of stored documents, as of the start of each night and each month end.

The number of versions per ticker is unbounded, so they are reduced to one per night or month
before any window function is applied.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quarterhouse.functions.periods import month_start, nightly_run_date
from quarterhouse.operators import versions
from quarterhouse.operators.documents import get_latest_figures, with_latest_quarter
from quarterhouse.operators.freshness import is_due
from quarterhouse.operators.observations import get_published_by_night
from quarterhouse.operators.versions import VERSION_ORDER


def statements_as_of(stored: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each ticker's latest known quarter as of the end of each month with an API call."""
    next_month_start = F.add_months(month_start("fetched_at"), 1)
    # The set holds one date per calendar month, regardless of the number of API calls.
    month_ends = responses.select(F.collect_set(next_month_start)).scalar()
    latest_figures = get_latest_figures(
        versions.union_versions(stored, responses), ["revenue", "net_income"]
    )
    monthly = versions.newest(
        latest_figures.withColumn("since", next_month_start), key=["ticker", "since"]
    )
    return (
        monthly.withColumn("until", F.lead("since").over(_ticker_window("since")))
        .withColumn("month_ends", month_ends)
        .withColumn("as_of", F.explode("month_ends"))
        .filter("as_of >= since AND (until IS NULL OR as_of < until)")
        .selectExpr(
            "as_of",
            "ticker",
            "fetched_at AS version_at",
            "period",
            "preliminary",
            "revenue",
            "net_income",
        )
    )


def freshness_history(
    observations: DataFrame, stored: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return each ticker's version at the start of each scraped night and whether a load was due."""
    nights = _join_version_as_of(
        get_published_by_night(observations),
        versions.union_versions(stored, responses),
        known_from=F.date_add(nightly_run_date("fetched_at"), 1),
    )
    return nights.selectExpr(
        "ticker",
        "night",
        "published",
        "version.fetched_at AS version_at",
        "version.held",
    ).withColumn("load_due", is_due(F.col("published"), F.col("held")))


def replay_nights(
    published_by_night: DataFrame, stored: DataFrame, responses: DataFrame
) -> DataFrame:
    """Replay each scraped night's run in order, returning one row per night and due ticker.

    Whether a ticker is due depends on its own earlier loads, never on another ticker. All nights
    can therefore be processed in a single pass, as a fold over each ticker's nights. The length
    of the fold is bounded by the number of calendar days, not by the ticker's row count.
    """
    nights = _join_version_as_of(
        published_by_night,
        versions.get_successful_responses(responses),
        known_from=nightly_run_date("fetched_at"),
    )
    timelines = nights.groupBy("ticker").agg(
        F.expr("sort_array(collect_list(struct(night, published, version))) AS nights")
    )
    initial_versions = with_latest_quarter(versions.to_store_schema(stored)).select(
        "ticker", _version_struct().alias("start")
    )

    def append_next_version(acc: Column, night: Column) -> Column:
        current = F.element_at(acc, -1)
        candidate = night["version"]
        is_not_older = F.coalesce(
            candidate["fetched_at"] >= current["fetched_at"], F.isnotnull(candidate)
        )
        should_load = is_due(night["published"], current["held"]) & is_not_older
        return F.concat(acc, F.array(F.when(should_load, candidate).otherwise(current)))

    return (
        timelines.join(initial_versions, "ticker", "left")
        .withColumn(
            "before", F.aggregate("nights", F.array("start"), append_next_version)
        )
        .withColumn("after", F.expr("slice(before, 2, size(nights))"))
        .selectExpr(
            "ticker",
            "inline(slice(arrays_zip(nights, before, after), 1, size(nights)))",
        )
        .filter(is_due(F.col("nights.published"), F.col("before.held")))
        .selectExpr(
            "nights.night",
            "ticker",
            "before.held AS held_before",
            "after.held AS held_after",
            "after.response_id",
        )
    )


def split_new_and_missed_nights(
    published_by_night: DataFrame, log: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the nights after each ticker's last log entry, and earlier ones due but not logged."""
    log_entries = log.select(
        "ticker", "night", F.struct("night", "held_before").alias("logged")
    )
    latest_first_window = Window.partitionBy("ticker").orderBy(F.desc("night"))
    unlogged = (
        published_by_night.withColumn("scraped", F.lit(True))
        .join(log_entries, ["ticker", "night"], "full")
        .withColumn("next", F.min("logged").over(latest_first_window))
        .filter("scraped AND logged IS NULL")
    )
    was_due = is_due(F.col("published"), F.col("next.held_before"))
    missed = unlogged.filter(F.isnotnull("next") & was_due)
    return (
        unlogged.filter("next IS NULL").select(published_by_night.columns),
        missed.selectExpr(*published_by_night.columns, "next.held_before AS held"),
    )


def _version_struct() -> Column:
    return F.struct(*VERSION_ORDER, "held")


def _ticker_window(order_column: str) -> WindowSpec:
    return Window.partitionBy("ticker").orderBy(order_column)


def _join_version_as_of(
    nights: DataFrame, documents: DataFrame, known_from: Column
) -> DataFrame:
    """As-of join each ticker and night to the latest ``version`` known by that night."""
    nightly_versions = (
        with_latest_quarter(documents)
        .groupBy("ticker", known_from.alias("night"))
        .agg(F.max(_version_struct()).alias("version"))
    )
    return (
        nights.withColumn("scraped", F.lit(True))
        .unionByName(nightly_versions, allowMissingColumns=True)
        .withColumn("version", F.max("version").over(_ticker_window("night")))
        .filter("scraped")
        .drop("scraped")
    )
