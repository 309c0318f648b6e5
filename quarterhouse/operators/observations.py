"""Aggregations over scraped observations.

This is the largest table and can be heavily skewed toward one ticker. Every operator therefore
starts with an aggregation that combines rows map-side, before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterhouse.functions.periods import (
    calendar_months_between,
    nightly_run_date,
    parse_month_label,
)
from quarterhouse.operators.skew import with_preceding_max
from quarterhouse.sources.scratch import checkpoint

HISTORY_KEY = ("ticker", "period")

# 2**14 registers: 8 kB per night, with a standard error below 1%.
_SKETCH_BITS = 14


def with_period(observations: DataFrame) -> DataFrame:
    """Drop rows with a null ticker and parse ``date_label`` into ``period`` (null if invalid)."""
    return observations.filter("ticker IS NOT NULL").withColumn(
        "period", parse_month_label("date_label")
    )


def get_latest_published(observations: DataFrame) -> DataFrame:
    """Return each ticker's latest period by date (as text, ``Sep23`` sorts after ``Dec23``)."""
    return (
        with_period(observations)
        .groupBy("ticker")
        .agg(
            F.expr("max(period) AS published"),
            F.expr("count(*) AS observed_rows"),
            F.expr("count_if(period IS NULL) AS undated_rows"),
        )
    )


def get_published_by_night(observations: DataFrame) -> DataFrame:
    """Return the latest published period per ticker and scraped night."""
    return (
        with_period(observations)
        .groupBy("ticker", nightly_run_date("load_date").alias("night"))
        .agg(F.max("period").alias("published"))
    )


def compact_history(observations: DataFrame) -> DataFrame:
    """Return the first and last seen times and the latest value per ticker and period."""
    # Pages repeat the same text every night. Deduplicating with a hash aggregation first leaves
    # few rows for the sort aggregation that max(struct) requires.
    deduplicated = observations.groupBy(
        "ticker", "date_label", "shares_outstanding"
    ).agg(F.expr("min(load_date) AS first_seen"), F.expr("max(load_date) AS last_seen"))
    return (
        with_period(deduplicated)
        .filter("period IS NOT NULL")
        .groupBy(*HISTORY_KEY)
        .agg(
            F.expr("min(first_seen) AS first_seen"),
            F.expr("max(struct(last_seen, shares_outstanding)) AS last"),
        )
        .select(*HISTORY_KEY, "first_seen", "last.*")
    )


def compute_history_changes(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the rows inserted or updated by upserting one compacted history into another."""

    def pack_into_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.selectExpr(
            *HISTORY_KEY,
            f"struct(first_seen, (last_seen, shares_outstanding) AS last) AS {alias}",
        )

    return (
        pack_into_struct(incoming, "new")
        .join(pack_into_struct(history, "old"), list(HISTORY_KEY), "left")
        .filter("old IS NULL OR new.first_seen < old.first_seen OR new.last > old.last")
        .selectExpr(
            *HISTORY_KEY,
            "least(new.first_seen, old.first_seen) AS first_seen",
            "greatest(new.last, old.last) AS last",
            "if(old IS NULL, 'inserted', 'updated') AS action",
        )
        .select(*HISTORY_KEY, "first_seen", "last.*", "action")
    )


def publication_lag(observations: DataFrame) -> DataFrame:
    """Compute when each new period first appeared on a page and its lag in days from period end.

    A period is new if it is later than every period in the ticker's earlier scrapes. The first
    scrape has no baseline, so none of its periods count as new.
    """
    scrapes = (
        with_period(observations)
        .groupBy("ticker", "load_date")
        .agg(F.collect_set("period").alias("periods"))
        .filter("array_size(periods) > 0")
    )
    with_prior_max = with_preceding_max(
        scrapes,
        "ticker",
        ["load_date"],
        known=F.array_max("periods"),
        last_without="load_date",
    )
    return (
        with_prior_max.withColumn("period", F.explode("periods"))
        .filter("period > known")
        .select(
            "ticker",
            "period",
            F.col("load_date").alias("first_seen"),
            "last_without",
            F.datediff(nightly_run_date("load_date"), F.last_day("period")).alias(
                "lag_days"
            ),
        )
    )


def expected_publications(observations: DataFrame) -> DataFrame:
    """Estimate each ticker's next period, its publication date and whether it is overdue.

    The next period is extrapolated from the interval between the last two. The expected lag is
    the ticker's latest lag, falling back to the mean of all tickers' latest lags.
    """
    # The collected set is bounded because month labels cover only 100 years.
    observed_periods = (
        with_period(observations)
        .groupBy("ticker")
        .agg(
            F.expr("sort_array(collect_set(period), false) AS periods"),
            nightly_run_date(F.max("load_date")).alias("last_scraped"),
        )
        .filter("size(periods) > 0")
        .withColumn("published", F.get("periods", 0))
    )
    latest_lag = F.expr("max_by(lag_days, period) AS lag")
    lags = checkpoint(publication_lag(observations).groupBy("ticker").agg(latest_lag))
    interval_months = F.coalesce(
        calendar_months_between("published", F.get("periods", 1)), F.lit(3)
    )
    expected_lag_days = F.coalesce(
        "lag", lags.selectExpr("int(floor(avg(lag)))").scalar()
    )
    return (
        observed_periods.join(lags, "ticker", "left")
        .withColumn("next_period", F.add_months("published", interval_months))
        .withColumn(
            "expected_on", F.date_add(F.last_day("next_period"), expected_lag_days)
        )
        .withColumn("overdue", F.expr("(last_scraped > expected_on) IS TRUE"))
        .select("ticker", "published", "next_period", "expected_on", "overdue")
    )


def unscraped_tickers(
    observations: DataFrame, watch_list: DataFrame, nights: int = 30
) -> DataFrame:
    """Find watched tickers with no period scraped in the last ``nights`` nights, or ever.

    The work list cannot detect that these tickers are behind, so their statements silently go stale.
    """
    last_valid_night = nightly_run_date(
        F.expr("max(load_date) FILTER (WHERE period IS NOT NULL)")
    )
    last_seen = (
        with_period(observations)
        .groupBy("ticker")
        .agg(last_valid_night.alias("last_night"))
    )
    latest_night = observations.select(nightly_run_date(F.max("load_date"))).scalar()
    return (
        watch_list.filter("ticker != ''")
        .select("ticker")
        .distinct()
        .join(last_seen, "ticker", "left")
        .withColumn("nights_since", F.datediff(latest_night, "last_night"))
        .filter(f"nights_since IS NULL OR nights_since >= {nights}")
    )


def build_nightly_sketches(observations: DataFrame) -> DataFrame:
    """Return each night's row count and a mergeable HyperLogLog sketch of its tickers."""
    # Hash the ticker because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("ticker"), _SKETCH_BITS)
    return (
        observations.filter("ticker IS NOT NULL")
        .groupBy(nightly_run_date("load_date").alias("night"))
        .agg(F.count("*").alias("observed_rows"), sketch.alias("sketch"))
    )


def estimate_ticker_coverage(sketches: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate distinct ticker counts per night and over a trailing window of ``window_days``."""
    current_night_filter = "FILTER (WHERE age = 0)"
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(F.date_add("night", "age").alias("night"))
        .agg(
            F.expr(f"sum(observed_rows) {current_night_filter} AS observed_rows"),
            F.expr(
                f"hll_sketch_estimate(hll_union_agg(sketch) {current_night_filter}) AS tickers"
            ),
            F.expr(
                f"hll_sketch_estimate(hll_union_agg(sketch)) AS tickers_{window_days}"
            ),
        )
        .filter("observed_rows IS NOT NULL")
    )
