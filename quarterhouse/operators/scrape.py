"""Build observations and rejected lines from the watch list and the crawl log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterhouse import settings
from quarterhouse.functions.addresses import build_page_url
from quarterhouse.layout import QUARTERLY
from quarterhouse.operators.pages import SUCCEEDED, RepairRule, with_recent_pairs
from quarterhouse.operators.skew import filter_by_keys, with_rank, salted_lookup
from quarterhouse.sources.scratch import checkpoint


def assign_chunks(
    lines: DataFrame, workers: int = settings.SCRAPER_WORKERS
) -> DataFrame:
    """Split the watch list into contiguous chunks, reserving one worker for the remainder."""
    if workers < 2:
        raise ValueError("chunking needs at least two workers")
    chunk_size = f"greatest(group_size DIV {workers - 1}, 1)"
    return with_rank(lines.select("line_no", "ticker"), ["line_no"]).selectExpr(
        "line_no",
        "ticker",
        "place - 1 AS list_pos",
        f"(place - 1) DIV {chunk_size} AS chunk",
    )


def with_page_url(
    lines: DataFrame, url_template: str = settings.PAGE_URL_TEMPLATE
) -> DataFrame:
    """Drop lines without a ticker and add each ticker's page ``url``."""
    return lines.filter("ticker != ''").withColumn(
        "url", build_page_url("ticker", url_template)
    )


def select_latest_pages(
    lines: DataFrame, fetches: DataFrame, url_template: str = settings.PAGE_URL_TEMPLATE
) -> DataFrame:
    """Return attempt and failure counts and the latest successful fetch per line with a ticker.

    The crawl log is aggregated to one row per URL before it is joined to the watch list.
    """
    successful_fetch = F.when(F.expr(SUCCEEDED), F.struct("fetched_at", "fetch_id"))
    url_stats = fetches.groupBy("url").agg(
        F.count("*").alias("attempts"),
        F.count_if(~F.expr(SUCCEEDED)).alias("failures"),
        F.max(successful_fetch).alias("picked"),
    )
    lines_with_url = with_page_url(lines.select("line_no", "ticker"), url_template)
    return salted_lookup(
        lines_with_url, url_stats, "url", spread_by="line_no"
    ).selectExpr(
        "line_no",
        "ticker",
        "url",
        "coalesce(attempts, 0) AS attempts",
        "coalesce(failures, 0) AS failures",
        "picked.fetch_id",
        "picked.fetched_at",
    )


def scrape_lines(
    lines: DataFrame,
    pages: DataFrame,
    rules: Sequence[RepairRule],
    url_template: str = settings.PAGE_URL_TEMPLATE,
    frequency: str = QUARTERLY,
    periods: int = settings.RECENT_PERIODS,
) -> DataFrame:
    """Return every watch list line with its recent ``pairs`` or a rejection ``reason``.

    Only the latest successful fetch is used. If that page is malformed, there is no fallback to
    an older one, which would report a stale period as current. The fetch is selected without
    reading any HTML, and other pages are filtered out during the scan, before parsing.
    """
    latest_fetches = checkpoint(select_latest_pages(lines, pages, url_template))
    page_html = pages.filter(SUCCEEDED).select("fetch_id", "html")
    candidate_pages = filter_by_keys(
        page_html, latest_fetches, ["fetch_id"], or_a_few_more=True
    )
    parsed = with_recent_pairs(
        candidate_pages, rules, frequency, periods
    ).dropDuplicates(["fetch_id"])
    scraped = salted_lookup(
        latest_fetches, parsed, "fetch_id", spread_by="line_no"
    ).selectExpr(
        "line_no",
        "ticker",
        "fetch_id",
        "fetched_at",
        "pairs",
        """CASE WHEN attempts = 0 THEN 'never_fetched'
                WHEN fetch_id IS NULL THEN 'fetch_failed'
                ELSE fault END AS reason""",
    )
    blank_lines = lines.filter("ticker IS NULL OR ticker = ''")
    return scraped.unionByName(
        blank_lines.selectExpr("line_no", "ticker", "'no_ticker' AS reason"),
        allowMissingColumns=True,
    )


def extract_observations(scraped: DataFrame) -> DataFrame:
    """Explode scraped lines into one row per pair. ``recency`` is 1 for a page's rightmost pair."""
    return scraped.selectExpr(
        "*", "posexplode(reverse(pairs)) AS (pos, pair)"
    ).selectExpr(
        "line_no", "pos + 1 AS recency", "ticker", "pair.*", "fetched_at AS load_date"
    )


def extract_rejects(scraped: DataFrame) -> DataFrame:
    """Return the scraped lines that produced no observations."""
    return scraped.filter("reason IS NOT NULL").select(
        "line_no", "ticker", "reason", "fetch_id"
    )
