"""Streaming versions of the nightly run's three steps: observe, compare and load."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarterhouse import settings
from quarterhouse.functions.periods import parse_month_label
from quarterhouse.jobs import store
from quarterhouse.jobs.statements import sync_tables_with_store
from quarterhouse.operators import versions
from quarterhouse.operators.freshness import is_due
from quarterhouse.operators.observations import with_period
from quarterhouse.operators.pages import SUCCEEDED, RepairRule, with_recent_pairs
from quarterhouse.operators.scrape import with_page_url
from quarterhouse.sources.scratch import cached, checkpoint
from quarterhouse.sources.warehouse import Warehouse
from quarterhouse.streaming.sinks import merge_batch, start_stream

PAGE_OBSERVATIONS = "page_observations"
PAGE_QUARANTINE = "page_quarantine"
DUE_TICKERS = "due_tickers"


def start_page_observations(
    warehouse: Warehouse,
    pages: DataFrame,
    ticker_list: DataFrame,
    rules: Sequence[RepairRule],
    url_template: str = settings.PAGE_URL_TEMPLATE,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the latest scraped share count per ticker and quarter into ``page_observations``.

    Periods missing from later pages are retained. Pages without a valid quarterly table are
    recorded in ``page_quarantine``.
    """
    ticker_urls = with_page_url(ticker_list.select("ticker").distinct(), url_template)
    key = ["ticker", "period"]
    order = ["fetched_at", "fetch_id"]
    keep_latest = partial(versions.newest, key=key, order=order)

    def extract_observations(parsed_pages: DataFrame) -> DataFrame:
        pairs = (
            parsed_pages.selectExpr("url", *order, "posexplode(pairs) AS (pos, pair)")
            .withColumn("period", parse_month_label("pair.date_label"))
            .filter("period IS NOT NULL")
        )
        return (
            versions.newest(pairs, ["url", "period"], [*order, "pos"])
            .join(ticker_urls, "url")
            .select(*key, "pair.shares_outstanding", "fetch_id", "fetched_at")
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(with_recent_pairs(batch.filter(SUCCEEDED), rules)) as parsed:
            if not warehouse.has_batch(PAGE_QUARANTINE, batch_id):
                invalid_pages = parsed.filter("fault IS NOT NULL").select(
                    "url", *order, "fault"
                )
                warehouse.append(PAGE_QUARANTINE, invalid_pages, batch_id)
            merge_batch(
                warehouse,
                PAGE_OBSERVATIONS,
                extract_observations(parsed),
                key,
                keep_latest,
                batch_id,
            )

    return start_stream(warehouse, PAGE_OBSERVATIONS, pages, write_batch, every)


def start_work_list(
    warehouse: Warehouse,
    observations: DataFrame,
    stored_periods: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``due_tickers``: the tickers that need a refresh and when each became due.

    ``stored_periods`` is read once, at stream startup. Tickers loaded since the previous start
    are removed from the table at that point.
    """
    stored_periods = checkpoint(stored_periods.select("ticker", "held"))

    def filter_due(published_periods: DataFrame) -> DataFrame:
        joined = published_periods.join(stored_periods, "ticker", "left")
        return joined.filter(is_due(F.col("published"), F.col("held")))

    def aggregate_by_ticker(due_periods: DataFrame) -> DataFrame:
        return due_periods.groupBy("ticker").agg(
            F.expr("max(published) AS published"),
            F.expr("max(held) AS held"),
            F.expr("min(due_since) AS due_since"),
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        published_periods = (
            with_period(batch)
            .groupBy("ticker", F.expr("period AS published"))
            .agg(F.expr("min(load_date) AS due_since"))
        )
        merge_batch(
            warehouse,
            DUE_TICKERS,
            filter_due(published_periods),
            ["ticker"],
            aggregate_by_ticker,
            batch_id,
        )

    if warehouse.exists(DUE_TICKERS):
        still_due = filter_due(warehouse.read(DUE_TICKERS).drop("held"))
        warehouse.replace(DUE_TICKERS, aggregate_by_ticker(still_due))
    return start_stream(warehouse, DUE_TICKERS, observations, write_batch, every)


def start_statement_load(
    warehouse: Warehouse, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Load each ticker's latest version into the document store and the twelve statement tables.

    The tables are synced with the store at startup and after each batch. This also picks up
    documents stored by other jobs, and prevents data loss if the stream stops between writes.
    """
    sync_tables_with_store(warehouse)

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        store.merge_answers(warehouse, batch)
        sync_tables_with_store(warehouse)

    return start_stream(warehouse, "statement_load", responses, write_batch, every)
