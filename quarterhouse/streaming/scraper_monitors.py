"""Streaming queries that monitor the scraper.

Exact results with arbitrarily late data require state as large as the input. That state lives in
tables, where growth only costs storage, rather than in the executors' state store.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarterhouse.functions.periods import parse_month_label
from quarterhouse.operators.visits import join_visits, preaggregate_visits
from quarterhouse.sources.csv_files import OBSERVATION_COLUMNS
from quarterhouse.sources.warehouse import Warehouse
from quarterhouse.streaming.sinks import log_batch, merge_batch, start_stream

SCRAPE_PROGRESS = "scrape_progress"
RECEIVED_ROWS = "scrape_progress_rows"
FETCH_VISITS = "fetch_visits"

_LOAD_HOUR_SQL = (
    "timestampadd(HOUR, hour(load_date), cast(date(load_date) AS timestamp_ntz))"
)


def start_scrape_progress(
    warehouse: Warehouse, observations: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``scrape_progress``: hourly counts of received, distinct and unusable rows.

    Each batch appends its distinct rows to a log, and only the affected hours are recomputed.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(
            F.expr(_LOAD_HOUR_SQL).alias("hour_start"), *OBSERVATION_COLUMNS
        ).count()
        affected_rows = log_batch(
            warehouse, RECEIVED_ROWS, counts, ["hour_start"], batch_id
        )
        warehouse.upsert(
            SCRAPE_PROGRESS, _aggregate_hourly_counts(affected_rows), key=["hour_start"]
        )

    return start_stream(warehouse, SCRAPE_PROGRESS, observations, write_batch, every)


def start_fetch_visits(
    warehouse: Warehouse, pages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Sessionize fetches by URL into ``fetch_visits``, flagging visits where the scraper gave up.

    A late-arriving fetch can bridge two visits, so all visits to an affected URL are re-merged.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch(
            warehouse,
            FETCH_VISITS,
            preaggregate_visits(batch),
            ["url"],
            join_visits,
            batch_id,
        )

    fetches = pages.select("url", "fetched_at", "http_status")
    return start_stream(warehouse, FETCH_VISITS, fetches, write_batch, every)


def _aggregate_hourly_counts(log: DataFrame) -> DataFrame:
    distinct_rows = log.groupBy("hour_start", *OBSERVATION_COLUMNS).agg(
        F.sum("count").alias("count")
    )
    is_unusable = F.isnull("ticker") | F.isnull(parse_month_label("date_label"))
    return distinct_rows.groupBy("hour_start").agg(
        F.sum("count").alias("received"),
        F.count("*").alias("distinct_rows"),
        F.count_if(is_unusable).alias("unusable_rows"),
        F.count_distinct("ticker").alias("tickers"),
    )
