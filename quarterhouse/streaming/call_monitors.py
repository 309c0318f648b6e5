"""Streaming queries that monitor paid API calls.

Calls are deduplicated no matter how late they are redelivered, so all IDs must be retained. They
are logged in tables, so only storage grows and the streams themselves remain stateless.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarterhouse import settings
from quarterhouse.functions.periods import nightly_run_date
from quarterhouse.operators.allowance import with_month_to_date
from quarterhouse.operators.documents import with_latest_quarter
from quarterhouse.operators.observations import with_period
from quarterhouse.sources.warehouse import Warehouse
from quarterhouse.streaming.sinks import log_batch, start_stream

QUOTA_METER = "quota_meter"
METERED_CALLS = "quota_meter_calls"
CALL_CONFIRMATIONS = "call_confirmations"
CONFIRMATION_EVIDENCE = "call_confirmation_evidence"

_CONFIRMATION_STATUS_SQL = """
    CASE WHEN announced IS NULL THEN 'unannounced'
         WHEN delivered IS NULL THEN 'undelivered'
         WHEN delivered < announced THEN 'behind'
         ELSE 'confirmed' END
"""


def start_quota_meter(
    warehouse: Warehouse,
    responses: DataFrame,
    allowance: int = settings.MONTHLY_ALLOWANCE,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains daily and month-to-date call counts in ``quota_meter``.

    Only the days in each batch are recounted. A late call increases all subsequent running totals
    in its month, so the daily table is fully overwritten.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        logged_calls = log_batch(
            warehouse, METERED_CALLS, batch_df.distinct(), ["call_day"], batch_id
        )
        updated_counts = logged_calls.groupBy("call_day").agg(
            F.count_distinct("response_id").alias("calls")
        )
        existing_counts = warehouse.read(
            QUOTA_METER, empty_as=updated_counts.schema
        ).select(updated_counts.columns)
        # Daily counts never decrease, so the maximum is the latest value.
        daily_counts = (
            existing_counts.union(updated_counts)
            .groupBy("call_day")
            .agg(F.max("calls").alias("calls"))
        )
        warehouse.replace(QUOTA_METER, with_month_to_date(daily_counts, allowance))

    calls = responses.selectExpr("date(fetched_at) AS call_day", "response_id")
    return start_stream(warehouse, METERED_CALLS, calls, write_batch, every)


def start_call_confirmation(
    warehouse: Warehouse,
    responses: DataFrame,
    observations: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that reconciles nightly API and scraped periods in ``call_confirmations``.

    The inputs are unioned into one log table rather than joined, so either may arrive first. Each
    batch appends one row per call and one per observed ticker and night.
    """
    key_columns = ["night", "ticker"]
    latest_period_aggs = F.expr("max(announced) AS announced"), F.expr(
        "max(delivered) AS delivered"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_events = batch_df.groupBy(*key_columns, "response_id").agg(
            *latest_period_aggs
        )
        nightly_summary = (
            log_batch(
                warehouse, CONFIRMATION_EVIDENCE, batch_events, key_columns, batch_id
            )
            .groupBy("ticker", "night")
            .agg(F.count_distinct("response_id").alias("calls"), *latest_period_aggs)
        )
        confirmations = nightly_summary.filter("calls > 0").withColumn(
            "verdict", F.expr(_CONFIRMATION_STATUS_SQL)
        )
        warehouse.upsert(CALL_CONFIRMATIONS, confirmations, key=["ticker", "night"])

    cleaned_responses = responses.withColumn(
        "body", F.expr("if(http_status = 200, body, NULL)")
    )
    calls = with_latest_quarter(cleaned_responses, "delivered").select(
        "ticker",
        nightly_run_date("fetched_at").alias("night"),
        "response_id",
        "delivered",
    )
    scraped_periods = with_period(observations).select(
        "ticker",
        nightly_run_date("load_date").alias("night"),
        F.col("period").alias("announced"),
    )
    events = calls.unionByName(scraped_periods, allowMissingColumns=True)
    return start_stream(warehouse, CONFIRMATION_EVIDENCE, events, write_batch, every)
