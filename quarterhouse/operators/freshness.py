"""Which tickers are behind: what their pages show against what the statement tables hold."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterhouse.functions import document_parts as parts
from quarterhouse.functions.evaluation import with_computed
from quarterhouse.functions.periods import calendar_months_between, parse_fiscal_period
from quarterhouse.layout import PERIOD_LABELS_KEY, QUARTERLY
from quarterhouse.operators import versions
from quarterhouse.operators.documents import (
    figures,
    parse_documents,
    with_latest_quarter,
)
from quarterhouse.operators.observations import get_latest_published
from quarterhouse.sources.scratch import checkpoint


def is_due(published: Column, held: Column) -> Column:
    """The rule of the work list: nothing is held, or the page shows a later period. Never null."""
    return F.coalesce(published > held, F.isnull(held))


def get_latest_table_periods(statement: DataFrame) -> DataFrame:
    """Each ticker's newest period in a quarterly statement table."""
    return statement.groupBy("ticker").agg(
        F.max(parse_fiscal_period(PERIOD_LABELS_KEY)).alias("held"),
        F.count("*").alias("statement_rows"),
    )


def get_latest_document_periods(documents: DataFrame) -> DataFrame:
    """What the quarterly tables would hold for each document, without building them."""
    return with_latest_quarter(documents).drop("body", "valid")


def get_latest_quarterly_periods(documents: DataFrame) -> DataFrame:
    """What ``held_in_table`` would give for the documents' quarterly tables."""
    holdings = with_computed(
        parse_documents(documents, read_figures=False),
        held=parts.latest_quarter(),
        statement_rows=parts.row_count(QUARTERLY).cast("bigint"),
    )
    return holdings.filter("statement_rows > 0").select(
        "ticker", "held", "statement_rows"
    )


def work_list(observations: DataFrame, held: DataFrame) -> DataFrame:
    """The observed tickers that need an API call, with ``published`` and all of ``held``."""
    published = get_latest_published(observations).select("ticker", "published")
    return published.join(held, "ticker", "left").filter(
        is_due(F.col("published"), F.col("held"))
    )


def freshness_report(observations: DataFrame, held: DataFrame) -> DataFrame:
    """Every observed or stored ticker, with how far behind it is and a word for its state."""
    state = """
        CASE WHEN observed_rows IS NULL THEN 'unobserved'
             WHEN held IS NULL THEN 'missing'
             WHEN published IS NULL THEN 'undated'
             WHEN months_behind > 0 THEN 'stale'
             WHEN months_behind = 0 THEN 'current'
             ELSE 'ahead' END AS state
    """
    return (
        get_latest_published(observations)
        .join(held, "ticker", "full")
        .withColumn("months_behind", calendar_months_between("published", "held"))
        .selectExpr("ticker", "published", "held", "months_behind", state)
    )


def stuck_tickers(
    observations: DataFrame, stored: DataFrame, responses: DataFrame
) -> DataFrame:
    """The tickers that are still due after their fetch, and so cost a call every night."""
    listed = checkpoint(
        work_list(
            observations, get_latest_document_periods(versions.to_store_schema(stored))
        )
    )
    answers = with_latest_quarter(
        versions.get_latest_responses(responses, listed)
    ).selectExpr("ticker", "struct(fetched_at, held, valid) AS answer")
    calls = responses.groupBy("ticker").agg(
        F.count_distinct("response_id").alias("calls")
    )
    landed = "coalesce(answer.fetched_at >= fetched_at, answer IS NOT NULL)"
    reason = """
        CASE WHEN NOT landed THEN 'nothing_landed'
             WHEN NOT answer.valid THEN 'invalid_json'
             WHEN held IS NULL THEN 'no_quarters'
             ELSE 'answer_behind' END AS reason
    """
    return (
        listed.join(answers, "ticker", "left")
        .withColumn("landed", F.expr(landed))
        .withColumn("held", F.expr("if(landed, answer.held, held)"))
        .filter(is_due(F.col("published"), F.col("held")))
        .join(calls, "ticker", "left")
        .selectExpr(
            "ticker", "published", "held", reason, "coalesce(calls, 0) AS calls"
        )
    )


def find_preliminary_reloads(observations: DataFrame, stored: DataFrame) -> DataFrame:
    """Tickers that hold preliminary quarters but look current, so that no run reloads them."""
    holdings = (
        figures(stored, metrics=[])
        .groupBy("ticker", "fetched_at")
        .agg(
            F.expr("count_if(preliminary = 1) AS preliminary_quarters"),
            F.expr("min(period) FILTER (WHERE preliminary = 1) AS oldest_period"),
            F.expr("max(period) AS held"),
        )
        .filter("preliminary_quarters > 0")
    )
    return (
        holdings.join(get_latest_published(observations), "ticker", "left")
        .filter(~is_due(F.col("published"), F.col("held")))
        .select("ticker", "preliminary_quarters", "oldest_period", "held", "fetched_at")
    )
