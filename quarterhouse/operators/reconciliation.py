"""Reconciliation checks: annual totals, accounting identities, share counts and missing quarters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterhouse.functions import document_parts as parts
from quarterhouse.functions.evaluation import with_computed
from quarterhouse.functions.numbers import AMOUNT_TYPE, to_amount, parse_share_count
from quarterhouse.functions.periods import calendar_months_between
from quarterhouse.layout import ANNUAL, FREQUENCIES, METRICS, QUARTERLY
from quarterhouse.operators.documents import (
    explode_frequencies,
    figures,
    parse_documents,
)
from quarterhouse.operators.fundamentals import trailing_year_indices, trailing_year_sum
from quarterhouse.operators.observations import with_period

FLOW_METRICS = ("revenue", "net_income", "operating_cash_flow")

# Pages show two decimals, so per-quarter ratios for the same split can differ by up to this factor.
_RATIO_TOLERANCE = 1.02


def annual_against_quarters(
    documents: DataFrame, metrics: Sequence[str] = FLOW_METRICS
) -> DataFrame:
    """Reconcile each annual flow metric with the sum of the four quarters in its fiscal year."""
    metric_structs = [
        F.struct(
            F.lit(METRICS[metric].key).alias("metric"),
            parts.series(ANNUAL, metric).alias("annual_cells"),
            parts.amounts(QUARTERLY, metric).alias("quarter_amounts"),
        )
        for metric in metrics
    ]
    years = with_computed(
        parse_documents(documents),
        years=parts.dated_rows(ANNUAL),
        quarters=parts.dated_rows(QUARTERLY),
        metrics=F.array(*metric_structs),
    ).selectExpr("ticker", "quarters", "metrics", "explode(years) AS (period, idx)")
    quarter_count_sql = " + ".join(
        f"int(get(quarter_amounts, year[{n}]) IS NOT NULL)" for n in range(4)
    )
    return (
        with_computed(years, year=trailing_year_indices("quarters", "period"))
        .selectExpr("*", "inline(metrics)")
        .select(
            "ticker",
            "period",
            "metric",
            to_amount(F.get("annual_cells", "idx")).alias("annual_amount"),
            F.expr(quarter_count_sql).alias("quarters_found"),
            trailing_year_sum("quarter_amounts", "year").alias("quarter_sum"),
        )
        .filter("annual_amount IS NOT NULL")
        .withColumn(
            "difference", F.expr("annual_amount - quarter_sum").cast(AMOUNT_TYPE)
        )
    )


def unbalanced_sheets(documents: DataFrame) -> DataFrame:
    """Find balance sheets where assets do not equal liabilities plus equity."""
    total_columns = ["total_assets", "total_liabilities", "total_equity"]
    return (
        figures(documents, total_columns, FREQUENCIES)
        .select("ticker", "frequency", "period", *total_columns)
        .withColumn("difference", F.expr(" - ".join(total_columns)).cast(AMOUNT_TYPE))
        .filter("difference != 0")
    )


def reconcile_share_counts(observations: DataFrame, documents: DataFrame) -> DataFrame:
    """Compare each quarter's latest scraped share count with the stored value.

    A difference indicates a stock split or a revision, neither of which introduces a new period.
    """
    # Pages repeat the same text every night, so deduplicate first to parse each value only once.
    deduplicated = observations.groupBy(
        "ticker", "date_label", "shares_outstanding"
    ).agg(F.max("load_date").alias("seen_at"))
    parsed = with_computed(
        with_period(deduplicated),
        period=F.col("period"),
        page_shares=parse_share_count("shares_outstanding"),
    )
    scraped_shares = (
        parsed.filter("page_shares IS NOT NULL")
        .groupBy("ticker", "period")
        .agg(F.expr("max(struct(seen_at, page_shares)) AS last"))
    )
    stored_shares = figures(documents, ["shares_outstanding_eop"]).selectExpr(
        "ticker", "period", "shares_outstanding_eop AS held_shares"
    )
    return (
        scraped_shares.join(
            stored_shares.filter("held_shares IS NOT NULL"), ["ticker", "period"]
        )
        .select("ticker", "period", "last.*", "held_shares")
        .withColumn("difference", F.expr("page_shares - held_shares").cast(AMOUNT_TYPE))
    )


def share_splits(reconciled: DataFrame, min_factor: float = 1.2) -> DataFrame:
    """Find tickers whose latest scraped share counts all differ from stored ones by one ``factor``.

    Share issuance affects only new quarters. A split also restates earlier ones, and with them all
    per-share metrics in the stored document. ``reconciled`` comes from ``reconcile_share_counts``.
    """
    last_scrape = F.max("seen_at").over(Window.partitionBy("ticker"))
    return (
        reconciled.withColumn("last_scrape", last_scrape)
        .filter("seen_at = last_scrape AND page_shares > 0 AND held_shares > 0")
        .withColumn("ratio", F.expr("double(page_shares) / double(held_shares)"))
        .groupBy("ticker", "seen_at")
        .agg(
            F.expr("count(*) AS quarters"),
            F.expr("double(sum(page_shares)) / double(sum(held_shares)) AS factor"),
            F.expr("max(ratio) / min(ratio) AS spread"),
        )
        .filter(f"quarters > 1 AND spread <= {_RATIO_TOLERANCE}")
        .filter(f"greatest(factor, 1 / factor) >= {min_factor}")
        .drop("spread")
    )


def missing_quarters(documents: DataFrame) -> DataFrame:
    """Find the quarters missing from each ticker's series, with the stored periods on either side."""
    parsed = parse_documents(documents, read_figures=False)
    adjacent_periods_sql = """
        inline(transform(held, (period, place) ->
            struct(period AS previous_period, get(held, place + 1) AS next_period)))
    """
    return (
        explode_frequencies(parsed, [QUARTERLY], dated=parts.dated_rows)
        .selectExpr("ticker", "map_keys(dated) AS held")
        .selectExpr("ticker", adjacent_periods_sql)
        .withColumn("gap", calendar_months_between("next_period", "previous_period"))
        .filter("gap > 3")
        .selectExpr("*", "explode(sequence(3, gap - 1, 3)) AS months")
        .selectExpr(
            "ticker",
            "add_months(previous_period, months) AS missing_period",
            "previous_period",
            "next_period",
        )
    )
