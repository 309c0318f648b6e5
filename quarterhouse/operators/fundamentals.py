"""Financial metrics for analysts. Periods are matched by date, never by array index."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterhouse.functions import document_parts as parts
from quarterhouse.functions.evaluation import with_computed
from quarterhouse.functions.numbers import AMOUNT_TYPE, to_amount
from quarterhouse.layout import INCOME, QUARTERLY
from quarterhouse.operators.documents import (
    explode_frequencies,
    figures,
    get_latest_figures,
    parse_documents,
)
from quarterhouse.operators.skew import with_rank

PANEL_METRICS = (
    "revenue",
    "net_income",
    "total_assets",
    "total_equity",
    "free_cash_flow",
    "eps_diluted",
    "market_cap",
    "pe_ratio",
)
TRAILING_METRICS = ("revenue", "net_income", "free_cash_flow")

# Maps each metric in ``latest_fundamentals`` to the output column for its source period.
_PERIOD_COLUMN_BY_METRIC = {
    "revenue": "revenue_period",
    "total_assets": "assets_period",
    "market_cap": "cap_period",
}


def quarterly_panel(
    documents: DataFrame, metrics: Sequence[str] = PANEL_METRICS
) -> DataFrame:
    """Return one typed row per ticker and quarter, with metrics from any of the six sections."""
    return figures(documents, metrics).select(
        "ticker", "period", "preliminary", *metrics
    )


def latest_fundamentals(watch_list: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each watched ticker's latest non-null revenue, assets and market cap, with periods."""
    agg_exprs = [F.expr("max(period) AS held")]
    for metric, period_column in _PERIOD_COLUMN_BY_METRIC.items():
        non_null_filter = f"FILTER (WHERE {metric} IS NOT NULL)"
        agg_exprs.append(
            F.expr(f"max_by({metric}, period) {non_null_filter} AS {metric}")
        )
        agg_exprs.append(F.expr(f"max(period) {non_null_filter} AS {period_column}"))
    latest = (
        figures(documents, list(_PERIOD_COLUMN_BY_METRIC))
        .groupBy("ticker")
        .agg(*agg_exprs)
    )
    return (
        watch_list.filter("ticker != ''")
        .select("ticker")
        .distinct()
        .join(latest, "ticker", "left")
    )


def trailing_year_indices(index_map_column: str, period_column: str) -> Column:
    """Return the indices of the four quarters ending at a period, with null for missing ones."""
    index_exprs = [
        f"{index_map_column}[add_months({period_column}, -{months})]"
        for months in (0, 3, 6, 9)
    ]
    return F.expr(f"array({', '.join(index_exprs)})")


def trailing_year_sum(amounts_column: str, indices_column: str) -> Column:
    """Sum the amounts at four indices. The result is null unless all four are numeric."""
    return F.expr(
        " + ".join(f"get({amounts_column}, {indices_column}[{n}])" for n in range(4))
    ).cast(AMOUNT_TYPE)


def trailing_twelve_months(
    documents: DataFrame, metrics: Sequence[str] = TRAILING_METRICS
) -> DataFrame:
    """Compute trailing twelve-month (TTM) sums of flow metrics for each quarter."""
    quarterly_series = explode_frequencies(
        parse_documents(documents),
        [QUARTERLY],
        dated=parts.dated_rows,
        **{metric: partial(parts.amounts, metric=metric) for metric in metrics},
    )
    quarters = quarterly_series.selectExpr("*", "explode(map_keys(dated)) AS period")
    return with_computed(
        quarters, year=trailing_year_indices("dated", "period")
    ).select(
        "ticker",
        "period",
        F.expr(" + ".join(f"int(year[{n}] IS NOT NULL)" for n in range(4))).alias(
            "quarters_found"
        ),
        *[
            trailing_year_sum(metric, "year").alias(f"{metric}_ttm")
            for metric in metrics
        ],
    )


def year_over_year_growth(documents: DataFrame, section: str = INCOME) -> DataFrame:
    """Compute year-over-year growth for each metric. A narrowing loss counts as positive growth."""
    section_series = explode_frequencies(
        parse_documents(documents),
        dated=parts.dated_rows,
        metrics=partial(parts.section, name=section),
    )
    index_pairs_sql = """
        transform(map_entries(dated), row -> struct(
            row.key AS period, row.value AS idx, dated[add_months(row.key, -12)] AS prior_idx))
    """
    cells = (
        with_computed(section_series, pairs=F.expr(index_pairs_sql))
        .selectExpr("*", "explode(metrics) AS (metric, series)")
        .selectExpr("*", "inline(pairs)")
        .filter("prior_idx IS NOT NULL")
    )
    amount_pairs = with_computed(
        cells,
        amount=to_amount(F.get("series", "idx")),
        prior_amount=to_amount(F.get("series", "prior_idx")),
    )
    return amount_pairs.filter(
        "amount IS NOT NULL AND prior_amount IS NOT NULL"
    ).selectExpr(
        "ticker",
        "frequency",
        "metric",
        "period",
        "amount",
        "prior_amount",
        "try_divide(double(amount - prior_amount), abs(double(prior_amount))) AS growth",
    )


def deduplicate_watch_list(watch_list: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate the watch list by ticker, taking ``columns`` from each ticker's first line."""
    return watch_list.groupBy("ticker").agg(
        *[F.min_by(name, "line_no").alias(name) for name in columns]
    )


def sector_value_screen(
    watch_list: DataFrame, documents: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each sector's ``top_n`` cheapest stocks by latest P/E ratio, with the sector median.

    A single distributed ranking yields both the top N and the exact median.
    """
    sectors = deduplicate_watch_list(watch_list, "sector").filter("sector IS NOT NULL")
    pe_ratios = (
        get_latest_figures(documents, ["pe_ratio"])
        .filter("pe_ratio > 0")
        .join(sectors, "ticker")
    )
    ranked = with_rank(
        pe_ratios.select("sector", "ticker", "period", "pe_ratio"),
        ["pe_ratio", "ticker"],
        ["sector"],
    )
    medians = (
        ranked.filter("place IN ((group_size + 1) DIV 2, group_size DIV 2 + 1)")
        .groupBy("sector")
        .agg(F.expr("double(avg(pe_ratio)) AS sector_median"))
    )
    return (
        ranked.filter(F.col("place") <= top_n)
        .join(medians, "sector")
        .withColumn("place", F.col("place").cast("int"))
        .select("sector", "place", "ticker", "period", "pe_ratio", "sector_median")
    )
