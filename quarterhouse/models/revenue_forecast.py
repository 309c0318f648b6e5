"""Forecast next quarter's revenue as an expected value for validating newly loaded figures."""

from functools import partial

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterhouse.functions import document_parts as parts
from quarterhouse.functions.evaluation import with_computed
from quarterhouse.layout import QUARTERLY
from quarterhouse.operators.documents import explode_frequencies, parse_documents
from quarterhouse.sources.scratch import checkpoint

MIN_QUARTERS = 6

_SEASONAL_YEARS = 3
# A revenue change of more than a factor of e between quarters is treated as a unit error.
_MAX_LOG_GROWTH = 1.0
_FEATURES = ["season", "season_per_year", "surprise", "older_surprise"]
_RIDGE_PENALTY = 1e-6


def forecast_revenue(documents: DataFrame) -> DataFrame:
    """Forecast the latest quarter of each ticker with at least six, training on all other quarters.

    A single regression pooled across tickers predicts quarter-over-quarter log growth. Its features
    are the ticker's growth for the same quarter in prior years and the deviation of its last two
    growth rates from their seasonal means, since surprises partly revert in later quarters.
    """
    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    examples = checkpoint(_build_examples(documents))
    # Deduplicate so that a company listed under multiple tickers is only counted once.
    train_examples = (
        examples.filter("NOT held_out AND step IS NOT NULL").drop("ticker").distinct()
    )
    train_df = assembler.transform(checkpoint(train_examples))
    holdout_df = assembler.transform(examples.filter("held_out"))
    if train_df.isEmpty():
        predictions = holdout_df.withColumn("prediction", F.lit(0.0))
    else:
        regression = LinearRegression(
            labelCol="step", regParam=_RIDGE_PENALTY, solver="normal"
        )
        predictions = regression.fit(train_df).transform(holdout_df)
    clamped_growth = (
        f"greatest(-{_MAX_LOG_GROWTH}, least({_MAX_LOG_GROWTH}, prediction))"
    )
    return predictions.selectExpr(
        "ticker",
        "period",
        "actual",
        "naive",
        f"double(naive) * exp({clamped_growth}) AS forecast",
    )


def _build_examples(documents: DataFrame) -> DataFrame:
    """Build one feature row per quarter with positive revenue, excluding each ticker's first."""
    quarterly_series = explode_frequencies(
        parse_documents(documents),
        [QUARTERLY],
        dated=parts.dated_rows,
        amounts=partial(parts.amounts, metric="revenue"),
    )
    revenue_by_period = F.expr(
        "map_filter(transform_values(dated, (_, idx) -> get(amounts, idx)), (_, r) -> r > 0)"
    )
    histories = with_computed(
        quarterly_series.withColumn("revenue", revenue_by_period),
        periods=F.map_keys("revenue"),
        revenues=F.map_values("revenue"),
        level=F.expr("transform_values(revenue, (_, amount) -> ln(amount))"),
    )
    quarters = (
        histories.selectExpr("*", "posexplode(periods) AS (place, period)")
        .filter("place > 0")
        .selectExpr(
            "*", *[f"get(periods, place - {n}) AS back_{n}" for n in range(1, 4)]
        )
    )
    growth_rates = with_computed(
        quarters,
        step=F.expr(_log_growth_sql("back_1", "period")),
        seasons=_prior_years_growth("back_1", "period"),
        last_step=F.expr(_log_growth_sql("back_2", "back_1")),
        last_seasons=_prior_years_growth("back_2", "back_1"),
        older_step=F.expr(_log_growth_sql("back_3", "back_2")),
        older_seasons=_prior_years_growth("back_3", "back_2"),
    )
    return growth_rates.selectExpr(
        "ticker",
        "period",
        "revenues[place] AS actual",
        "revenues[place - 1] AS naive",
        f"place + 1 = size(periods) AND size(periods) >= {MIN_QUARTERS} AS held_out",
        "step",
        f"{_mean_sql('seasons')} AS season",
        # Lets the regression downweight seasonality estimated from only a few years.
        f"try_divide(season, {_count_non_null_sql('seasons')}) AS season_per_year",
        f"last_step - {_mean_sql('last_seasons')} AS surprise",
        f"older_step - {_mean_sql('older_seasons')} AS older_surprise",
    ).fillna(0, _FEATURES)


def _prior_years_growth(start: str, end: str) -> Column:
    """Return an array of the log growth between the same two quarters in prior years."""
    return F.array(
        *[
            F.expr(_log_growth_sql(start, end, years))
            for years in range(1, _SEASONAL_YEARS + 1)
        ]
    )


def _count_non_null_sql(array_col: str) -> str:
    return " + ".join(
        f"int({array_col}[{n}] IS NOT NULL)" for n in range(_SEASONAL_YEARS)
    )


def _mean_sql(array_col: str) -> str:
    total = " + ".join(f"coalesce({array_col}[{n}], 0)" for n in range(_SEASONAL_YEARS))
    return f"try_divide({total}, {_count_non_null_sql(array_col)})"


def _log_growth_sql(start: str, end: str, years_ago: int = 0) -> str:
    """Build SQL for log revenue growth; null if a period is missing or a unit error is likely."""
    month_offset = -12 * years_ago
    log_growth = f"level[add_months({end}, {month_offset})] - level[add_months({start}, {month_offset})]"
    return f"if(abs({log_growth}) <= {_MAX_LOG_GROWTH}, {log_growth}, NULL)"
