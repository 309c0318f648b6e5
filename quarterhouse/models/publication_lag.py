"""Predict each ticker's days from period end to publication, to schedule scrapes and API calls."""

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterhouse.operators.fundamentals import deduplicate_watch_list
from quarterhouse.sources.scratch import checkpoint

# Markets set filing deadlines, and year-end reports take longer than the others.
_CATEGORIES = ["market", "sector", "month"]
# Feature hashing bounds the model size regardless of the number of categories in the watch list.
_NUM_FEATURES = 512
_RIDGE_PENALTY = 0.1
# Lags more than this many interquartile ranges from the median are treated as scraping artifacts.
_OUTLIER_THRESHOLD = 3


def predict_lags(lags: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Predict the latest lag of each ticker with at least two lags, training on all other lags.

    A regression estimates the expected lag for the market, sector and month. This is adjusted by
    the ticker's mean residual, shrunk toward zero when it has few earlier lags. A period is never
    predicted to be published before the preceding one.
    """
    # A ticker has at most one lag per calendar month.
    ticker_window = Window.partitionBy("ticker")
    is_held_out = (F.count("*").over(ticker_window) > 1) & (
        F.col("period") == F.max("period").over(ticker_window)
    )
    examples = checkpoint(
        lags.join(
            deduplicate_watch_list(watch_list, "market", "sector"), "ticker", "left"
        )
        .withColumns(
            {"month": F.month("period").cast("string"), "held_out": is_held_out}
        )
        .withColumn("known_lag", F.expr("if(held_out, NULL, lag_days)"))
    )
    residual = F.expr("typical_lag - prediction")
    ticker_effect = F.zeroifnull(F.sum(residual).over(ticker_window)) / (
        F.count(residual).over(ticker_window) + 1
    )
    last_published = F.max(F.date_add(F.last_day("period"), "known_lag")).over(
        ticker_window
    )
    min_lag = F.datediff(last_published, F.last_day("period"))
    return (
        _with_baseline_lag(examples)
        .withColumn(
            "predicted_days", F.greatest(F.col("prediction") + ticker_effect, min_lag)
        )
        .filter("held_out")
        .select("ticker", "period", "lag_days", "baseline_days", "predicted_days")
    )


def _with_baseline_lag(examples: DataFrame) -> DataFrame:
    """Add the mean known lag, the non-outlier lags, and predictions from a regression on them."""
    mean, quartiles = examples.agg(
        F.avg("known_lag"), F.percentile_approx("known_lag", [0.25, 0.5, 0.75])
    ).first()
    if mean is None:
        null_double = F.lit(None).cast("double")
        return examples.withColumns(
            dict.fromkeys(["baseline_days", "typical_lag", "prediction"], null_double)
        )
    q1, median, q3 = quartiles
    typical_lag = F.expr(
        f"if(abs(known_lag - {median}) <= {_OUTLIER_THRESHOLD * (q3 - q1)}, known_lag, NULL)"
    )
    hasher = FeatureHasher(
        numFeatures=_NUM_FEATURES, inputCols=_CATEGORIES, outputCol="features"
    )
    features_df = hasher.transform(examples).withColumns(
        {"baseline_days": F.lit(mean), "typical_lag": typical_lag}
    )
    regression = LinearRegression(
        labelCol="typical_lag", regParam=_RIDGE_PENALTY, solver="normal"
    )
    return regression.fit(features_df.filter("typical_lag IS NOT NULL")).transform(
        features_df
    )
