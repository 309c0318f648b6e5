"""Cluster companies into peer groups by operating margin, leverage and asset turnover."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterhouse.operators.documents import get_latest_figures
from quarterhouse.sources.scratch import checkpoint

_RATIOS = {
    "margin": ("operating_income", "revenue"),
    "leverage": ("total_liabilities", "total_assets"),
    "turnover": ("revenue", "total_assets"),
}


def cluster_peers(
    documents: DataFrame, num_clusters: int = 8, seed: int = 1
) -> DataFrame:
    """Cluster tickers with k-means on three financial ratios from their latest quarter.

    The ratios are clamped to [-1, 1], so that an outlier from a unit error cannot form its own cluster.
    """
    metrics = sorted({metric for pair in _RATIOS.values() for metric in pair})
    ratio_exprs = [
        f"greatest(-1, least(1, double({numerator}) / double({denominator}))) AS {name}"
        for name, (numerator, denominator) in _RATIOS.items()
    ]
    companies = checkpoint(
        get_latest_figures(documents, metrics)
        .dropna(subset=metrics)
        .filter("revenue > 0 AND total_assets > 0")
        .selectExpr("ticker", *ratio_exprs)
    )
    if companies.isEmpty():
        return companies.withColumn("peer_group", F.lit(0))
    features_df = VectorAssembler(
        inputCols=list(_RATIOS), outputCol="features"
    ).transform(companies)
    kmeans = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=1e-3, predictionCol="peer_group"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
