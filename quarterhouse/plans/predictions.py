"""Entry points for the machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from quarterhouse.models import suspect_figures
from quarterhouse.models.peer_groups import cluster_peers
from quarterhouse.models.publication_lag import predict_lags
from quarterhouse.models.revenue_forecast import forecast_revenue
from quarterhouse.models.revision_risk import score_revisions
from quarterhouse.operators.observations import publication_lag
from quarterhouse.plans.reading import read_documents
from quarterhouse.sources.inputs import (
    API_RESPONSES,
    OBSERVATIONS,
    STORED_DOCUMENTS,
    TICKER_LIST,
)
from quarterhouse.sources.warehouse import Warehouse


def predict_publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the publication lag of each ticker's latest period, held out from training."""
    lags_df = publication_lag(OBSERVATIONS.read(spark, data_dir))
    return predict_lags(lags_df, TICKER_LIST.read(spark, data_dir))


def forecast_quarterly_revenue(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Forecast each ticker's latest quarterly revenue from the preceding quarters."""
    return forecast_revenue(read_documents(spark, data_dir, warehouse))


def predict_revised_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that a newer response revises a stored quarter, and the outcome."""
    return score_revisions(
        STORED_DOCUMENTS.read_for_parsing(spark, data_dir),
        API_RESPONSES.read_for_parsing(spark, data_dir),
    )


def cluster_peer_groups(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Cluster companies into eight peer groups by margin, leverage and asset turnover."""
    return cluster_peers(read_documents(spark, data_dir, warehouse))


def flag_suspect_figures(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    unjudged: bool = False,
) -> DataFrame:
    """Flag likely unit errors and series that appear to be shifted by one period.

    If ``unjudged`` is set, return the series that are too short for either check instead.
    """
    build_report = (
        suspect_figures.unjudged_series
        if unjudged
        else suspect_figures.flag_suspect_figures
    )
    return build_report(read_documents(spark, data_dir, warehouse))
