"""Tests for ML model accuracy on held-out data and for data leakage."""

import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarterhouse.models.publication_lag import predict_lags
from quarterhouse.models.revenue_forecast import forecast_revenue
from quarterhouse.models.revision_risk import score_revisions
from quarterhouse.models.suspect_figures import flag_suspect_figures, unjudged_series
from quarterhouse.operators.observations import publication_lag
from quarterhouse.plans import predictions
from quarterhouse.plans.catalog import discover_queries
from quarterhouse.sources.inputs import API_RESPONSES, OBSERVATIONS, TICKER_LIST
from tests.helpers import (
    ExpectedResults,
    parse_timestamp,
    make_document,
    make_df,
    month,
    collect_rows,
    make_stored_documents_df,
)

QUARTERS = [
    f"{year}-{month:02}" for year in range(2018, 2024) for month in (3, 6, 9, 12)
]


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def expected(data_dir):
    return ExpectedResults(data_dir)


def compute_error_ratio(result):
    errors = (
        result[["predicted_days", "baseline_days"]]
        .sub(result.lag_days, axis=0)
        .abs()
        .mean()
    )
    return errors.predicted_days / errors.baseline_days


def test_lag_predictions_outperform_mean_baseline(spark, data_dir, expected):
    result = predictions.predict_publication_lag(spark, data_dir).toPandas()

    lags = expected["publication_lag"].df().sort_values("period")
    held_out = lags.duplicated("ticker") & ~lags.duplicated("ticker", keep="last")
    assert dict(zip(result.ticker, result.lag_days)) == dict(
        zip(lags.ticker[held_out], lags.lag_days[held_out])
    )
    assert np.allclose(result.baseline_days, lags.lag_days[~held_out].mean())
    assert compute_error_ratio(result) < 0.7


def test_lag_predictions_ignore_held_out_lags_and_are_robust_to_outliers(
    spark, data_dir
):
    lags = publication_lag(OBSERVATIONS.read(spark, data_dir)).withColumn(
        "lag_days",
        F.expr(
            "if(pmod(hash(ticker), 40) = 0 AND month(period) = 12, -4000, lag_days)"
        ),
    )
    ticker_list = TICKER_LIST.read(spark, data_dir)
    original_predictions = predict_lags(lags, ticker_list)
    held_out_offsets = original_predictions.selectExpr(
        "ticker", "period", "100 AS added"
    )
    perturbed_lags = lags.join(
        held_out_offsets, ["ticker", "period"], "left"
    ).withColumn("lag_days", F.expr("lag_days + coalesce(added, 0)"))
    predicted = dict(
        collect_rows(
            predict_lags(perturbed_lags, ticker_list), "ticker", "predicted_days"
        )
    )
    assert predicted == pytest.approx(
        dict(collect_rows(original_predictions, "ticker", "predicted_days"))
    )
    assert compute_error_ratio(original_predictions.toPandas()) < 0.7


def test_revenue_forecasts_outperform_naive_baseline(spark, data_dir, expected):
    result = predictions.forecast_quarterly_revenue(spark, data_dir).toPandas()

    histories = expected["stored_quarters"].filter("revenue > 0")
    revenues = histories.aggregate("ticker, list(revenue ORDER BY period)").fetchall()
    assert set(zip(result.ticker, result.naive, result.actual)) == {
        (ticker, *amounts[-2:]) for ticker, amounts in revenues if len(amounts) >= 6
    }
    actual = result.actual.astype(float)
    naive = result.naive.astype(float)
    assert (result.forecast > 0).all() and np.isfinite(result.forecast).all()
    assert (result.forecast / actual - 1).abs().median() < 0.7 * (
        naive / actual - 1
    ).abs().median()


def test_revenue_forecasts_ignore_held_out_quarters_and_duplicate_companies(spark):
    def run_forecast(last_revenue, num_duplicates=0):
        rng, bodies = random.Random(1), {}
        for ticker in "ABCDEFGH":
            revenue = [100 + 20 * (n % 4) + rng.randrange(5) for n in range(23)] + [
                last_revenue
            ]
            bodies[ticker] = make_document(
                QUARTERS, income_statement={"Revenue": revenue}
            )
        bodies |= {f"A{i}": bodies["A"] for i in range(num_duplicates)}
        result = forecast_revenue(make_stored_documents_df(spark, bodies)).where(
            "length(ticker) = 1"
        )
        return dict(collect_rows(result, "ticker", "forecast"))

    original_forecasts = run_forecast(160)
    assert run_forecast(70, num_duplicates=20) == pytest.approx(original_forecasts)
    assert all(150 < forecast < 175 for forecast in original_forecasts.values())


def test_revision_scores_rank_revised_quarters_first(spark, data_root):
    result = predictions.predict_revised_quarters(
        spark, str(data_root / "sf0.1")
    ).toPandas()
    scores = result.score.to_numpy()
    revised_scores = scores[result.revised]
    unrevised_scores = scores[~result.revised]
    roc_auc = (np.sign(revised_scores[:, None] - unrevised_scores).mean() + 1) / 2
    assert len(revised_scores) >= 50 and result.score.between(0, 1).all()
    assert roc_auc > 0.85


def test_revision_labels_do_not_leak_into_scores_for_same_ticker(spark):
    def make_body(last_revenue):
        return make_document(
            QUARTERS[-2:], [0, 1], income_statement={"Revenue": [1, last_revenue]}
        )

    def compute_scores(revised_tickers):
        tickers = list("ABCDEFGHIJKLMNOP")
        responses = [
            (
                response_id,
                ticker,
                parse_timestamp("2024-03-01"),
                200,
                make_body(3 if ticker in revised_tickers else 2),
            )
            for response_id, ticker in enumerate(tickers)
        ]
        stored_documents = make_stored_documents_df(
            spark, dict.fromkeys(tickers, make_body(2))
        )
        result = score_revisions(
            stored_documents, make_df(spark, API_RESPONSES, responses)
        )
        assert {
            ticker for (ticker,) in collect_rows(result.where("revised"), "ticker")
        } == set(revised_tickers)
        return dict(collect_rows(result.where("ticker = 'A'"), "period", "score"))

    assert compute_scores("ABCDEF") == pytest.approx(compute_scores("BCDEF"))


def test_peer_group_clusters_are_compact_and_converged(spark, data_dir):
    result = predictions.cluster_peer_groups(spark, data_dir).toPandas()
    points = result[["margin", "leverage", "turnover"]]
    centroids = points.groupby(result.peer_group).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), result.peer_group]

    assert list(centroids.index) == list(range(8)) and points.abs().max().max() <= 1
    assert (assigned_distances == distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_distances.sum()
        <= 0.25 * ((points - points.mean()) ** 2).to_numpy().sum()
    )


def test_flags_only_injected_unit_errors_and_misaligned_series(spark):
    rng, companies = random.Random(7), {}
    for i in range(60):
        revenue = [rng.randrange(8000, 12000) for _ in QUARTERS]
        companies[f"T{i}"] = {
            "Revenue": revenue,
            "Gross Profit": [amount / 2 for amount in revenue],
            "Other Items": [f"{10 ** rng.uniform(-2, 2):.4f}" for _ in QUARTERS],
            "Notes": ["N/A"],
            "Withheld": None,
        }
    # Inject synthetic anomalies: two unit errors (one in the latest quarter) and a missing element.
    companies["T1"]["Revenue"][5] *= 1000
    companies["T2"]["Gross Profit"][-1] /= 1000
    del companies["T3"]["Gross Profit"][0]
    bodies = {
        ticker: make_document(QUARTERS, income_statement=metrics)
        for ticker, metrics in companies.items()
    }
    bodies |= {
        "EMPTY": make_document(QUARTERS),
        "ERROR": json.dumps({"error": "quota"}),
    }

    flags = flag_suspect_figures(make_stored_documents_df(spark, bodies))

    assert sorted(
        collect_rows(flags, "ticker", "metric", "suspicion", "period", "shift")
    ) == [
        ("T1", "Revenue", "unit_slip", month(QUARTERS[5]), None),
        ("T2", "Gross Profit", "unit_slip", month(QUARTERS[-1]), None),
        ("T3", "Gross Profit", "misaligned", None, -1),
    ]
    assert collect_rows(
        flags.where("ticker = 'T1'").selectExpr("figure / expected")
    ) == [(1000,)]


def test_short_series_are_checked_against_other_frequency_or_reported_as_unchecked(
    spark,
):
    def make_body(annual_revenue, quarterly_revenue):
        def make_section(values):
            axis = {
                "Fiscal Year": QUARTERS[: len(values)],
                "Preliminary": [0] * len(values),
            }
            return axis | {"income_statement": {"Revenue": values}}

        return json.dumps(
            {
                "financials": {
                    "annuals": make_section(annual_revenue),
                    "quarterly": make_section(quarterly_revenue),
                }
            }
        )

    quarterly_revenue = [18, 19, 18, 20, 21, 20, 22, 21, 20]
    # Synthetic anomalies: the first two companies each have an annual value that is 1000x too large.
    bodies = {
        "TWO": make_body([72570, 82.22], quarterly_revenue),
        "ONE": make_body([79000], quarterly_revenue),
    }
    bodies |= {
        "SOUND": make_body([75, 82], quarterly_revenue),
        "LONE": make_body([75], []),
    }

    flags = flag_suspect_figures(make_stored_documents_df(spark, bodies))

    assert sorted(collect_rows(flags, "ticker", "figure")) == [
        ("ONE", 79000),
        ("TWO", 72570),
    ]
    assert sorted(
        collect_rows(
            unjudged_series(make_stored_documents_df(spark, bodies)), "check", "ticker"
        )
    ) == [
        *[("misaligned", ticker) for ticker in sorted(bodies)],
        ("unit_slip", "LONE"),
    ]


@pytest.mark.parametrize("name", discover_queries(predictions))
def test_models_return_finite_values_on_edge_case_data(spark, awkward_dir, name):
    result = discover_queries(predictions)[name](spark, awkward_dir).toPandas()
    assert np.isfinite(result.iloc[:, -1].astype(float)).all()
