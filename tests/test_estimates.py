"""Compare sketch-based quantile and distinct count estimates with exact values."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest

from quarterhouse.operators import observations, profiles
from quarterhouse.plans.analytics import approx_metric_quantiles
from quarterhouse.plans.observations import approx_ticker_coverage
from quarterhouse.sources.inputs import OBSERVATIONS
from tests.helpers import (
    ExpectedResults,
    parse_timestamp,
    make_document,
    make_df,
    read_rows,
    collect_rows,
    make_stored_documents_df,
)


def assert_quantiles_within_tolerance(estimates, groups):
    assert {row[:3] for row in estimates} == set(groups)
    for section, metric, period, count, *quantile_values in estimates:
        group_values = sorted(groups[section, metric, period])
        assert count == len(group_values) and quantile_values == sorted(quantile_values)
        for value, quantile in zip(quantile_values, profiles.QUANTILES.values()):
            ranks = range(
                bisect_left(group_values, value) + 1,
                bisect_right(group_values, value) + 1,
            )
            assert any(
                abs(rank - quantile * count) <= 0.01 * count + 1 for rank in ranks
            )


def test_approx_quantiles_are_group_values_within_rank_tolerance(
    spark, data_root, awkward_dir
):
    for data_dir in (str(data_root / "sf0.01"), awkward_dir):
        cells = ExpectedResults(data_dir)["cells"]
        groups = defaultdict(list)
        quarterly_cells = cells.filter(
            "source = 'stored' AND frequency = 'quarterly' AND dated"
        )
        for *group_key, amount in quarterly_cells.select(
            "section, metric, period, amount"
        ).fetchall():
            if amount is not None:
                groups[tuple(group_key)].append(amount)
        assert_quantiles_within_tolerance(
            collect_rows(approx_metric_quantiles(spark, data_dir)), groups
        )


@pytest.mark.parametrize("millionths", [range(0, 900_000, 3001), range(1, 201)])
def test_quantiles_preserve_digits_beyond_double_precision(spark, millionths):
    texts = [f"123456789012345.{fraction:06}" for fraction in millionths]
    bodies = {
        text: make_document(["2023-12"], balance_sheet={"Cash": [text]})
        for text in texts
    }
    [estimate] = collect_rows(
        profiles.estimate_metric_quantiles(make_stored_documents_df(spark, bodies))
    )
    assert_quantiles_within_tolerance([estimate], {estimate[:3]: map(Decimal, texts)})


def test_coverage_estimate_is_within_five_percent(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    tickers_by_night = defaultdict(list)
    for ticker, _, _, timestamp in read_rows(data_dir, OBSERVATIONS):
        if ticker is not None:
            tickers_by_night[(timestamp - timedelta(hours=23)).date()].append(ticker)
    estimates = collect_rows(approx_ticker_coverage(spark, data_dir))

    assert {row[:2] for row in estimates} == {
        (night, len(tickers)) for night, tickers in tickers_by_night.items()
    }
    for night, _, *counts in estimates:
        for window_days, estimate in zip([1, 30], counts):
            exact = len(
                {
                    t
                    for lag in range(window_days)
                    for t in tickers_by_night.get(night - timedelta(lag), [])
                }
            )
            assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_coverage_uses_calendar_window_and_counts_empty_ticker(spark):
    ticker_days = [
        ("A", "01-01"),
        ("", "01-30"),
        (None, "01-15"),
        ("B", "01-31"),
        ("B", "01-31"),
    ]
    rows = [
        (ticker, None, None, parse_timestamp(f"2024-{day} 23:00"))
        for ticker, day in ticker_days
    ]
    sketches_df = observations.build_nightly_sketches(
        make_df(spark, OBSERVATIONS, rows)
    )
    estimates = sorted(collect_rows(observations.estimate_ticker_coverage(sketches_df)))
    assert [row[1:] for row in estimates] == [(1, 1, 1), (1, 1, 2), (2, 1, 2)]
