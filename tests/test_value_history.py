"""The history of figures when documents expand to more cells than one task should sort."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from quarterhouse.functions.evaluation import with_computed
from quarterhouse.operators import value_history as history
from quarterhouse.sources.inputs import API_RESPONSES
from tests.helpers import (
    parse_timestamp,
    to_multiset,
    make_document,
    make_df,
    month,
    make_stored_documents_df,
)

LABELS = ["2023-03", "2023-06", "2023-09", "2023-12"]
METRICS = ["Revenue", "Cost of Sales", "Gross Profit", "Operating Income", "Net Income"]
VERSIONS = 1200
CELLS_PER_TASK = 600


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(history, "_VERSIONS_PER_SEGMENT", 100)
    monkeypatch.setattr(history, "_CELLS_PER_STRETCH", CELLS_PER_TASK // 10)
    monkeypatch.setattr(history, "_CELLS_PER_TASK", CELLS_PER_TASK)


def make_responses_and_expected_history(tickers):
    # The answers, and the error pages among them, are made up for the test.
    chooser = random.Random(3)
    calls = []
    seen = defaultdict(list)
    figures = {metric: [1] * len(LABELS) for metric in METRICS}
    for number in range(VERSIONS):
        ticker = f"T{number % tickers}"
        time = parse_timestamp("2024-01-01") + timedelta(hours=number // 3)
        if chooser.random() < 0.05:
            calls.append(
                (number, ticker, time, 200, chooser.choice([None, "<html>", "{}"]))
            )
            continue
        series = figures[chooser.choice(METRICS)]
        series[chooser.randrange(len(LABELS))] = chooser.choice([1, 2, 3, "N/A"])
        calls.append(
            (number, ticker, time, 200, make_document(LABELS, income_statement=figures))
        )
        for metric, series in figures.items():
            for label, cell in zip(LABELS, series):
                if cell != "N/A":
                    seen[ticker, month(label), metric].append((cell, time))
    expected = []
    for figure, values in seen.items():
        runs = [next(run) for _, run in groupby(values, key=lambda value: value[0])]
        ends = [start for _, start in runs[1:]] + [None]
        expected += [
            (*figure, n, *run, end) for n, (run, end) in enumerate(zip(runs, ends), 1)
        ]
    return calls, expected


@pytest.mark.parametrize("tickers", [1, 60, 600])
def test_no_task_sorts_many_more_cells_than_its_share(spark, monkeypatch, tickers):
    expanded = []

    def noting_cells(cells, **columns):
        expanded.append(cells.select(F.spark_partition_id()))
        return with_computed(cells, **columns)

    monkeypatch.setattr(history, "with_computed", noting_cells)
    calls, _ = make_responses_and_expected_history(tickers)
    history.build_value_history(
        make_stored_documents_df(spark, {}), make_df(spark, API_RESPONSES, calls)
    )

    sizes = [size for tasks in expanded for size in to_multiset(tasks).values()]
    assert sum(sizes) > 20 * CELLS_PER_TASK
    assert max(sizes) < 3 * CELLS_PER_TASK


@pytest.mark.parametrize("tickers", [1, 60, 350, 600])
def test_cutting_long_histories_changes_no_run(spark, tickers):
    calls, expected = make_responses_and_expected_history(tickers)
    responses = make_df(spark, API_RESPONSES, calls + calls[::7])
    assert to_multiset(
        history.build_value_history(make_stored_documents_df(spark, {}), responses)
    ) == to_multiset(expected)


def test_answers_without_a_ticker_make_one_history(spark):
    calls, expected = make_responses_and_expected_history(tickers=1)
    responses = make_df(
        spark, API_RESPONSES, [(call[0], None, *call[2:]) for call in calls]
    )
    spans = history.build_value_history(make_stored_documents_df(spark, {}), responses)
    assert to_multiset(spans) == to_multiset((None, *run[1:]) for run in expected)
