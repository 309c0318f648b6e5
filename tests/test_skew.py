"""Skew-handling operators, checked against plain Python on data with one hot key."""

import calendar
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from quarterhouse.operators import allowance, skew
from quarterhouse.operators.companies import connected_components
from quarterhouse.operators.scrape import assign_chunks
from quarterhouse.operators.value_history import build_value_history
from quarterhouse.sources.inputs import API_RESPONSES
from tests.helpers import (
    parse_timestamp,
    to_multiset,
    make_document,
    make_df,
    month,
    get_physical_plan,
    collect_rows,
    make_stored_documents_df,
)

SCHEMA = "key string, id bigint, value bigint"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    keys = rng.choices(["hot"] * 20 + list("aekz"), k=600)
    values = [rng.choice([None, rng.randrange(n + 1)]) for n in range(600)]
    return list(zip(keys, range(600), values))


def compute_max_partition_fraction(df):
    sizes = Counter(collect_rows(df.select(F.spark_partition_id())))
    return max(sizes.values()) / sizes.total()


def test_salted_lookup_matches_left_join_and_distributes_hot_key(cluster_like, rows):
    names = {"hot": "Hot", "a": "A", "unused": "U"}
    lookup_df = make_df(cluster_like, "key string, name string", names.items())
    joined_df = skew.salted_lookup(
        make_df(cluster_like, SCHEMA, rows), lookup_df, "key", spread_by="id"
    )
    assert to_multiset(joined_df) == to_multiset(
        [(*row, names.get(row[0])) for row in rows]
    )
    assert compute_max_partition_fraction(joined_df) < 0.3


def test_broadcasts_only_within_row_threshold(cluster_like, monkeypatch):
    monkeypatch.setattr(skew, "_MAX_BROADCAST_ROWS", 3)
    for count, should_broadcast in [(3, True), (4, False)]:
        right_df = skew.broadcast_if_small(cluster_like.range(count))
        assert (
            "Broadcast" in get_physical_plan(cluster_like.range(9).join(right_df, "id"))
        ) == should_broadcast


def test_preceding_max_carries_across_segments(cluster_like, rows):
    def get_preceding_max(key, row_id):
        preceding_values = [
            value
            for k, n, value in rows
            if k == key and n < row_id and value is not None
        ]
        return max(preceding_values, default=None)

    result_df = skew.with_preceding_max(
        make_df(cluster_like, SCHEMA, rows), "key", ["id"], top="value"
    )
    assert dict(collect_rows(result_df, "id", "top")) == {
        n: get_preceding_max(k, n) for k, n, _ in rows
    }


def test_segments_split_hot_key(cluster_like, rows):
    segmented_df = skew.partition_into_segments(
        make_df(cluster_like, SCHEMA, rows), "key", "id"
    )
    assert max(to_multiset(segmented_df.select(skew.SEGMENT)).values()) < 0.3 * len(
        rows
    )


@pytest.mark.parametrize("change_rate", [0.005, 0.3])
def test_value_history_merges_runs_across_segments(cluster_like, rows, change_rate):
    rng = random.Random(8)
    amount = 1
    responses = []
    values_by_ticker = defaultdict(list)
    for ticker, response_id, value in rows:
        amount = 3 - amount if rng.random() < change_rate else amount
        timestamp = parse_timestamp("2024-01-01") + timedelta(
            days=response_id // 200, seconds=response_id // 7
        )
        cell = "N/A" if value is None else f"{amount}.{'0' * (1 + response_id % 2)}"
        body = make_document(["2023-12"], income_statement={"Revenue": [cell]})
        responses.append((response_id, ticker, timestamp, 200, body))
        if value is not None:
            values_by_ticker[ticker].append((amount, timestamp))
    expected = []
    for ticker, values in values_by_ticker.items():
        runs = [next(run) for _, run in groupby(values, key=lambda value: value[0])]
        end_times = [start for _, start in runs[1:]] + [None]
        expected += [
            (ticker, n, *run, end)
            for n, (run, end) in enumerate(zip(runs, end_times), 1)
        ]

    history_df = build_value_history(
        make_stored_documents_df(cluster_like, {}),
        make_df(cluster_like, API_RESPONSES, responses * 2),
    )
    assert to_multiset(history_df.drop("period", "metric")) == to_multiset(expected)


def test_ranks_rows_within_each_key(cluster_like, rows):
    ranked_df = skew.with_rank(
        make_df(cluster_like, SCHEMA, rows), [F.desc("id")], key=["key"]
    )
    group_sizes = Counter(key for key, _, _ in rows)
    expected = [
        (row_id, sum(k == key and n >= row_id for k, n, _ in rows), group_sizes[key])
        for key, row_id, _ in rows
    ]
    assert sorted(collect_rows(ranked_df, "id", "place", "group_size")) == expected


@pytest.mark.parametrize(
    "count, sizes", [(0, []), (1, [1]), (6, [3, 3]), (7, [3, 3, 1])]
)
def test_chunk_sizes(spark, count, sizes):
    lines_df = make_df(
        spark, "line_no bigint, ticker string", [(n * n, None) for n in range(count)]
    )
    chunks = [
        chunk
        for _, chunk in sorted(
            collect_rows(assign_chunks(lines_df), "line_no", "chunk")
        )
    ]
    assert chunks == [chunk for chunk, size in enumerate(sizes) for _ in range(size)]


def test_connected_components_of_long_chain_and_large_star(spark):
    chain = random.Random(2).sample(range(100), 100)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(leaf, 1000) for leaf in range(1000, 1500)] + [(1200, 999)]
    roots_df = connected_components(make_df(spark, "node bigint, parent bigint", edges))
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 999) for node in range(1000, 1500)
    ]
    assert sorted(collect_rows(roots_df)) == expected


@pytest.fixture(scope="module")
def backlog():
    """Return a work list that exceeds two months of API quota, ordered by urgency."""
    stored_periods = (
        [None] * 1500 + [month("2022-01")] * 1500 + [month("2023-09")] * 2500
    )
    return [
        (f"T{n % 1500:04}{n}", month("2023-12"), period)
        for n, period in enumerate(stored_periods)
    ]


def sort_tickers_by_priority(backlog):
    return [
        row[0] for row in sorted(backlog, key=lambda row: (row[2] or date.min, row[0]))
    ]


def test_selects_most_urgent_tickers_within_quota(spark, backlog):
    work_list_df = make_df(spark, "ticker string, published date, held date", backlog)
    selected = collect_rows(
        allowance.select_most_urgent(work_list_df), "priority", "ticker"
    )
    assert sorted(selected) == list(
        enumerate(sort_tickers_by_priority(backlog)[:2000], start=1)
    )


@pytest.mark.parametrize("calls", [2000, 100])
def test_schedules_backlog_over_consecutive_nights(cluster_like, backlog, calls):
    night, nights = date(2024, 1, 30), []
    while len(nights) < len(backlog):
        nights += [night] * (calls // calendar.monthrange(night.year, night.month)[1])
        night += timedelta(days=1)
    work_list_df = make_df(
        cluster_like, "ticker string, published date, held date", backlog
    )
    schedule_df = allowance.schedule_backlog(work_list_df, F.lit(nights[0]), calls)
    assert to_multiset(schedule_df) == to_multiset(
        zip(sort_tickers_by_priority(backlog), range(1, len(nights) + 1), nights)
    )


def test_quota_is_exhausted_at_2000th_call_by_timestamp(cluster_like):
    timestamps = [
        parse_timestamp("2024-01-01") + timedelta(minutes=n // 2) for n in range(2100)
    ]
    responses = [
        (-n, "HOT", timestamp, None if n < 5 else 200, None)
        for n, timestamp in enumerate(timestamps)
    ]
    responses += [*responses[:50], (1, "A", parse_timestamp("2024-02-01"), 200, None)]
    assert sorted(
        collect_rows(
            allowance.compute_monthly_usage(
                make_df(cluster_like, API_RESPONSES, responses)
            )
        )
    ) == [
        (month("2024-01"), 2100, 5, 1, -100, timestamps[1999]),
        (month("2024-02"), 1, 0, 1, 1999, None),
    ]
