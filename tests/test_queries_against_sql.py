"""Row-level comparison of each query against its reference SQL, where one exists."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from quarterhouse.plans.catalog import QUERIES
from quarterhouse.plans.sql import build_expected_sql
from tests.helpers import ExpectedResults, to_multiset

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


@pytest.fixture(scope="module", params=["given", "awkward"])
def results(request, spark, cluster_like, data_root, awkward_dir):
    """Run the selected queries in a thread pool and yield the expected results and query futures."""
    use_standard_data = request.param == "given"
    session, data_dir = (
        (spark, str(data_root / "sf0.01"))
        if use_standard_data
        else (cluster_like, awkward_dir)
    )

    def run_query(name):
        result = QUERIES[name](session, data_dir)
        return result.dtypes, to_multiset(result)

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(max_workers=6)
    yield ExpectedResults(data_dir), {
        name: pool.submit(run_query, name) for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name in build_expected_sql()]
)
def test_query_matches_reference_sql(results, name):
    expected, futures = results
    reference = expected[name]
    expected_types = [
        _SPARK_TYPES.get(str(sql_type), str(sql_type).lower())
        for sql_type in reference.types
    ]

    dtypes, rows = futures[name].result()

    assert dtypes == list(zip(reference.columns, expected_types))
    assert rows == to_multiset(reference.fetchall())
    assert rows
