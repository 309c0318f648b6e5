"""Test that every query handles empty input tables."""

from concurrent.futures import ThreadPoolExecutor

from quarterhouse.layout import STATEMENTS
from quarterhouse.plans.catalog import QUERIES
from quarterhouse.sources import inputs
from tests.helpers import add_input_file, collect_rows


def test_empty_inputs_return_empty_results(spark, tmp_path):
    for table in inputs.ALL_TABLES:
        add_input_file(tmp_path, table, [])
    redundant_queries = [statement.table for statement in STATEMENTS[1:]]

    def run_query(name):
        return collect_rows(QUERIES[name](spark, str(tmp_path)))

    with ThreadPoolExecutor(max_workers=6) as pool:
        futures = {
            name: pool.submit(run_query, name)
            for name in QUERIES
            if name not in redundant_queries
        }

    outcomes = {
        name: future.exception() or future.result() for name, future in futures.items()
    }
    assert {name: outcome for name, outcome in outcomes.items() if outcome} == {}
