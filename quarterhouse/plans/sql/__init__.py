"""Independent DuckDB SQL definitions of each query's expected result over the input tables.

Tests compare the Spark queries against these reference queries. A query can select from any other
by its file name; ``shared/`` contains those used only as CTEs.
"""

import re
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable

from quarterhouse.layout import STATEMENTS, STANDARD_METRICS


def build_expected_sql() -> dict[str, str]:
    """Return standalone reference SQL for each query that can be expressed in SQL."""

    def build_standalone_sql(name: str) -> str:
        ctes = [f"{cte_name} AS (\n{sql})" for cte_name, sql in steps_of(name).items()]
        return f"WITH {', '.join(ctes)} SELECT * FROM {name}"

    return {name: build_standalone_sql(name) for name in _build_queries()}


@cache
def steps_of(name: str) -> dict[str, str]:
    """Return the SQL for a query and its transitive dependencies, in dependency order."""
    sql_by_name = _build_queries() | _read(files(__package__) / "shared")
    ctes = {}
    for dependency in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql_by_name[name]):
        if dependency in sql_by_name:
            ctes |= steps_of(dependency)
    return ctes | {name: sql_by_name[name]}


def _build_queries() -> dict[str, str]:
    queries = dict(_read(files(__package__)))
    template = queries.pop("statement_table")
    for statement in STATEMENTS:
        columns = ",\n".join(
            f"max(cell_text) FILTER (metric = '{metric_key}') AS {column_name}"
            for column_name, metric_key in STANDARD_METRICS[statement.section].items()
        )
        queries[statement.table] = template.format(
            columns=columns, **statement._asdict()
        )
    return queries


@cache
def _read(folder: Traversable) -> dict[str, str]:
    sql_files = [file for file in folder.iterdir() if file.name.endswith(".sql")]
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8") for file in sql_files
    }
