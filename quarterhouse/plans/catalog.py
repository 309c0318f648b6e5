"""Registry of all queries by name, used by the CLI."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from quarterhouse.plans import (
    analytics,
    audits,
    documents,
    nightly,
    observations,
    predictions,
    scraping,
    statements,
    steps,
    streams,
    work_list,
)

QUERY_MODULES = (
    nightly,
    scraping,
    observations,
    work_list,
    documents,
    statements,
    audits,
    analytics,
    predictions,
    streams,
    steps,
)


def discover_queries(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = {
    name: query
    for module in QUERY_MODULES
    for name, query in discover_queries(module).items()
}
