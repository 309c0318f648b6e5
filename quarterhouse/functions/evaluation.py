"""Helpers that evaluate an expensive expression once, however often its result is referenced."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of at every reference."""
    return F.get(F.transform(F.array(value), body), 0)


def with_computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but each column is computed exactly once per row.

    Predicate pushdown inlines a projected expression into every pushed filter, and codegen
    defers it into the loop of a downstream ``explode``. Either would parse a document
    repeatedly. Emitting the columns from a single-row generator prevents both.
    """
    passthrough_columns = [name for name in rows.columns if name not in columns]
    computed = F.inline(F.array(F.struct(*columns.values())))
    return rows.select(*passthrough_columns, computed).toDF(
        *passthrough_columns, *columns
    )
