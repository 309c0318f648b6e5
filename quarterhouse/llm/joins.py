"""Size-aware joins: tables that grow with the corpus are measured and broadcast only if small."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterhouse.operators.skew import filter_by_keys, salted_lookup
from quarterhouse.sources.scratch import checkpoint

MAX_BROADCAST_BYTES = 32 << 20

_NARROW_ROW_BYTES = 64


def materialize_with_join_hint(
    rows: DataFrame, payload_bytes: Column | int = 0
) -> DataFrame:
    """Materialize ``rows`` and hint a broadcast join if small, or a shuffle hash join otherwise.

    ``payload_bytes`` is the size of a row's arrays and strings.
    """
    rows = checkpoint(rows)
    return (
        F.broadcast(rows)
        if _is_broadcastable(rows, payload_bytes)
        else rows.hint("shuffle_hash")
    )


def prefiltered_join(
    rows: DataFrame, table: DataFrame, key: list[str], payload_bytes: Column | int = 0
) -> DataFrame:
    """Run a selective inner join, dropping most unmatched ``rows`` before any shuffle."""
    table = checkpoint(table)
    if _is_broadcastable(table, payload_bytes):
        return rows.join(F.broadcast(table), key)
    return filter_by_keys(rows, table, key, or_a_few_more=True).join(
        table.hint("shuffle_hash"), key
    )


def skew_safe_join(
    rows: DataFrame, table: DataFrame, key: str, spread_by: str, how: str
) -> DataFrame:
    """Join ``rows`` to a narrow lookup ``table`` with one row per key, handling skewed join keys.

    A table too large to broadcast uses a join salted on ``spread_by``, which reads ``rows`` twice.
    """
    table = checkpoint(table)
    if _is_broadcastable(table):
        return rows.join(F.broadcast(table), key, how)
    return salted_lookup(rows, table, key, spread_by, how)


def _is_broadcastable(rows: DataFrame, payload_bytes: Column | int = 0) -> bool:
    estimated_bytes = rows.agg(F.sum(F.lit(_NARROW_ROW_BYTES) + payload_bytes)).first()[
        0
    ]
    return (estimated_bytes or 0) <= MAX_BROADCAST_BYTES
