"""Exactly-once micro-batch sinks for warehouse tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quarterhouse.operators.skew import filter_by_keys
from quarterhouse.sources.scratch import cached, checkpoint
from quarterhouse.sources.warehouse import Warehouse


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Start a streaming query, checkpointed alongside its tables to keep batch IDs in sync."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", warehouse.folder(f"checkpoints/{name}"))
        .trigger(**trigger)
        .start()
    )


def merge_batch(
    warehouse: Warehouse,
    table: str,
    updates: DataFrame,
    key: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
    batch_id: int,
) -> None:
    """Merge a micro-batch into a table that also serves as the aggregation state.

    ``combine`` aggregates rows with the table's schema, and must give the same result whether
    applied to all rows at once or incrementally. Only the batch's key range is read, and only its
    keys are upserted. The batch ID is committed with the data, so a replayed batch is skipped.
    """
    if warehouse.has_batch(table, batch_id):
        return
    if not warehouse.exists(table):
        warehouse.replace(table, combine(updates).sortWithinPartitions(*key), batch_id)
        return
    with cached(combine(updates)) as incoming:
        merged = combine(
            filter_by_keys(warehouse.read(table), incoming, key).unionByName(incoming)
        )
        warehouse.upsert(
            table, merged.sortWithinPartitions(*key), key, batch_id=batch_id
        )


def log_batch(
    warehouse: Warehouse,
    table: str,
    batch: DataFrame,
    key: Sequence[str],
    batch_id: int,
) -> DataFrame:
    """Idempotently append a micro-batch to a log table and return all logged rows for its keys.

    The first key column must be a time column. Rows are written in key order, so Parquet
    statistics let reads skip data outside the batch's time range.
    """
    batch = checkpoint(batch)
    if not warehouse.has_batch(table, batch_id):
        warehouse.append(table, batch.sort(*key), batch_id)
    return filter_by_keys(warehouse.read(table), batch.select(*key).distinct(), key)
