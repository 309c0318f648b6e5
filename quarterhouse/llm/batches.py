"""Utilities for processing Arrow batches in size-bounded chunks inside Spark tasks."""

import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from quarterhouse.session import temporary_setting
from quarterhouse.tasks import map_batches

Batches = Iterable[pa.RecordBatch]
Built = TypeVar("Built")

_ROW_BYTES = 64


def map_in_arrow(
    df: DataFrame, func: Callable[..., Batches], schema: str, **kwargs: object
) -> DataFrame:
    """Apply ``mapInArrow``, pickling this package's code by value to ship it to the workers."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    return map_batches(df, func, schema, **kwargs)


def make_arrow_udf(
    func: Callable[..., object], return_type: pa.DataType
) -> Callable[..., Column]:
    """Wrap a row-wise function in a UDF that transfers columns as Arrow batches."""

    def apply_to_batch(*columns: pa.Array) -> pa.Array:
        rows = zip(*columns)
        return pa.array(
            [func(*[value.as_py() for value in row]) for row in rows], return_type
        )

    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    return F.arrow_udf(apply_to_batch, from_arrow_type(return_type))


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap Arrow batches at 8 MB. Spark's default 64 MB batches are copied several times off-heap."""
    return temporary_setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: object
) -> Callable[[], Built]:
    """Broadcast ``args`` and return a getter that caches ``factory(*args)`` on each worker."""
    broadcast = spark.sparkContext.broadcast({"data": args})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["data"])
        return cache["built"]

    return get_or_create


def split_batches(
    batches: Batches, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into about ``max_bytes`` of a string or binary column."""
    for batch in batches:
        chunk_ids = (
            np.cumsum(pc.binary_length(batch[column]).to_numpy() + _ROW_BYTES)
            // max_bytes
        )
        for start, end in pairwise([*find_run_starts(chunk_ids), len(batch)]):
            yield batch.slice(start, end - start)


def rebatch_by_group(
    batches: Batches, keys: list[str], min_bytes: int = 0
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no group spans batches. The caller must bound group sizes."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = find_run_starts(*[batch[key].to_numpy() for key in keys])[-1]
        if (
            last_group_start
            and sum(chunk.nbytes for chunk in [*buffered, batch]) >= min_bytes
        ):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered, batch = [], batch[last_group_start:]
        buffered.append(batch)
    if buffered:
        yield pa.concat_batches(buffered)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets, including the end offset."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert ``flatten_bytes`` for any element size. ``offsets`` are in elements, not bytes."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive ranges to start offsets, followed by the end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges of ``sizes[i]`` values starting at ``starts[i]``, spaced by ``step``."""
    offsets = sizes_to_bounds(sizes)
    return np.repeat(starts - step * offsets[:-1], sizes) + np.arange(
        0, step * offsets[-1], step
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)
