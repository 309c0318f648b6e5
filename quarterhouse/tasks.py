"""Run small Python functions inside Spark tasks."""

import sys
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def map_batches(
    rows: DataFrame,
    function: Callable[..., Iterator[pa.RecordBatch]],
    schema: StructType | str,
    **kwargs: object,
) -> DataFrame:
    """Apply ``function`` to Arrow record batches with ``mapInArrow``.

    The function's module is pickled by value, so it need not be installed on the executors.
    """
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return rows.mapInArrow(partial(function, **kwargs), schema)
