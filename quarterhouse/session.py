"""SparkSession setup for the CLI. The library itself works with any session."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkConf
from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.app.name": "quarterhouse",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of a column expression costs more than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Twelve tables overflow the default codegen cache, which would make every batch recompile.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the package defaults and any config ``overrides``."""
    conf = SparkConf().setAll(list((_DEFAULTS | (overrides or {})).items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()


@contextmanager
def temporary_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a session config value and restore the previous value on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)
