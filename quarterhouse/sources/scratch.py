"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from quarterhouse.session import temporary_setting
from quarterhouse.sources.filesystem import Location

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEAN_UP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_SHARED_FOLDER_SETTING, None)
    if not sc.getCheckpointDir():
        if not configured_dir and sc.master.split("[")[0] != "local":
            raise ValueError(
                f"set {_SHARED_FOLDER_SETTING} to a folder that executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="quarterhouse-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Generate a unique path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/quarterhouse_{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a narrow DataFrame, truncating lineage so all readers see the same rows."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache incoming rows for reuse, which also gives joins accurate size statistics."""
    rows.persist().count()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path in the shared folder and delete it recursively on exit."""
    path = new_scratch_path(spark)
    try:
        yield path
    finally:
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


@contextmanager
def scratch_table(
    rows: DataFrame, least_task_bytes: int = 1 << 16, compression: str | None = None
) -> Iterator[DataFrame]:
    """Stage a wide DataFrame as temporary Parquet so that downstream writes can prune columns.

    Tables too small to use every core are coalesced, which reduces the number of output files.
    """
    spark = rows.sparkSession
    with scratch_folder(spark) as path:
        rows.write.parquet(path, compression=compression)
        staged_df = spark.read.schema(rows.schema).parquet(path)
        num_partitions = 1 + Location(spark, path).size() // least_task_bytes
        yield (
            staged_df.coalesce(num_partitions)
            if num_partitions < spark.sparkContext.defaultParallelism
            else staged_df
        )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete shuffle files as soon as each query finishes.

    Use in jobs where every step saves its result, to keep disk usage from accumulating.
    """
    return temporary_setting(spark, _SHUFFLE_CLEAN_UP_SETTING, "true")
