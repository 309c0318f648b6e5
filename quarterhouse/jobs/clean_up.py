"""Apply retention rules by copying the objects still needed. Source data is never modified."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterhouse.concurrency import run_concurrently
from quarterhouse.operators import retention
from quarterhouse.sources.warehouse import Warehouse

EXCLUDED_OBJECTS = "left_out_objects"

_AUDIT_COLUMNS = ("body_bytes", "decision")


def copy_retained_objects(
    warehouse: Warehouse,
    documents: DataFrame,
    observation_files: DataFrame,
    document_files: DataFrame,
    lines: DataFrame,
) -> DataFrame:
    """Write ``kept_<table>`` per input plus ``left_out_objects``; return all retention decisions."""
    # Compute sizes before any join so that listing excluded objects does not shuffle their bodies.
    documents, observation_files, document_files = map(
        _with_body_bytes, (documents, observation_files, document_files)
    )
    marked_by_source = {
        ("stored_documents", "ticker"): retention.mark_documents(documents, lines),
        ("observation_files", "file_path"): retention.mark_observation_files(
            observation_files
        ),
        ("document_files", "file_path"): retention.mark_document_files(
            document_files, lines
        ),
    }
    is_retained = F.col("decision") == retention.KEEP
    copy_actions = [
        partial(
            warehouse.replace,
            f"kept_{table}",
            df.filter(is_retained).drop(*_AUDIT_COLUMNS),
        )
        for (table, _), df in marked_by_source.items()
    ]
    excluded_decisions = [
        _select_decisions(df.filter(~is_retained), *source)
        for source, df in marked_by_source.items()
    ]
    *retained_dfs, excluded_df = run_concurrently(
        warehouse.spark,
        *copy_actions,
        partial(
            warehouse.replace,
            EXCLUDED_OBJECTS,
            reduce(DataFrame.union, excluded_decisions),
        ),
    )
    retained_decisions = [
        _select_decisions(
            _with_body_bytes(df).withColumn("decision", F.lit(retention.KEEP)), *source
        )
        for source, df in zip(marked_by_source, retained_dfs)
    ]
    return reduce(DataFrame.union, retained_decisions, excluded_df)


def _with_body_bytes(objects: DataFrame) -> DataFrame:
    return objects.withColumn("body_bytes", F.octet_length("body").cast("bigint"))


def _select_decisions(objects: DataFrame, table: str, key: str) -> DataFrame:
    return objects.selectExpr(
        f"'{table}' AS source_table", f"{key} AS object_key", *_AUDIT_COLUMNS
    )
