"""Load landed files into validated staging tables and add uploads to the observation history."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterhouse.concurrency import run_concurrently
from quarterhouse.functions.addresses import is_document_file, ticker_from_file_name
from quarterhouse.functions.document_parts import DOCUMENT_COLUMN
from quarterhouse.functions.variants import parse_error_sql
from quarterhouse.operators.documents import parse_documents, with_document_state
from quarterhouse.operators.observations import (
    HISTORY_KEY,
    compact_history,
    compute_history_changes,
)
from quarterhouse.sources.csv_files import (
    OBSERVATION_COLUMNS,
    bad_records,
    good_records,
    parse_observation_files,
)
from quarterhouse.sources.landing import LandingZone
from quarterhouse.sources.scratch import cached, checkpoint
from quarterhouse.sources.warehouse import Warehouse

OBSERVATION_LANDING = "observation_landing"
OBSERVATION_STAGING = "observation_staging"
OBSERVATION_QUARANTINE = "observation_quarantine"
OBSERVATION_LOG = "observation_log"
OBSERVATION_HISTORY = "observation_history"
DOCUMENT_LANDING = "document_landing"
DOCUMENT_FILE_STAGING = "document_file_staging"
DOCUMENT_FILE_QUARANTINE = "document_file_quarantine"


def stage_observations(
    warehouse: Warehouse, new_files: DataFrame | None = None, folder: str | None = None
) -> DataFrame:
    """Write any new CSV files to the landing zone and sync the staging table with it.

    Every record is written to either ``observation_staging`` or ``observation_quarantine``.
    Returns the staging table.
    """
    table_transforms = {
        OBSERVATION_STAGING: good_records,
        OBSERVATION_QUARANTINE: bad_records,
    }
    parse_files = parse_observation_files
    return _stage_files(
        warehouse, OBSERVATION_LANDING, folder, new_files, parse_files, table_transforms
    )


def stage_documents(
    warehouse: Warehouse, new_files: DataFrame | None = None, folder: str | None = None
) -> DataFrame:
    """Write any new JSON files to the landing zone and sync the staging table with it.

    Returns ``document_file_staging``, which contains each file's ticker, body and parsed value.
    The ticker comes from the file name, never from the content. Invalid files, including empty
    ones, are staged with a null value and also written to ``document_file_quarantine``.
    """

    def parse_files(files: DataFrame) -> DataFrame:
        document_files = files.filter(is_document_file("file_path")).withColumnRenamed(
            "size", "body_bytes"
        )
        ticker = ticker_from_file_name("file_path")
        return with_document_state(
            parse_documents(document_files.withColumn("ticker", ticker))
        )

    def select_invalid_files(parsed: DataFrame) -> DataFrame:
        reason = F.expr(parse_error_sql("body", DOCUMENT_COLUMN)).alias("reason")
        invalid_files = parsed.filter("state = 'invalid'")
        return invalid_files.select(
            "file_path", "modified_at", "body", "ticker", "body_bytes", reason
        )

    table_transforms = {
        DOCUMENT_FILE_STAGING: lambda parsed: parsed,
        DOCUMENT_FILE_QUARANTINE: select_invalid_files,
    }
    return _stage_files(
        warehouse, DOCUMENT_LANDING, folder, new_files, parse_files, table_transforms
    )


def append_uploads(
    warehouse: Warehouse, initial_history: DataFrame, files: DataFrame
) -> DataFrame:
    """Append uploaded observations to ``observation_log``, seeded from ``initial_history``.

    Duplicate rows are preserved, but each file is appended only once. The scraper reuses file
    names every night, so files are identified by path and content hash.
    """
    observation_log = warehouse.read_or_create(
        OBSERVATION_LOG,
        initial_history.selectExpr(
            "'history' AS batch", *OBSERVATION_COLUMNS, "string(NULL) AS file_id"
        ),
    )
    files_with_id = files.withColumn(
        "file_id", F.concat(F.sha2("body", 256), "file_path")
    )
    new_files = files_with_id.join(
        observation_log.select("file_id").distinct(), "file_id", "left_anti"
    )
    new_rows = good_records(parse_observation_files(new_files)).withColumnRenamed(
        "file_name", "batch"
    )
    return warehouse.append(OBSERVATION_LOG, new_rows.select(*observation_log.columns))


def merge_uploads(
    warehouse: Warehouse, initial_history: DataFrame, files: DataFrame
) -> DataFrame:
    """Upsert uploaded observations into ``observation_history``.

    A missing table is seeded with the compacted ``initial_history``. Returns the table with each
    row's ``action``: ``inserted``, ``updated`` or ``kept``.
    """
    history = warehouse.read_or_create(
        OBSERVATION_HISTORY, compact_history(initial_history)
    )
    upload = compact_history(good_records(parse_observation_files(files)))
    changes = checkpoint(compute_history_changes(history, upload))
    merged = warehouse.upsert(OBSERVATION_HISTORY, changes.drop("action"), HISTORY_KEY)
    actions = changes.select(*HISTORY_KEY, "action")
    return merged.join(actions, list(HISTORY_KEY), "left").fillna({"action": "kept"})


def _stage_files(
    warehouse: Warehouse,
    name: str,
    folder: str | None,
    new_files: DataFrame | None,
    parse_files: Callable[[DataFrame], DataFrame],
    table_transforms: Mapping[str, Callable[[DataFrame], DataFrame]],
) -> DataFrame:
    """Parse new or changed files, upsert their rows, and return the first target table.

    Rows from deleted files are removed. The manifest of staged files is updated last, so a retry
    after an interrupted run detects the same changes.
    """
    landing_zone = LandingZone(warehouse, name, folder)
    manifest_table = f"{name}_staged"
    if new_files is not None:
        landing_zone.land(new_files)
    files = landing_zone.refresh()
    if not all(map(warehouse.exists, [*table_transforms, manifest_table])):
        with cached(parse_files(files)) as parsed:
            outputs = {
                table: transform(parsed)
                for table, transform in table_transforms.items()
            }
            outputs[manifest_table] = files.drop("body")
            writes = [partial(warehouse.replace, *output) for output in outputs.items()]
            return run_concurrently(warehouse.spark, *writes)[0]

    current_files = checkpoint(files.drop("body"))
    staged_files = warehouse.read(manifest_table)
    changed_files = checkpoint(current_files.subtract(staged_files))
    stale_files = checkpoint(staged_files.subtract(current_files))
    upsert = partial(warehouse.upsert, key=["file_path"], cleared=stale_files)
    with cached(parse_files(landing_zone.read(changed_files))) as parsed:
        writes = [
            partial(upsert, table, transform(parsed))
            for table, transform in table_transforms.items()
        ]
        staging_df, *_ = run_concurrently(warehouse.spark, *writes)
    upsert(manifest_table, changed_files)
    return staging_df
