"""Full and incremental builds of the wide statement tables."""

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterhouse.concurrency import run_concurrently
from quarterhouse.jobs import store
from quarterhouse.layout import STATEMENTS, Statement
from quarterhouse.operators.audits import load_violations
from quarterhouse.operators.documents import parse_documents
from quarterhouse.operators.profiles import count_non_null_cells
from quarterhouse.operators.statements import (
    EMPTY_STATEMENT_SCHEMA,
    collect_keys,
    summarize_columns,
    sample_documents,
    flatten_statement,
    get_metric_columns,
    assign_column_names,
    split_sections,
)
from quarterhouse.operators.versions import to_store_schema
from quarterhouse.sources.scratch import checkpoint, scratch_table
from quarterhouse.sources.warehouse import Warehouse

INVALID_DOCUMENTS = "invalid_documents"
LOAD_VIOLATIONS = "load_violations"

# Minimum bytes of a table's own section that each of its write tasks should receive.
_MIN_SECTION_BYTES = 512 << 10

StatementTables = dict[Statement, DataFrame]


class StrictLoadError(ValueError):
    """Raised when documents contain labels, flags or values that violate strict column types."""


def build_tables(
    warehouse: Warehouse,
    parsed: DataFrame,
    statements: Sequence[Statement] = STATEMENTS,
    keys: Mapping[Statement, Sequence[str]] | None = None,
    revision: int | None = None,
) -> StatementTables:
    """Overwrite the statement tables from parsed documents and return the written tables.

    Columns are inferred from the keys of all documents unless ``keys`` is provided. Documents are
    read once and split by section, so each write scans only its own section. Tickers whose
    document could not be fully parsed are written to ``invalid_documents`` with the reason.

    If the documents come from the store, ``revision`` is the store revision they were read at.
    """
    with _materialize_sections(parsed, statements) as sections:
        if keys is None:
            keys = collect_keys(sections, statements)

        def build_table(statement: Statement) -> DataFrame:
            rows = flatten_statement(
                sections, statement, assign_column_names(keys[statement])
            )
            return warehouse.replace(statement.table, rows, revision)

        *tables, _ = run_concurrently(
            warehouse.spark,
            *[partial(build_table, statement) for statement in statements],
            partial(
                warehouse.replace,
                INVALID_DOCUMENTS,
                _select_invalid_documents(sections),
                revision,
            ),
        )
    return dict(zip(statements, tables))


def build_missing_tables(
    warehouse: Warehouse,
    parsed: DataFrame,
    statements: Sequence[Statement] = STATEMENTS,
) -> None:
    """Build any missing tables from the store's documents or its seed data."""
    missing_statements = [
        statement for statement in statements if not warehouse.exists(statement.table)
    ]
    if missing_statements:
        build_tables(
            warehouse,
            parsed,
            missing_statements,
            revision=store.get_store_revision(warehouse),
        )


def build_from_sample(warehouse: Warehouse, documents: DataFrame) -> DataFrame:
    """Build all tables with a schema inferred from the first document and report the data loss.

    Returns one row per key found in any document, with a ``kept`` flag and the number of cells
    written and lost.
    """
    sample = checkpoint(sample_documents(documents))
    keys = collect_keys(split_sections(parse_documents(sample), STATEMENTS), STATEMENTS)
    column_stats = summarize_columns(
        build_tables(warehouse, parse_documents(documents), keys=keys)
    )
    return (
        count_non_null_cells(documents)
        .withColumn("table_name", F.concat_ws("_", "frequency", "section"))
        .join(column_stats, ["table_name", "metric"], "left")
        .withColumn("schema_ticker", sample.select(F.min("ticker")).scalar())
        .selectExpr(
            "frequency",
            "section",
            "metric",
            "schema_ticker",
            "filled IS NOT NULL AS kept",
            "coalesce(filled, 0) AS cells_written",
            "if(filled IS NULL, cells, 0) AS cells_lost",
        )
    )


def load_incremental(
    warehouse: Warehouse,
    parsed: DataFrame,
    statements: Sequence[Statement] = STATEMENTS,
    revision: int | None = None,
) -> StatementTables:
    """Upsert the given tickers' rows, producing the same result as a full rebuild.

    No other documents are read and no other rows are written. A document without period rows
    deletes its ticker's rows. New keys add columns, and existing columns keep their names.
    """
    with _materialize_sections(parsed, statements) as sections:
        keys = collect_keys(sections, statements)

        def upsert_table(statement: Statement) -> DataFrame:
            target_df = warehouse.read(statement.table, empty_as=EMPTY_STATEMENT_SCHEMA)
            columns = assign_column_names(
                keys[statement], get_metric_columns(target_df)
            )
            rows = flatten_statement(sections, statement, columns)
            return warehouse.upsert(
                statement.table, rows, ["ticker"], sections, revision
            )

        *tables, _ = run_concurrently(
            warehouse.spark,
            *[partial(upsert_table, statement) for statement in statements],
            partial(
                warehouse.upsert,
                INVALID_DOCUMENTS,
                _select_invalid_documents(sections),
                ["ticker"],
                sections,
                revision,
            ),
        )
    return dict(zip(statements, tables))


def sync_tables_with_store(warehouse: Warehouse) -> StatementTables:
    """Sync all tables with the store, regardless of which jobs previously wrote to either.

    Only documents stored since the oldest table revision are loaded. Tables that are missing or
    were built from documents outside the store are fully rebuilt.
    """
    store_revision = store.get_store_revision(warehouse)
    table_revisions = {
        statement: warehouse.last_batch(statement.table) for statement in STATEMENTS
    }
    if statements_to_rebuild := [
        statement for statement in STATEMENTS if table_revisions[statement] is None
    ]:
        all_documents = parse_documents(store.read_store(warehouse))
        build_tables(
            warehouse, all_documents, statements_to_rebuild, revision=store_revision
        )
    oldest_revision = min(
        {
            store_revision,
            warehouse.last_batch(INVALID_DOCUMENTS),
            *table_revisions.values(),
        }
        - {None}
    )
    if oldest_revision < store_revision:
        changed_documents = store.read_store(warehouse, after_revision=oldest_revision)
        if not changed_documents.isEmpty():
            return load_incremental(
                warehouse, parse_documents(changed_documents), revision=store_revision
            )
    return {statement: warehouse.read(statement.table) for statement in STATEMENTS}


def write_tables(warehouse: Warehouse, incremental: bool = False) -> StatementTables:
    """Publish the store and refresh all tables from it, either fully or incrementally."""
    parsed = store.refresh_staging(warehouse)
    if incremental:
        return sync_tables_with_store(warehouse)
    return build_tables(warehouse, parsed, revision=store.get_store_revision(warehouse))


def load_files(warehouse: Warehouse, files: DataFrame) -> StatementTables:
    """Upsert landed files (one per ticker) into the store and all tables, regardless of age."""
    store.put_documents(
        warehouse, to_store_schema(files.withColumnRenamed("modified_at", "fetched_at"))
    )
    return sync_tables_with_store(warehouse)


def validate_load(
    warehouse: Warehouse, documents: DataFrame, strict: bool = False
) -> DataFrame:
    """Write and return ``load_violations``. In strict mode, raise if there are any violations."""
    violations = warehouse.replace(LOAD_VIOLATIONS, load_violations(documents))
    if strict and not violations.isEmpty():
        raise StrictLoadError(
            f"{violations.count()} violations, see {warehouse.catalog_name(LOAD_VIOLATIONS)}"
        )
    return violations


def _materialize_sections(
    parsed: DataFrame, statements: Sequence[Statement]
) -> AbstractContextManager[DataFrame]:
    return scratch_table(
        split_sections(parsed, statements), len(statements) * _MIN_SECTION_BYTES
    )


def _select_invalid_documents(sections: DataFrame) -> DataFrame:
    return sections.filter("reason IS NOT NULL").select("ticker", "reason")
