"""Build wide statement tables with one row per period entry and one column per metric key."""

import hashlib
import json
import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from quarterhouse.functions import document_parts as parts
from quarterhouse.functions.periods import parse_fiscal_period
from quarterhouse.functions.variants import parse_error_sql
from quarterhouse.layout import PRELIMINARY_FLAGS_KEY, PERIOD_LABELS_KEY, Statement
from quarterhouse.operators.documents import (
    explode_frequencies,
    explode_series,
    parse_documents,
)

_FIXED_FIELDS = (
    StructField("ticker", StringType()),
    StructField(PERIOD_LABELS_KEY, StringType()),
    StructField(PRELIMINARY_FLAGS_KEY, IntegerType()),
)
EMPTY_STATEMENT_SCHEMA = StructType(list(_FIXED_FIELDS))

_PLAIN_FIXED_NAMES = ("ticker", "fiscal_year", "preliminary")
_RESERVED_NAMES = (*EMPTY_STATEMENT_SCHEMA.names, "_layer", "_removed")
# Column metadata entry for the original metric key, since a collision can change the column name.
_METRIC_KEY = "metric"


def discover_metric_keys(documents: DataFrame) -> DataFrame:
    """Count, per section and metric key, the documents that have it and that have it as an array."""
    parsed = parse_documents(documents, read_figures=False)
    section_window = Window.partitionBy("frequency", "section").orderBy("metric")
    return (
        explode_series(explode_frequencies(parsed, sections=parts.section_shapes))
        .groupBy("frequency", "section", "metric")
        .agg(
            F.row_number().over(section_window).alias("column_no"),
            F.count("*").alias("documents"),
            F.count("series").alias("array_documents"),
        )
    )


def sample_documents(documents: DataFrame, sample_size: int = 1) -> DataFrame:
    """Return the first documents in ticker order as a deterministic sample for schema inference."""
    return documents.orderBy("ticker").limit(sample_size)


def split_sections(parsed: DataFrame, statements: Sequence[Statement]) -> DataFrame:
    """Return one row per document, with a column per statement section, label array and flag array.

    ``reason`` holds the error for documents that could not be fully parsed.
    """
    columns = {"reason": F.expr(parse_error_sql("body", parts.DOCUMENT_COLUMN))}
    for frequency in dict.fromkeys(statement.frequency for statement in statements):
        columns[f"{frequency}_labels"] = parts.labels(frequency)
        columns[f"{frequency}_flags"] = parts.flags(frequency)
    for statement in statements:
        columns[statement.table] = parts.section(*statement)
    return parsed.select("ticker", *columns.values()).toDF("ticker", *columns)


def collect_keys(
    sections: DataFrame, statements: Sequence[Statement]
) -> dict[Statement, list[str]]:
    """Collect the metric keys of all given statements in one pass, most frequent first.

    The keys are needed on the driver to build the table schemas.
    """
    key_arrays_sql = ", ".join(
        f"map_keys({statement.table})" for statement in statements
    )
    key_counts = (
        sections.selectExpr(f"posexplode(array({key_arrays_sql})) AS (statement, keys)")
        .selectExpr("statement", "explode(keys) AS key")
        .groupBy("statement", "key")
        .count()
        .collect()
    )
    keys_by_statement = {statement: [] for statement in statements}
    for row in sorted(key_counts, key=lambda row: (-row["count"], row.key)):
        keys_by_statement[statements[row.statement]].append(row.key)
    return keys_by_statement


def assign_column_names(
    keys: Iterable[str], existing_names: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Map each metric key to a unique column name, preserving existing assignments.

    The name defaults to the key. Spark column names are case-insensitive, so ``Revenue`` and
    ``revenue`` collide and the later one gets a hash suffix, as do reserved names like ``ticker``.
    """
    names = dict(existing_names or {})
    used_names = {_fold_case(name) for name in (*_RESERVED_NAMES, *names.values())}
    new_names = {}
    for key in keys:
        if key not in names:
            name = key
            while _fold_case(name) in used_names:
                name += "_" + hashlib.sha256(key.encode()).hexdigest()[:6]
            used_names.add(_fold_case(name))
            new_names[key] = name
    return names | dict(sorted(new_names.items()))


def get_metric_columns(table: DataFrame) -> dict[str, str]:
    """Return a statement table's mapping from metric key to column name."""
    return {
        field.metadata[_METRIC_KEY]: field.name
        for field in table.schema
        if _METRIC_KEY in field.metadata
    }


def flatten_statement(
    sections: DataFrame, statement: Statement, columns: Mapping[str, str]
) -> DataFrame:
    """Zip a section's parallel arrays into rows, null-padding or truncating to the label count."""
    labels = f"{statement.frequency}_labels"
    flags = f"{statement.frequency}_flags"
    keys = _array_literal(list(columns))
    series = F.transform(keys, lambda key: F.try_element_at(statement.table, key))
    arrays = [
        labels,
        flags,
        *[f"coalesce(series[{i}], array())" for i in range(len(columns))],
    ]
    fields = [
        StructField(name, StringType(), True, {_METRIC_KEY: key})
        for key, name in columns.items()
    ]
    schema = StructType([*_FIXED_FIELDS, *fields])
    return (
        sections.withColumn("series", series)
        .selectExpr(
            "ticker",
            f"inline(slice(arrays_zip({', '.join(arrays)}), 1, size({labels})))",
        )
        .toDF(*schema.names)
        .to(schema)
    )


def build_statement_table(parsed: DataFrame, statement: Statement) -> DataFrame:
    """Build one wide table from parsed documents. Schema discovery takes an extra pass."""
    sections = split_sections(parsed, [statement])
    keys = collect_keys(sections, [statement])[statement]
    return flatten_statement(sections, statement, assign_column_names(keys))


def select_metrics(table: DataFrame, metrics: Mapping[str, str]) -> DataFrame:
    """Select the fixed columns and ``metrics`` (alias to key), using null for missing keys."""
    renamed, metric_columns = _rename_by_position(table)
    metric_exprs = [
        f"{metric_columns.get(key, 'string(NULL)')} AS {name}"
        for name, key in metrics.items()
    ]
    return renamed.selectExpr(*_PLAIN_FIXED_NAMES, *metric_exprs)


def with_plain_names(table: DataFrame) -> DataFrame:
    """Normalize a statement table's column names to lowercase identifiers that need no quoting."""
    names = list(_PLAIN_FIXED_NAMES)
    for column in get_metric_columns(table).values():
        name = "_".join(re.findall("[a-z0-9]+", column.lower().replace("%", " pct")))
        name = name if name[:1].isalpha() else f"metric_{name}"
        while name in names:
            name += "_"
        names.append(name)
    return table.toDF(*names)


def unpivot_metrics(table: DataFrame, reloaded: DataFrame) -> DataFrame:
    """Unpivot non-null cells into rows with their original metric key; flag ``reloaded`` tickers."""
    renamed, metric_columns = _rename_by_position(table)
    metric_map = F.map_from_arrays(
        _array_literal(list(metric_columns)), F.expr(_cell_array(metric_columns))
    )
    return (
        renamed.join(
            reloaded.selectExpr("ticker", "true AS reloaded"), "ticker", "left"
        )
        .select(
            *_PLAIN_FIXED_NAMES,
            F.explode(metric_map).alias("metric", "cell_text"),
            F.isnotnull("reloaded").alias("reloaded"),
        )
        .filter("cell_text IS NOT NULL")
    )


def summarize_columns(tables: Mapping[Statement, DataFrame]) -> DataFrame:
    """Compute the row count, non-null count and lexicographic min and max per table and metric."""
    # Use a single aggregation grouped by column index. A separate aggregate per column would
    # take longer to compile than to run.
    column_labels, packed_tables = [], []
    for statement, table in tables.items():
        renamed, metric_columns = _rename_by_position(table)
        packed = renamed.selectExpr(
            str(len(column_labels)), _cell_array(metric_columns)
        )
        packed_tables.append(packed.toDF("first_no", "cells"))
        column_labels += [[statement.table, key] for key in metric_columns]
    column_stats = (
        reduce(DataFrame.union, packed_tables)
        .selectExpr("first_no", "posexplode(cells) AS (place, cell)")
        .groupBy(F.expr("first_no + place AS column_no"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(cell) AS filled"),
            F.expr("min(cell) AS min_text"),
            F.expr("max(cell) AS max_text"),
        )
    )
    return (
        column_stats.sparkSession.range(1)
        .select(
            F.posexplode(_array_literal(column_labels, "array<array<string>>")).alias(
                "column_no", "name"
            )
        )
        .selectExpr("column_no", "name[0] AS table_name", "name[1] AS metric")
        .join(column_stats, "column_no", "left")
        .fillna({"row_count": 0, "filled": 0})
        .drop("column_no")
    )


def summarize_tickers(tables: Mapping[Statement, DataFrame]) -> DataFrame:
    """Compute the row count, non-null metric cell count and latest period per table and ticker."""
    row_stats = []
    for statement, table in tables.items():
        renamed, metric_columns = _rename_by_position(table)
        non_null_flags = ", ".join(
            ["false", *[f"{column} IS NOT NULL" for column in metric_columns.values()]]
        )
        filled_sql = f"size(array_remove(array({non_null_flags}), false)) AS filled"
        row_stats.append(
            renamed.selectExpr(
                f"'{statement.table}' AS table_name",
                "ticker",
                "fiscal_year",
                filled_sql,
            )
        )
    return (
        reduce(DataFrame.union, row_stats)
        .groupBy("table_name", "ticker")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("filled").alias("filled"),
            F.max(parse_fiscal_period("fiscal_year")).alias("latest_period"),
        )
    )


def _rename_by_position(table: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Return the table with SQL-safe column names, and a mapping from metric key to new name."""
    metric_columns = {
        key: f"cell_{i}" for i, key in enumerate(get_metric_columns(table))
    }
    return table.toDF(*_PLAIN_FIXED_NAMES, *metric_columns.values()), metric_columns


def _cell_array(metric_columns: Mapping[str, str]) -> str:
    return f"array({', '.join(metric_columns.values())})::array<string>"


def _array_literal(values: list, data_type: str = "array<string>") -> Column:
    """Build an array literal via JSON. ``lit`` would call the JVM once per key, up to thousands."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def _fold_case(name: str) -> str:
    return name.upper().casefold().replace("\N{COMBINING DOT ABOVE}", "")
