"""Helpers for building small test inputs and comparing results."""

import json
from collections import Counter
from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quarterhouse.plans.sql import steps_of
from quarterhouse.sources import inputs
from quarterhouse.sources.inputs import InputTable

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


class Stopped(Exception):
    """Raised by a test to simulate an interrupted job."""


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def make_document(labels: list, flags: list | None = None, **sections: dict) -> str:
    """Build a JSON document body containing only quarterly data."""
    period_fields = {
        "Fiscal Year": labels,
        "Preliminary": [0] * len(labels) if flags is None else flags,
    }
    return json.dumps({"financials": {"quarterly": period_fields | sections}})


def make_html_table(*rows: Iterable) -> str:
    cells = ["".join(f"<td>{cell}</td>" for cell in row) for row in rows]
    return "<table>" + "".join(f"<tr>{row}</tr>" for row in cells) + "</table>"


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    fields = dict(column.split() for column in schema.split(", "))
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in fields.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(fields, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, schema: str | InputTable, rows: Iterable[tuple]
) -> DataFrame:
    schema = schema if isinstance(schema, str) else schema.schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_stored_documents_df(
    spark: SparkSession, bodies: dict[str, str], fetched: str = "2024-01-01"
) -> DataFrame:
    rows = [(ticker, parse_timestamp(fetched), body) for ticker, body in bodies.items()]
    return make_df(spark, inputs.STORED_DOCUMENTS, rows)


def add_input_file(
    data_dir: Path | str, table: InputTable, rows: Iterable[tuple]
) -> None:
    """Add a Parquet file to an input table's directory."""
    table_dir = Path(data_dir) / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(table.schema, rows), table_dir / name)


def read_rows(data_dir: Path | str, table: InputTable) -> list[tuple]:
    return _to_tuples(pq.read_table(Path(data_dir) / f"{table.name}.parquet"))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return _to_tuples((df.select(*columns) if columns else df).toArrow())


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count rows for order-insensitive comparison, rounding floats to 11 significant digits."""
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            float(f"{value:.11g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class ExpectedResults:
    """Expected query results, computed by running reference SQL in DuckDB on a data directory."""

    def __init__(self, data_dir: Path | str):
        self._connection = duckdb.connect()
        for table in inputs.ALL_TABLES:
            path = Path(data_dir) / f"{table.name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            self._connection.execute(f"CREATE TABLE {table.name} AS FROM '{files}'")

    def __getitem__(self, name: str):
        for step, sql in steps_of(name).items():
            self._connection.execute(f"CREATE TABLE IF NOT EXISTS {step} AS {sql}")
        return self._connection.sql(f"FROM {name}")


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))
