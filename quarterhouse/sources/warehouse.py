"""Merge-on-read tables on plain Parquet that stay readable during writes.

Spark cannot atomically overwrite or merge into a Parquet folder. Instead, each write goes to a
new folder, a *layer*, which becomes part of the table once a small commit file is written::

    <root>/<table>/_layer=1/    base layer: all rows, from ``replace``
    <root>/<table>/_layer=2/    change layer: only changed rows, from ``upsert`` or ``append``

An interrupted write leaves an uncommitted layer that readers ignore. Each table is also a view
in the Spark catalog, so other jobs and SQL users can query it by name. Concurrent writes to the
same table are not supported.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarterhouse.sources.filesystem import Location
from quarterhouse.sources.scratch import new_scratch_path

_LAYER_COLUMN = "_layer"
_TOMBSTONE_COLUMN = "_removed"
_COMMIT_FILE = "_commit.json"

# Compact the change layers when there are more than this many. Include the base layer only once
# the changes exceed this fraction of its size, which keeps small batches cheap.
_MAX_CHANGE_LAYERS = 8
_MAX_CHANGED_SHARE = 0.25
# While the changes are within either limit, readers broadcast their keys to avoid a table shuffle.
_MAX_BROADCAST_BYTES = 4 << 20
_MAX_BROADCAST_ROWS = 2_000_000


@dataclass(frozen=True)
class _Commit:
    """Table snapshot metadata. Rows in later layers supersede earlier rows with the same key."""

    layers: list[int]
    columns: list[dict]
    key: list[str] = field(default_factory=list)
    batch_id: int | None = None
    few_changes: bool = False

    @property
    def schema(self) -> StructType:
        return StructType.fromJson({"fields": self.columns})

    def last_word_sql(self) -> str:
        """Build SQL for the rows in ``{layers}`` not superseded by a later layer in ``{changes}``."""
        key_columns = [_quote_identifier(name) for name in self.key]
        return f"""
            SELECT {"/*+ BROADCAST(changed) */" if self.few_changes else ""} held.*
            FROM {{layers}} AS held
            ANTI JOIN (
                SELECT {", ".join(key_columns)}, max({_LAYER_COLUMN}) AS {_LAYER_COLUMN} FROM {{changes}} GROUP BY ALL
            ) AS changed
            ON {" AND ".join(f"held.{name} = changed.{name}" for name in key_columns)}
                AND held.{_LAYER_COLUMN} < changed.{_LAYER_COLUMN}
        """

    def current_rows_sql(self) -> str:
        """Build SQL that selects the table's current rows from ``{layers}`` and ``{changes}``."""
        if not self.key:
            return f"SELECT * EXCEPT ({_LAYER_COLUMN}) FROM {{layers}}"
        return f"""
            SELECT * EXCEPT ({_LAYER_COLUMN}, {_TOMBSTONE_COLUMN}) FROM ({self.last_word_sql()})
            WHERE {_TOMBSTONE_COLUMN} IS NOT TRUE
        """


class Warehouse:
    """Tables stored under one root folder and published as views in one catalog database."""

    def __init__(self, spark: SparkSession, root: str, database: str = "quarterhouse"):
        self.spark = spark
        self.root = Location(spark, root)
        self.database = database
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {_quote_literal(self.root)}"
        )
        database_location = Location(
            spark,
            unquote(spark.catalog.getDatabase(_quote_identifier(database)).locationUri),
        )
        if str(database_location) != str(self.root):
            raise ValueError(
                f"the database {database!r} belongs to {database_location}; choose another name"
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared folder for a stateless run."""
        root = new_scratch_path(spark)
        return cls(spark, root, database=root.rpartition("/")[2])

    def catalog_name(self, table: str) -> str:
        """Return the table's quoted, database-qualified name."""
        return f"{_quote_identifier(self.database)}.{_quote_identifier(table)}"

    def folder(self, name: str) -> str:
        """Return a path for non-table files, such as a landing zone or a streaming checkpoint."""
        return f"{self.root}/files/{name}"

    def exists(self, table: str) -> bool:
        return self._last_commit(table) is not None

    def has_batch(self, table: str, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed and must not be written again."""
        last_batch_id = self.last_batch(table)
        return last_batch_id is not None and last_batch_id >= batch_id

    def last_batch(self, table: str) -> int | None:
        """Return the ``batch_id`` of the table's latest commit, if any."""
        commit = self._last_commit(table)
        return commit and commit.batch_id

    def read(self, table: str, empty_as: str | StructType | None = None) -> DataFrame:
        """Read the table's current snapshot; later writes do not affect the result.

        A missing table raises ``LookupError`` unless ``empty_as`` gives a schema for an empty result.
        """
        if empty_as is not None and not self.exists(table):
            # limit(0) lets the optimizer treat the result as an empty relation.
            return self.spark.createDataFrame([], empty_as).limit(0)
        return self._rows(table, self._required_commit(table))

    def read_or_create(self, table: str, initial_rows: DataFrame) -> DataFrame:
        """Read the table, creating it from ``initial_rows`` if it does not exist."""
        return (
            self.read(table)
            if self.exists(table)
            else self.replace(table, initial_rows)
        )

    def replace(
        self, table: str, rows: DataFrame, batch_id: int | None = None
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the new snapshot."""
        layers = [self._write_layer(table, rows)]
        return self._commit(
            table, _Commit(layers, _get_schema_fields(rows), batch_id=batch_id)
        )

    def upsert(
        self,
        table: str,
        rows: DataFrame,
        key: Sequence[str],
        cleared: DataFrame | None = None,
        batch_id: int | None = None,
    ) -> DataFrame:
        """Upsert ``rows``, replacing all existing rows per key, and return the new snapshot.

        Existing rows for keys in ``cleared`` are deleted even if they have no replacement. New
        columns are null in older rows. Only the changes are written. Keys must not be null.
        """
        previous_commit = self._last_commit(table)
        if previous_commit is None:
            return self.replace(table, rows, batch_id)
        if len(previous_commit.layers) > 1 and previous_commit.key != list(key):
            raise ValueError(
                f"{table!r} is keyed by {previous_commit.key}, not by {list(key)}"
            )
        existing_names = {column["name"] for column in previous_commit.columns}
        new_columns = [
            column
            for column in _get_schema_fields(rows)
            if column["name"] not in existing_names
        ]
        changes = rows.withColumn(_TOMBSTONE_COLUMN, F.lit(False)) if key else rows
        if cleared is not None:
            tombstones = cleared.select(*key).withColumn(_TOMBSTONE_COLUMN, F.lit(True))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        layers = [*previous_commit.layers, self._write_layer(table, changes)]
        batch_id = previous_commit.batch_id if batch_id is None else batch_id
        new_commit = self._compacted(
            table,
            _Commit(layers, previous_commit.columns + new_columns, list(key), batch_id),
        )
        return self._commit(
            table,
            replace(new_commit, few_changes=self._has_few_changes(table, new_commit)),
        )

    def append(
        self, table: str, rows: DataFrame, batch_id: int | None = None
    ) -> DataFrame:
        """Append ``rows`` atomically and return the new snapshot."""
        return self.upsert(table, rows, key=(), batch_id=batch_id)

    def create_view(self, name: str, query: str) -> None:
        """Create or replace a catalog view for ``query``."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.catalog_name(name)} AS {query}")

    def tables(self) -> list[str]:
        return sorted(name for name in self.root.child_names() if self.exists(name))

    def publish(self, tables: Sequence[str] | None = None) -> None:
        """Register tables missing from the catalog, e.g. when there is no persistent metastore."""
        for table in self.tables() if tables is None else tables:
            if not self.spark.catalog.tableExists(self.catalog_name(table)):
                self._publish(table, self._required_commit(table))

    def unused_folders(self) -> list[str]:
        """Return the paths of unreferenced layers. Deleting them is left to the storage owner."""
        unused_paths = []
        for table in self.tables():
            active_layers = self._last_commit(table).layers
            older_layers = [
                layer for layer in self._layers(table) if layer < active_layers[-1]
            ]
            unused_paths += [
                self._path(table, layer)
                for layer in older_layers
                if layer not in active_layers
            ]
        return unused_paths

    def _layers(self, table: str) -> list[int]:
        return (self.root / table).numbered_children(f"{_LAYER_COLUMN}=")

    def _path(self, table: str, layer: int | str) -> str:
        return f"{self.root}/{table}/{_LAYER_COLUMN}={layer}"

    def _commit_file(self, table: str, layer: int) -> Location:
        return Location(self.spark, f"{self._path(table, layer)}/{_COMMIT_FILE}")

    def _last_commit(self, table: str) -> _Commit | None:
        for layer in reversed(self._layers(table)):
            commit_file = self._commit_file(table, layer)
            if commit_file.exists():
                return _Commit(**json.loads(commit_file.read_text()))
        return None

    def _required_commit(self, table: str) -> _Commit:
        commit = self._last_commit(table)
        if commit is None:
            raise LookupError(f"there is no table {table!r} in {self.root}")
        return commit

    def _write_layer(self, table: str, rows: DataFrame) -> int:
        layer = max(self._layers(table), default=0) + 1
        rows.write.parquet(self._path(table, layer))
        return layer

    def _commit(self, table: str, commit: _Commit) -> DataFrame:
        self._commit_file(table, commit.layers[-1]).create_text(
            json.dumps(asdict(commit))
        )
        self._publish(table, commit)
        return self._rows(table, commit)

    def _scan(self, table: str, commit: _Commit, layers: Sequence[int]) -> DataFrame:
        schema = (
            commit.schema.add(_TOMBSTONE_COLUMN, "boolean")
            if commit.key
            else commit.schema
        )
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{table}"
        )
        return reader.parquet(*[self._path(table, layer) for layer in layers])

    def _rows(self, table: str, commit: _Commit) -> DataFrame:
        layers = self._scan(table, commit, commit.layers)
        if not commit.key:
            return layers.drop(_LAYER_COLUMN)
        changes = self._scan(table, commit, commit.layers[1:])
        return self.spark.sql(commit.current_rows_sql(), layers=layers, changes=changes)

    def _publish(self, table: str, commit: _Commit) -> None:
        scans = {"layers": self._scan_sql(table, commit.layers)}
        if commit.key:
            scans["changes"] = self._scan_sql(table, commit.layers[1:])
        self.create_view(table, commit.current_rows_sql().format(**scans))

    def _scan_sql(self, table: str, layers: Sequence[int]) -> str:
        """Build the SQL equivalent of ``_scan``, passing any extra layers as a glob in ``path``."""
        first_layer, *extra_layers = layers
        options = f"basePath = {_quote_literal(self.root / table)}"
        if extra_layers:
            glob_pattern = self._path(
                table, "{" + ",".join(map(str, extra_layers)) + "}"
            )
            options += f", path = {_quote_literal(glob_pattern)}, mergeSchema = true"
        return f"parquet.{_quote_identifier(self._path(table, first_layer))} WITH ({options})"

    def _size(self, table: str, layers: Sequence[int]) -> int:
        return sum(
            Location(self.spark, self._path(table, layer)).size() for layer in layers
        )

    def _has_few_changes(self, table: str, commit: _Commit) -> bool:
        change_layers = commit.layers[1:]
        return bool(commit.key) and (
            self._size(table, change_layers) <= _MAX_BROADCAST_BYTES
            or self._scan(table, commit, change_layers).count() <= _MAX_BROADCAST_ROWS
        )

    def _compacted(self, table: str, commit: _Commit) -> _Commit:
        base_layer, *change_layers = commit.layers
        if len(change_layers) <= _MAX_CHANGE_LAYERS:
            return commit
        if self._size(table, change_layers) > _MAX_CHANGED_SHARE * self._size(
            table, [base_layer]
        ):
            new_base_layer = self._write_layer(table, self._rows(table, commit))
            return replace(commit, layers=[new_base_layer], key=[])
        changes = self._scan(table, commit, change_layers)
        if commit.key:
            changes = self.spark.sql(
                commit.last_word_sql(), layers=changes, changes=changes
            )
        merged_layer = self._write_layer(table, changes.drop(_LAYER_COLUMN))
        return replace(commit, layers=[base_layer, merged_layer])


def _get_schema_fields(rows: DataFrame) -> list[dict]:
    return rows.schema.jsonValue()["fields"]


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
