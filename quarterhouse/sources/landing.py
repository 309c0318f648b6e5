"""Landing zone for raw files, written by executors and read as an external table.

Tasks write and list files through PyArrow, which does not use the session's Hadoop
configuration. Object store credentials must be available in the executor environment.
"""

import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterhouse.operators.skew import filter_by_keys
from quarterhouse.sources.filesystem import Location, register_external_table
from quarterhouse.sources.scratch import checkpoint
from quarterhouse.sources.warehouse import Warehouse
from quarterhouse.tasks import map_batches

# Directory name suffixes: one ends a path segment, the other continues a split segment.
_ENCODED_SLASH = "%2F"
_CONTINUATION_MARKER = "%-"
_MAX_NAME_BYTES = 240

# Characters that make Spark treat a file as hidden.
_HIDDEN_NAME_PATTERN = re.compile(r"\A[._]|\.(?=_COPYING_\Z)")
# Punctuation that needs no escaping. Non-ASCII is escaped, as the JVM may use an ASCII locale.
_SAFE_CHARS = " !#$&'()+,;=@"

# Target bytes per read task, including an estimated cost for opening each file.
_BYTES_PER_TASK = 64 << 20
_OPEN_COST_BYTES = 64 << 10


class LandingZone:
    """A landing folder, by default in the warehouse, and the catalog table over its files."""

    def __init__(self, warehouse: Warehouse, name: str, folder: str | None = None):
        self._spark = warehouse.spark
        self.table = warehouse.catalog_name(name)
        self.folder = Location(self._spark, folder or warehouse.folder(name))
        self.folder.make_folder()
        self._empty_files: DataFrame | None = None

    def land(self, files: DataFrame) -> None:
        """Write each row's ``body`` verbatim to ``file_path``, skipping unchanged files.

        Names are percent-encoded where the file system or Spark would not support them.
        """
        contents = files.select("file_path", "body")
        written_paths = map_batches(
            contents, _write_files, "file_path string", uri=self.folder.uri()
        )
        written_paths.write.format("noop").mode("append").save()

    def refresh(self) -> DataFrame:
        """Refresh the file listing and return it as ``file_path, modified_at, size, body``.

        Files are only opened if the query uses ``body``.
        """
        options = {"recursiveFileLookup": "true"}
        register_external_table(
            self._spark, self.table, self.folder, "binaryFile", **options
        )
        self._empty_files = checkpoint(self._list_empty_files())
        return self._files(F.lit(True))

    def read(self, selected_files: DataFrame) -> DataFrame:
        """Read a subset of the files from the last ``refresh``, pruning older files from the scan."""
        # Allow a one-hour margin, since NTZ timestamps are ambiguous around DST transitions.
        cutoff = F.min("modified_at").cast("timestamp") - F.expr("INTERVAL 1 HOUR")
        cutoff_micros = selected_files.agg(F.unix_micros(cutoff)).first()[0]
        recent_files = self._files(
            F.col("modificationTime") >= F.timestamp_micros(F.lit(cutoff_micros or 0))
        )
        return filter_by_keys(recent_files, selected_files, ["file_path"])

    def _files(self, condition: Column) -> DataFrame:
        # Coalesce, since Spark otherwise starts a task per few dozen files, however small they are.
        scan_cost_bytes = self.folder.size(per_file=_OPEN_COST_BYTES)
        num_partitions = max(
            self._spark.sparkContext.defaultParallelism,
            scan_cost_bytes // _BYTES_PER_TASK,
        )
        scanned_files = (
            self._spark.table(self.table).filter(condition).coalesce(num_partitions)
        )
        relative_path = F.substr("path", F.lit(len(f"{self.folder}/") + 1))
        files = scanned_files.withColumn("path", relative_path).unionByName(
            self._empty_files
        )
        return files.select(
            _decode_landing_path(F.col("path")).alias("file_path"),
            F.to_timestamp_ntz("modificationTime").alias("modified_at"),
            F.col("length").alias("size"),
            F.col("content").cast("string").alias("body"),
        )

    def _list_empty_files(self) -> DataFrame:
        """List the zero-byte files, which Spark's file scan skips."""
        seed_df = self._spark.range(1, numPartitions=1)
        empty_files = map_batches(
            seed_df, _list_empty, "path string, millis long", uri=self.folder.uri()
        )
        return empty_files.selectExpr(
            "path",
            "timestamp_millis(millis) AS modificationTime",
            "0L AS length",
            "X'' AS content",
        )


def encode_landing_path(file_path: str) -> str:
    """Reversibly encode a file path for storage in the landing zone.

    Each path segment is one directory level; segments over the name length limit span several.
    """
    segments = [
        map(_escape_hidden_name, _escape_and_split_name(segment))
        for segment in file_path.split("/")
    ]
    return f"{_ENCODED_SLASH}/".join(
        f"{_CONTINUATION_MARKER}/".join(chunks) for chunks in segments
    )


def _escape_and_split_name(name: str) -> list[str]:
    chunks = [""]
    for character in name:
        escaped = quote(character, safe=_SAFE_CHARS)
        if len(chunks[-1]) + len(escaped) > _MAX_NAME_BYTES:
            chunks.append("")
        chunks[-1] += escaped
    return chunks


def _escape_hidden_name(name: str) -> str:
    return _HIDDEN_NAME_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", name)


def _decode_landing_path(path: Column) -> Column:
    """Reverse ``encode_landing_path``. Names that were never encoded are returned unchanged."""
    joined_path = F.regexp_replace(
        path, f"{_CONTINUATION_MARKER}/|{_ENCODED_SLASH}(?=/)", ""
    )
    return F.coalesce(
        F.try_url_decode(F.replace(joined_path, F.lit("+"), F.lit("%2B"))), joined_path
    )


def _write_files(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    """Write to hidden temp files, then rename, so failed or retried tasks expose no partial files."""
    filesystem, folder = FileSystem.from_uri(uri)
    existing_dirs = {folder}
    for batch in batches:
        for file_path, body in zip(batch["file_path"].to_pylist(), batch["body"]):
            target_path = f"{folder}/{encode_landing_path(file_path)}"
            content = body.as_buffer() or b""
            if _has_same_content(filesystem, target_path, content):
                continue
            parent_dir = target_path.rpartition("/")[0]
            if parent_dir not in existing_dirs:
                filesystem.create_dir(parent_dir)
                existing_dirs.add(parent_dir)
            temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
            with filesystem.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content)
            filesystem.move(temp_path, target_path)
        yield batch.select(["file_path"])


def _has_same_content(
    filesystem: FileSystem, path: str, content: pa.Buffer | bytes
) -> bool:
    if filesystem.get_file_info(path).size != len(content):
        return False
    with filesystem.open_input_stream(path, compression=None) as stream:
        return stream.read() == bytes(content)


def _list_empty(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    """Yield zero-byte files one directory at a time, skipping paths that Spark treats as hidden."""
    filesystem, root = FileSystem.from_uri(uri)
    pending_dirs = [root for _ in batches]
    while pending_dirs:
        entries = filesystem.get_file_info(FileSelector(pending_dirs.pop()))
        visible_entries = [
            info for info in entries if not _HIDDEN_NAME_PATTERN.search(info.base_name)
        ]
        pending_dirs += [
            info.path for info in visible_entries if info.type == FileType.Directory
        ]
        if empty_files := [info for info in visible_entries if info.size == 0]:
            yield pa.record_batch(
                {
                    "path": [
                        info.path.removeprefix(f"{root}/") for info in empty_files
                    ],
                    "millis": [info.mtime_ns // 10**6 for info in empty_files],
                }
            )
