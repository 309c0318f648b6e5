"""Directory listing and marker file helpers built on the Hadoop FileSystem API."""

import re

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


class Location:
    """A file or folder on any file system that the session is configured for."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self}/{name}")

    def __str__(self) -> str:
        return self._path.toString()

    def uri(self) -> str:
        """Return a percent-encoded URI for PyArrow, which only accepts ``s3:`` as an S3 scheme."""
        return re.sub("^s3[an]:", "s3:", self._path.toUri().toASCIIString())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def size(self, per_file: int = 0) -> int:
        """Return the recursive size in bytes, adding ``per_file`` bytes of overhead per file."""
        summary = self._system.getContentSummary(self._path)
        return summary.getLength() + (per_file and per_file * summary.getFileCount())

    def child_names(self) -> list[str]:
        if not self.exists():
            return []
        # Fetch all paths in one Py4J call, since a long-lived table has thousands of folders.
        file_util = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil")
        paths = file_util.stat2Paths(self._system.listStatus(self._path))
        joined_paths = (
            getattr(self._spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]

    def numbered_children(self, prefix: str) -> list[int]:
        """Return the numeric suffixes of children named ``<prefix><number>``, sorted ascending."""
        names = self.child_names()
        suffixes = [
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        ]
        return sorted(int(suffix) for suffix in suffixes if suffix.isdecimal())

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a text file atomically by writing to a temporary file and renaming it."""
        temp_path = self._path.suffix(".draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path):
            raise OSError(f"could not create {self}")


def register_external_table(
    spark: SparkSession,
    table: str,
    folder: Location,
    source: str,
    schema: StructType | None = None,
    **options: str,
) -> None:
    """Create or replace an external table over a folder's current files without modifying them."""
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} exists already and is no external table")
        spark.sql(f"DROP TABLE {table}")
    spark.catalog.createTable(table, str(folder), source, schema, **options)
