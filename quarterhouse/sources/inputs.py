"""Input tables, each stored as a ``<name>.parquet`` file or folder in the data directory."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from quarterhouse.sources.filesystem import Location

# Spark's minimum split size is 4 MB. That is too coarse for a small table of compressed
# documents or pages, where parsing just 64 kB already outweighs the task startup overhead.
_MIN_SCAN_TASK_BYTES = 4 << 20
_MIN_PARSE_TASK_BYTES = 64 << 10

MAX_BYTES_PER_BATCH = 64 << 30


class InputTable(NamedTuple):
    """An input table and its schema. ``spread_by`` is the repartition key used for parsing."""

    name: str
    schema: str
    spread_by: str | None = None

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table with its declared schema."""
        return spark.read.schema(self.schema).parquet(self._path(data_dir))

    def read_for_parsing(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table, repartitioning small inputs that would leave cores idle."""
        df = self.read(spark, data_dir)
        parallelism = spark.sparkContext.defaultParallelism
        size_bytes = Location(spark, self._path(data_dir)).size()
        num_partitions = min(parallelism, size_bytes // _MIN_PARSE_TASK_BYTES)
        if num_partitions > 1 and size_bytes < parallelism * _MIN_SCAN_TASK_BYTES:
            return df.repartition(num_partitions, self.spread_by)
        return df

    def stream(
        self,
        spark: SparkSession,
        data_dir: str,
        max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
    ) -> DataFrame:
        """Read the table as a streaming file source."""
        path = self._path(data_dir)
        if Location(spark, path).is_file():
            # The file source only accepts directories and globs, so pass a single file as a glob.
            path = f"{data_dir}/{{{self.name}.parquet}}"
        reader = spark.readStream.schema(self.schema)
        return reader.option("maxBytesPerTrigger", max_bytes_per_batch).parquet(path)

    def _path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"


FILE_SCHEMA = "file_path string, modified_at timestamp_ntz, body string"

TICKER_LIST = InputTable(
    "ticker_list",
    "line_no bigint, ticker string, company string, market string, sector string",
)
TICKER_PAGES = InputTable(
    "ticker_pages",
    "fetch_id bigint, url string, fetched_at timestamp_ntz, http_status int, html string",
    spread_by="fetch_id",
)
REPAIR_RULES = InputTable(
    "repair_rules",
    "rule_no bigint, old_text string, new_text string, first_only boolean",
)
OBSERVATIONS = InputTable(
    "observations",
    "ticker string, date_label string, shares_outstanding string, load_date timestamp_ntz",
)
OBSERVATION_FILES = InputTable("observation_files", FILE_SCHEMA, spread_by="file_path")
STORED_DOCUMENTS = InputTable(
    "stored_documents",
    "ticker string, fetched_at timestamp_ntz, body string",
    spread_by="ticker",
)
API_RESPONSES = InputTable(
    "api_responses",
    "response_id bigint, ticker string, fetched_at timestamp_ntz, http_status int, body string",
    spread_by="response_id",
)
DOCUMENT_FILES = InputTable("document_files", FILE_SCHEMA, spread_by="file_path")

ALL_TABLES = (
    TICKER_LIST,
    TICKER_PAGES,
    REPAIR_RULES,
    OBSERVATIONS,
    OBSERVATION_FILES,
    STORED_DOCUMENTS,
    API_RESPONSES,
    DOCUMENT_FILES,
)
