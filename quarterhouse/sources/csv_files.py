"""Read and write the scraper's CSV files: its ticker input and its observation output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from quarterhouse import settings
from quarterhouse.functions.addresses import base_name, is_observation_file
from quarterhouse.functions.evaluation import with_computed
from quarterhouse.operators.skew import with_rank
from quarterhouse.sources.filesystem import Location, register_external_table
from quarterhouse.sources.inputs import OBSERVATIONS

OBSERVATION_COLUMNS = ("ticker", "date_label", "shares_outstanding", "load_date")

# Escape quotes by doubling them, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_OBSERVATION_CSV_OPTIONS = {
    **_CSV_OPTIONS,
    "header": "true",
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Multiline CSV files are not splittable, so cap the number of rows per file.
_ROWS_PER_FILE = 1_000_000
# Lines are repartitioned in blocks so that a single large file is parsed in parallel.
_LINES_PER_BLOCK = 10_000

_RUN_PREFIX = "run_"
# Completion marker file, written last. Contains the name of the run's metric.
_COMPLETE_MARKER = "_complete"

# Matches a quoted field with inner quotes doubled, or an unquoted field up to the next comma.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} "
    r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
)
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_REJECT_REASON_SQL = rf"""
    CASE WHEN line NOT RLIKE r'{_RECORD_PATTERN}' THEN 'bad_quoting'
         WHEN size(fields) != 4 THEN 'wrong_field_count'
         WHEN fields[3] = 'LoadDate' THEN 'repeated_header'
         WHEN fields[3] NOT RLIKE r'\A"?{_TIMESTAMP_PATTERN}"?\z' OR record.load_date IS NULL THEN 'bad_time'
    END
"""


def write_ticker_csv(tickers: DataFrame, path: str) -> None:
    """Export a watch list to a new folder of CSV files with headers."""
    tickers.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(
        path, header=True
    )


def read_ticker_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_no`` and ``ticker`` from a CSV file or folder with headers.

    If there is no ``line_no`` column, records are numbered from 1 by file path, then row order.
    Tickers are read as strings, so ``NA`` and ``007`` are preserved. Duplicates are kept.
    """
    raw_df = spark.read.options(**_CSV_OPTIONS).csv(path, header=True, multiLine=True)
    if "line_no" in raw_df.columns:
        return raw_df.selectExpr("try_cast(line_no AS bigint) AS line_no", "ticker")
    # Each file is read by a single task, so the generated IDs follow its row order.
    row_id = F.monotonically_increasing_id().alias("in_file")
    records = raw_df.select("ticker", "_metadata.file_path", row_id)
    return with_rank(records, ["file_path", "in_file"]).selectExpr(
        "place AS line_no", "ticker"
    )


class ObservationFolder:
    """Scraper output with one subfolder per run. Readers see the latest completed run.

    A new run atomically supersedes all files of the previous run, and an interrupted run is
    never visible to readers.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Location(spark, folder)

    def replace(
        self, observations: DataFrame, metric: str = settings.SCRAPED_METRIC
    ) -> DataFrame:
        """Write a new run with the header ``Ticker,Date,<metric>,LoadDate`` and read it back."""
        run_dir = (
            self._folder
            / f"{_RUN_PREFIX}{max(self._folder.numbered_children(_RUN_PREFIX), default=0) + 1}"
        )
        (
            observations.select(*OBSERVATION_COLUMNS)
            .toDF(*_build_header(metric))
            .write.options(**_OBSERVATION_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE)
            .option("mapreduce.output.basename", settings.OBSERVATION_FILE_PREFIX)
            .csv(str(run_dir))
        )
        (run_dir / _COMPLETE_MARKER).create_text(metric)
        return self.read()

    def current_run(self) -> Location:
        """Return the subfolder of the latest completed run."""
        for run_number in reversed(self._folder.numbered_children(_RUN_PREFIX)):
            run_dir = self._folder / f"{_RUN_PREFIX}{run_number}"
            if (run_dir / _COMPLETE_MARKER).exists():
                return run_dir
        raise LookupError(f"there is no finished scrape in {self._folder}")

    def read(self) -> DataFrame:
        """Read the observations from the latest completed run."""
        run_dir = self.current_run()
        reader = self._spark.read.schema(_get_run_schema(run_dir)).options(
            **_OBSERVATION_CSV_OPTIONS
        )
        return reader.csv(str(run_dir), multiLine=True).toDF(*OBSERVATION_COLUMNS)

    def publish(self, table: str) -> None:
        """Register an external table over only the files of the latest completed run."""
        run_dir = self.current_run()
        options = {**_OBSERVATION_CSV_OPTIONS, "multiLine": "true"}
        register_external_table(
            self._spark, table, run_dir, "csv", _get_run_schema(run_dir), **options
        )


def parse_observation_files(files: DataFrame) -> DataFrame:
    """One row per record of the files named ``fundamental*.csv``, good or bad.

    Every line but the header and empty ones is a record. A good one has four fields, the last a
    real time; any other has a ``fault``. Records are cut at line ends first, so that a quote
    left open by a killed scraper cannot swallow the lines after it.
    """
    passthrough_columns = [name for name in files.columns if name != "body"]
    lines = (
        files.filter(is_observation_file("file_path"))
        .select(
            *passthrough_columns,
            F.posexplode(F.split("body", r"\r?\n")).alias("line_idx", "line"),
        )
        .filter("line_idx > 0 AND line != ''")
        .repartition("file_path", F.expr(f"line_idx DIV {_LINES_PER_BLOCK}"))
    )
    fields = F.regexp_extract_all(
        F.concat("line", F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    values = F.struct(*[_unquote_field(f"get(fields, {index})") for index in range(4)])
    parsed = with_computed(lines, fields=fields).withColumn(
        "record", values.try_cast(f"struct<{OBSERVATIONS.schema}>")
    )
    return with_computed(
        parsed, file_name=base_name("file_path"), fault=F.expr(_REJECT_REASON_SQL)
    ).select(*passthrough_columns, "file_name", "line_idx", "line", "record.*", "fault")


def good_records(records: DataFrame) -> DataFrame:
    """Return the valid observations with their source file metadata."""
    return records.filter("fault IS NULL").drop("line_idx", "line", "fault")


def bad_records(records: DataFrame) -> DataFrame:
    """Return the rejected records with their raw lines and reject reasons."""
    return records.filter("fault IS NOT NULL").drop(*OBSERVATION_COLUMNS)


def _build_header(metric: str) -> list[str]:
    return ["Ticker", "Date", metric, "LoadDate"]


def _get_run_schema(run_dir: Location) -> StructType:
    *string_columns, timestamp_column = _build_header(
        (run_dir / _COMPLETE_MARKER).read_text()
    )
    schema = StructType([StructField(name, StringType()) for name in string_columns])
    return schema.add(timestamp_column, TimestampNTZType())


def _unquote_field(field_sql: str) -> Column:
    """Unquote and unescape a CSV field, returning null if it is empty."""
    unquoted_sql = (
        f"""replace(substr({field_sql}, 2, length({field_sql}) - 2), '""', '"')"""
    )
    return F.expr(
        f"""nullif(if(startswith({field_sql}, '"'), {unquoted_sql}, {field_sql}), '')"""
    )
