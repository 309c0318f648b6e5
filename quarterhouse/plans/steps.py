"""Individual steps of the nightly pipeline, exposed for debugging."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quarterhouse.functions import numbers, periods
from quarterhouse.functions.document_parts import DOCUMENT_COLUMN
from quarterhouse.functions.variants import get_field
from quarterhouse.layout import (
    PRELIMINARY_FLAGS_KEY,
    INCOME,
    PERIOD_LABELS_KEY,
    QUARTERLY,
    ROOT_KEY,
    Statement,
)
from quarterhouse.operators import pages, statements, versions
from quarterhouse.operators.documents import (
    flatten_array,
    flatten_object,
    parse_documents,
)
from quarterhouse.plans.reading import read_crawl, read_parsed, read_work_list
from quarterhouse.sources.csv_files import ObservationFolder, parse_observation_files
from quarterhouse.sources.inputs import API_RESPONSES, OBSERVATION_FILES, OBSERVATIONS
from quarterhouse.sources.warehouse import Warehouse


def extract_html_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the HTML of each table the scraper finds on the repaired pages."""
    return pages.extract_tables(*read_crawl(spark, data_dir))


def filter_parsable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every successful fetch, including older ones, with any quarterly table parse error."""
    fetches_df, rules = read_crawl(spark, data_dir)
    parsed_df = pages.with_recent_pairs(fetches_df.filter(pages.SUCCEEDED), rules)
    return parsed_df.select("fetch_id", "url", "fault")


def scan_observation_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record in the scraper's CSV files with its staging rejection reason, if any."""
    records_df = parse_observation_files(
        OBSERVATION_FILES.read_for_parsing(spark, data_dir)
    )
    return records_df.select("file_path", "line_idx", "line", "fault")


def write_observation_csv(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export all observations in the scraper's CSV format as the ``observation_export`` table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    export_folder = ObservationFolder(spark, warehouse.folder("observation_export"))
    exported_df = export_folder.replace(OBSERVATIONS.read(spark, data_dir))
    export_folder.publish(warehouse.catalog_name("observation_export"))
    return exported_df


def parse_month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct scraped date label with its count and parsed period."""
    label_counts_df = OBSERVATIONS.read(spark, data_dir).groupBy("date_label").count()
    return label_counts_df.withColumn("period", periods.parse_month_label("date_label"))


def parse_fiscal_period(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return each distinct quarterly label in the documents with its count and parsed period."""
    label_counts_df = (
        lateral_flatten_array(spark, data_dir, warehouse).groupBy("text").count()
    )
    return label_counts_df.withColumn("period", periods.parse_fiscal_period("text"))


def cast_preliminary_flag(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return each distinct quarterly preliminary flag with its count and parsed integer value."""
    flags_df = lateral_flatten_array(
        spark, data_dir, warehouse, (ROOT_KEY, QUARTERLY, PRELIMINARY_FLAGS_KEY)
    )
    return (
        flags_df.groupBy("text")
        .count()
        .withColumn("preliminary", numbers.to_flag("text"))
    )


def lookup_documents(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the response a fetch would use per work-list ticker, without modifying the store."""
    work_list_df = read_work_list(spark, data_dir, warehouse)
    return versions.get_latest_responses(
        API_RESPONSES.read(spark, data_dir), work_list_df
    )


def json_path_extract(
    spark: SparkSession, data_dir: str, path: Sequence[str] = ("error",)
) -> DataFrame:
    """Extract non-null text at a JSON path in API responses (default: the vendor error message)."""
    parsed_df = parse_documents(API_RESPONSES.read_for_parsing(spark, data_dir))
    text_col = get_field(DOCUMENT_COLUMN, *path, as_type="string").alias("text")
    extracted_df = parsed_df.select("response_id", "ticker", "http_status", text_col)
    return extracted_df.filter("text IS NOT NULL").distinct()


def lateral_flatten_array(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    path: Sequence[str] = (ROOT_KEY, QUARTERLY, PERIOD_LABELS_KEY),
) -> DataFrame:
    """Explode the array at ``path`` in each stored document (default: the quarterly labels)."""
    return flatten_array(read_parsed(spark, data_dir, warehouse), *path)


def lateral_flatten_object(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    path: Sequence[str] = (ROOT_KEY, QUARTERLY, INCOME),
) -> DataFrame:
    """Explode all arrays in the object at ``path``, including elements the tables truncate."""
    return flatten_array(flatten_object(read_parsed(spark, data_dir, warehouse), *path))


def flatten_statement(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    frequency: str = QUARTERLY,
    section: str = INCOME,
) -> DataFrame:
    """Build a statement table with all discovered columns under plain names, without writing it."""
    parsed_df = read_parsed(spark, data_dir, warehouse)
    statement_df = statements.build_statement_table(
        parsed_df, Statement(frequency, section)
    )
    return statements.with_plain_names(statement_df)
