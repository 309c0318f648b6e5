"""Recover periods and values from pages that the strict parser rejects or parses incorrectly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterhouse.functions import lenient_markup
from quarterhouse.functions.evaluation import with_computed
from quarterhouse.functions.numbers import parse_share_count
from quarterhouse.functions.periods import parse_month_label
from quarterhouse.layout import ANNUAL, FREQUENCIES, QUARTERLY
from quarterhouse.operators.pages import SUCCEEDED, RepairRule, read_pairs, repair_html

# Table order is unreliable on irregular pages, so infer the frequency from the table's heading,
# falling back to the months in its labels.
_FREQUENCY_SQL = f"""
    CASE WHEN heading RLIKE '(?i)quarter' THEN '{QUARTERLY}'
         WHEN heading RLIKE '(?i)annual|year' THEN '{ANNUAL}'
         WHEN size(months) > 1 AND size(array_distinct(months)) = 1 THEN '{ANNUAL}'
         ELSE '{QUARTERLY}' END
"""


def recover_series(pages: DataFrame, rules: Sequence[RepairRule]) -> DataFrame:
    """Parse successful fetches leniently, returning one row per column of each period table.

    A period table is any table with a row of month labels; its values are in the next row.
    ``recovered`` flags label-value pairs that the scraper's strict parser does not return.
    ``span_clamped`` flags tables with a ``colspan`` above 1,000, which HTML clamps to 1,000.
    """
    strict_pairs = F.array(
        *[read_pairs(frequency)["pairs"] for frequency in FREQUENCIES]
    )
    repaired = with_computed(
        repair_html(pages.filter(SUCCEEDED), rules), strict=strict_pairs
    )
    exploded_tables = F.posexplode(lenient_markup.extract_tables("html")).alias(
        "table_idx", "markup"
    )
    tables = with_computed(
        repaired.select("fetch_id", "strict", exploded_tables),
        grid=lenient_markup.parse_table_grid(F.col("markup")),
        span_clamped=lenient_markup.has_clamped_span(F.col("markup")),
    )

    has_period = F.transform(
        "grid",
        lambda row: F.exists(row, lambda text: F.isnotnull(parse_month_label(text))),
    )
    with_header_idx = with_computed(
        tables, top=F.array_position(has_period, True).cast("int") - 1
    )
    series = with_computed(
        with_header_idx.filter("top >= 0"),
        periods=F.transform(F.get("grid", "top"), lambda text: parse_month_label(text)),
        heading=F.expr("array_join(flatten(slice(grid, 1, top)), ' ')"),
    ).withColumn(
        "months", F.expr("transform(array_compact(periods), period -> month(period))")
    )
    return (
        with_computed(series, frequency=F.expr(_FREQUENCY_SQL))
        .selectExpr("*", "posexplode(periods) AS (col_idx, period)")
        .withColumn("date_label", F.expr("grid[top][col_idx]"))
        .withColumn("value_text", F.expr("get(get(grid, top + 1), col_idx)"))
        .filter("period IS NOT NULL OR (col_idx > 0 AND date_label IS NOT NULL)")
        .select(
            "fetch_id",
            "table_idx",
            "frequency",
            "col_idx",
            "date_label",
            "value_text",
            "period",
            parse_share_count("value_text").alias("shares"),
            F.expr(
                f"""array_contains(strict[int(frequency = '{QUARTERLY}')],
                        struct(date_label, value_text AS shares_outstanding)) IS NOT TRUE"""
            ).alias("recovered"),
            "span_clamped",
        )
    )
