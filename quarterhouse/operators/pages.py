"""Extract periods and values from the HTML tables of crawled pages.

Pages are repaired and parsed in the task that scans them. Only the few cells that a job keeps
are shuffled, never the HTML.
"""

import json
import re
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterhouse.functions import markup
from quarterhouse.functions.evaluation import let, with_computed
from quarterhouse.functions.numbers import parse_share_count
from quarterhouse.functions.periods import nightly_run_date, parse_month_label
from quarterhouse.layout import FREQUENCIES, QUARTERLY
from quarterhouse.settings import RECENT_PERIODS

SUCCEEDED = "http_status <=> 200"

# Splitting on a rule's text and rejoining applies the replacement and also gives the match count.
_APPLY_RULES_SQL = """
    aggregate(rules, (html, 0L AS replacements), (page, rule) -> if(
        contains(page.html, rule.old_text),
        transform(array(split(page.html, rule.pattern, rule.pieces)), pieces -> (
            array_join(pieces, rule.new_text) AS html,
            page.replacements + size(pieces) - 1 AS replacements))[0],
        page))
"""
_RULES_TYPE = (
    "array<struct<old_text: string, new_text: string, pattern: string, pieces: int>>"
)


class RepairRule(NamedTuple):
    """A literal string replacement that fixes a known defect in the vendor's HTML."""

    old_text: str
    new_text: str
    first_only: bool


def collect_rules(rules: DataFrame) -> list[RepairRule]:
    """Collect the repair rules to the driver, sorted by ``rule_no``."""
    rows = rules.select("rule_no", *RepairRule._fields).collect()
    return [RepairRule(*row[1:]) for row in sorted(rows, key=lambda row: row.rule_no)]


def repair_html(pages: DataFrame, rules: Sequence[RepairRule]) -> DataFrame:
    """Apply the rules to ``html`` sequentially and add a ``replacements`` count.

    The rules are passed as a single literal and folded over per page, so any number is supported.
    """
    rule_specs = [
        dict(
            rule._asdict(),
            pattern=re.escape(rule.old_text),
            pieces=2 if rule.first_only else -1,
        )
        for rule in rules
        if rule.old_text
    ]
    with_rules = pages.withColumn(
        "rules", F.from_json(F.lit(json.dumps(rule_specs)), _RULES_TYPE)
    )
    passthrough_columns = [name for name in pages.columns if name != "html"]
    return with_rules.selectExpr(
        *passthrough_columns, f"inline(array({_APPLY_RULES_SQL}))"
    )


def extract_tables(pages: DataFrame, rules: Sequence[RepairRule]) -> DataFrame:
    """Return one row per table in each successful fetch: ``fetch_id, table_idx, table_html``."""
    return repair_html(pages.filter(SUCCEEDED), rules).select(
        "fetch_id",
        F.posexplode(markup.tables_of("html")).alias("table_idx", "table_html"),
    )


def extract_table_cells(tables: DataFrame) -> DataFrame:
    """Explode the tables' data rows into one row per cell."""
    table_key = ["fetch_id", "table_idx"]
    return (
        tables.select(
            *table_key,
            F.posexplode(markup.extract_data_rows("table_html")).alias(
                "row_idx", "row"
            ),
        )
        .select(
            *table_key, "row_idx", F.posexplode("row").alias("col_idx", "cell_text")
        )
        .withColumn("cell_text", markup.cell_text("cell_text"))
    )


def extract_period_series(tables: DataFrame) -> DataFrame:
    """Extract and parse all label-value pairs from each page's annual and quarterly tables."""
    pairs = let(markup.extract_data_rows("table_html"), _zip_labels_and_values)
    return (
        tables.filter(F.col("table_idx") < len(FREQUENCIES))
        .select("fetch_id", "table_idx", F.posexplode(pairs).alias("pos", "pair"))
        .select(
            "fetch_id",
            F.get(F.lit(list(FREQUENCIES)), "table_idx").alias("frequency"),
            "pos",
            markup.cell_text("pair.label").alias("date_label"),
            markup.cell_text("pair.value").alias("value_text"),
        )
        .withColumns(
            {
                "period": parse_month_label("date_label"),
                "shares": parse_share_count("value_text"),
            }
        )
    )


def count_layouts_by_night(pages: DataFrame, rules: Sequence[RepairRule]) -> DataFrame:
    """Count pages by night, table layout and number of replacements.

    ``layout`` lists the number of data rows in each table, so a well-formed page has ``2,2``.
    """
    row_counts = F.transform(
        markup.tables_of("html"), lambda table: F.size(markup.extract_data_rows(table))
    )
    layout = F.array_join(row_counts.cast("array<string>"), ",")
    return (
        repair_html(pages.filter(SUCCEEDED).filter("html IS NOT NULL"), rules)
        .withColumns({"night": nightly_run_date("fetched_at"), "layout": layout})
        .groupBy("night", "layout", "replacements")
        .agg(F.count("*").alias("pages"), F.min("fetch_id").alias("first_fetch_id"))
    )


def with_recent_pairs(
    pages: DataFrame,
    rules: Sequence[RepairRule],
    frequency: str = QUARTERLY,
    count: int = RECENT_PERIODS,
) -> DataFrame:
    """Replace ``html`` with ``pairs``, the last ``count`` label-value pairs of a table.

    Pairs are selected by position (rightmost), not by date. Pages without pairs get a ``fault``
    code: no_table, wrong_row_count or no_periods.
    """
    parsed = with_computed(
        repair_html(pages, rules), reading=read_pairs(frequency, count)
    )
    return parsed.select(
        *[name for name in pages.columns if name != "html"], "reading.*"
    )


@cache
def read_pairs(frequency: str, count: int | None = None) -> Column:
    """Parse a table in ``html`` into ``pairs`` (all or the last ``count``) or a ``fault`` code."""

    def extract_pair_text(pair: Column) -> Column:
        return F.struct(
            markup.cell_text(pair["label"]).alias("date_label"),
            markup.cell_text(pair["value"]).alias("shares_outstanding"),
        )

    def parse_rows(rows: Column) -> Column:
        pairs = _zip_labels_and_values(rows)
        recent_pairs = (
            pairs if count is None else F.reverse(F.slice(F.reverse(pairs), 1, count))
        )
        fault = (
            F.when(F.isnull(rows), "no_table")
            .when(F.isnull(pairs), "wrong_row_count")
            .when(F.array_size(pairs) == 0, "no_periods")
        )
        return F.struct(
            F.transform(recent_pairs, extract_pair_text).alias("pairs"),
            fault.alias("fault"),
        )

    table = F.get(markup.tables_of("html"), FREQUENCIES.index(frequency))
    return let(markup.extract_data_rows(table), parse_rows)


def _zip_labels_and_values(rows: Column) -> Column:
    """Zip the label and value rows, skipping row headers. Return null unless there are two rows."""
    columns = F.arrays_zip(F.get(rows, 0).alias("label"), F.get(rows, 1).alias("value"))
    return F.when(F.array_size(rows) == 2, F.filter(columns, lambda _, idx: idx > 0))
