"""Parse and flatten JSON documents into rows of periods, cells and figures.

Each document contains everything needed to align its arrays, so every operator here parses it
once and explodes it without a join or a shuffle.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterhouse.functions import document_parts as parts
from quarterhouse.functions.document_parts import DOCUMENT_COLUMN
from quarterhouse.functions.evaluation import with_computed
from quarterhouse.functions.numbers import to_amount, to_flag
from quarterhouse.functions.periods import parse_fiscal_period
from quarterhouse.functions.variants import (
    exact_parse_sql,
    get_field,
    get_object_as_map,
    strict_parse_sql,
)
from quarterhouse.layout import (
    ANNUAL,
    FREQUENCIES,
    PERIOD_LABELS_KEY,
    QUARTERLY,
    ROOT_KEY,
)


def parse_documents(documents: DataFrame, read_figures: bool = True) -> DataFrame:
    """Parse ``body`` into a ``value`` column, which is null if the body is invalid.

    Callers that only need keys, lengths and period labels can pass ``read_figures=False`` to
    skip the scan for numbers that must be written out in full.
    """
    parse_sql = exact_parse_sql if read_figures else strict_parse_sql
    return with_computed(documents, **{DOCUMENT_COLUMN: F.expr(parse_sql("body"))})


def with_latest_quarter(documents: DataFrame, name: str = "held") -> DataFrame:
    """Add each body's latest quarterly period, if any, and a ``valid`` flag."""
    parsed = parse_documents(documents, read_figures=False)
    new_columns = {name: parts.latest_quarter(), "valid": F.isnotnull(DOCUMENT_COLUMN)}
    return with_computed(parsed, **new_columns).drop(DOCUMENT_COLUMN)


def with_document_state(parsed: DataFrame) -> DataFrame:
    """Add ``state`` (ok, no_financials or invalid) and the number of labels per frequency."""
    state = (
        F.when(F.isnull(DOCUMENT_COLUMN), "invalid")
        .when(F.isnull(get_object_as_map(DOCUMENT_COLUMN, ROOT_KEY)), "no_financials")
        .otherwise("ok")
    )
    return parsed.withColumns(
        {
            "state": state,
            "annual_labels": parts.get_array_length(ANNUAL, PERIOD_LABELS_KEY),
            "quarterly_labels": parts.get_array_length(QUARTERLY, PERIOD_LABELS_KEY),
        }
    )


def flatten_object(parsed: DataFrame, *keys: str) -> DataFrame:
    """Explode the object at a path into one row per member, with its ``key`` and ``value``.

    This and ``flatten_array`` expose content that is not loaded into any table, and can be chained.
    """
    return _apply_generator(
        parsed,
        F.explode(get_object_as_map(DOCUMENT_COLUMN, *keys)).alias(
            "key", DOCUMENT_COLUMN
        ),
    )


def flatten_array(parsed: DataFrame, *keys: str) -> DataFrame:
    """Explode the array at a path into one row per element, with its ``idx`` and ``text``."""
    elements = get_field(DOCUMENT_COLUMN, *keys, as_type=parts.STRING_ARRAY_TYPE)
    return _apply_generator(parsed, F.posexplode(elements).alias("idx", "text"))


def extract_frequency_parts(
    frequencies: Sequence[str] = FREQUENCIES, **extractors: Callable[[str], Column]
) -> Column:
    """Build an array with one struct per ``frequency``, containing one field per extractor."""

    def build_struct(frequency: str) -> Column:
        fields = [
            extract(frequency).alias(name) for name, extract in extractors.items()
        ]
        return F.struct(F.lit(frequency).alias("frequency"), *fields)

    return F.array(*map(build_struct, frequencies))


def explode_frequencies(
    parsed: DataFrame,
    frequencies: Sequence[str] = FREQUENCIES,
    **extractors: Callable[[str], Column],
) -> DataFrame:
    """Return one row per document and ``frequency``, replacing the body with extracted columns."""
    return _apply_generator(
        parsed, F.inline(extract_frequency_parts(frequencies, **extractors))
    )


def explode_series(df: DataFrame) -> DataFrame:
    """Explode the ``sections`` column into one row per ``section`` and ``metric``.

    ``series`` is null if the metric's value is not an array.
    """
    other_columns = [name for name in df.columns if name != "sections"]
    return df.selectExpr(
        *other_columns, "explode(sections) AS (section, metrics)"
    ).selectExpr(*other_columns, "section", "explode(metrics) AS (metric, series)")


def period_axis(documents: DataFrame) -> DataFrame:
    """Return the period rows shared by all six sections, for both frequencies."""
    axes = explode_frequencies(
        parse_documents(documents), labels=parts.labels, flags=parts.flag_texts
    )
    return axes.selectExpr("*", "posexplode(labels) AS (idx, fiscal_year)").select(
        "ticker",
        "frequency",
        "idx",
        "fiscal_year",
        parse_fiscal_period("fiscal_year").alias("period"),
        to_flag(F.get("flags", "idx")).alias("preliminary"),
    )


def statement_facts(
    documents: DataFrame, sections: Callable[[str], Column] = parts.sections
) -> DataFrame:
    """Return one row per non-null cell, so adding or removing metrics needs no schema change."""
    frequency_rows = explode_frequencies(
        parse_documents(documents),
        periods=parts.periods,
        flags=parts.flags,
        sections=sections,
    )
    return (
        explode_series(frequency_rows)
        .selectExpr("*", "posexplode(series) AS (idx, cell_text)")
        .filter("idx < array_size(periods) AND cell_text IS NOT NULL")
        .selectExpr(
            "ticker",
            "frequency",
            "section",
            "metric",
            "idx",
            "get(periods, idx) AS period",
            "get(flags, idx) AS preliminary",
            "cell_text",
        )
        .withColumn("amount", to_amount("cell_text"))
    )


def segment_facts(documents: DataFrame) -> DataFrame:
    """Like ``statement_facts``, but for the business segment figures in some documents."""
    return statement_facts(documents, parts.segments).withColumnRenamed(
        "section", "segment"
    )


def explode_dated_cells(
    documents: DataFrame, frequencies: Sequence[str] = FREQUENCIES
) -> DataFrame:
    """Explode each document into one row per dated period and metric, with its ``cell_text``."""
    frequency_rows = explode_frequencies(
        parse_documents(documents),
        frequencies,
        dated=parts.dated_rows,
        sections=parts.sections,
    )
    return (
        explode_series(frequency_rows)
        .selectExpr("*", "explode(dated) AS (period, idx)")
        .withColumn("cell_text", F.get("series", "idx"))
        .drop("dated", "series", "idx")
    )


def figures(
    documents: DataFrame,
    metrics: Sequence[str],
    frequencies: Sequence[str] = (QUARTERLY,),
) -> DataFrame:
    """Return one row per dated ``period``, with ``preliminary`` and a numeric column per metric."""
    return _extract_figures(documents, metrics, frequencies, "explode(dated)")


def get_latest_figures(documents: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Like ``figures``, but only for the latest quarter of each document that has one."""
    return _extract_figures(
        documents, metrics, [QUARTERLY], "inline(slice(map_entries(dated), -1, 1))"
    )


def _apply_generator(parsed: DataFrame, generator: Column) -> DataFrame:
    """Replace the raw and parsed document columns with the generator's output."""
    other_columns = [
        name for name in parsed.columns if name not in (DOCUMENT_COLUMN, "body")
    ]
    return parsed.select(*other_columns, generator)


def _extract_figures(
    documents: DataFrame,
    metrics: Sequence[str],
    frequencies: Sequence[str],
    generator_sql: str,
) -> DataFrame:
    frequency_rows = explode_frequencies(
        parse_documents(documents),
        frequencies,
        dated=parts.dated_rows,
        preliminary=parts.flag_texts,
        **{metric: partial(parts.series, metric=metric) for metric in metrics},
    )
    metric_columns = {metric: to_amount(F.get(metric, "idx")) for metric in metrics}
    return (
        frequency_rows.selectExpr("*", f"{generator_sql} AS (period, idx)")
        .withColumns(
            {"preliminary": to_flag(F.get("preliminary", "idx")), **metric_columns}
        )
        .drop("dated", "idx")
    )
