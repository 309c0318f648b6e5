"""Field accessors for a parsed document, which is expected in the ``value`` column.

A *period row* is an index present in both the label and flag arrays of a frequency. A *dated
row* is a period row whose label is a valid month; for duplicate labels, the last index is used.
A *quarter* is a quarterly dated row.

The larger expressions are cached: they are immutable, and take hundreds of JVM calls to build.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterhouse.functions.evaluation import let
from quarterhouse.functions.numbers import to_amount, to_flag
from quarterhouse.functions.periods import is_fiscal_label, parse_fiscal_period
from quarterhouse.functions.variants import get_field
from quarterhouse.layout import (
    PRELIMINARY_FLAGS_KEY,
    PERIOD_LABELS_KEY,
    METRICS,
    QUARTERLY,
    ROOT_KEY,
    SECTIONS,
    SEGMENTS,
)

DOCUMENT_COLUMN = "value"

STRING_ARRAY_TYPE = "array<string>"
# Preserves an array's length without the cost of casting its elements to strings.
LENGTH_ONLY_TYPE = "array<struct<>>"


def get_array(frequency: str, *keys: str, as_type: str = STRING_ARRAY_TYPE) -> Column:
    """Return the untruncated array at ``keys``, or null if it is missing or not an array."""
    return get_field(DOCUMENT_COLUMN, ROOT_KEY, frequency, *keys, as_type=as_type)


def get_array_length(frequency: str, *keys: str) -> Column:
    """Return the length of the array at ``keys``, or null if it is missing or not an array."""
    return F.array_size(get_array(frequency, *keys, as_type=LENGTH_ONLY_TYPE))


def row_count(frequency: str) -> Column:
    """Return the number of period rows."""
    return F.least(
        *[
            F.zeroifnull(get_array_length(frequency, key))
            for key in (PERIOD_LABELS_KEY, PRELIMINARY_FLAGS_KEY)
        ]
    )


def labels(frequency: str) -> Column:
    """Return the label of each period row. The array is null or empty if there are no rows."""
    return F.slice(
        get_array(frequency, PERIOD_LABELS_KEY),
        1,
        get_array_length(frequency, PRELIMINARY_FLAGS_KEY),
    )


@cache
def periods(frequency: str) -> Column:
    """Return the period of each period row, with null where the label is not a valid month."""
    return F.transform(labels(frequency), parse_fiscal_period)


def flag_texts(frequency: str) -> Column:
    """Return the preliminary flags as strings, by position."""
    return get_array(frequency, PRELIMINARY_FLAGS_KEY)


@cache
def flags(frequency: str) -> Column:
    """Return the preliminary flags as integers, by position."""
    return F.transform(flag_texts(frequency), to_flag)


@cache
def dated_rows(frequency: str) -> Column:
    """Return a map from period to the index of its dated row, in ascending period order."""
    indexed_periods = F.transform(
        periods(frequency),
        lambda period, idx: F.struct(period.alias("period"), idx.alias("idx")),
    )

    def deduplicate_periods(sorted_periods: Column) -> Column:
        def is_last_for_period(row: Column, index: Column) -> Column:
            next_period = F.get(sorted_periods, index + 1)["period"]
            return F.isnotnull(row["period"]) & ~F.equal_null(
                row["period"], next_period
            )

        return F.filter(sorted_periods, is_last_for_period)

    return F.map_from_entries(let(F.sort_array(indexed_periods), deduplicate_periods))


@cache
def latest_quarter() -> Column:
    """Return the period of the latest quarter, or null if the document has none."""
    latest_label = F.array_max(F.filter(labels(QUARTERLY), is_fiscal_label))
    return F.try_to_date(latest_label)


def series(frequency: str, metric: str) -> Column:
    """Return the raw values of a standard metric, such as ``net_income``, by position."""
    return get_array(frequency, *METRICS[metric])


@cache
def amounts(frequency: str, metric: str) -> Column:
    """Return the values of a standard metric as decimals, by position."""
    return F.transform(series(frequency, metric), to_amount)


def section(frequency: str, name: str, series_type: str = STRING_ARRAY_TYPE) -> Column:
    """Return a map from metric key to series. Values that are not arrays become null."""
    return get_field(
        DOCUMENT_COLUMN, ROOT_KEY, frequency, name, as_type=f"map<string,{series_type}>"
    )


@cache
def sections(frequency: str, series_type: str = STRING_ARRAY_TYPE) -> Column:
    """Return a map from section name to section. Sections that are not objects become null."""
    section_maps = [section(frequency, name, series_type) for name in SECTIONS]
    return F.map_from_arrays(F.lit(list(SECTIONS)), F.array(*section_maps))


def section_shapes(frequency: str) -> Column:
    """Like ``sections``, for when only the keys and the lengths of the series matter."""
    return sections(frequency, LENGTH_ONLY_TYPE)


def segments(frequency: str) -> Column:
    """Return a map from business segment name to its metrics, or null if there are no segments."""
    return get_field(
        DOCUMENT_COLUMN,
        ROOT_KEY,
        frequency,
        SEGMENTS,
        as_type=f"map<string,map<string,{STRING_ARRAY_TYPE}>>",
    )
