"""Reporting periods and nightly run dates. A period is the first day of its label's month."""

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterhouse.settings import RUN_START_HOUR

_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

# All eight upper/lower case variants of each month abbreviation, with the usual title case first.
_MONTH_NUMBERS = {
    "".join(case_fn(letter) for case_fn, letter in zip(case_fns, name)): number
    for case_fns in product((str, str.swapcase), repeat=3)
    for number, name in enumerate(_MONTHS, start=1)
}
_FISCAL_LABEL_PATTERN = r"\A(?!0000)[0-9]{4}-(?:0[1-9]|1[0-2])\z"


def parse_month_label(label: Column | str, century_pivot: int = 70) -> Column:
    """Parse a case-insensitive page label such as ``Dec23`` into a period; null if invalid.

    Years at or above ``century_pivot`` are 19xx, and the rest 20xx. This runs on the largest
    table, and two small lookups are several times faster than a date parser.
    """
    years = {
        f"{year:02}": year + (1900 if year >= century_pivot else 2000)
        for year in range(100)
    }
    year = _lookup_number(F.substr(label, F.lit(4)), years)
    return F.make_date(
        year, _lookup_number(F.substring(label, 1, 3), _MONTH_NUMBERS), F.lit(1)
    )


def is_fiscal_label(label: Column | str) -> Column:
    """Check whether a document label is exactly ``yyyy-MM`` with a valid month."""
    return F.regexp_like(label, F.lit(_FISCAL_LABEL_PATTERN))


def parse_fiscal_period(label: Column | str) -> Column:
    """Parse a document label such as ``2023-12`` into a period; null for ``TTM`` and other text."""
    return F.when(is_fiscal_label(label), F.try_to_date(label))


def nightly_run_date(timestamp: Column | str) -> Column:
    """Return the start date of the nightly run that covers ``timestamp``."""
    return F.to_date(F.timestamp_add("HOUR", F.lit(-RUN_START_HOUR), timestamp))


def month_start(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its calendar month."""
    return F.trunc(F.to_date(timestamp), "month")


def calendar_months_between(end: Column | str, start: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, which may be negative."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def _lookup_number(key: Column, mapping: dict[str, int]) -> Column:
    """Look up ``key`` in ``mapping``, returning null if it is not found."""
    values = F.expr(f"array(NULL, {', '.join(map(str, mapping.values()))})")
    return F.get(values, F.find_in_set(key, F.lit(",".join(mapping))))
