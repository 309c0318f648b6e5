"""Validate and parse numeric values that arrive as strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(28,6)"

# The vendor's markers for missing values.
PLACEHOLDERS = ("-", "N/A", "")

_NUMBER_PATTERN = r"\A-?[0-9]{1,15}+(?:\.[0-9]++)?\z"


def is_number(text: Column | str) -> Column:
    """Check whether text is a plain number: no padding, separators, exponent or ``NaN``."""
    return F.regexp_like(text, F.lit(_NUMBER_PATTERN))


def to_amount(text: Column | str) -> Column:
    """Parse a plain number to six decimal places, rounding half away from zero; null if invalid."""
    return F.when(is_number(text), _to_column(text)).cast(AMOUNT_TYPE)


def parse_share_count(text: Column | str) -> Column:
    """Parse a scraped cell as an amount, allowing thousands separators."""
    return to_amount(F.replace(text, F.lit(",")))


def to_flag(text: Column | str) -> Column:
    """Parse a plain number to the nearest integer (``1.0`` is 1); null if invalid or on overflow."""
    return (
        F.when(is_number(text), _to_column(text)).cast("decimal(16,0)").try_cast("int")
    )


def _to_column(text: Column | str) -> Column:
    return F.col(text) if isinstance(text, str) else text
