"""Tests for period label, numeric, URL and JSON parsing functions."""

from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarterhouse.functions import addresses, numbers, periods, variants
from tests.helpers import parse_timestamp, make_df, month, collect_rows


def evaluate_expression(spark, expression, inputs, data_type="string"):
    """Evaluate the expression with the inputs in column ``x`` and return an input-to-result dict."""
    df = make_df(spark, f"x {data_type}", [(value,) for value in inputs])
    return dict(collect_rows(df.select("x", expression.alias("y"))))


def test_parse_month_label(spark):
    valid = {
        "Dec23": "2023-12",
        "dEC99": "1999-12",
        "JAN70": "1970-01",
        "jan69": "2069-01",
    }
    invalid = [
        None,
        "",
        "TTM",
        "Dec-23",
        "Dec23*",
        " Dec23",
        "Dec23\n",
        "Dez23",
        "ſep23",
        "Dec٢٣",
    ]
    expected = {label: month(text) for label, text in valid.items()} | dict.fromkeys(
        invalid
    )
    assert (
        evaluate_expression(spark, periods.parse_month_label("x"), expected) == expected
    )


def test_century_pivot_is_configurable(spark):
    expected = {"Mar49": month("2049-03"), "Mar50": month("1950-03")}
    assert (
        evaluate_expression(
            spark, periods.parse_month_label("x", century_pivot=50), expected
        )
        == expected
    )


def test_parse_fiscal_period(spark):
    invalid = [
        None,
        "TTM",
        "2023-3",
        "2023-13",
        "2023-00",
        "2023-12-31",
        "2023-12\n",
        "0000-01",
    ]
    expected = {
        "2023-12": month("2023-12"),
        "0001-01": month("0001-01"),
    } | dict.fromkeys(invalid)
    assert (
        evaluate_expression(spark, periods.parse_fiscal_period("x"), expected)
        == expected
    )


def test_nightly_run_date_rolls_over_at_11pm_regardless_of_dst(spark):
    expected = {
        parse_timestamp("2024-03-10 22:59:59.999999"): date(2024, 3, 9),
        parse_timestamp("2024-03-10 23:00"): date(2024, 3, 10),
        parse_timestamp("2024-11-03 22:30"): date(2024, 11, 2),
    }
    assert (
        evaluate_expression(
            spark, periods.nightly_run_date("x"), expected, "timestamp_ntz"
        )
        == expected
    )


def test_to_amount(spark):
    amounts = {
        "007": "7",
        "-0.0000005": "-0.000001",
        "0.00000049" + "9" * 60: "0",
        "999999999999999.9999995": "1000000000000000",
    }
    invalid = [
        None,
        "",
        "-",
        "1.",
        ".5",
        "+1",
        " 1",
        "1\n",
        "1,204.50",
        "1.2E7",
        "NaN",
        "1" * 16,
    ]
    expected = {
        text: Decimal(value) for text, value in amounts.items()
    } | dict.fromkeys(invalid)
    assert evaluate_expression(spark, numbers.to_amount("x"), expected) == expected


def test_parse_share_count_accepts_thousands_separators(spark):
    expected = {"1,234.50": Decimal("1234.5"), ",": None, "N/A": None}
    assert (
        evaluate_expression(spark, numbers.parse_share_count("x"), expected) == expected
    )


def test_to_flag(spark):
    expected = {
        "1.0": 1,
        "0.5": 1,
        "-0.5": -1,
        "0.4999999": 0,
        "2147483647.5": None,
        "yes": None,
    }
    assert evaluate_expression(spark, numbers.to_flag("x"), expected) == expected


def test_page_urls_escape_only_spaces(spark):
    expected = {
        "A B": "http://h/a%20b/A%20B/x%20y",
        "%s+Å": "http://h/a%20b/%s+Å/x%20y",
    }
    url = addresses.build_page_url("x", "http://h/a%20b/%s/x y")
    assert evaluate_expression(spark, url, expected) == expected


def test_api_url_template_requires_two_placeholders(spark):
    with pytest.raises(ValueError, match="exactly 2"):
        addresses.build_api_url("x", "http://h/%s")


def test_extracts_ticker_from_file_name(spark):
    expected = {
        "a/b/BRK.B.json": "BRK.B",
        "A.json.json": "A.json",
        "a/.json": "",
        "A.JSON": None,
    }
    assert (
        evaluate_expression(spark, addresses.ticker_from_file_name("x"), expected)
        == expected
    )


@pytest.mark.parametrize("parse", [variants.strict_parse_sql, variants.exact_parse_sql])
def test_parser_accepts_only_a_single_complete_json_value(spark, parse):
    valid = ["null", "1", ' {"a": [1]}\r\n', '{"a": 1, "A": 2}', '"text"']
    # Synthetic malformed inputs.
    invalid = [
        None,
        "",
        " ",
        "{} x",
        "{}{}",
        "{}]",
        "1,2",
        "[1,]",
        "[NaN]",
        "{'a': 1}",
        "[01]",
    ]
    invalid += ['{"a": {"b": 1, "\\u0062": 2}}', '["a\tb"]', "\ufeff{}", '{"a": 1e5']
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert (
        evaluate_expression(spark, F.isnotnull(F.expr(parse("x"))), expected)
        == expected
    )


JSON_NUMBERS = st.from_regex(
    r"-?(0|[1-9][0-9]{0,45})(\.[0-9]{1,45})?([eE][-+]?[0-9]{1,2})?", fullmatch=True
)


@given(st.lists(JSON_NUMBERS, min_size=60))
def test_json_numbers_are_normalized_to_plain_notation(spark, texts):
    def to_plain_notation(text):
        formatted = format(Decimal(text) or Decimal(0), "f")
        return formatted.rstrip("0").rstrip(".") if "." in formatted else formatted

    texts += [
        "1.10",
        "100.00",
        "1e7",
        "-0e0",
        "1.5E-7",
        "1" * 39,
        "0." + "0" * 40 + "1",
    ]
    expected = {
        f'{{"a": [{text}, ", 1e7"]}}': [to_plain_notation(text), ", 1e7"]
        for text in texts
    }
    elements = variants.get_field(
        F.expr(variants.exact_parse_sql("x")), "a", as_type="array<string>"
    )
    assert evaluate_expression(spark, elements, expected) == expected
