"""Tests for HTML repair and for strict and lenient table parsing. All markup is synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarterhouse.operators import pages, scrape
from quarterhouse.operators.irregular_pages import recover_series
from quarterhouse.operators.pages import RepairRule
from quarterhouse.plans import scraping
from quarterhouse.sources.inputs import REPAIR_RULES, TICKER_PAGES
from tests.helpers import (
    parse_timestamp,
    to_multiset,
    make_df,
    make_html_table,
    collect_rows,
)


def make_ticker_pages_df(spark, *html_pages):
    rows = [
        (fetch_id, "url", parse_timestamp("2024-01-01"), 200, html)
        for fetch_id, html in enumerate(html_pages)
    ]
    return make_df(spark, TICKER_PAGES, rows)


TEXT = st.text("ab$\\.( \n\U0001d400", max_size=12)
RULES = st.builds(RepairRule, TEXT.map(lambda text: text[:2]), TEXT, st.booleans())


@given(st.lists(TEXT, min_size=40), st.lists(RULES, min_size=4, max_size=6))
def test_repair_html_matches_literal_string_replacement(spark, texts, rules):
    expected = []
    for fetch_id, text in enumerate(texts):
        replacements = 0
        for old, new, first_only in [rule for rule in rules if rule.old_text]:
            match_count = min(text.count(old), 1) if first_only else text.count(old)
            text = text.replace(old, new, match_count)
            replacements = replacements + match_count
        expected.append((fetch_id, replacements, text))
    repaired = pages.repair_html(make_ticker_pages_df(spark, *texts), rules)
    assert (
        sorted(collect_rows(repaired, "fetch_id", "replacements", "html")) == expected
    )


def test_many_rules_apply_in_order(spark):
    rule_rows = [(n, f"<{n}>", f"<{n + 1}>", n % 2 == 0) for n in range(2000)]
    rules = pages.collect_rules(make_df(spark, REPAIR_RULES, rule_rows[::-1]))
    repaired = pages.repair_html(
        make_ticker_pages_df(spark, "<0>").repartition(1), rules
    )
    assert collect_rows(repaired, "replacements", "html") == [
        (len(rules), f"<{len(rules)}>")
    ]


def test_extracts_cells_from_data_rows(spark):
    html = """
        <tablet><TABLE id=1><tr><th>heading only</th></tr>
          <tr><th>a</td><TD\n class="x"> <b>1</b>&nbsp;\t2 </th>
            <td>&amp;lt; &lt;i&gt; &#65;</td></tr>
          <tr><td><br></td><td>never closed</tr><tr><td>row never closed</td>
        </Table><table></table><table><tr><td>\u00a0</td></tr></table><table><tr><td>x</td></tr>
    """
    cells = pages.extract_table_cells(
        pages.extract_tables(make_ticker_pages_df(spark, html, None), [])
    )
    assert collect_rows(cells.drop("fetch_id")) == [
        (0, 0, 0, "a"),
        (0, 0, 1, "1 2"),
        (0, 0, 2, "&lt; <i> &#65;"),
        (0, 1, 0, None),
        (2, 0, 0, "\u00a0"),
    ]


def test_parses_large_pages_with_many_unclosed_tags(spark):
    html = (
        "x" * 2_000_000 + "<table><tr><td>a</td>" + "<td>" * 100_000 + "</tr></table>"
    )
    tables = pages.extract_tables(
        make_ticker_pages_df(spark, html + "<table>" * 100_000), []
    )
    assert collect_rows(pages.extract_table_cells(tables), "cell_text") == [("a",)]


HEADER_ROW = "<tr><td></td><td>Sep23</td><td>Dec23</td></tr>"
REGULAR_TABLE = make_html_table(["", "Sep23", "Dec23"], ["Shares", 1, 2])
IRREGULAR_TABLE_CASES = {
    "unclosed": (
        "<table><tr><td><td>Sep23<td>Dec23<tr><td>Shares<td>1<td>2</table>",
        ["1", "2"],
    ),
    "colspan": (
        f"<table>{HEADER_ROW}<tr><td>S</td><td COLSPAN='2'>5</td></tr></table>",
        ["5", "5"],
    ),
    "rowspan": (
        "<table><tr><td rowspan=2>S<td>Sep23<td>Dec23<tr><td>1<td>2</table>",
        ["1", "2"],
    ),
    "widget": (
        REGULAR_TABLE.replace(
            "Shares", make_html_table([make_html_table(["bar"])], ["x"])
        ),
        ["1", "2"],
    ),
    "wrapped value": (
        REGULAR_TABLE.replace(">1<", f">{make_html_table([1])}<"),
        ["1", "2"],
    ),
    "layout table": (make_html_table(["menu", REGULAR_TABLE]), ["1", "2"]),
    "unclosed table": ("<table><tr><td>menu</td></tr>" + REGULAR_TABLE, ["1", "2"]),
    "comment": (
        f"<!-- {REGULAR_TABLE} --><script>'<table>'</script></table>{REGULAR_TABLE}",
        ["1", "2"],
    ),
    "cut off": (f"<table>{HEADER_ROW}<tr><td>S</td><td>1</td><td>2", ["1", None]),
    "third row": (
        make_html_table(["", "Sep23", "Dec23"], ["S", 1, 2], ["%", 7, 8]),
        ["1", "2"],
    ),
}


@pytest.fixture(scope="module")
def recovered(spark):
    series = recover_series(
        make_ticker_pages_df(
            spark, *[html for html, _ in IRREGULAR_TABLE_CASES.values()], None, ""
        ),
        [],
    )
    return collect_rows(
        series, "fetch_id", "frequency", "date_label", "value_text", "recovered"
    )


@pytest.mark.parametrize("fault", IRREGULAR_TABLE_CASES)
def test_irregular_tables_are_recovered(recovered, fault):
    fetch_id = list(IRREGULAR_TABLE_CASES).index(fault)
    values = IRREGULAR_TABLE_CASES[fault][1]
    assert [row[1:] for row in recovered if row[0] == fetch_id] == [
        ("quarterly", label, value, True)
        for label, value in zip(["Sep23", "Dec23"], values)
    ]


def test_rowspan_is_unbounded_and_oversized_colspan_is_flagged(spark):
    large_rowspan_html = (
        "<table><tr><td rowspan=1103>S"
        + "<tr><td>-" * 1100
        + "<tr><td>Dec23<tr><td>7</table>"
    )
    large_colspan_html = REGULAR_TABLE.replace("<td>2", "<td colspan=99999999999>2")
    series = recover_series(
        make_ticker_pages_df(spark, large_rowspan_html, large_colspan_html), []
    )
    assert sorted(
        collect_rows(series, "fetch_id", "col_idx", "value_text", "span_clamped")
    ) == [
        (0, 1, "7", False),
        (1, 1, "1", True),
        (1, 2, "2", True),
    ]


def test_scrape_parses_only_latest_page_per_listed_ticker(spark, monkeypatch):
    page_rows = [
        (n, url, parse_timestamp("2024-01-01"), 200, REGULAR_TABLE * 2)
        for n, url in enumerate("AABCC")
    ]
    parsed_ids = []
    original_parser = scrape.with_recent_pairs

    def parser_spy(fetches, *args):
        parsed_ids.extend(collect_rows(fetches, "fetch_id"))
        return original_parser(fetches, *args)

    monkeypatch.setattr(scrape, "with_recent_pairs", parser_spy)
    ticker_list = make_df(spark, "line_no bigint, ticker string", enumerate("ACC"))
    scraped = scrape.scrape_lines(
        ticker_list, make_df(spark, TICKER_PAGES, page_rows), [], "%s"
    )
    assert scraped.filter(F.size("pairs") == 2).count() == 3
    assert sorted(parsed_ids) == [(1,), (4,)]


def test_infers_table_frequency_from_heading_or_month_labels(spark):
    table_with_heading = make_html_table(["By year"], ["", "Mar21"], ["S", 1])
    annual_table = make_html_table(["", "Jun21", "Jun22"], ["S", 1, 2])
    series = recover_series(
        make_ticker_pages_df(spark, REGULAR_TABLE + table_with_heading + annual_table),
        [],
    )
    assert dict(collect_rows(series, "date_label", "frequency")) == {
        **dict.fromkeys(["Sep23", "Dec23"], "quarterly"),
        **dict.fromkeys(["Mar21", "Jun21", "Jun22"], "annuals"),
    }


def test_lenient_parsing_returns_superset_of_strict_parsing(spark, data_root):
    columns = ["fetch_id", "period", "shares"]
    data_dir = str(data_root / "sf0.01")
    strict = to_multiset(
        scraping.page_period_series(spark, data_dir).select(columns).dropna()
    )
    lenient = to_multiset(
        scraping.parse_irregular_page_tables(spark, data_dir).select(columns).dropna()
    )
    assert strict < lenient
