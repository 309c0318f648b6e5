"""Report queries on small synthetic inputs, checked against hand-computed results.

Each example targets its query's edge cases. Expected rows are written as pipe-delimited text,
with a dash for null.
"""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from decimal import Decimal

import pytest

from quarterhouse.plans.catalog import QUERIES
from quarterhouse.sources import inputs
from tests.helpers import (
    add_input_file,
    parse_timestamp,
    make_document,
    make_html_table,
    collect_rows,
)

JUN, SEP, DEC, MAR = (
    make_document([label]) for label in ("2023-06", "2023-09", "2023-12", "2024-03")
)
EXAMPLES = {}


def register_example(query: str, expected: str, *table_inputs: dict) -> None:
    expected_rows = [
        [cell.strip() for cell in line.split("|")]
        for line in expected.strip().splitlines()
    ]
    EXAMPLES[query] = {
        table: rows
        for table_input in table_inputs
        for table, rows in table_input.items()
    }, expected_rows


def make_stored_documents_input(**bodies: str) -> dict:
    return {
        inputs.STORED_DOCUMENTS: [
            (ticker, parse_timestamp("2024-01-01"), body)
            for ticker, body in bodies.items()
        ]
    }


def make_observations_input(*rows: tuple) -> dict:
    """Build the observations input from (ticker, label[, timestamp[, shares]]) tuples."""

    def make_row(ticker, label, timestamp="2024-02-01 23:00", shares="1"):
        return ticker, label, shares, parse_timestamp(timestamp)

    return {inputs.OBSERVATIONS: [make_row(*row) for row in rows]}


def make_api_responses_input(*rows: tuple) -> dict:
    """Build the API responses input from (response_id, ticker, timestamp, body[, status]) tuples."""

    def make_row(response_id, ticker, timestamp, body, status=200):
        return response_id, ticker, parse_timestamp(timestamp), status, body

    return {inputs.API_RESPONSES: [make_row(*row) for row in rows]}


def make_ticker_list_input(*lines: tuple) -> dict:
    rows = [
        (line_no, ticker, None, None, sector)
        for line_no, (ticker, sector) in enumerate(lines)
    ]
    return {inputs.TICKER_LIST: rows}


def make_income_document(labels: str, flags: list | None = None, **series) -> str:
    metrics = {key.replace("_", " "): values for key, values in series.items()}
    return make_document(labels.split(), flags, income_statement=metrics)


def make_document_with_annuals(quarterly: str, annual: str) -> str:
    annual_data, quarterly_data = (
        json.loads(body)["financials"]["quarterly"] for body in (annual, quarterly)
    )
    return json.dumps(
        {"financials": {"annuals": annual_data, "quarterly": quarterly_data}}
    )


def make_shares_document(*counts) -> str:
    labels = ["2023-06", "2023-09", "2023-12"][: len(counts)]
    return make_document(
        labels, per_share_data_array={"Shares Outstanding (EOP)": counts}
    )


def make_ratios_document(*pe_ratios) -> str:
    return make_document(
        ["2023-09", "2023-12"], valuation_ratios={"P/E Ratio": pe_ratios}
    )


register_example(
    "freshness_report",
    """
    STALE   | 2023-12-01 | 2023-06-01 | 6    | stale
    CURRENT | 2023-12-01 | 2023-12-01 | 0    | current
    AHEAD   | 1999-12-01 | 2023-12-01 | -288 | ahead
    UNDATED | -          | 2023-12-01 | -    | undated
    BROKEN  | -          | -          | -    | missing
    stale   | 2023-12-01 | -          | -    | missing
    UNSEEN  | -          | -          | -    | unobserved
    """,
    make_stored_documents_input(
        STALE=JUN, CURRENT=DEC, AHEAD=DEC, UNDATED=DEC, BROKEN="{", UNSEEN="{"
    ),
    make_observations_input(
        *[
            (ticker, "Dec23")
            for ticker in ("STALE", "CURRENT", "CURRENT", "stale", None)
        ],
        *[("STALE", "Sep23"), ("AHEAD", "Dec99"), ("UNDATED", "TTM"), ("BROKEN", None)],
    ),
)
register_example(
    "freshness_history",
    """
    A | 2024-01-31 | 2023-09-01 | 2024-01-01 00:00 | 2023-09-01 | False
    A | 2024-02-01 | 2023-12-01 | 2024-01-01 00:00 | 2023-09-01 | True
    A | 2024-02-02 | -          | 2024-02-01 23:00 | 2023-12-01 | False
    A | 2024-02-04 | 2023-12-01 | 2024-02-04 22:59 | -          | True
    B | 2024-02-01 | 2023-12-01 | -                | -          | True
    """,
    make_stored_documents_input(A=SEP),
    make_api_responses_input(
        (1, "A", "2024-02-01 23:00", JUN),
        (2, "A", "2024-02-01 23:00", DEC),
        (3, "A", "2024-02-04 22:59", "{}"),
        (4, "B", "2024-01-05", DEC, 500),
    ),
    make_observations_input(
        ("A", "Sep23", "2024-02-01 22:59"),
        ("A", "Dec23", "2024-02-01 23:00"),
        ("A", "TTM", "2024-02-03 01:00"),
        ("A", "Dec23", "2024-02-04 23:30"),
        ("B", "Dec23"),
    ),
)
register_example(
    "stuck_tickers",
    """
    UNCALLED | 2023-12-01 | -          | nothing_landed | 0
    OLDER    | 2023-12-01 | 2023-09-01 | nothing_landed | 2
    NULLED   | 2023-12-01 | -          | invalid_json   | 1
    EMPTY    | 2023-12-01 | -          | no_quarters    | 2
    BEHIND   | 2023-12-01 | 2023-06-01 | answer_behind  | 1
    """,
    make_stored_documents_input(OLDER=SEP, NULLED=SEP, BEHIND=SEP, SERVED=SEP),
    make_observations_input(
        *[
            (ticker, "Dec23")
            for ticker in "UNCALLED OLDER NULLED EMPTY BEHIND SERVED".split()
        ]
    ),
    make_api_responses_input(
        (1, "OLDER", "2023-12-31", DEC),
        (2, "OLDER", "2024-02-01", DEC, None),
        *[(3, "NULLED", "2024-02-01", None)] * 2,
        (4, "EMPTY", "2024-02-01", DEC),
        (5, "EMPTY", "2024-02-01", "{}"),
        (6, "BEHIND", "2024-01-01", JUN),
        (7, "SERVED", "2024-02-01", DEC),
    ),
)
register_example(
    "preliminary_reload_list",
    """
    UNSEEN  | 2 | 2023-06-01 | 2023-12-01 | 2024-01-01 00:00
    CURRENT | 1 | 2023-12-01 | 2023-12-01 | 2024-01-01 00:00
    """,
    make_stored_documents_input(
        UNSEEN=make_income_document("2023-06 2023-09 2023-12 TTM", [1, "1.0", None, 1]),
        CURRENT=make_income_document("2023-12", [1]),
        FINAL=make_income_document("2023-12 2023-12", [1, 0]),
        DUE=make_income_document("2023-09", [1]),
    ),
    make_observations_input(("CURRENT", "Dec23"), ("DUE", "Dec23")),
)
register_example(
    "api_call_outcomes",
    """
    1 | A | 2023-06-01 | first
    2 | A | 2023-09-01 | identical
    3 | A | -          | failed
    4 | A | 2023-12-01 | new_period
    5 | A | -          | unusable
    6 | A | 2023-12-01 | identical
    7 | A | 2023-09-01 | changed
    8 | A | 2023-12-01 | changed
    """,
    make_stored_documents_input(A=SEP),
    make_api_responses_input(
        (1, "A", "2023-12-01", JUN),
        (2, "A", "2024-01-01", SEP),
        (3, "A", "2024-02-01", MAR, None),
        *[(4, "A", "2024-02-01", DEC)] * 2,
        *[
            (n, "A", "2024-02-01", body)
            for n, body in enumerate(["{}", DEC, SEP, DEC], start=5)
        ],
    ),
)
register_example(
    "restated_values",
    "A | quarterly | income_statement | Revenue | 2023-09-01 | 2 | 2.5 | 1 | 2",
    make_stored_documents_input(
        A=make_income_document(
            "2023-03 2023-06 2023-09 2023-12", [0, 0, 1, 0], Revenue=[9, "1.10", 2, "-"]
        )
    ),
    make_api_responses_input(
        (1, "A", "2024-02-01", make_income_document("2023-06", Revenue=[8])),
        (
            2,
            "A",
            "2024-02-01",
            make_income_document(
                "2024-03 2023-12 2023-09 2023-06", Revenue=[5, 4, 2.5, 1.1]
            ),
        ),
        (3, "A", "2024-03-01", "{"),
    ),
)
register_example(
    "statements_as_of",
    """
    2024-02-01 | A | 2024-01-01 00:00 | 2023-09-01 | 0 | 1 | -
    2024-03-01 | A | 2024-02-01 00:00 | 2023-12-01 | 1 | - | 3
    2024-05-01 | A | 2024-02-01 00:00 | 2023-12-01 | 1 | - | 3
    """,
    make_stored_documents_input(A=make_income_document("2023-09", Revenue=[1])),
    make_api_responses_input(
        (1, "B", "2024-01-31 23:59", DEC, 500),
        (
            2,
            "A",
            "2024-02-01",
            make_income_document(
                "2023-12 2023-09", [1, 0], Revenue=["-", 2], Net_Income=[3]
            ),
        ),
        (3, "A", "2024-04-10", "{}"),
    ),
)
register_example(
    "trailing_twelve_months",
    """
    A | 2023-03-01 | 1 | -    | - | -
    A | 2023-06-01 | 2 | -    | - | -
    A | 2023-09-01 | 3 | -    | - | -
    A | 2023-12-01 | 4 | 10.3 | - | -
    A | 2024-06-01 | 3 | -    | - | -
    """,
    make_stored_documents_input(
        A=make_income_document(
            "2023-03 2023-06 2023-09 2023-12 2024-06 TTM",
            Revenue=[1.1, 2.2, 3, 4, 5, 99],
            Net_Income=[1, "N/A", 1, 1, 1, 1],
        )
    ),
)
register_example(
    "year_over_year_growth",
    """
    A | quarterly | Loss | 2023-12-01 | -1 | -4 | 0.75
    A | quarterly | Zero | 2023-12-01 | 5  | 0  | -
    A | annuals   | Loss | 2023-09-01 | 1  | 2  | -0.5
    """,
    make_stored_documents_input(
        A=make_document_with_annuals(
            make_income_document(
                "2023-12 2023-09 2022-12",
                Loss=[-1, 7, -4],
                Zero=[5, 5, 0],
                Gap=[1, 1, "-"],
            ),
            make_income_document("2020-09 2022-09 2023-09", Loss=[9, 2, 1]),
        )
    ),
)
register_example(
    "sector_value_screen",
    """
    oil | 1 | B | 2023-12-01 | 2 | 3.5
    oil | 2 | a | 2023-12-01 | 2 | 3.5
    oil | 3 | C | 2023-12-01 | 5 | 3.5
    oil | 4 | D | 2023-12-01 | 9 | 3.5
    """ + "".join(f"gas | {n} | G{n} | 2023-12-01 | {n} | 7\n" for n in range(1, 11)),
    make_stored_documents_input(
        **{
            ticker: make_ratios_document(1, latest_pe)
            for ticker, latest_pe in zip("aBCDEFG", [2, 2, 5, 9, 0, "-", 1])
        },
        **{f"G{n}": make_ratios_document(1, n) for n in range(1, 14)},
    ),
    make_ticker_list_input(
        ("G", None),
        *[(ticker, "oil") for ticker in "aBCDEFG"],
        *[(ticker, "gas") for ticker in ["B", *[f"G{n}" for n in range(1, 14)]]],
    ),
)
register_example(
    "latest_fundamentals",
    """
    A      | 2023-12-01 | 2 | 2023-09-01 | 7 | 2023-12-01 | - | -
    BROKEN | -          | - | -          | - | -          | - | -
    a      | -          | - | -          | - | -          | - | -
    """,
    make_stored_documents_input(
        A=make_document(
            ["2023-12", "2023-09", "TTM"],
            income_statement={"Revenue": ["-", 2, 9]},
            balance_sheet={"Total Assets": [7, 6, 9]},
        ),
        BROKEN="{",
        UNLISTED=DEC,
    ),
    make_ticker_list_input(
        *[(ticker, None) for ticker in ("A", "A", "a", "BROKEN", "", None)]
    ),
)
register_example(
    "annual_quarterly_reconciliation",
    """
    A | 2023-05-01 | Revenue    | 11 | 4 | 10 | 1
    A | 2023-05-01 | Net Income | 4  | 3 | -  | -
    A | 2022-05-01 | Revenue    | 8  | 0 | -  | -
    """,
    make_stored_documents_input(
        A=make_document_with_annuals(
            make_income_document(
                "2022-08 2022-11 2023-02 2023-05",
                Revenue=[1, 2, 3, 4],
                Net_Income=[1, 1, 1],
            ),
            make_income_document(
                "2022-05 2023-05", Revenue=[8, 11], Net_Income=["-", 4]
            ),
        )
    ),
)
register_example(
    "balance_sheet_check",
    "A | quarterly | 2023-06-01 | 3 | 1 | 2.000001 | -0.000001",
    make_stored_documents_input(
        A=make_document(
            ["2023-03", "2023-06", "2023-09", "TTM", "2023-03"],
            balance_sheet={
                "Total Assets": [9, 3, 9, 9, 0.3],
                "Total Liabilities": [1, 1, "-", 1, 0.1],
                "Total Equity": [1, "2.0000005", 1, 1, 0.2],
            },
        )
    ),
)
register_example(
    "shares_reconciliation",
    """
    A | 2023-06-01 | 2024-02-02 00:00 | 1200.5 | 1000 | 200.5
    A | 2023-09-01 | 2024-02-01 00:00 | 7      | 7    | 0
    """,
    make_stored_documents_input(A=make_shares_document(1000, 7, "-")),
    make_observations_input(
        ("A", "Jun23", "2024-02-01", "5,000"),
        ("A", "Jun23", "2024-02-02", "900"),
        ("A", "JUN23", "2024-02-02", "1,200.50"),
        ("A", "Sep23", "2024-02-01", "7"),
        ("A", "Sep23", "2024-02-09", "N/A"),
        ("A", "Dec23", "2024-02-01", "7"),
    ),
)
register_example(
    "share_splits",
    """
    SPLIT  | 2024-02-02 00:00 | 2 | 2
    MERGED | 2024-02-02 00:00 | 2 | 0.5
    """,
    make_stored_documents_input(
        SPLIT=make_shares_document(10, 20),
        MERGED=make_shares_document(40, 80),
        ISSUED=make_shares_document(20, 20),
        SINGLE=make_shares_document(10),
    ),
    make_observations_input(
        ("SPLIT", "Jun23", "2024-02-01", "10"),
        *[
            (ticker, label, "2024-02-02", count)
            for ticker in ("SPLIT", "MERGED", "ISSUED", "SINGLE")
            for label, count in [("Jun23", "20"), ("Sep23", "40")]
        ],
    ),
)
register_example(
    "missing_quarters",
    """
    A | 2022-09-01 | 2022-06-01 | 2023-01-01
    A | 2022-12-01 | 2022-06-01 | 2023-01-01
    B | 2023-09-01 | 2023-06-01 | 2023-12-01
    """,
    make_stored_documents_input(
        A=make_income_document("2023-04 2023-01 TTM 2022-06 2023-01"),
        B=make_income_document("2023-06 2023-12"),
        C=DEC,
    ),
)
register_example(
    "metric_key_drift",
    """
    income_statement | Old | 2024-01-01 | 1 | 1 | none
    income_statement | New | 2024-01-01 | 1 | 0 | none
    income_statement | Old | 2024-04-01 | 2 | 0 | vanished
    income_statement | New | 2024-04-01 | 2 | 1 | appeared
    """,
    make_api_responses_input(
        *[(1, "A", "2024-01-31 23:59", make_income_document("", Old=[1]))] * 2,
        (2, "A", "2024-02-01", make_document([], income_statement=[])),
        (3, "A", "2024-03-01", make_income_document("", Failed=[1]), 500),
        (4, "A", "2024-04-01", make_income_document("", New=None)),
        (5, "B", "2024-04-02", make_income_document("")),
    ),
)
register_example(
    "document_path_census",
    """
               | object  | 0 | 2 | A
               | array   | 0 | 1 | C
    /a         | object  | 1 | 1 | A
    /a         | null    | 1 | 1 | B
    /a/b~1c~0  | array   | 2 | 1 | A
    /A         | number  | 1 | 2 | A
    /          | boolean | 1 | 1 | B
    /s         | string  | 1 | 1 | B
    """,
    make_stored_documents_input(
        A='{"a": {"b/c~": [{"inside": 1}]}, "A": 1e40}',
        B='{"a": null, "\\u0041": 2, "": true, "s": "1"}',
        C="[]",
        D='{"twice": 1, "twice": 2}',
    ),
)
register_example(
    "metric_fill_profile",
    """
    quarterly | income_statement | Revenue | 2 | 3 | 1 | 2 | -2 | 10
    quarterly | income_statement | Scalar  | 0 | 0 | 0 | 8 | -  | -
    """,
    make_stored_documents_input(
        A=make_income_document(
            "x " * 7, Revenue=[10, "-2", "-", "N/A", "", " 1", None, 99], Scalar=5
        ),
        B=DEC,
    ),
)
register_example(
    "series_alignment_audit",
    """
    A | quarterly | income_statement | Short       | short     | 2 | 0
    A | quarterly | income_statement | Long        | long      | 2 | 3
    A | quarterly | income_statement | Null        | not_array | 2 | -
    A | quarterly |                  | Preliminary | short     | 2 | 1
    B | annuals   |                  | Preliminary | not_array | 0 | -
    """,
    make_stored_documents_input(
        A=make_income_document(
            "x y", [0], Right=[None, None], Short=[], Long=[1, 2, None], Null=None
        ),
        B='{"financials": {"annuals": {"Fiscal Year": []}, "quarterly": {"Fiscal Year": "x"}}}',
    ),
)
register_example(
    "build_with_sampled_schema",
    """
    quarterly | income_statement | Revenue | B | True  | 2 | 0
    quarterly | income_statement | Tax     | B | False | 0 | 1
    """,
    make_stored_documents_input(
        B=make_income_document("2023-12", Revenue=None),
        a=make_income_document("x y", Revenue=[1, ""], Tax=[None, 2, 3]),
    ),
)
register_example(
    "segment_facts",
    """
    A | quarterly | North | Revenue | 0 | 2023-12-01 | 1 | 1.5 | 1.5
    A | quarterly | North | Revenue | 2 | -          | 0 | N/A | -
    """,
    make_stored_documents_input(
        A=make_document(
            ["2023-12", "2024-03", "TTM"],
            [1, 0, 0],
            income_statement={"Revenue": [9]},
            segment_figures={
                "North": {"Revenue": [1.5, None, "N/A", 4], "Note": "x"},
                "South": 5,
            },
        )
    ),
)
DUPLICATE_DOCUMENT = make_document(
    ["2023-09"],
    income_statement={"Revenue": [5], "Net Income": [1]},
    balance_sheet={"Total Assets": [9]},
)
register_example(
    "shared_call_plan",
    """
    A     | C     | B
    B     | C     | B
    C     | C     | B
    ALONE | ALONE | -
    """,
    make_stored_documents_input(
        A=DUPLICATE_DOCUMENT,
        B=DUPLICATE_DOCUMENT,
        C=DUPLICATE_DOCUMENT,
        UNLISTED=DUPLICATE_DOCUMENT,
    ),
    make_observations_input(
        *[(ticker, "Dec23") for ticker in ("A", "B", "C", "ALONE")]
    ),
    make_api_responses_input(
        (1, "B", "2024-02-01", DEC),
        (2, "C", "2024-02-02", DEC),
        (3, "A", "2024-02-03", DEC, 500),
        (4, "B", "2024-02-04", '{"error": "quota"}'),
        (5, "UNLISTED", "2024-02-05", DEC),
    ),
)
register_example(
    "expected_publications",
    """
    PROMPT | 2023-12-01 | 2024-03-01 | 2024-04-10 | False
    HALVES | 2023-12-01 | 2024-06-01 | 2024-07-20 | False
    SILENT | 2023-09-01 | 2023-12-01 | 2024-01-15 | True
    """,
    make_observations_input(
        ("PROMPT", "Sep23", "2024-01-05 23:00"),
        ("PROMPT", "Dec23", "2024-01-11 22:59"),
        ("HALVES", "Jun23", "2024-01-05 23:00"),
        ("HALVES", "Dec23", "2024-01-20 23:00"),
        ("SILENT", "Sep23", "2024-01-16 23:00"),
        ("UNDATED", "TTM"),
    ),
)
register_example(
    "unscraped_tickers",
    """
    LOST    | 2024-01-01 | 30
    UNDATED | -          | -
    NEVER   | -          | -
    """,
    make_ticker_list_input(
        *[
            (ticker, None)
            for ticker in [*"LOST LOST RECENT UNDATED NEVER".split(), "", None]
        ]
    ),
    make_observations_input(
        ("LOST", "Dec23", "2024-01-02 22:59"),
        ("RECENT", "Dec23", "2024-01-02 23:00"),
        ("UNDATED", "TTM", "2024-01-31 23:00"),
    ),
)
register_example(
    "page_layout_drift",
    """
    2024-01-31 | 2,1 | 0 | 1 | 1
    2024-02-01 | 2,1 | 0 | 2 | 2
    2024-02-01 | 1   | 1 | 1 | 4
    """,
    {
        inputs.REPAIR_RULES: [(1, "<hr>", "</table>", False)],
        inputs.TICKER_PAGES: [
            (
                1,
                "u",
                parse_timestamp("2024-02-01 22:59"),
                200,
                make_html_table([1], [2]) + make_html_table([3]),
            ),
            (
                2,
                "u",
                parse_timestamp("2024-02-01 23:00"),
                200,
                make_html_table([1], [2]) + make_html_table([3]),
            ),
            (
                3,
                "v",
                parse_timestamp("2024-02-02 01:00"),
                200,
                make_html_table([4], [5]) + make_html_table([6]),
            ),
            (
                4,
                "u",
                parse_timestamp("2024-02-02 01:00"),
                200,
                "<table><tr><td>1</td></tr><hr>",
            ),
            (5, "u", parse_timestamp("2024-02-02 01:00"), 503, make_html_table([1])),
        ],
    },
)


def as_text(value: object) -> str:
    if isinstance(value, datetime):
        return f"{value:%Y-%m-%d %H:%M}"
    if isinstance(value, Decimal | float):
        return f"{Decimal(str(value)).normalize():f}"
    return "-" if value is None else str(value)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    def run_query(query, data_dir):
        for table in inputs.ALL_TABLES:
            add_input_file(data_dir, table, EXAMPLES[query][0].get(table, []))
        return collect_rows(QUERIES[query](spark, str(data_dir)))

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    queries = [item.callspec.params["query"] for item in selected_tests]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            query: pool.submit(run_query, query, tmp_path_factory.mktemp(query))
            for query in queries
        }


@pytest.mark.parametrize("query", EXAMPLES)
def test_worked_example(results, query):
    actual = [list(map(as_text, row)) for row in results[query].result()]
    assert sorted(actual) == sorted(EXAMPLES[query][1])
