"""Tests for the strict nightly refresh and the file-based refresh, using hand-computed results.

All documents and pages are synthetic, and some are intentionally malformed.
"""

import os

import pytest

from quarterhouse.jobs import landed, nightly, staging, statements, store
from quarterhouse.layout import QUARTERLY_INCOME, STATEMENTS
from quarterhouse.plans.nightly import (
    nightly_refresh,
    refresh_from_staged_files,
    strict_nightly_refresh,
)
from quarterhouse.sources import inputs
from tests.helpers import (
    add_input_file,
    parse_timestamp,
    to_multiset,
    make_document,
    make_html_table,
    month,
    collect_rows,
    make_stored_documents_df,
)

EARLY = parse_timestamp("2024-01-01")
NOW = parse_timestamp("2024-02-01 23:30")
LATE = parse_timestamp("2024-03-01")
JUN = month("2023-06")
SEP = month("2023-09")
DEC = month("2023-12")


def write_input_tables(tmp_path, rows_by_table):
    for table in inputs.ALL_TABLES:
        add_input_file(tmp_path / "data", table, rows_by_table.get(table, []))
    return str(tmp_path / "data")


def write_nightly_inputs(tmp_path, shown, held, answered):
    """Write pages, stored documents, API responses and a ticker list containing each ticker twice."""

    def make_page(labels):
        return make_html_table() + make_html_table(
            ["", *labels], ["", *[1] * len(labels)]
        )

    ticker_list = enumerate([*shown, *shown])
    rows_by_table = {
        inputs.TICKER_LIST: [
            (n, ticker, None, None, None) for n, ticker in ticker_list
        ],
        inputs.TICKER_PAGES: [
            (n, f"p/{ticker}".replace(" ", "%20"), NOW, 200, make_page(shown[ticker]))
            for n, ticker in enumerate(shown)
        ],
        inputs.STORED_DOCUMENTS: [
            (ticker, EARLY, body) for ticker, body in held.items()
        ],
        inputs.API_RESPONSES: [
            (n, ticker, NOW, 200, answered[ticker]) for n, ticker in enumerate(answered)
        ],
    }
    return write_input_tables(tmp_path, rows_by_table)


def read_published_tables(warehouse):
    tables = [store.STORE, *[statement.table for statement in STATEMENTS]]
    return [to_multiset(warehouse.read(table)) for table in tables]


def test_strict_refresh_reports_violations_from_all_stages_and_skips_load(
    spark, warehouse, tmp_path
):
    data_dir = write_nightly_inputs(
        tmp_path,
        shown={
            "A B": ["TTM", "", "Dec-23", "Sep23"],
            "MENDED": ["Dec23"],
            "NEW": ["Dec23"],
        },
        held={
            "A B": make_document(["2023-09", "2023-3"]),
            "MENDED": make_document(["TTM", "2023-09"], ["yes", 0]),
        },
        answered={
            "A B": make_document(["never fetched"]),
            "MENDED": make_document(["2023-12"]),
            "NEW": make_document(
                ["2023-12-31T0", None], ["no", None], balance_sheet={"a": ["x" * 21]}
            ),
        },
    )
    store.seed_store(warehouse, inputs.STORED_DOCUMENTS.read(spark, data_dir))
    statements.write_tables(warehouse)
    before = read_published_tables(warehouse)
    options = {
        "url_template": "p/%s",
        "api_url_template": "h/%s?t=%s",
        "document_folder": "in/",
    }

    assert sorted(
        collect_rows(strict_nightly_refresh(spark, data_dir, warehouse, **options))
    ) == [
        ("build", "A B", "label_not_date", 1, "2023-3", "in/A B.json"),
        ("build", "NEW", "bad_flag", 1, "no", "in/NEW.json"),
        ("build", "NEW", "label_not_date", 1, "2023-12-31T0", "in/NEW.json"),
        ("build", "NEW", "label_too_long", 1, "2023-12-31T0", "in/NEW.json"),
        ("build", "NEW", "value_too_long", 1, "x" * 21, "in/NEW.json"),
        ("scrape", "A B", "label_not_date", 4, "Dec-23", "p/A%20B"),
        ("work_list", "A B", "label_not_date", 1, "2023-3", "in/A B.json"),
        ("work_list", "MENDED", "label_not_date", 1, "TTM", "in/MENDED.json"),
    ]
    assert sorted(
        collect_rows(warehouse.read(nightly.REQUEST_PLAN), "request_url", "object_key")
    ) == [
        ("h/API_KEY?t=MENDED", "in/MENDED.json"),
        ("h/API_KEY?t=NEW", "in/NEW.json"),
    ]
    with pytest.raises(statements.StrictLoadError, match=nightly.NIGHT_VIOLATIONS):
        nightly_refresh(spark, data_dir, warehouse, strict=True, **options)
    assert read_published_tables(warehouse) == before


def test_strict_refresh_without_violations_loads_and_returns_empty_report(
    spark, warehouse, tmp_path
):
    old = make_document(["2023-09"])
    new = make_document(["2023-12"])
    data_dir = write_nightly_inputs(
        tmp_path, {"A": ["Dec23"]}, {"A": old, "B": old}, {"A": new, "B": new}
    )

    assert strict_nightly_refresh(
        spark, data_dir, warehouse, url_template="p/%s"
    ).isEmpty()
    assert dict(collect_rows(store.read_store(warehouse), "ticker", "body")) == {
        "A": new,
        "B": old,
    }
    income = sorted(collect_rows(warehouse.read(QUARTERLY_INCOME.table)))
    assert income == [("A", "2023-12", 0), ("B", "2023-09", 0)]
    assert all(warehouse.exists(statement.table) for statement in STATEMENTS)


def test_file_refresh_uses_latest_file_per_ticker_and_is_idempotent(
    spark, warehouse, tmp_path
):
    def make_body(label):
        return make_document(
            [label], balance_sheet={"a": [1]}, income_statement={"b": ["-"], "c": []}
        )

    observed_tickers = ["STALE", "STALE", "OLDER", "INVALID", "UNHELD", "KEPT", ""]
    lines = [
        "header",
        *[f"{ticker},Dec23,1,2024-02-01 23:00:00" for ticker in observed_tickers],
        "CUT,De",
    ]
    stored_periods = {
        "STALE": "2023-09",
        "OLDER": "2023-12",
        "INVALID": "2023-12",
        "KEPT": "2023-12",
    }
    rows_by_table = {
        inputs.OBSERVATION_FILES: [("out/fundamental_0.csv", NOW, "\n".join(lines))],
        inputs.STORED_DOCUMENTS: [
            *[
                (ticker, NOW, make_body(label))
                for ticker, label in stored_periods.items()
            ],
            ("UNSEEN", NOW, "{"),
        ],
        inputs.DOCUMENT_FILES: [
            ("a/STALE.json", LATE, make_body("2023-12")),
            ("b/STALE.json", NOW, make_body("2023-06")),
            ("a/OLDER.json", EARLY, make_body("2023-06")),
            ("a/INVALID.json", NOW, ""),
            ("b/TIED.json", NOW, make_body("2023-09")),
            ("a/TIED.json", NOW, make_body("2023-12")),
            ("a/KEPT.JSON", LATE, make_body("2023-06")),
        ],
    }
    data_dir = write_input_tables(tmp_path, rows_by_table)

    assert sorted(
        collect_rows(refresh_from_staged_files(spark, data_dir, warehouse))
    ) == [
        ("INVALID", "file", DEC, DEC, None, False, True, 0),
        ("KEPT", "stored", DEC, DEC, DEC, False, False, 2),
        ("OLDER", "file", DEC, DEC, JUN, False, True, 2),
        ("STALE", "file", DEC, SEP, DEC, True, False, 2),
        ("TIED", "file", None, None, SEP, False, False, 2),
        ("UNHELD", "none", DEC, None, None, True, True, 0),
        ("UNSEEN", "stored", None, None, None, False, False, 0),
    ]
    assert collect_rows(warehouse.read(staging.OBSERVATION_QUARANTINE), "line") == [
        ("CUT,De",)
    ]
    assert collect_rows(warehouse.read(staging.DOCUMENT_FILE_QUARANTINE), "ticker") == [
        ("INVALID",)
    ]

    before = read_published_tables(warehouse)
    refresh_from_staged_files(spark, data_dir, warehouse)
    assert read_published_tables(warehouse) == before


def test_keep_newer_prevents_older_file_from_overwriting_document(
    spark, warehouse, tmp_path
):
    old = make_document(["2023-09"])
    new = make_document(["2023-12"])
    store.seed_store(
        warehouse, make_stored_documents_df(spark, {"A": new}, fetched="2024-03-01")
    )
    (fetches_dir := tmp_path / "fetches").mkdir()
    for ticker in "AB":
        (fetches_dir / f"{ticker}.json").write_text(old)
        os.utime(fetches_dir / f"{ticker}.json", (EARLY.timestamp(),) * 2)

    landed.load_landed_files(
        warehouse, str(tmp_path / "scrapes"), str(fetches_dir), keep_newer=True
    )

    assert dict(collect_rows(store.read_store(warehouse), "ticker", "body")) == {
        "A": new,
        "B": old,
    }
