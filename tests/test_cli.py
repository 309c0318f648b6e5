"""Tests for the command-line interface."""

import pytest

from quarterhouse.cli import main
from quarterhouse.layout import STATEMENTS
from quarterhouse.plans.catalog import QUERIES
from quarterhouse.sources import inputs
from tests.helpers import (
    add_input_file,
    parse_timestamp,
    make_document,
    make_html_table,
    collect_rows,
)


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    def run_command(*args, data_dir=awkward_dir):
        data_args = (
            ["--data", str(data_dir)] if args[0] in ("run", "scrape", "build") else []
        )
        warehouse_args = [
            "--warehouse",
            str(tmp_path / "warehouse"),
            "--database",
            tmp_path.name,
        ]
        return main([*map(str, args), *data_args, *warehouse_args])

    return run_command


def test_list_shows_every_query_with_description(capsys):
    assert main(["list"]) == 0
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert set(QUERIES) <= {entry[0] for entry in entries if len(entry) == 2}


def test_run_writes_tables_and_result(spark, run, tmp_path, capsys):
    assert run("run", "api_request_plan", "--output", tmp_path / "plan") == 0
    assert run("tables") == 0
    assert capsys.readouterr().out.split() == ["api_request_plan"]
    assert "/API_KEY/" in spark.read.parquet(str(tmp_path / "plan")).first().request_url
    assert (
        run("sql", "SELECT object_key FROM api_request_plan WHERE ticker = 'T15'") == 0
    )
    assert "documents/T15.json" in capsys.readouterr().out


def test_run_forwards_query_options_and_rejects_unknown_options(
    spark, awkward_dir, tmp_path
):
    command = [
        "run",
        "budgeted_work_list",
        "--data",
        awkward_dir,
        "--output",
        f"{tmp_path}/out",
    ]
    with pytest.raises(SystemExit, match="takes no budget"):
        main([*command, "--option", "budget=3"])
    assert main([*command, "--option", "calls=3"]) == 0
    assert spark.read.parquet(f"{tmp_path}/out").count() == 3


def test_scrape_accepts_output_dir_ticker_file_metric_and_url_template(
    run, tmp_path, capsys
):
    (tmp_path / "tickers.csv").write_text("ticker\n" + "\n".join(map(str, range(17))))
    options = [
        "--metric",
        "Float",
        "--url-template",
        "https://quotes.example/shares/T%s/history",
    ]
    assert run("scrape", tmp_path / "out", tmp_path / "tickers.csv", *options) == 0
    text = "".join(
        file.read_text() for file in (tmp_path / "out").glob("*/fundamental*.csv")
    )
    assert text.startswith("Ticker,Date,Float,LoadDate\n") and ",Dec23," in text
    assert "never_fetched" in capsys.readouterr().out


def test_build_creates_selected_table_unless_strict_validation_fails(run, capsys):
    assert run("build", "--table", "annuals_balance_sheet", "--strict") == 1
    run("tables")
    assert "annuals_balance_sheet" not in capsys.readouterr().out
    assert run("build", "--table", "annuals_balance_sheet") == 0
    assert capsys.readouterr().out.startswith("annuals_balance_sheet: ")


def test_request_plan_accepts_url_template_and_document_folder(run, warehouse):
    options = ["--option", "url_template=h/%s?t=%s", "--option", "document_folder=in/"]
    assert run("run", "api_request_plan", *options) == 0
    plan_df = warehouse.read("api_request_plan").filter("ticker = 'T15'")
    assert collect_rows(plan_df, "request_url", "object_key") == [
        ("h/API_KEY?t=T15", "in/T15.json")
    ]


def test_nightly_refresh_applies_options_and_strict_mode_fails_before_loading(
    run, warehouse, tmp_path
):
    now = parse_timestamp("2024-02-01 23:30")
    labels = {"GOOD": "Dec23", "UNDATED": "TTM", "LONG": "Dec23"}
    rows_by_table = {
        inputs.TICKER_PAGES: [
            (
                n,
                f"p/{ticker}",
                now,
                200,
                make_html_table() + make_html_table(["", labels[ticker]], ["", 1]),
            )
            for n, ticker in enumerate(labels)
        ],
        inputs.API_RESPONSES: [
            (
                n,
                ticker,
                now,
                200,
                make_document(["2023-12"], balance_sheet={"Cash": [cell]}),
            )
            for n, (ticker, cell) in enumerate([("GOOD", 1), ("LONG", "x" * 21)])
        ],
    }
    for table in inputs.ALL_TABLES:
        add_input_file(tmp_path / "data", table, rows_by_table.get(table, []))

    def run_strict_refresh(ticker):
        (ticker_file := tmp_path / f"{ticker}.csv").write_text(f"ticker\n{ticker}")
        options = [
            "strict=true",
            "metric=Float",
            "url_template=p/%s",
            f"ticker_file={ticker_file}",
        ]
        flags = [arg for option in options for arg in ("--option", option)]
        return run("run", "nightly_refresh", *flags, data_dir=tmp_path / "data")

    assert [run_strict_refresh(ticker) for ticker in labels] == [0, 1, 1]
    for table in ("document_store", "quarterly_balance_sheet"):
        assert collect_rows(warehouse.read(table), "ticker") == [("GOOD",)]
    assert collect_rows(warehouse.read("load_violations"), "ticker") == [("LONG",)]
    output_files = (tmp_path / "warehouse/files/observations/run_1").glob("*.csv")
    assert {file.read_text().splitlines()[0] for file in output_files} == {
        "Ticker,Date,Float,LoadDate"
    }


@pytest.mark.parametrize("flags", [[], ["--incremental", "--keep-newer"]])
def test_load_landed_builds_statement_tables_and_work_list(
    run, warehouse, tmp_path, flags
):
    scrape_dir = tmp_path / "scrapes"
    fetch_dir = tmp_path / "fetches"
    scrape_dir.mkdir()
    fetch_dir.mkdir()
    lines = [f"{ticker},Dec23,1,2024-02-01 23:00:00" for ticker in "ABC"]
    (scrape_dir / "fundamental_0.csv").write_text(
        "\n".join(["Ticker,Date,Shares,LoadDate", *lines])
    )

    loads = [
        ({"A": "2023-12", "B": "2023-09"}, "ABC", "BC"),
        ({"B": "2023-12"}, "BC", "C"),
    ]
    for label_by_ticker, expected_work_list, expected_due in loads:
        for ticker, label in label_by_ticker.items():
            (fetch_dir / f"{ticker}.json").write_text(make_document([label]))
        assert run("load-landed", scrape_dir, fetch_dir, *flags) == 0
        assert sorted(collect_rows(warehouse.read("work_list"), "ticker")) == list(
            zip(expected_work_list)
        )
        assert sorted(collect_rows(warehouse.read("still_due"), "ticker")) == list(
            zip(expected_due)
        )

    for statement in STATEMENTS:
        expected = [("A", "2023-12", 0), ("B", "2023-12", 0)] * (
            statement.frequency == "quarterly"
        )
        assert sorted(collect_rows(warehouse.read(statement.table))) == expected
