"""Tests for the landing zone, file staging and scraper CSV files. All malformed data is synthetic."""

from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quarterhouse.jobs import staging
from quarterhouse.sources import csv_files
from quarterhouse.sources.csv_files import OBSERVATION_COLUMNS, ObservationFolder
from quarterhouse.sources.inputs import FILE_SCHEMA, OBSERVATIONS
from quarterhouse.sources.landing import LandingZone
from tests.helpers import (
    parse_timestamp,
    to_multiset,
    make_document,
    make_df,
    month,
    collect_rows,
)

HEADER = "Ticker,Date,SharesOutstanding(EOP),LoadDate"
TIME = "2024-03-10 02:30:00"
TICKERS = [
    "NA",
    "007",
    " A B ",
    "A,B",
    '"A"',
    "A\\",
    "#A",
    "Å",
    "A\nB",
    "A\r\nB",
    "Ticker",
]


def make_files_df(spark, bodies):
    return make_df(
        spark,
        FILE_SCHEMA,
        [(path, parse_timestamp(TIME), body) for path, body in bodies.items()],
    )


def test_landing_zone_round_trip_preserves_paths_and_bodies(spark, warehouse):
    paths = [
        "a.json",
        "d/a.json",
        "/d//a.json",
        "d/_a",
        "d/.a",
        "../a",
        "d/a:b+c %41%.json",
    ]
    paths += ["d/Å\U0001d400", "d/a.gz", "d/a.json/b", "d=1/[a]*{b}", "d/a._COPYING_"]
    paths += [
        "d/" + "é" * 45 + ".json",
        "." * 700 + "/" + "_" * 500,
        "/".join(["folder"] * 60),
    ]
    bodies = {path: f"\ufeff{path}\r\n\n" for path in paths} | {"d/empty": ""}
    zone = LandingZone(warehouse, "landing")
    zone.land(make_files_df(spark, bodies))
    assert sorted(collect_rows(zone.refresh(), "file_path", "body")) == sorted(
        bodies.items()
    )


def test_landing_overwrites_existing_files(spark, warehouse):
    zone = LandingZone(warehouse, "landing")
    for bodies in [{"a": "1", "b": "", "c": "1"}, {"a": "2", "b": "2", "c": ""}]:
        zone.land(make_files_df(spark, bodies))
        assert sorted(collect_rows(zone.refresh(), "file_path", "body")) == sorted(
            bodies.items()
        )


def test_new_files_are_visible_after_refresh(spark, warehouse):
    zone = LandingZone(warehouse, "landing")
    assert zone.refresh().count() == 0
    Path(str(zone.folder).removeprefix("file:"), "5%.json").write_text("{}")
    assert spark.table(zone.table).count() == 0
    assert collect_rows(zone.refresh(), "file_path", "body") == [("5%.json", "{}")]


def test_stages_documents_by_file_name_and_quarantines_invalid_json(spark, warehouse):
    staging.stage_documents(
        warehouse, make_files_df(spark, {"d/_A:B.json": make_document(["TTM"])})
    )
    second_batch = {
        "d/007.json": '{"ticker": "X"}',
        "d/C.json": "{",
        "d/D.json": "",
        "d/E.JSON": "{}",
    }
    staged_df = staging.stage_documents(warehouse, make_files_df(spark, second_batch))

    assert sorted(collect_rows(staged_df, "ticker", "state", "quarterly_labels")) == [
        ("007", "no_financials", None),
        ("C", "invalid", None),
        ("D", "invalid", None),
        ("_A:B", "ok", 1),
    ]
    table = warehouse.catalog_name(staging.DOCUMENT_FILE_STAGING)
    assert spark.sql(f"SELECT max(value:ticker::string) FROM {table}").first()[0] == "X"
    quarantine_df = warehouse.read(staging.DOCUMENT_FILE_QUARANTINE)
    assert sorted(collect_rows(quarantine_df, "ticker", "body")) == [
        ("C", "{"),
        ("D", ""),
    ]


def test_stages_zero_byte_files_whether_landed_or_written_externally(
    spark, warehouse, tmp_path
):
    folder = tmp_path / "landed"
    (folder / "night 1").mkdir(parents=True)
    for name in ("night 1/A.json", "_SUCCESS.json", ".hidden.json"):
        (folder / name).touch()
    staged_df = staging.stage_documents(
        warehouse, make_files_df(spark, {"B.json": ""}), str(folder)
    )
    assert (folder / "B.json").read_bytes() == b""
    assert sorted(collect_rows(staged_df, "file_path", "body_bytes", "state")) == [
        ("B.json", 0, "invalid"),
        ("night 1/A.json", 0, "invalid"),
    ]
    assert warehouse.read(staging.DOCUMENT_FILE_QUARANTINE).count() == 2


def test_incremental_staging_parses_only_new_and_changed_files(
    spark, warehouse, tmp_path, monkeypatch
):
    folder = tmp_path / "landed"
    parsed_tickers = []
    original_parse = staging.parse_documents

    def spy_parse_documents(documents_df):
        parsed_tickers.append(
            sorted(ticker for (ticker,) in collect_rows(documents_df, "ticker"))
        )
        return original_parse(documents_df)

    monkeypatch.setattr(staging, "parse_documents", spy_parse_documents)
    first_batch = {
        "SAME.json": "{}",
        "MENDED.json": "{",
        "GONE.json": "{",
        "EMPTY.json": "",
    }
    staging.stage_documents(warehouse, make_files_df(spark, first_batch), str(folder))
    (folder / "GONE.json").unlink()
    second_batch = {"SAME.json": "{}", "MENDED.json": "1", "NEW.json": "{}"}
    staged_df = staging.stage_documents(
        warehouse, make_files_df(spark, second_batch), str(folder)
    )

    assert parsed_tickers == [["EMPTY", "GONE", "MENDED", "SAME"], ["MENDED", "NEW"]]
    assert to_multiset(staged_df.select("ticker")) == to_multiset(
        zip(["EMPTY", "MENDED", "NEW", "SAME"])
    )
    assert collect_rows(warehouse.read(staging.DOCUMENT_FILE_QUARANTINE), "ticker") == [
        ("EMPTY",)
    ]


def test_every_record_is_staged_or_quarantined(spark, warehouse):
    valid_lines = [f"NA,,007,{TIME}", f'"a ""b"", c", Dec23 ,"","{TIME}.5"']
    invalid_timestamps = [
        "",
        f"{TIME}.",
        f"{TIME}.1234567",
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
    ]
    error_by_line = {
        HEADER: "repeated_header",
        f'"open,Dec23,1,{TIME}': "bad_quoting",
        **dict.fromkeys([" ", f"A,B,{TIME}", f"A,B,C,{TIME},"], "wrong_field_count"),
        **{f"A,B,C,{timestamp}": "bad_time" for timestamp in invalid_timestamps},
    }
    body = "\r\n".join(["\ufeff" + HEADER, *error_by_line, "", *valid_lines])
    staged_df = staging.stage_observations(
        warehouse,
        make_files_df(spark, {"x/fundamental_1.csv": body, "x/other.csv": body}),
    )

    assert to_multiset(
        staged_df.select("file_name", *OBSERVATION_COLUMNS)
    ) == to_multiset(
        [
            ("fundamental_1.csv", "NA", None, "007", parse_timestamp(TIME)),
            (
                "fundamental_1.csv",
                'a "b", c',
                " Dec23 ",
                None,
                parse_timestamp(TIME + ".5"),
            ),
        ]
    )
    quarantine_df = warehouse.read(staging.OBSERVATION_QUARANTINE)
    assert to_multiset(
        quarantine_df.select("file_name", "line", "fault")
    ) == to_multiset(("fundamental_1.csv", *record) for record in error_by_line.items())


FIELD = st.tuples(st.text('a,"\\ #\t\r\x00é', max_size=5), st.booleans())


@given(st.lists(st.tuples(FIELD, FIELD, FIELD), min_size=60))
def test_quoted_and_unquoted_fields_are_read_verbatim(spark, records):
    def format_csv_field(text, force_quotes):
        needs_quotes = force_quotes or "," in text or text.startswith('"')
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    lines = [
        ",".join([*[format_csv_field(*field) for field in record], TIME])
        for record in records
    ]
    parsed_df = csv_files.parse_observation_files(
        make_files_df(spark, {"fundamental.csv": "\n".join([HEADER, *lines])})
    )
    expected = [
        (*[text or None for text, _ in record], parse_timestamp(TIME))
        for record in records
    ]
    assert to_multiset(parsed_df.select(*OBSERVATION_COLUMNS)) == to_multiset(expected)


def test_ticker_csv_round_trip_preserves_strings(spark, tmp_path):
    rows = list(enumerate([*TICKERS, "NA", None]))
    path = str(tmp_path / "tickers")
    csv_files.write_ticker_csv(
        make_df(spark, "line_no bigint, ticker string", rows), path
    )
    assert to_multiset(csv_files.read_ticker_csv(spark, path)) == to_multiset(rows)


def test_user_supplied_ticker_csv_requires_only_ticker_column(spark, tmp_path):
    text = 'ticker,name\r\nNA,"One, Inc."\r\n007,Two\r\n'
    (tmp_path / "tickers.csv").write_bytes(text.encode("utf-8-sig"))
    tickers_df = csv_files.read_ticker_csv(spark, str(tmp_path / "tickers.csv"))
    assert sorted(collect_rows(tickers_df)) == [(1, "NA"), (2, "007")]


def test_completed_observation_run_replaces_previous_run(spark, tmp_path):
    folder = ObservationFolder(spark, str(tmp_path))
    with pytest.raises(LookupError):
        folder.read()
    folder.replace(
        make_df(spark, OBSERVATIONS, [("OLD", "Dec23", "1", parse_timestamp(TIME))])
    )
    folder.publish(tmp_path.name)
    rows = [
        (ticker, None, "1,234.50", parse_timestamp(TIME + ".000001"))
        for ticker in TICKERS
    ]
    folder.replace(make_df(spark, OBSERVATIONS, rows), metric="Float (%)")
    (tmp_path / "run_3").mkdir()
    (tmp_path / "run_3" / "fundamental_0.csv").write_text(
        f"{HEADER}\nUNFINISHED,Dec23,1,{TIME}"
    )
    folder.publish(tmp_path.name)

    assert (
        to_multiset(folder.read())
        == to_multiset(spark.newSession().table(tmp_path.name))
        == to_multiset(rows)
    )
    output_files = list((tmp_path / "run_2").glob("fundamental*.csv"))
    assert {file.read_text().splitlines()[0] for file in output_files} == {
        "Ticker,Date,Float (%),LoadDate"
    }


def test_append_uploads_is_idempotent_and_allows_file_name_reuse(spark, warehouse):
    existing_df = make_df(
        spark, OBSERVATIONS, [("A", "Dec23", "1", parse_timestamp(TIME))]
    )
    first_upload_df = make_files_df(
        spark, {"fundamental_0.csv": f"{HEADER}" + f"\nA,Dec23,1,{TIME}" * 2}
    )
    second_upload_df = make_files_df(
        spark, {"fundamental_0.csv": f"{HEADER}\nB,Dec23,1,{TIME}"}
    )
    counts = [
        staging.append_uploads(warehouse, existing_df, upload_df).count()
        for upload_df in (first_upload_df, first_upload_df, second_upload_df)
    ]
    assert counts == [3, 3, 4]


def test_merge_uploads_keeps_latest_value_and_is_idempotent(spark, warehouse):
    earlier = parse_timestamp("2024-01-01")
    now = parse_timestamp(TIME)
    existing_df = make_df(
        spark, OBSERVATIONS, [(ticker, "Dec23", "5", now) for ticker in "ABC"]
    )
    body = f"{HEADER}\nA,DEC23,9,{earlier}\nB,Dec23,,{now}\nC,Dec23,6,{now}\nD,Dec23,,{now}"
    upload_df = make_files_df(spark, {"fundamental_0.csv": body})

    first_result = sorted(
        collect_rows(staging.merge_uploads(warehouse, existing_df, upload_df))
    )
    rerun_result = sorted(
        collect_rows(staging.merge_uploads(warehouse, existing_df, upload_df))
    )

    assert first_result == [
        ("A", month("2023-12"), earlier, now, "5", "updated"),
        ("B", month("2023-12"), now, now, "5", "kept"),
        ("C", month("2023-12"), now, now, "6", "updated"),
        ("D", month("2023-12"), now, now, None, "inserted"),
    ]
    assert rerun_result == [(*row[:-1], "kept") for row in first_result]
