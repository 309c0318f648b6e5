"""Test that valid but extremely large documents break processing for no ticker. All data is synthetic."""

import json

import pytest

from quarterhouse.functions.variants import MAX_DEPTH
from quarterhouse.jobs import statements as job
from quarterhouse.layout import QUARTERLY_INCOME
from quarterhouse.operators import audits, statements
from quarterhouse.operators.documents import parse_documents, statement_facts
from tests.helpers import make_document, collect_rows, make_stored_documents_df

LONG_KEY = "k" * 51_000


def make_document_with_note(note: str) -> str:
    return (
        make_document(["2023-12"], income_statement={"Revenue": [1]})[:-1]
        + f', "note": {note}}}'
    )


def make_nested_json(depth: int) -> str:
    return '{"n": ' * depth + "1" + "}" * depth


def test_documents_with_oversized_notes_are_loaded_or_reported_with_reason(
    spark, warehouse
):
    parseable_notes = {
        "DEEP": make_nested_json(1001),
        "DEEPEST": make_nested_json(MAX_DEPTH - 1),
        "STRING": json.dumps("x" * 21_000_000),
        "NUMBER": "9" * 1001,
        "KEY": json.dumps({LONG_KEY: 1, LONG_KEY + "2": 2}),
        "EXPONENT": "1e1000000000000",
    }
    rejected_notes = {
        "TOO DEEP": make_nested_json(MAX_DEPTH),
        "KEY TWICE": f'{{"{LONG_KEY}": 1, "\\u006b{LONG_KEY[1:]}" : 2}}',
        "BAD KEY": f'{{"\\x{LONG_KEY}": 1}}',
        "BAD NUMBER": "0" + "9" * 1001,
    }
    bodies = {
        ticker: make_document_with_note(note)
        for ticker, note in (parseable_notes | rejected_notes).items()
    }
    parsed_df = parse_documents(make_stored_documents_df(spark, bodies).repartition(4))

    [income_df] = job.build_tables(warehouse, parsed_df, [QUARTERLY_INCOME]).values()

    assert sorted(collect_rows(income_df)) == [
        (ticker, "2023-12", 0, "1") for ticker in sorted(parseable_notes)
    ]
    assert dict(collect_rows(warehouse.read(job.INVALID_DOCUMENTS))) == {
        **dict.fromkeys(rejected_notes, "invalid_json"),
        "TOO DEEP": "nested_too_deep",
        "KEY": "long_key",
    }


def test_profile_json_paths_handles_deep_nesting_and_long_keys(spark):
    long_key_json = json.dumps(
        {LONG_KEY: {"a/b": ["]", {"x": 1}], "c": "}", "d": None}}, indent=1
    )
    bodies = {
        "A": make_nested_json(1001),
        "B": make_nested_json(1001),
        "C": make_nested_json(8),
        "D": long_key_json,
    }
    path_stats = {
        row[:2]: row[2:]
        for row in collect_rows(
            audits.profile_json_paths(make_stored_documents_df(spark, bodies))
        )
    }
    assert path_stats == {
        **{("/n" * n, "object"): (n, 2 + (n < 8) + (n == 0), "A") for n in range(1001)},
        ("/n" * 1001, "number"): (1001, 2, "A"),
        ("/n" * 8, "number"): (8, 1, "C"),
        (f"/{LONG_KEY}", "object"): (1, 1, "D"),
        (f"/{LONG_KEY}/a~1b", "array"): (2, 1, "D"),
        (f"/{LONG_KEY}/c", "string"): (2, 1, "D"),
        (f"/{LONG_KEY}/d", "null"): (2, 1, "D"),
    }


EXPECTED_CELL_VALUES = {
    "1e1000": "1" + "0" * 1000,
    "-1.50e-1000": "-0." + "0" * 999 + "15",
    "[1e40]": "[1" + "0" * 40 + "]",
    '{"a \\" [": [ 1e2, {"b": "\\\\"} ]}': '{"a \\" [":[100,{"b":"\\\\"}]}',
    "1e9999999": "1e9999999",
}


@pytest.fixture(scope="module")
def cell_texts(spark):
    body = make_document(
        ["x"] * len(EXPECTED_CELL_VALUES), income_statement={"Revenue": "cells"}
    )
    facts_df = statement_facts(
        make_stored_documents_df(
            spark,
            {"A": body.replace('"cells"', f"[{', '.join(EXPECTED_CELL_VALUES)}]")},
        )
    )
    return dict(collect_rows(facts_df, "idx", "cell_text"))


@pytest.mark.parametrize("cell", EXPECTED_CELL_VALUES)
def test_numbers_are_serialized_without_quotes(cell_texts, cell):
    assert (
        cell_texts[list(EXPECTED_CELL_VALUES).index(cell)] == EXPECTED_CELL_VALUES[cell]
    )


@pytest.fixture
def with_very_many_keys(spark):
    wide_document = make_document(
        [], income_statement={f"m{i}": [] for i in range(20_001)}
    )
    return parse_documents(
        make_stored_documents_df(
            spark, {"WIDE": wide_document, "A": make_document_with_note("1")}
        )
    )


def test_assigns_column_names_to_all_keys_of_wide_document(with_very_many_keys):
    sections_df = statements.split_sections(with_very_many_keys, [QUARTERLY_INCOME])
    keys = statements.collect_keys(sections_df, [QUARTERLY_INCOME])[QUARTERLY_INCOME]
    assert len(statements.assign_column_names(keys)) == 20_002


@pytest.mark.slow
def test_build_succeeds_with_wide_document(warehouse, with_very_many_keys):
    [income_df] = job.build_tables(
        warehouse, with_very_many_keys, [QUARTERLY_INCOME]
    ).values()
    assert len(statements.get_metric_columns(income_df)) == 20_002
    assert collect_rows(income_df, "ticker", "Revenue", "m20000") == [("A", "1", None)]
