"""Generate small input tables with many ties, duplicates, nulls and malformed records.

All of the data is synthetic, including the malformed JSON, HTML and CSV.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from quarterhouse.layout import FREQUENCIES, STANDARD_METRICS
from quarterhouse.sources import inputs
from tests.helpers import add_input_file, make_document, make_html_table

HOT = "HOT"
TICKERS = [
    *(
        HOT,
        "hot",
        "HOT ",
        "NA",
        "007",
        "A B",
        "A%20B",
        "A+B",
        "A,B",
        'A"B',
        "A\\B",
        "X:Y",
        "5%",
    ),
    *("%s", "_U", ".V", "#W", "BRK.B", "Å", "Ａ", "\U0001d400", "a.json", "null", ""),
    *(f"T{i}" for i in range(16)),
]

_EDGE_CASE_KEYS = [
    "revenue",
    "REVENUE",
    "ticker",
    "Preliminary",
    "_removed",
    "a`b",
    'a"b',
    "a/b~c",
    "",
]
_EDGE_CASE_CELLS = [
    None,
    "-",
    "N/A",
    "",
    " 1",
    "1\n",
    "1,204.50",
    "1.2E7",
    "NaN",
    "x" * 21,
    "é" * 20,
]
_EDGE_CASE_CELLS += [
    "0.0000005",
    "-0.0000005",
    "999999999999999.9999994",
    "1" * 16,
    True,
    [1],
    100.0,
]
_EDGE_CASE_LABELS = [
    None,
    "TTM",
    "2023-3",
    "2023-13",
    "2023-12-31",
    "2023-12 (restated)",
    2023,
]
_EDGE_CASE_FLAGS = [None, "1.0", 1.0, "0.5", "-0.5", "yes", "", 2**31, True]
_MALFORMED_BODIES = [
    "",
    "null",
    "[]",
    "<html>",
    '{"error": "quota"}',
    '{"financials": []}',
]
_MONTH_LABELS = ["Dec22", "Mar23", "Jun23", "Sep23", "Dec23", "Mar24"]
_EDGE_CASE_MONTH_LABELS = [
    None,
    "DEC23",
    "mAR24",
    "Dec99",
    "Jan70",
    "TTM",
    " Dec23",
    "Dec-23",
    "Dec23*",
]
_SHARE_COUNTS = [None, "1", "2", "2.0", "10", "1,234.50", "-", "N/A"]

_REPAIR_RULES = [
    (7, "<hr>", "</table>", False),
    (3, "<td>$.(", "<td>", True),
    (5, "", "never", False),
    (9, "aa", "a\\$1aa", False),
]


def write_edge_case_tables(folder: Path, seed: int = 1) -> None:
    """Write each input table as a directory of two Parquet files."""
    generator = _EdgeCaseGenerator(seed)
    tables = {
        inputs.TICKER_LIST: generator.lines(),
        inputs.TICKER_PAGES: generator.fetches(),
        inputs.REPAIR_RULES: list(_REPAIR_RULES),
        inputs.OBSERVATIONS: generator.with_copies(
            [generator.observation() for _ in range(400)]
        ),
        inputs.OBSERVATION_FILES: generator.observation_files(),
        inputs.STORED_DOCUMENTS: generator.stored_documents(),
        inputs.API_RESPONSES: generator.with_copies(generator.responses()),
        inputs.DOCUMENT_FILES: generator.document_files(),
    }
    split_observed_at = datetime(2024, 5, 31, 23)
    tables[inputs.OBSERVATIONS] += [
        ("SPLIT", label, "8", split_observed_at) for label in ("Sep23", "Dec23")
    ]
    shares = {"Shares Outstanding (EOP)": [4, 4.01]}
    pre_split_body = make_document(["2023-09", "2023-12"], per_share_data_array=shares)
    tables[inputs.STORED_DOCUMENTS].append(
        ("SPLIT", datetime(2024, 2, 1), pre_split_body)
    )
    for table, rows in tables.items():
        generator.shuffle(rows)
        add_input_file(folder, table, rows[::2])
        add_input_file(folder, table, rows[1::2])


class _EdgeCaseGenerator(random.Random):
    def mostly(self, default, edge_cases: list, share: float = 0.15):
        return self.choice(edge_cases) if self.random() < share else default

    def with_copies(self, rows: list) -> list:
        return rows + self.choices(rows, k=len(rows) // 5)

    def ticker(self) -> str:
        return self.mostly(self.choice(TICKERS), [HOT], share=0.33)

    def time(self) -> datetime:
        """Return a timestamp near a boundary: nightly run start, month end or DST transition."""
        day = datetime(
            2024, *self.choice([(1, 30), (1, 31), (2, 1), (3, 9), (3, 10), (5, 31)])
        )
        seconds = self.choice([-0.000001, 0, 0, 300, 600.000001, 3600, 3.5 * 3600])
        return day + timedelta(hours=23, seconds=seconds)

    def status(self) -> int | None:
        return self.mostly(200, [None, 404, 503], share=0.2)

    def lines(self) -> list[tuple]:
        sectors = ["energy", "energy", "retail", "", None]
        return [(400, "NEVER SEEN", None, None, None)] + [
            (
                line_no,
                self.mostly(self.ticker(), [None], 0.05),
                None,
                "north",
                self.choice(sectors),
            )
            for line_no in self.sample(range(-20, 400), 90)
        ]

    def fetches(self) -> list[tuple]:
        def random_url() -> str:
            return f"https://quotes.example/shares/{self.ticker()}/history".replace(
                " ", "%20"
            )

        return [
            (fetch_id, random_url(), self.time(), self.status(), self.page())
            for fetch_id in range(160)
        ]

    def page(self) -> str | None:
        html = "<p>aaaaa</p>" + "".join(
            self.page_table() for _ in range(self.mostly(2, [0, 1, 3]))
        )
        return self.mostly(html, [None, "", html.upper(), html[: len(html) * 3 // 4]])

    def page_table(self) -> str:
        num_periods = self.choice([0, 2, 5, 7, 7])
        labels = ["", *[self.month_label() or "" for _ in range(num_periods)]]
        cell_templates = ["<b>{}</b>", " {}&nbsp;\n", "$.({}"]
        values = ["Shares &amp;lt; units"] + [
            self.mostly("{}", cell_templates).format(self.choice(_SHARE_COUNTS[1:]))
            for _ in range(self.mostly(num_periods, [1, 8]))
        ]
        table = make_html_table(
            *self.mostly([labels, values], [[], [labels], [labels, values, values]])
        )
        replacements = [
            ("<table>", '<table class="x"><tr><th colspan="3">Heading</th></tr>'),
            ("</table>", "<hr>"),
            ("</td>", ""),
            ("<td>Shares", "<th>Shares"),
            ("<td></td>", "<td><table><tr></tr></table></td>"),
            ("<tr>", "<track><tr\n>"),
        ]
        return table.replace(*self.mostly(("", ""), replacements, share=0.4))

    def month_label(self) -> str | None:
        return self.mostly(self.choice(_MONTH_LABELS), _EDGE_CASE_MONTH_LABELS)

    def observation(self) -> tuple:
        ticker = self.mostly(self.ticker(), [None], 0.05)
        return ticker, self.month_label(), self.choice(_SHARE_COUNTS), self.time()

    def observation_files(self) -> list[tuple]:
        paths = [f"in/fundamental_{i}.csv" for i in range(20)]
        paths += [
            "fundamental.csv",
            "/old//fundamental_1.csv",
            "_x/fundamental å:%+.csv",
        ]
        paths += [
            "in/Fundamental_1.csv",
            "in/fundamental_1.csv.gz",
            "fundamental/1.csv",
        ]
        return [(path, self.time(), self.csv_body()) for path in paths]

    def csv_body(self) -> str:
        def format_field(value) -> str:
            text = "" if value is None else str(value)
            needs_quotes = "," in text or '"' in text or self.random() < 0.1
            return '"' + text.replace('"', '""') + '"' if needs_quotes else text

        header = "Ticker,Date,SharesOutstanding(EOP),LoadDate"
        lines = [self.mostly(header, ["\ufeff" + header, ""])]
        for _ in range(self.randrange(12)):
            line = ",".join(map(format_field, self.observation()))
            malformed = [
                header,
                "",
                " ",
                line + ",1",
                '"' + line,
                "A,Dec23,1,2024-02-30 00:00:00",
            ]
            lines.append(self.mostly(line, malformed, share=0.1))
        newline = self.choice(["\n", "\r\n"])
        return self.mostly(
            newline.join(lines) + self.choice(["", newline]), [""], share=0.1
        )

    def stored_documents(self) -> list[tuple]:
        bodies = [self.body() for _ in range(24)]
        return [(ticker, self.time(), self.choice(bodies)) for ticker in TICKERS[:-6]]

    def responses(self) -> list[tuple]:
        bodies = [None, '{"error": "busy"}', *[self.body() for _ in range(25)]]
        return [
            (
                response_id,
                self.ticker(),
                self.time(),
                self.status(),
                self.choice(bodies),
            )
            for response_id in range(-10, 140)
        ]

    def document_files(self) -> list[tuple]:
        paths = [f"documents/{ticker}.json" for ticker in TICKERS[:24] + TICKERS[-2:]]
        paths += [
            "other/HOT.json",
            "HOT.json",
            "documents/T1.JSON",
            "documents/T2.json.tmp",
        ]
        return [("documents/T3.json", self.time(), "")] + [
            (path, self.time(), self.body()) for path in paths
        ]

    def body(self) -> str:
        content = {"financials": {name: self.frequency() for name in FREQUENCIES}}
        node = content
        for _ in range(self.mostly(0, [3, 14])):
            node["note"] = node = {"n": self.choice([1, 1.5, None, False, "text"])}
        text = json.dumps(
            content, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
        )
        malformed = [text[:-9], text + "x", text + text, '{"a": 1, "a": 2, ' + text[1:]]
        return self.mostly(text, _MALFORMED_BODIES + malformed, share=0.2)

    def frequency(self):
        quarters = [
            f"{year}-{month:02}"
            for year in (2022, 2023, 2024)
            for month in (3, 6, 9, 12)
        ]
        labels = [
            self.mostly(
                label, [*_EDGE_CASE_LABELS, "2022-06", "2022-06", "1999-11"], share=0.1
            )
            for label in quarters[self.randrange(3) : self.choice([0, 6, 8, 9, 9, 10])]
        ]
        content = {
            "Fiscal Year": self.mostly(labels, [labels[::-1], labels[::-1], "2023-12"]),
            "Preliminary": self.series(len(labels), [0, 0, 0, 1], _EDGE_CASE_FLAGS),
            "segment_figures": self.mostly(
                None, [{"North": {"Revenue": ["1", 2]}, "South": 5}]
            ),
        }
        for section, standard_metrics in STANDARD_METRICS.items():
            keys = [
                *standard_metrics.values(),
                *self.mostly([], [self.sample(_EDGE_CASE_KEYS, 2)]),
            ]
            cells = ["1", "1.10", 1.1, 2, "-3.5", "0", str(self.randrange(100))]
            metrics = {
                key: self.series(len(labels), cells, _EDGE_CASE_CELLS) for key in keys
            }
            content[section] = self.mostly(metrics, [None, [], {}], share=0.08)
        return self.mostly(content, [None, []], share=0.05)

    def series(self, length: int, valid_values: list, edge_cases: list):
        length = self.mostly(length, [max(length - 1, 0), length + 1])
        elements = [
            self.mostly(self.choice(valid_values), edge_cases, share=0.08)
            for _ in range(length)
        ]
        return self.mostly(elements, [None, "5", {"withheld": True}], share=0.04)
