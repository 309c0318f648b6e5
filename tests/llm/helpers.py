"""Helpers for building small synthetic corpora."""

import hashlib
import random
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    *"row digest sort_id content_key text_sha256 kept score length ids edges cut".split(),
    *"n_lines dropped lines page salt node root count is_first offset".split(),
    "a.b",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate text from random pseudo-words. Texts with different seeds share no passages."""
    rng = random.Random(seed)
    syllables = "an be ción da el fü go hi é ko la mi no pa ra ß tu vo".split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


def make_edge_case_rows(long_words: int = 60_000) -> list[tuple]:
    """Build edge cases: null, empty and long texts; null, extreme and reused IDs; duplicate rows."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (4, generate_text(1, long_words)),
        (5, generate_text(2, 40)),
        (5, generate_text(2, 40)),
        (5, generate_text(3, 40)),
        (None, generate_text(4, 40)),
        (None, None),
        (-(2**63), "\x00 \U0001f600 İstanbul\u00a0e\u0301\n\n"),
        (2**63 - 2, generate_text(2, 40)),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, using maps because Spark cannot compare or hash them."""
    return df.select(
        "*",
        *[
            F.create_map(F.lit(name), F.lit(1)).alias(name)
            for name in CONFLICTING_COLUMNS
        ],
    )


def assert_columns_preserved(result: DataFrame, input_df: DataFrame) -> None:
    assert result.dtypes == input_df.dtypes
    assert all(
        row[name] == {name: 1}
        for row in result.collect()
        for name in CONFLICTING_COLUMNS
    )


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def packed_ids(ids: Iterable[int]) -> bytes:
    return np.array(list(ids), "<u4").tobytes()
