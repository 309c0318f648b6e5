"""Removing the lines that many documents share, such as menus and licence notices.

Uses built-in functions only. Lines are exploded to a hash and a position, so that their text is
never shuffled, and each document is put together again from the positions that remain.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterhouse.functions.evaluation import with_computed
from quarterhouse.llm import joins
from quarterhouse.llm.corpus import (
    IDENTITY_COLUMNS,
    text_digest,
    build_identity_columns,
    row_text,
    unpack_rows_with_text,
    pack_row,
)
from quarterhouse.sources.scratch import scratch_table


def deduplicate_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Per row: ``doc_id``, ``n_lines``, ``n_dropped`` and the remaining ``text``.

    Texts are split at line feeds; an empty text is one empty line. A line's key is the line
    without ASCII white space at its ends and with A-Z in lower case. A key of ``min_length`` code
    points or more that ``min_documents`` documents have loses all its lines everywhere.

    Rows that agree in id and text count as one document, and each gets that document's result.
    """
    return _remove_common_lines(docs, min_documents, min_length).select(
        F.col("row.doc_id").cast("long").alias("doc_id"), "n_lines", "n_dropped", "text"
    )


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """All rows and columns of ``docs``, with the text that ``deduplicate_lines`` leaves."""
    cleaned = _remove_common_lines(docs, min_documents, min_length)
    return unpack_rows_with_text(cleaned, F.col("n_dropped") > 0, F.col("text"))


def line_key(line: Column) -> Column:
    """What two lines must share to count as the same."""
    trimmed = F.btrim(line, F.lit(string.whitespace))
    return F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)


def _remove_common_lines(
    docs: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    rows = docs.select(*build_identity_columns(), pack_row())
    marked = rows.join(
        _find_common_line_positions(rows, min_documents, min_length),
        IDENTITY_COLUMNS,
        "left",
    )
    split = with_computed(
        marked,
        lines=F.split(row_text(), "\n"),
        dropped=F.coalesce("dropped", F.array()),
    )
    remaining = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    return split.select(
        "row",
        F.size("lines").cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
        F.concat_ws("\n", F.transform(remaining, lambda at: F.col("lines")[at])).alias(
            "text"
        ),
    )


def _find_common_line_positions(
    rows: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    """For each document that has common lines, their positions in the array ``dropped``."""
    each_line = F.posexplode(F.split(row_text(), "\n")).alias("position", "line")
    lines = rows.select(*IDENTITY_COLUMNS, each_line)
    keyed = with_computed(lines, line=line_key(F.col("line"))).filter(
        F.length("line") >= min_length
    )
    with scratch_table(
        keyed.select(*IDENTITY_COLUMNS, "position", text_digest("line"))
    ) as hashed:
        common = (
            hashed.groupBy("digest")
            .agg(F.count_distinct(*IDENTITY_COLUMNS).alias("documents"))
            .filter(F.col("documents") >= min_documents)
        )
        dropped = joins.skew_safe_join(
            hashed, common, "digest", spread_by="content_key", how="left_semi"
        )
        positions = dropped.groupBy(*IDENTITY_COLUMNS).agg(
            F.collect_set("position").alias("dropped")
        )
        return joins.materialize_with_join_hint(positions, 4 * F.size("dropped"))
