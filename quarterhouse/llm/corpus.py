"""Corpus table definitions and document column helpers shared by all operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterhouse.sources.inputs import InputTable

DOCUMENTS = InputTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
    spread_by="doc_id",
)
LABELS = InputTable("labels", "doc_id bigint, toxic int")

# Non-null composite key used to identify and sort documents.
IDENTITY_COLUMNS = ["sort_id", "content_key"]

_MAX_SORT_ID = (1 << 63) - 1


def select_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``doc_id`` as a long, a non-null ``text``, and any ``extra_columns``."""
    return docs.select(
        F.col("doc_id").cast("long"), _sanitize_text().alias("text"), *extra_columns
    )


def build_identity_columns() -> list[Column]:
    """Build the ``IDENTITY_COLUMNS`` expressions. Null ids sort last, and a text hash breaks ties.

    Rows with the same id and text get the same key and are treated as one document.
    """
    doc_id = F.col("doc_id").cast("long")
    return [
        F.coalesce(doc_id, F.lit(_MAX_SORT_ID)).alias("sort_id"),
        F.xxhash64(doc_id, _sanitize_text()).alias("content_key"),
    ]


def text_digest(text: Column | str) -> Column:
    """Return a 128-bit ``digest`` column. A 64-bit hash would collide on a large corpus."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32)).alias("digest")


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def row_text() -> Column:
    """Return the sanitized, non-null text of the ``row`` struct."""
    return _sanitize_text("row.text")


def unpack_rows_with_text(
    packed: DataFrame, is_changed: Column, new_text: Column
) -> DataFrame:
    """Unpack the ``row`` struct, updating ``text`` and ``n_chars`` where ``is_changed`` is true."""
    updated_row = F.col("row").withField("text", new_text)
    for field in packed.schema["row"].dataType.fields:
        if field.name == "n_chars" and field.dataType.typeName() in ("integer", "long"):
            updated_row = updated_row.withField(
                "n_chars", F.length(new_text).cast(field.dataType)
            )
    return packed.select(
        F.inline(F.array(F.when(is_changed, updated_row).otherwise(F.col("row"))))
    )


def _sanitize_text(column: str = "text") -> Column:
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))
