"""Parse tables from well-formed HTML into arrays.

An element ends at the next end tag of its type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# HTML entities used in the vendor's cells. The ampersand comes last to avoid double decoding.
_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&nbsp;": " ", "&amp;": "&"}


def start_tag_pattern(tag_names: str) -> str:
    """Build a regex for the start tag of any of ``tag_names``, such as ``td|th``."""
    return rf"<(?:{tag_names})(?=[\s/>])[^>]*+>"


def end_tag_pattern(tag_names: str) -> str:
    """Build a regex for the end tag of any of ``tag_names``."""
    return start_tag_pattern(f"/(?:{tag_names})")


def tables_of(html: Column | str) -> Column:
    """Extract the inner markup of each table, in page order."""
    return F.regexp_extract_all(html, _next_element_pattern("table"), 2)


def extract_data_rows(table: Column | str) -> Column:
    """Extract the rows that contain a ``td`` cell, each as an array of cell markup."""
    rows = F.transform(
        F.regexp_extract_all(table, _next_element_pattern("tr"), 2),
        lambda row: F.regexp_extract_all(row, _next_element_pattern("td|th"), 1),
    )
    td_pattern = F.lit(r"(?i)\A<td")
    return F.filter(
        rows, lambda row: F.exists(row, lambda cell: F.regexp_like(cell, td_pattern))
    )


def cell_text(cell: Column | str) -> Column:
    """Strip a cell's tags, decode entities and collapse whitespace. Empty text becomes null."""
    text = F.regexp_replace(cell, "<[^>]*+>", "")
    for entity, character in _ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return F.nullif(F.trim(F.regexp_replace(text, r"\s+", " ")), F.lit(""))


def _next_element_pattern(tag_names: str) -> Column:
    """Build a regex capturing an element without its end tag (group 1) and its content (group 2).

    Anchoring each match to the end of the previous one stops the search at the first unclosed
    element. Otherwise every later start tag would rescan the rest of the page.
    """
    start_tag = start_tag_pattern(tag_names)
    return F.lit(
        rf"(?is)\G(?>.*?(?={start_tag}))({start_tag}(.*?)){end_tag_pattern(tag_names)}"
    )
