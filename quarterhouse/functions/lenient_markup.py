"""Parse tables from malformed HTML the way a browser would.

End tags are optional, tables may be nested or truncated, cells may span rows and columns, and
comments and scripts are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterhouse.functions.markup import cell_text, start_tag_pattern

# The HTML standard clamps ``colspan`` to this value.
_MAX_COLSPAN = 1000

_NON_CONTENT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style)[\s>].*?(?:</\1\s*>|\z)"
# If a page is truncated inside a cell, that cell's value may be missing digits.
_TRUNCATED_CELL_PATTERN = (
    r"(?is)<t[dh][\s/>](?!.*?</?(?:t[dhr]|table|div|body|html)[\s/>]).*"
)
_ENDS_INSIDE_CELL_PATTERN = r"(?is)<t[dh][\s/>](?!.*?</?t[dhr][\s/>])"
_CELL_PATTERN = rf"(?is){start_tag_pattern('td|th')}.*?(?=</?t[dh][\s/>]|\z)"


def extract_tables(html: Column | str) -> Column:
    """Extract the markup of every table, at any depth.

    The text of a nested table is also kept in the enclosing cell.
    """
    content = F.regexp_replace(
        F.regexp_replace(html, _NON_CONTENT_PATTERN, ""), _TRUNCATED_CELL_PATTERN, ""
    )
    empty_array = F.array().cast("array<string>")
    return F.aggregate(
        F.split(content, r"(?i)(?=</?table[\s/>])"),
        _parser_state(empty_array, empty_array),
        _parse_segment,
        lambda reader: F.concat(reader["ended"], reader["open"]),
    )


def parse_table_grid(table: Column) -> Column:
    """Parse a table into a 2D array of cell text, repeating cells across their spans."""
    rows = F.transform(F.split(table, r"(?i)(?=</?tr[\s/>])"), _expand_colspans)
    grid = F.aggregate(
        F.filter(rows, lambda row: F.array_size(row) > 0),
        F.array().cast("array<array<struct<text: string, height: double>>>"),
        _append_grid_row,
    )
    return F.transform(grid, lambda row: row["text"])


def has_clamped_span(table: Column) -> Column:
    """Check whether any cell's ``colspan`` exceeds the limit in the HTML standard."""
    cells = F.regexp_extract_all(table, F.lit(_CELL_PATTERN), 0)
    return F.exists(cells, lambda cell: _get_span(cell, "colspan") > _MAX_COLSPAN)


def _parser_state(open_tables: Column, closed_tables: Column) -> Column:
    """Build the parser state: the stack of open tables (innermost first) and the closed tables."""
    return F.struct(
        F.array_compact(open_tables).alias("open"),
        F.array_compact(closed_tables).alias("ended"),
    )


def _parse_segment(reader: Column, piece: Column) -> Column:
    """Update the parser state with the markup from one table tag up to the next."""
    stack, closed = reader["open"], reader["ended"]
    inner, outer = F.get(stack, 0), F.get(stack, 1)

    def pop_and_push(pop_count: int, table: Column) -> Column:
        return F.array_prepend(
            F.slice(stack, pop_count + 1, F.array_size(stack)), table
        )

    starts_table = piece.rlike(r"(?i)\A<table[\s/>]")
    updated_outer = F.concat(outer, F.regexp_replace(inner, "<[^>]*+>", " "), piece)
    return (
        F.when(
            starts_table & inner.rlike(_ENDS_INSIDE_CELL_PATTERN),
            _parser_state(pop_and_push(0, piece), closed),
        )
        .when(
            starts_table,
            _parser_state(pop_and_push(1, piece), F.array_append(closed, inner)),
        )
        .otherwise(
            _parser_state(pop_and_push(2, updated_outer), F.array_append(closed, inner))
        )
    )


def _expand_colspans(row: Column) -> Column:
    def expand_cell(cell: Column) -> Column:
        # A rowspan of 0 extends the cell to the end of the table.
        rowspan = F.coalesce(
            F.nullifzero(_get_span(cell, "rowspan")), F.lit(float("inf"))
        )
        colspan = F.least(
            F.greatest(_get_span(cell, "colspan"), F.lit(1)), F.lit(_MAX_COLSPAN)
        )
        parsed_cell = F.struct(cell_text(cell).alias("text"), rowspan.alias("height"))
        return F.array_repeat(parsed_cell, colspan.cast("int"))

    return F.flatten(
        F.transform(F.regexp_extract_all(row, F.lit(_CELL_PATTERN), 0), expand_cell)
    )


def _get_span(cell: Column, attribute: str) -> Column:
    raw_span = F.regexp_extract(
        cell, rf"""(?i)\A[^>]*?\s{attribute}\s*=\s*["']?([0-9]+)""", 1
    )
    return F.coalesce(F.nullif(raw_span, F.lit("")).cast("double"), F.lit(1.0))


def _append_grid_row(grid: Column, cells: Column) -> Column:
    """Append a row, first inserting cells whose rowspan carries over from the previous row."""
    previous_row = F.try_element_at(grid, F.lit(-1))
    rowspan_indices = F.transform(
        previous_row, lambda cell, idx: F.when(cell["height"] > 1, idx)
    )

    def insert_rowspan_cell(row: Column, idx: Column) -> Column:
        cell = F.get(previous_row, idx)
        return F.array_insert(
            row, idx + 1, cell.withField("height", cell["height"] - 1)
        )

    row = F.aggregate(F.array_compact(rowspan_indices), cells, insert_rowspan_cell)
    return F.array_append(grid, F.coalesce(row, cells))
