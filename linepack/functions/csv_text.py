"""Expressions for parsing CSV from a string column, one file per row, each with its own header.

Spark's CSV reader applies one schema to all files and matches columns by position, so it cannot
read files with different headers in a single scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    concat,
    expr,
    get,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

from linepack.functions.names import string_array

# A quoted cell may contain commas, line breaks and doubled quotes. All quantifiers are possessive,
# so matching takes linear time and constant stack space on any input.
_CELL = r'(?:"(?:[^"]++|"")*+"?+)?+[^,\r\n]*+'
_NON_BLANK_LINE = rf"(?<![^\r\n])(?![ \t]*+(?:[\r\n]|\z)){_CELL}(?:,{_CELL})*+"
_QUOTED_CELL = r'^"((?:[^"]++|"")*+)"?'


def csv_header(text: Column) -> Column:
    """Return the column names from the first non-blank line."""
    return csv_cells(regexp_extract(_strip_bom(text), _NON_BLANK_LINE, 0))


def csv_lines(text: Column) -> Column:
    """Return the non-blank lines after the header."""
    lines = regexp_extract_all(_strip_bom(text), lit(_NON_BLANK_LINE), 0)
    return F.slice(lines, 2, octet_length(text))


def csv_cells(line: Column) -> Column:
    """Split a line into unquoted cells, preserving whitespace."""
    raw_cells = regexp_extract_all(concat(lit(","), line), lit(f",({_CELL})"), 1)
    unquoted = transform(raw_cells, _unquote)
    return when(line.contains('"'), unquoted).otherwise(split(line, ","))


def _strip_bom(text: Column) -> Column:
    return regexp_replace(text, "^\ufeff+", "")


def _unquote(cell: Column) -> Column:
    unescaped = regexp_replace(regexp_replace(cell, _QUOTED_CELL, "$1"), '""', '"')
    return when(cell.startswith('"'), unescaped).otherwise(cell)


def cell_at(cells: Column | str, index: Column | str) -> Column:
    """Return the cell at a zero-based index, or null if it is empty or out of bounds."""
    return nullif(get(cells, index), lit(""))


def position_in_header(name: Column | str) -> Column:
    """Return the zero-based index of the first exact match for ``name`` in ``header``, or -1."""
    return array_position("header", name).cast("int") - 1


def cell_by_name(cells: Column | str, name: Column | str) -> Column:
    """Return the cell for a column name in ``header``, or null if it is empty or missing."""
    return cell_at(cells, position_in_header(name))


def first_present(names: Column | str, candidates: Sequence[str]) -> Column:
    """Return the first of ``candidates`` found in the ``names`` array (case-sensitive)."""
    return get(array_intersect(expr(string_array(candidates)), names), 0)
