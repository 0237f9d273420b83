"""Strict CSV parsing for string columns. Unlike ``from_csv``, it needs no fixed column order and detects bad quoting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

from tripgauge.functions.values import finite_or_null

_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_DECIMAL_PATTERN = r"\A *[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)? *\z"


def split_lines(content: Column) -> Column:
    """Split file content into lines on LF or CRLF."""
    return split(content, r"\r?\n")


def split_cells(line: Column) -> Column:
    """Split a line into cells, preserving quotes. Return null if the quoting is malformed."""
    has_valid_quoting = line.rlike(rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z")
    quoted_cells = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_CELL_PATTERN}),")
    )
    return when(~line.contains('"'), split(line, ",")).when(
        has_valid_quoting, quoted_cells
    )


def unquote(cell: Column) -> Column:
    """Strip a cell's enclosing quotes and unescape doubled quotes."""
    inner = cell.substr(lit(2), length(cell) - 2)
    return when(cell.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        cell
    )


def parse_cell(cell: Column) -> Column:
    """Return the unquoted cell value, or null if it is empty or ``NA``."""
    return when(~cell.isin("", '""', "NA", '"NA"'), unquote(cell))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number with optional sign, exponent and padding. Return null for any other text."""
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))
