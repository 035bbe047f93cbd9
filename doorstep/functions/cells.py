"""Strict parsing of CSV records and cells, so that a malformed record is never misread."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    get,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

# RFC 4180 as regular expressions. All quantifiers are possessive, so matching takes linear time
# and constant stack space regardless of cell length.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_QUOTED_TEXT}"|[^",\r\n]*+)'
_RECORD = rf"\A{_CELL}(?:,{_CELL})*+\z"
_CELL_TEXT = rf'"?+((?<="){_QUOTED_TEXT}|[^,]*+)"?+,'
_ENDS_IN_QUOTES = rf'\A(?:(?:"{_QUOTED_TEXT}"[^,]*+|[^",][^,]*+|),)*+"{_QUOTED_TEXT}\z'
_CONTINUES_QUOTES = (
    rf'\A{_QUOTED_TEXT}(?:"(?:,{_CELL})*+(?:(?<=,)"{_QUOTED_TEXT}|\r?))?\z'
)

# Validation pattern for each data type. The first capture group is the part that is cast.
_DAY = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "bigint": r"([0-9]{1,18})(?:\.0)?",
    "int": r"([0-9]{1,9})(?:\.0)?",
    "date": f"({_DAY})",
    "timestamp_ntz": f"({_DAY}[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])",
}


def split_record(line: str) -> Column:
    """Split a CSV record into cells, or return null if the text is not exactly one valid record.

    Enclosing quotes are removed. Embedded quotes stay escaped until ``cell_text`` extracts the cell.
    """
    text = col(line)
    is_plain = ~(text.contains('"') | text.contains("\n") | text.contains("\r"))
    quoted_cells = regexp_extract_all(concat(text, lit(",")), lit(_CELL_TEXT), 1)
    return when(is_plain, split(text, ",")).when(text.rlike(_RECORD), quoted_cells)


def cell_text(cells: str, position: Column) -> Column:
    """Return the unescaped cell at a 1-based position, or null if it is out of range."""
    return replace(get(cells, position - 1), lit('""'), lit('"'))


def continues_quotes(line: str) -> Column:
    """Check whether a physical line is a valid continuation of an open quoted cell."""
    return col(line).rlike(_CONTINUES_QUOTES)


def ends_in_quotes(line: str, *, starts_in_quotes: bool) -> Column:
    """Check whether a physical line ends inside a quoted cell, so its record continues on the next line.

    Only a quote at the start of a cell opens a quoted cell, and an invalid continuation line is
    parsed as a new record. A stray quote therefore corrupts its own record, not the rest of the file.
    """
    ends_open_as_new_record = col(line).rlike(_ENDS_IN_QUOTES)
    if not starts_in_quotes:
        return ends_open_as_new_record
    return when(
        continues_quotes(line), concat(lit('"'), line).rlike(_ENDS_IN_QUOTES)
    ).otherwise(ends_open_as_new_record)


def parse_cell(cell: str, data_type: str) -> Column:
    """Cast a cell to the given Spark SQL type. Invalid values become null instead of raising."""
    if data_type in _TYPE_PATTERNS:
        cell = rf"regexp_extract({cell}, r'\A{_TYPE_PATTERNS[data_type]}\z', 1)"
    return expr(f"try_cast({cell} AS {data_type})")


def parse_criterion(cell: str) -> Column:
    """Parse a rule flag: 1 if violated, 0 if passed or not applicable, otherwise null."""
    return expr(f"map('0', 0, '1', 1, '-', 0, '0.0', 0, '1.0', 1)[{cell}]")
