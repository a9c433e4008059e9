"""Expressions for tab-separated lines.

Spark's CSV reader applies one header to all files and does not expose a line's field count. Input
files each have their own column order and need line-level validation, so lines are split here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from baitwise.functions.text import as_column

TAB = "\t"
QUOTE = '"'

# A field enclosed in double quotes, with inner quotes escaped by doubling.
QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'


def split_raw_fields(line: Column | str) -> Column:
    """Split a line into still-quoted fields, so callers can unquote only those they need."""
    line = as_column(line)
    field_pattern = lit(rf"({QUOTED_FIELD_PATTERN}|[^\t]*+)\t")
    return when(
        line.contains(QUOTE),
        regexp_extract_all(concat(line, lit(TAB)), field_pattern, 1),
    ).otherwise(split(line, TAB, -1))


def unquote(field: Column) -> Column:
    """Unquote and unescape a field. Quotes that do not enclose the whole field are literal."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(
        field.startswith(QUOTE) & field.rlike(rf"\A{QUOTED_FIELD_PATTERN}\z"),
        replace(inner, lit(QUOTE * 2), lit(QUOTE)),
    ).otherwise(field)


def split_fields(line: Column | str) -> Column:
    """Split a line into unquoted fields."""
    return transform(split_raw_fields(line), unquote)


def quote(field: Column | str) -> Column:
    """Quote and escape a field if it contains a tab, a quote or a line break."""
    field = as_column(field)
    quote_char = lit(QUOTE)
    quoted = concat(quote_char, replace(field, quote_char, lit(QUOTE * 2)), quote_char)
    return when(field.rlike(r'[\t"\r\n]'), quoted).otherwise(field)
