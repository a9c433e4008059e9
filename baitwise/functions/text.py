"""String expressions for report cells: missing values, whitespace and delimited lists."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    lit,
    octet_length,
    replace,
    split,
    substring,
    when,
)

from baitwise.conventions import GROUP_DELIMITER, PLACEHOLDER_BAIT

# Whole-cell tokens that spreadsheets and exporters use for missing values.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def strip(text: Column | str) -> Column:
    """Remove surrounding Unicode whitespace; Spark's ``trim`` removes only plain spaces."""
    text = as_column(text)
    # Fast path: most values start and end with visible ASCII, and checking is far cheaper than trimming.
    is_trimmed = text.between("!", "~") & substring(text, -1, 1).between("!", "~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def is_present(text: Column | str) -> Column:
    """Return whether a cell is neither null nor a missing-value token. Never returns null."""
    text = as_column(text)
    return text.isNotNull() & ~text.isin(*MISSING_TOKENS)


def missing_to_null(text: Column | str) -> Column:
    """Replace a cell with null if its entire untrimmed value is a missing-value token."""
    text = as_column(text)
    return when(~text.isin(*MISSING_TOKENS), text)


def split_tokens(text: Column | str, delimiter: str = GROUP_DELIMITER) -> Column:
    """Split on a literal delimiter, keeping empty tokens. A null cell yields one null token."""
    text = as_column(text)
    tokens = split(text, re.escape(delimiter), -1)
    return when(text.contains(delimiter), tokens).otherwise(array(text))


def token_count(text: Column | str, delimiter: str = GROUP_DELIMITER) -> Column:
    """Count the tokens that ``split_tokens`` would return, without building the array."""
    delimiter_bytes = octet_length(text) - octet_length(replace(text, lit(delimiter)))
    return coalesce((delimiter_bytes / len(delimiter.encode())).cast("int") + 1, lit(1))


def normalize_bait(text: Column | str) -> Column:
    """Trim a manually entered bait, returning null if it is blank or still the placeholder."""
    bait = strip(text)
    return when(~bait.isin("", PLACEHOLDER_BAIT), bait)
