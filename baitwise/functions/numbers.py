"""Expressions for parsing and formatting numbers."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, floor, isnan, lit, regexp_replace, when

from baitwise.functions.text import WHITE_SPACE, as_column

# ASCII digits with an optional sign, decimal point, exponent and surrounding whitespace.
NUMBER_PATTERN = (
    r"(?U)\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)

# Fast path for the common case, which needs no trimming and cannot overflow.
PLAIN_NUMBER_PATTERN = r"\A[0-9]{1,300}+(?:\.[0-9]*+)?\z"

# Every double of at least this magnitude is an integer.
INTEGRAL_DOUBLE_THRESHOLD = 2.0**52


def to_number(text: Column | str) -> Column:
    """Parse a string as a finite double, returning null if it is invalid.

    A plain cast would also accept ``1d``, ``0x1p3``, ``NaN`` and ``inf``.
    """
    text = as_column(text)
    value = btrim(text, lit(WHITE_SPACE)).try_cast("double")
    return when(text.rlike(PLAIN_NUMBER_PATTERN), text.try_cast("double")).when(
        text.rlike(NUMBER_PATTERN) & (F.abs(value) < math.inf), value
    )


def floor_double(value: Column) -> Column:
    """Return the floor as a double. Spark's ``floor`` clamps to 64 bits and turns NaN into 0."""
    return when(
        F.abs(value) < INTEGRAL_DOUBLE_THRESHOLD, floor(value).cast("double")
    ).when(~isnan(value), value)


def format_number(value: Column | str) -> Column:
    """Format a double like ``500.0``, using scientific notation only below 1e-4 and from 1e16 up.

    Spark's string cast switches to scientific notation at ten million, a common intensity value.
    """
    value = as_column(value)
    magnitude = F.abs(value)
    default_str = value.cast("string")
    fixed_point = regexp_replace(
        value.try_cast("decimal(38,21)").cast("string"), r"(?<=\d)0+\z", ""
    )
    signed_exponent = regexp_replace(default_str, r"E(?=\d)", "E+")
    padded_exponent = regexp_replace(signed_exponent, r"(?<=E[+-])(?=\d\z)", "0")
    return (
        when((magnitude == 0) | ((magnitude >= 1e-3) & (magnitude < 1e7)), default_str)
        .when((magnitude >= 1e-4) & (magnitude < 1e16), fixed_point)
        .otherwise(regexp_replace(padded_exponent, r"(\.0)?E", "e"))
    )
