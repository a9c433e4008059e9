"""Parse raw peptide reports into typed observations, one row per peptide and protein."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, get, lit, posexplode, raise_error, when

from baitwise.conventions import GROUP_DELIMITER, RESIDUE_MASS
from baitwise.functions.numbers import floor_double, to_number
from baitwise.functions.text import missing_to_null, split_tokens, strip, token_count

REPORT_COLUMNS = ("run", "accession", "weight", "quantity")

# Delimited report columns with one token per protein in the protein group.
GROUP_COLUMNS = ("accession", "weight")


def is_aligned(
    columns: Sequence[str] = GROUP_COLUMNS, delimiter: str = GROUP_DELIMITER
) -> Column:
    """Return true where all ``columns`` have the same token count. Null counts as one token."""
    first_count, *other_counts = (token_count(name, delimiter) for name in columns)
    return reduce(
        operator.and_, (first_count == count for count in other_counts), lit(True)
    )


def arity_mismatches(
    frame: DataFrame,
    columns: Sequence[str] = GROUP_COLUMNS,
    delimiter: str = GROUP_DELIMITER,
    strict: bool = False,
) -> DataFrame:
    """Return the rows with mismatched list lengths, adding each length as ``n_<column>s``.

    If ``strict``, check eagerly and raise ``ValueError`` if any such row exists.
    """
    counts = {f"n_{name}s": token_count(name, delimiter) for name in columns}
    mismatches = frame.filter(~is_aligned(columns, delimiter)).withColumns(counts)
    if strict and (row := mismatches.first()):
        raise ValueError(
            f"lists differ in length: {[row[name] for name in counts]} in {row}"
        )
    return mismatches


def explode_aligned(
    frame: DataFrame,
    columns: Sequence[str] = GROUP_COLUMNS,
    delimiter: str = GROUP_DELIMITER,
    strict: bool = True,
) -> DataFrame:
    """Explode parallel delimited lists into one row per position and trim the tokens.

    Other columns are copied. If ``strict``, a row with mismatched list lengths fails the query
    with an error that reports its token counts. Otherwise the row is dropped.
    """
    return normalize_keys(
        _explode_untrimmed(frame, columns, delimiter, strict), columns
    )


def _explode_untrimmed(
    frame: DataFrame, columns: Sequence[str], delimiter: str, strict: bool
) -> DataFrame:
    arrays = [split_tokens(name, delimiter) for name in columns]
    aligned = is_aligned(columns, delimiter)
    if strict:
        counts = F.array(*(token_count(name, delimiter) for name in columns)).cast(
            "string"
        )
        message = concat(
            lit(f"lists in {', '.join(columns)} differ in length: "), counts
        )
        arrays[0] = when(aligned, arrays[0]).otherwise(raise_error(message))
    else:
        frame = frame.filter(aligned)

    # Explode only the first array and index into the others, so that column pruning can skip
    # splitting any list the query does not use.
    other_arrays = {
        f"_list_{name}": array for name, array in zip(columns[1:], arrays[1:])
    }
    tokens = [col("_token"), *(get(name, col("_position")) for name in other_arrays)]
    return (
        frame.withColumns(other_arrays)
        .select("*", posexplode(arrays[0]).alias("_position", "_token"))
        .withColumns(dict(zip(columns, tokens)))
        .drop("_position", "_token", *other_arrays)
    )


def nullify_missing(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace missing-value tokens in ``columns`` with null."""
    return frame.withColumns({name: missing_to_null(name) for name in columns})


def normalize_keys(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast key columns to string and trim whitespace so that they compare consistently."""
    return frame.withColumns(
        {name: strip(col(name).cast("string")) for name in columns}
    )


def coerce_numeric(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse columns as doubles. Invalid and non-finite values become null."""
    return frame.withColumns(
        {name: to_number(col(name).cast("string")) for name in columns}
    )


def estimate_length(frame: DataFrame, residue_mass: float = RESIDUE_MASS) -> DataFrame:
    """Add ``length``: the numeric ``weight`` divided by the average residue mass, rounded down."""
    return frame.withColumn("length", floor_double(col("weight") / residue_mass))


def fill_quantity(frame: DataFrame, value: float = 0.0) -> DataFrame:
    """Fill nulls in the numeric ``quantity`` so that those rows count in downstream averages."""
    return frame.fillna({"quantity": float(value)})


def clean_observations(report: DataFrame, strict: bool = False) -> DataFrame:
    """Explode protein groups into one typed row per protein, adding ``group_size`` and ``length``.

    Each protein in a group gets the source row's full quantity. Rows with a missing run or
    accession are kept, with nulls. Rows with mismatched list lengths are dropped, or fail the
    query if ``strict``.
    """
    return (
        nullify_missing(report, ["run", "accession"])
        .transform(coerce_numeric, ["quantity"])
        .transform(fill_quantity)
        .withColumn("group_size", token_count("accession"))
        .transform(_explode_untrimmed, GROUP_COLUMNS, GROUP_DELIMITER, strict)
        .transform(normalize_keys, ["accession"])
        .transform(coerce_numeric, ["weight"])
        .transform(estimate_length)
    )
