"""Parsing of TSV files with per-file headers."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    get,
    left,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from baitwise.conventions import FILE_ID
from baitwise.distributed.checkpoints import measure
from baitwise.distributed.ordering import top_n_per_group
from baitwise.functions.arrays import evaluate_once
from baitwise.functions.tsv import split_raw_fields, split_fields, unquote

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


class MappedFiles(NamedTuple):
    """Parsed files with columns resolved by header name.

    ``files`` has one row per file, with ``missing_columns``. ``rows`` has one row per body line,
    with ``line_no``, the mapped columns and ``is_long`` (the line has more fields than its header).
    """

    files: DataFrame
    rows: DataFrame


def _is_blank() -> Column:
    return col("line").isin("", "\r")


def extract_headers(lines: DataFrame, n: int) -> DataFrame:
    """Parse each file's first ``n`` non-blank lines into ``header``, ending at line ``header_end``.

    Blank lines are ranked separately. The first one is needed to determine whether a byte-order
    mark is at the very start of the file, the only position where it is not treated as data.
    """

    def clean_line(entry: Column, index: Column) -> Column:
        strip_pattern = when(index == 0, rf"\A{BYTE_ORDER_MARK}|\r\z").otherwise(
            r"\r\z"
        )
        return entry.withField(
            "line", regexp_replace(entry["line"], strip_pattern, lit(""))
        )

    flagged_lines = lines.withColumn("is_blank", _is_blank())
    leading_lines = transform(
        sort_array(collect_list(struct("line_no", "line"))), clean_line
    )
    return (
        top_n_per_group(
            flagged_lines, [FILE_ID, "is_blank"], ["line_no"], n + 1, "place"
        )
        .groupBy(FILE_ID)
        .agg(
            F.slice(
                F.filter(leading_lines, lambda entry: entry["line"] != ""), 1, n
            ).alias("top")
        )
        .select(
            FILE_ID,
            transform("top.line", split_fields).alias("header"),
            array_max("top.line_no").alias("header_end"),
        )
    )


def extract_body_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return the non-blank lines after each file's ``header_end``, split into raw ``fields``."""
    return (
        lines.filter(~_is_blank())
        .join(files, FILE_ID)
        .filter("line_no > header_end")
        .withColumn(
            "fields",
            evaluate_once(split_raw_fields(_strip_carriage_return(col("line")))),
        )
        .drop("line", "header_end")
    )


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def map_columns_by_header(
    lines: DataFrame,
    columns: Mapping[str, str],
    optional: Sequence[str] = (),
    content: Callable[[Column], Column] = lambda field: field,
) -> MappedFiles:
    """Select ``columns`` (output name to header name) from each file, regardless of column order.

    For duplicate header names, the first occurrence is used. ``content`` is applied to each field
    after unquoting, including header fields. Fields missing from a file or a short line are null.
    """
    header_names = transform(coalesce(get("header", 0), array()), content)
    column_indices = {
        f"{target}_at": array_position("names", source).cast("int") - 1
        for target, source in columns.items()
    }
    required_headers = sorted(
        source for target, source in columns.items() if target not in optional
    )
    files = measure(
        extract_headers(lines, 1)
        .withColumn("names", header_names)
        .select(
            FILE_ID,
            "header_end",
            size("names").alias("width"),
            array_join(array_except(lit(required_headers), "names"), ",").alias(
                "missing_columns"
            ),
            *(index.alias(name) for name, index in column_indices.items()),
        )
    )
    raw_rows = extract_body_lines(lines, files.side()).selectExpr(
        FILE_ID,
        "line_no",
        "missing_columns",
        "size(fields) > width AS is_long",
        *(f"get(fields, {target}_at) AS {target}" for target in columns),
    )
    values = struct(
        *(content(unquote(col(target))).alias(target) for target in columns)
    )
    rows = raw_rows.withColumn("values", evaluate_once(values)).select(
        *raw_rows.drop(*columns).columns, "values.*"
    )
    return MappedFiles(files.rows.select(FILE_ID, "missing_columns"), rows)
