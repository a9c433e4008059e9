"""Parse and validate matrix files, which may be malformed after baits are entered by hand."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    get,
    greatest,
    lit,
    posexplode,
    size,
    when,
    zeroifnull,
)

from baitwise.conventions import (
    BAIT_HEADER,
    FILE_ID,
    FIXED_COLUMNS,
    PLACEHOLDER_BAIT,
    RUN_HEADER,
)
from baitwise.distributed.checkpoints import MaterializedFrame, measure
from baitwise.functions.arrays import evaluate_once
from baitwise.functions.numbers import to_number
from baitwise.functions.text import strip
from baitwise.functions.tsv import unquote
from baitwise.sources.headers import extract_body_lines, extract_headers
from baitwise.sources.matrix_writer import LENGTH_FIELD, N_HEADER_LINES

N_FIXED_COLUMNS = len(FIXED_COLUMNS)

ERROR_COUNT_COLUMNS = (
    "n_unlabelled",
    "n_disagreeing",
    "n_ragged",
    "n_repeated",
    "n_bad_values",
)


class MatrixFiles(NamedTuple):
    """The headers of all matrix files, and the body lines of those with a valid header."""

    headers: MaterializedFrame
    body: DataFrame

    @property
    def broken_files(self) -> DataFrame:
        """The files with an invalid header, along with the header that was read."""
        return self.headers.rows.filter("NOT header_ok").select(FILE_ID, "header")

    @property
    def ragged_lines(self) -> DataFrame:
        """The body lines whose field count differs from the header's."""
        return self.body.filter("is_ragged").select(
            FILE_ID, "line_no", "width", "fields"
        )


def parse_matrices(lines: DataFrame) -> MatrixFiles:
    """Parse matrix files, which may have different numbers of columns."""
    header_lines = [get("header", index) for index in range(N_HEADER_LINES)]
    is_valid = size("header") == N_HEADER_LINES
    for fields, expected_prefix in zip(
        header_lines, (RUN_HEADER, BAIT_HEADER, FIXED_COLUMNS)
    ):
        is_valid &= F.slice(fields, 1, N_FIXED_COLUMNS) == lit(list(expected_prefix))
        is_valid &= size(fields) == size(header_lines[0])
    headers = measure(
        extract_headers(lines, N_HEADER_LINES).withColumns(
            {"header_ok": is_valid, "width": size(header_lines[0])}
        )
    )
    body = (
        extract_body_lines(
            lines, headers.side(FILE_ID, "header_end", "header_ok", "width")
        )
        .filter("header_ok")
        .withColumn("is_ragged", size("fields") != col("width"))
    )
    return MatrixFiles(headers, body)


def _run_fields() -> Column:
    return F.slice("fields", N_FIXED_COLUMNS + 1, col("width") - N_FIXED_COLUMNS)


def extract_run_columns(files: MatrixFiles) -> DataFrame:
    """Return one row per run in the valid headers, with its ``bait`` if both bait lines match."""
    columns = files.headers.rows.filter("header_ok").selectExpr(
        FILE_ID,
        "posexplode(arrays_zip(header[0], header[1], header[2])) AS (index, fields)",
    )
    first_bait = strip(col("fields.1"))
    second_bait = strip(col("fields.2"))
    is_unlabelled = first_bait.isin("", PLACEHOLDER_BAIT) | second_bait.isin(
        "", PLACEHOLDER_BAIT
    )
    return columns.filter(col("index") >= N_FIXED_COLUMNS).select(
        FILE_ID,
        (col("index") + 1).alias("field_no"),
        col("fields.0").alias("run"),
        when((first_bait == second_bait) & ~is_unlabelled, first_bait).alias("bait"),
        is_unlabelled.alias("is_unlabelled"),
        (first_bait != second_bait).alias("disagrees"),
    )


def check_matrices(files: MatrixFiles) -> DataFrame:
    """Return one row per file with its error counts and whether it is ``ready`` for scoring."""
    n_bad_values = size(
        F.filter(_run_fields(), lambda field: to_number(unquote(field)).isNull())
    )
    body_counts = (
        files.body.groupBy(FILE_ID, unquote(col("fields")[0]))
        .agg(
            count("*").alias("n_lines"),
            count_if("is_ragged").alias("n_ragged"),
            F.sum(when(~col("is_ragged"), n_bad_values)).alias("n_bad_values"),
        )
        .selectExpr(
            FILE_ID, "n_lines", "n_ragged", "n_lines - 1 AS n_repeated", "n_bad_values"
        )
    )
    header_counts = extract_run_columns(files).selectExpr(
        FILE_ID,
        "1 AS n_runs",
        "int(is_unlabelled) AS n_unlabelled",
        "int(disagrees) AS n_disagreeing",
    )
    count_columns = header_counts.columns[1:] + body_counts.columns[1:]
    return (
        files.headers.rows.select(FILE_ID, "header_ok")
        .unionByName(header_counts, allowMissingColumns=True)
        .unionByName(body_counts, allowMissingColumns=True)
        .groupBy(FILE_ID)
        .agg(
            bool_or("header_ok").alias("header_ok"),
            *(
                when(bool_or("header_ok"), zeroifnull(F.sum(name))).alias(name)
                for name in count_columns
            ),
        )
        .withColumn(
            "ready",
            expr("header_ok AND n_runs > 0 AND n_lines > 0")
            & (greatest(*ERROR_COUNT_COLUMNS) == 0),
        )
    )


def melt_matrices(files: MatrixFiles) -> DataFrame:
    """Unpivot the matrices to one row per non-zero quantity, with its prey, run and bait."""
    cells = (
        files.body.filter("NOT is_ragged")
        .select(
            FILE_ID,
            "line_no",
            unquote(col("fields")[0]).alias("prey"),
            to_number(unquote(get("fields", LENGTH_FIELD - 1))).alias("length"),
            _run_fields().alias("run_fields"),
        )
        .select("*", posexplode("run_fields").alias("index", "field"))
        .filter(~col("field").isin("0", "0.0"))
        .withColumn("field_no", col("index") + N_FIXED_COLUMNS + 1)
        .withColumn("quantity", evaluate_once(to_number(unquote(col("field")))))
        .filter("quantity IS DISTINCT FROM 0")
    )
    runs = measure(
        extract_run_columns(files).select(FILE_ID, "field_no", "run", "bait")
    )
    return cells.join(runs.side(), [FILE_ID, "field_no"]).select(
        FILE_ID, "line_no", "field_no", "prey", "length", "run", "bait", "quantity"
    )
