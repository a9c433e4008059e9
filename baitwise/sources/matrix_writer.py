"""Write the tab-separated matrix files that the interaction scorer takes as input::

#       #  #         Exps      <run>   <run>
#       #  #         Baits     <bait>  <bait>
Prey    #  Length    BaitSims  <bait>  <bait>
<prey>  #  <length>  #         <mean>  <mean>
"""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from baitwise.conventions import (
    BAIT_HEADER,
    FILE_ID,
    FILLER_CELL,
    FIXED_COLUMNS,
    PLACEHOLDER_BAIT,
    RUN_HEADER,
)
from baitwise.distributed.checkpoints import materialize_with_metrics, measure
from baitwise.distributed.folders import Storage
from baitwise.distributed.grouping import ROWS_PER_TASK
from baitwise.functions.arrays import densify_to_text
from baitwise.functions.numbers import format_number
from baitwise.functions.tsv import TAB, quote, split_raw_fields, unquote
from baitwise.operators.matrix import Matrices, collect_prey_rows, aggregate_matrices
from baitwise.session import reading_evenly
from baitwise.sources.text_files import (
    MATRIX_FILE,
    number_lines,
    scan_text,
    write_parts,
)
from baitwise.sources.whole_files import drafted_texts, join_parts

N_HEADER_LINES = 3
LENGTH_FIELD = FIXED_COLUMNS.index("Length") + 1
# Approximate field limit for writing a matrix in one task. Affects performance, never the output.
FIELDS_PER_TASK = 4 << 20


def _build_headers(runs: DataFrame, by: str, keys: DataFrame | None) -> DataFrame:
    bait = col("bait") if "bait" in runs.columns else lit(PLACEHOLDER_BAIT)
    column = struct("run", quote("run").alias("name"), quote(bait).alias("bait"))
    columns = runs.select(by, column.alias("column"))
    if keys is not None:
        columns = columns.union(keys.selectExpr(by, "NULL"))
    headers = columns.groupBy(by).agg(
        sort_array(collect_list("column")).alias("columns")
    )

    def build_line(prefix: tuple[str, ...], field_name: str) -> Column:
        return concat_ws(TAB, lit(TAB.join(prefix)), f"columns.{field_name}")

    lines = array(
        build_line(RUN_HEADER, "name"),
        build_line(BAIT_HEADER, "bait"),
        build_line(FIXED_COLUMNS, "bait"),
    )
    return headers.select(by, lines.alias("lines"))


def build_matrix_header(
    runs: DataFrame, by: str, keys: DataFrame | None = None
) -> DataFrame:
    """Return the three header lines of each matrix as ``line_no`` and ``line``.

    ``runs`` must have a ``run`` column. Without a ``bait`` column, all runs get the placeholder
    bait. ``keys`` can list additional matrices that have no runs.
    """
    lines = _build_headers(runs, by, keys).select(
        by, posexplode("lines").alias("index", "line")
    )
    return lines.selectExpr(by, "index + 1 AS line_no", "line")


def _compute_matrix_sizes(matrices: Matrices) -> DataFrame:
    """Return ``n_cells`` and ``is_large`` (too large for one task) for each non-empty matrix."""
    n_preys = approx_count_distinct("prey", rsd=0.2).alias("n_preys")
    sizes = aggregate_matrices(matrices, n_preys, count("*").alias("n_cells"))
    n_fields = col("n_preys") * (col("n_runs") + len(FIXED_COLUMNS))
    return sizes.select(
        matrices.by, "n_cells", (n_fields > FIELDS_PER_TASK).alias("is_large")
    )


def _with_split_key(matrices: Matrices) -> Matrices:
    """Add the split key ``cut``: the prey for matrices too large for one task, otherwise null."""
    by = matrices.by
    large_keys = measure(
        _compute_matrix_sizes(matrices).filter("is_large").select(by, "is_large")
    )
    split_key = when(col("is_large"), col("prey"))
    cells = (
        matrices.cells.join(large_keys.side(), by, "left")
        .withColumn("cut", split_key)
        .drop("is_large")
    )
    return replace(matrices, cells=cells)


def matrix_lines(matrices: Matrices, keys: DataFrame | None = None) -> DataFrame:
    """Return each ``prey`` with its formatted ``line``, range-partitioned and sorted.

    An unknown length becomes an empty field. The header is shuffled with the cells as a row with a
    null prey, which sorts first. Rows are densified with zeros only after the shuffle and sort.
    Only large matrices span tasks, so only they have part files to concatenate, regardless of the
    task count.
    """
    return _format_lines(_with_split_key(matrices), keys, "cut")


def _format_lines(
    matrices: Matrices, keys: DataFrame | None, cut_at: str, n_tasks: int | None = None
) -> DataFrame:
    by = matrices.by
    headers = _build_headers(matrices.runs, by, keys).select(
        by, array_join("lines", "\n").alias("header"), lit(0).alias("width")
    )
    cells = matrices.cells.unionByName(headers, allowMissingColumns=True)
    header = F.max("header").alias("header")
    sparse_rows = collect_prey_rows(cells, by, header, cut_at=cut_at, n_tasks=n_tasks)
    sorted_rows = sparse_rows.sortWithinPartitions(by, "prey")

    length = coalesce(format_number("length"), lit(""))
    fixed_fields = concat_ws(
        TAB, quote("prey"), lit(FILLER_CELL), length, lit(FILLER_CELL)
    )
    quantities = densify_to_text(
        col("entries"),
        col("width"),
        lit(f"{TAB}0.0"),
        lambda value: concat(lit(TAB), format_number(value)),
    )
    return sorted_rows.select(
        by, "prey", coalesce("header", concat(fixed_fields, quantities)).alias("line")
    )


def write_matrices(
    matrices: Matrices,
    path: str,
    keys: DataFrame | None = None,
    single_file: bool = True,
    keep_others: bool = False,
) -> None:
    """Write each matrix as ``<by>=<value>/matrix.tsv`` under ``path``.

    A large matrix is sorted and formatted by multiple tasks; without ``single_file`` it is left as
    part files. If given, ``keys`` must list all matrices; empty ones get only header lines. See
    ``write_parts`` for ``keep_others``.
    """
    by = matrices.by
    is_mounted = (
        Storage(matrices.cells.sparkSession, path).mounted_path(path) is not None
    )
    if (
        single_file
        and is_mounted
        and _try_staged_write(matrices, path, keys, keep_others)
    ):
        return
    write_parts(matrix_lines(matrices, keys), path, by, keep_others)
    if single_file:
        written_keys = (
            matrices.runs.select(by).distinct() if keys is None else keys.select(by)
        )
        join_parts(written_keys, path, f"{{folder}}/{MATRIX_FILE}")


def _try_staged_write(
    matrices: Matrices, path: str, keys: DataFrame | None, keep_others: bool
) -> bool:
    """Stage small matrices with ``drafted_texts`` and write only the large ones as part files.

    Overwriting existing output is left to Spark's writer. If ``keep_others`` would require
    overwriting a small matrix's directory, publish nothing and return False.
    """
    spark = matrices.cells.sparkSession
    by = matrices.by
    sizes, n_cells = materialize_with_metrics(
        _compute_matrix_sizes(matrices),
        small=expr("sum(if(is_large, 0, n_cells))"),
        large=expr("sum(if(is_large, n_cells, 0))"),
    )
    n_tasks = {
        size_class: max(
            2 * spark.sparkContext.defaultParallelism,
            math.ceil((n or 0) / ROWS_PER_TASK),
        )
        for size_class, n in n_cells.items()
    }
    large_keys = (
        measure(sizes.filter("is_large").select(by)) if n_cells["large"] else None
    )

    def exclude_large(df: DataFrame) -> DataFrame:
        return df.join(large_keys.side(), by, "anti") if large_keys else df

    small_keys = None if keys is None else exclude_large(keys)
    small_lines = _format_lines(
        matrices.only(exclude_large), small_keys, by, n_tasks["small"]
    )
    with drafted_texts(small_lines, path, by, MATRIX_FILE, keep_others) as staged_files:
        if keep_others and staged_files.clash():
            return False
        if large_keys:
            large_matrices = matrices.only(
                lambda df: df.join(large_keys.side(), by, "semi")
            )
            write_parts(
                _format_lines(large_matrices, None, "prey", n_tasks["large"]),
                path,
                by,
                keep_others,
            )
            join_parts(large_keys.rows, path, f"{{folder}}/{MATRIX_FILE}")
        elif not keep_others:
            # This write produces no part files, but still overwrites the existing output.
            write_parts(small_lines.limit(0), path, by)
        staged_files.publish()
    return True


def read_written_fields(
    spark: SparkSession, path: str, by: str, key_type: str = "bigint"
) -> DataFrame:
    """Read the matrices under ``path`` as one row per field, to inspect or compare the output.

    Lengths and quantities go in ``amount``, all other fields in ``label``.
    """
    with reading_evenly(spark):
        lines = number_lines(
            scan_text(spark, spark.read, path), key_type, join_quoted=True
        )
    fields = lines.select(
        FILE_ID, "line_no", posexplode(split_raw_fields("line")).alias("index", "field")
    )
    field = col("field")
    field_no = col("index") + 1
    is_amount = (col("line_no") > N_HEADER_LINES) & (
        (field_no == LENGTH_FIELD) | (field_no > len(FIXED_COLUMNS))
    )
    return fields.select(
        col(FILE_ID).alias(by),
        "line_no",
        field_no.alias("field_no"),
        when(~is_amount, unquote(field)).alias("label"),
        when(is_amount & (field != ""), field.cast("double")).alias("amount"),
    )
