"""Publish one results directory per study, with deterministic file names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    when,
    zeroifnull,
)

from baitwise.conventions import RUN_HEADER, STUDY_ID
from baitwise.distributed.checkpoints import materialize
from baitwise.functions.tsv import TAB, quote
from baitwise.jobs.conversion import ConversionResult, convert_labelled
from baitwise.operators.hits import listed_baits, listed_bait_hits, prey_sets
from baitwise.operators.matrix import matrix_shapes, run_names
from baitwise.operators.overlap import bait_overlap, ranked_set_sizes
from baitwise.sources.matrix_writer import matrix_lines
from baitwise.sources.tables import write_table
from baitwise.sources.text_files import MATRIX_FILE, sort_by_range, write_parts
from baitwise.sources.whole_files import join_parts

STUDIES_DIR = "studies"


def publish_studies(
    spark: SparkSession, report: str, studies: str, sheet: str, scores: str, output: str
) -> DataFrame:
    """Write each study's labelled matrix and chart data to ``studies/<study_id>``.

    The files are ``matrix.tsv`` (omitted if the report is missing or rejected), ``set_sizes.tsv``
    and ``intersections.tsv``. Existing output is fully overwritten. Also writes the ``refused``
    and ``manifest`` tables. Returns the manifest, which holds each file's status and, for written
    files, the path, header, row count and total.
    """
    report_df, studies_df, sheet_df, scores_df = map(
        spark.read.parquet, (report, studies, sheet, scores)
    )
    study_id_dfs = (df.select(STUDY_ID) for df in (report_df, studies_df, scores_df))
    all_studies = materialize(reduce(DataFrame.union, study_id_dfs).distinct())
    conversion = convert_labelled(report_df, studies_df, sheet_df)
    members_df = materialize(prey_sets(listed_bait_hits(scores_df, studies_df)))
    chart_tables = {
        "set_sizes.tsv": materialize(
            ranked_set_sizes(members_df, listed_baits(scores_df, studies_df))
        ),
        "intersections.tsv": materialize(bait_overlap(members_df).intersections),
    }

    matrix_lines_df = matrix_lines(conversion.matrices, conversion.accepted)
    line_dfs = [
        matrix_lines_df.select(
            _path(MATRIX_FILE), lit(0).alias("size_rank"), "prey", "line"
        )
    ]
    manifest_dfs = [_build_matrix_manifest(conversion, all_studies)]
    for file_name, table in chart_tables.items():
        line_dfs.append(_format_table_lines(table, all_studies, file_name))
        manifest_dfs.append(_build_table_manifest(table, all_studies, file_name))
    manifest = materialize(reduce(DataFrame.unionByName, manifest_dfs))

    output_dir = f"{output}/{STUDIES_DIR}"
    lines = reduce(DataFrame.union, line_dfs).sortWithinPartitions(
        "path", "size_rank", "prey"
    )
    write_parts(lines, output_dir, "path")
    join_parts(
        manifest.filter("status = 'written'").select("path"), output_dir, "{key}"
    )
    conversion.write_refused(output)
    return write_table(manifest, f"{output}/manifest")


def _path(file_name: str) -> Column:
    return concat(col(STUDY_ID).cast("string"), lit(f"/{file_name}")).alias("path")


def _format_table_lines(
    table: DataFrame, all_studies: DataFrame, file_name: str
) -> DataFrame:
    columns = table.drop(STUDY_ID).columns
    fields = (quote(col(column).cast("string")) for column in columns)
    body = table.select(
        _path(file_name), "size_rank", concat_ws(TAB, *fields).alias("line")
    )
    headers = all_studies.select(_path(file_name), lit(0), lit(TAB.join(columns)))
    lines = sort_by_range(body.union(headers), "path", "size_rank")
    return lines.selectExpr("path", "size_rank", "NULL AS prey", "line")


def _build_manifest(
    studies: DataFrame,
    file_name: str,
    status: Column,
    header: Column,
    n_rows_col: str,
    total_col: str,
) -> DataFrame:
    is_written = status == "written"
    return studies.select(
        STUDY_ID,
        lit(file_name).alias("file_name"),
        status.alias("status"),
        when(is_written, _path(file_name)).alias("path"),
        when(is_written, header).alias("header"),
        when(is_written, zeroifnull(n_rows_col)).alias("n_rows"),
        when(is_written, zeroifnull(total_col).cast("double")).alias("total"),
    )


def _build_table_manifest(
    table: DataFrame, all_studies: DataFrame, file_name: str
) -> DataFrame:
    stats = table.groupBy(STUDY_ID).agg(
        count("*").alias("n"), F.sum("size").alias("size")
    )
    header = lit(table.drop(STUDY_ID).columns)
    studies = all_studies.join(stats, STUDY_ID, "left")
    return _build_manifest(studies, file_name, lit("written"), header, "n", "size")


def _build_matrix_manifest(
    conversion: ConversionResult, all_studies: DataFrame
) -> DataFrame:
    studies = (
        all_studies.join(conversion.verdicts, STUDY_ID, "left")
        .join(matrix_shapes(conversion.matrices), STUDY_ID, "left")
        .join(run_names(conversion.matrices.runs), STUDY_ID, "left")
    )
    status = expr("CASE status WHEN 'ok' THEN 'written' ELSE 'refused' END")
    status = when(col("status").isNull(), "no_report").otherwise(status)
    header = concat(lit(list(RUN_HEADER)), coalesce("runs", array()))
    return _build_manifest(
        studies, MATRIX_FILE, status, header, "n_preys", "total_quantity"
    )
