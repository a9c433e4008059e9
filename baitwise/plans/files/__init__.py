"""Queries over external labs' report, score and matrix files, archived in the ``*_lines`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from baitwise.conventions import FILE_ID
from baitwise.distributed.folders import resolve_output_folder
from baitwise.jobs import loading
from baitwise.jobs.conversion import MATRICES_DIR, convert_files
from baitwise.jobs.overlap import overlap_files
from baitwise.jobs.scoring import score_matrices
from baitwise.sources.matrix_writer import read_written_fields
from baitwise.sources.report_files import read_report
from baitwise.sources.score_files import read_scores
from baitwise.sources.tables import table_path


def check_report_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each report file for conversion and return the reason for any failure."""
    source = table_path(data_dir, "report_lines")
    return loading.check_reports(spark, source, resolve_output_folder(spark, output))


def load_report_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the readable report files into one table, regardless of their column order."""
    source = table_path(data_dir, "report_lines")
    return loading.load_reports(spark, source, resolve_output_folder(spark, output))


def scan_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restore the archived reports as text files and read them back as a report table."""
    archive_path = table_path(data_dir, "report_lines")
    restored_dir = loading.restore_files(
        spark, archive_path, resolve_output_folder(spark, output)
    )
    return read_report(spark, restored_dir, id_type="bigint", skip_bad_files=True).drop(
        "line_no"
    )


def convert_report_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a matrix file for each valid report file and return the written files' fields."""
    output = resolve_output_folder(spark, output)
    convert_files(spark, table_path(data_dir, "report_lines"), output)
    return read_written_fields(spark, f"{output}/{MATRICES_DIR}", FILE_ID)


def load_score_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the valid score files into one typed table."""
    source = table_path(data_dir, "score_lines")
    return loading.load_scores(spark, source, resolve_output_folder(spark, output))


def scan_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restore the archived scores as text files and read them back as a score table."""
    archive_path = table_path(data_dir, "score_lines")
    restored_dir = loading.restore_files(
        spark, archive_path, resolve_output_folder(spark, output)
    )
    return read_scores(spark, restored_dir, id_type="bigint", skip_bad_files=True).drop(
        "line_no"
    )


def score_files_to_overlap(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the intersection chart data for each score file."""
    return overlap_files(
        spark, table_path(data_dir, "score_lines"), resolve_output_folder(spark, output)
    )


def check_matrix_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each manually labelled matrix file for scoring and report its errors."""
    source = table_path(data_dir, "matrix_lines")
    return loading.check_labelled_matrices(
        spark, source, resolve_output_folder(spark, output)
    )


def load_matrix_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the matrix files of older studies into one long-format table."""
    source = table_path(data_dir, "matrix_lines")
    return loading.load_matrices(spark, source, resolve_output_folder(spark, output))


def score_matrix_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the matrices of older studies so that they can be included in the overlap analysis."""
    return score_matrices(
        spark,
        table_path(data_dir, "matrix_lines"),
        resolve_output_folder(spark, output),
    )
