"""Jobs that validate input files and load them into tables.

``source`` is a file, a directory, a glob or a Parquet table of lines. Jobs that write tables
return their primary output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from baitwise.conventions import STUDY_ID
from baitwise.distributed.actions import meanwhile
from baitwise.operators.cleaning import (
    REPORT_COLUMNS,
    arity_mismatches,
    clean_observations,
)
from baitwise.operators.matrix import fill_gaps, number_preys, report_to_matrix
from baitwise.sources.matrix_reader import check_matrices, melt_matrices, parse_matrices
from baitwise.sources.report_files import validate_report_lines, parse_reports
from baitwise.sources.score_files import SCORE_COLUMN, parse_scores
from baitwise.sources.study_tables import write_by_study
from baitwise.sources.tables import require_columns, write_table
from baitwise.sources.text_files import read_lines, write_lines

OBSERVATION_COLUMNS = (
    "run",
    "accession",
    "peptide",
    "group_size",
    "weight",
    "length",
    "quantity",
)


def restore_files(spark: SparkSession, archive_path: str, output: str) -> str:
    """Restore the text files archived in a lines table and return their directory."""
    files_dir = f"{output}/files"
    write_lines(spark.read.parquet(archive_path), files_dir)
    return files_dir


def check_reports(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Validate each report file and write its status and any failure reason to ``report_checks``."""
    return write_table(
        validate_report_lines(read_lines(spark, source)), f"{output}/report_checks"
    )


def load_reports(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load report files into the ``report`` table, listing unreadable ones in ``skipped_files``."""
    parsed = parse_reports(read_lines(spark, source))
    with meanwhile(spark, write_table, parsed.unreadable, f"{output}/skipped_files"):
        return write_table(parsed.readable_rows, f"{output}/report")


def load_scores(
    spark: SparkSession, source: str, output: str, score_column: str = SCORE_COLUMN
) -> DataFrame:
    """Load score files into the ``scores`` table, listing skipped ones in ``skipped_files``."""
    parsed = parse_scores(read_lines(spark, source), score_column)
    with meanwhile(spark, write_table, parsed.skipped, f"{output}/skipped_files"):
        return write_table(parsed.scores, f"{output}/scores")


def check_labelled_matrices(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Validate each manually labelled matrix file and write its errors to ``matrix_checks``."""
    parsed = parse_matrices(read_lines(spark, source))
    return write_table(check_matrices(parsed), f"{output}/matrix_checks")


def load_matrices(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Unpivot matrix files into the ``cells`` table, quarantining malformed files and lines."""
    parsed = parse_matrices(read_lines(spark, source))
    write_table(parsed.broken_files, f"{output}/quarantine/files")
    write_table(parsed.ragged_lines, f"{output}/quarantine/lines")
    return write_table(melt_matrices(parsed), f"{output}/cells")


def store_observations(
    spark: SparkSession, report: str, output: str, strict: bool = False
) -> DataFrame:
    """Write a report table's ``observations``, quarantining rows with mismatched list lengths.

    If ``strict`` is set, such a row fails the job instead.
    """
    report_df = require_columns(
        spark.read.parquet(report), [STUDY_ID, *REPORT_COLUMNS, "peptide"]
    )
    mismatches_df = arity_mismatches(report_df).hint("rebalance")
    with meanwhile(spark, write_table, mismatches_df, f"{output}/quarantine"):
        observations_df = clean_observations(report_df, strict).select(
            STUDY_ID, *OBSERVATION_COLUMNS
        )
        return write_by_study(observations_df, f"{output}/observations")


def store_matrices(spark: SparkSession, report: str, output: str) -> DataFrame:
    """Write all studies' matrices to the ``matrix`` table and their ordered runs to ``runs``."""
    report_df = require_columns(spark.read.parquet(report), [STUDY_ID, *REPORT_COLUMNS])
    matrices = report_to_matrix(report_df, strict=False)
    with meanwhile(spark, write_by_study, matrices.runs, f"{output}/runs"):
        matrix_df = number_preys(matrices).select(
            STUDY_ID, "prey", "row_no", "length", "entries", "width"
        )
        return write_by_study(matrix_df, f"{output}/matrix", fill_gaps)
