"""Prey-by-run matrices for all studies: transformation steps, output tables and file exports.

``quantities`` has one element per run of the study. ``runs`` holds the corresponding run names,
sorted by code point.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from baitwise.conventions import STUDY_ID
from baitwise.distributed.actions import meanwhile
from baitwise.distributed.folders import resolve_output_folder
from baitwise.jobs.conversion import (
    MATRICES_DIR,
    TABLES_DIR,
    ConversionResult,
    convert_report,
    convert_studies,
    export_tables,
)
from baitwise.jobs.loading import store_matrices
from baitwise.jobs.publishing import publish_studies
from baitwise.jobs.refreshing import refresh_matrices
from baitwise.jobs.resumable import convert_resumably
from baitwise.operators import cells, matrix
from baitwise.operators.cleaning import clean_observations
from baitwise.sources import matrix_writer
from baitwise.sources.tables import read_table, table_path
from baitwise.sources.wide_tables import describe_wide_tables


def _load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_observations(read_table(spark, data_dir, "peptide_report"))


def _load_matrices(spark: SparkSession, data_dir: str) -> matrix.Matrices:
    return matrix.report_to_matrix(
        read_table(spark, data_dir, "peptide_report"), strict=False
    )


@contextmanager
def _conversion_context(
    spark: SparkSession, data_dir: str, output: str
) -> Iterator[ConversionResult]:
    conversion = convert_report(read_table(spark, data_dir, "peptide_report"))
    with meanwhile(spark, conversion.write_refused, output):
        yield conversion


def protein_run_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean quantity and observation count per protein and run, in long format."""
    return cells.mean_quantity(_load_observations(spark, data_dir))


def mean_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``protein_run_means`` without the observation counts."""
    return protein_run_means(spark, data_dir).drop("n_observations")


def protein_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each protein's length per study and flag inconsistent molecular weights."""
    return cells.length_stats(_load_observations(spark, data_dir))


def mean_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the length estimates from ``protein_lengths``."""
    return cells.mean_length(_load_observations(spark, data_dir))


def pivot_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot run quantities to one row per study and protein, filling missing values with 0."""
    return matrix.pivot_runs(protein_run_means(spark, data_dir)).rows


def attach_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``pivot_runs`` with each protein's length added."""
    means, lengths = cells.cells_and_lengths(
        cells.cell_totals(_load_observations(spark, data_dir))
    )
    matrix_df = matrix.attach_length(matrix.pivot_runs(means), lengths).rows
    return matrix_df.select(STUDY_ID, "accession", "runs", "quantities", "length")


def rename_prey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``attach_length`` with the ``accession`` column renamed to ``prey``."""
    return matrix.rename_accession_to_prey(attach_length(spark, data_dir))


def filler_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matrix rows with the two placeholder columns the scorer's format requires."""
    return matrix.add_placeholder_columns(_load_matrices(spark, data_dir).rows)


def matrix_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matrix rows with columns renamed and ordered to match the scorer's format."""
    return matrix.layout_matrix(_load_matrices(spark, data_dir).rows)


def sort_preys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matrix rows sorted by study and prey."""
    return _load_matrices(spark, data_dir).rows


def report_to_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return valid studies' matrices as one formatted, sorted table; log rejects to ``refused``."""
    with _conversion_context(
        spark, data_dir, resolve_output_folder(spark, output)
    ) as conversion:
        return matrix.layout_matrix(conversion.matrices.rows)


def prey_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all matrices to one table with row numbers, storing the run names alongside it."""
    report_path = table_path(data_dir, "peptide_report")
    return store_matrices(spark, report_path, resolve_output_folder(spark, output))


def matrix_header(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the three-line header of each valid study's plain matrix; log rejects to ``refused``."""
    with _conversion_context(
        spark, data_dir, resolve_output_folder(spark, output)
    ) as conversion:
        return matrix_writer.build_matrix_header(
            conversion.matrices.runs, STUDY_ID, conversion.accepted
        )


def sink_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid studies' plain matrix files and return the fields; log rejects to ``refused``."""
    output = resolve_output_folder(spark, output)
    with _conversion_context(spark, data_dir, output) as conversion:
        conversion.write(output)
    return matrix_writer.read_written_fields(
        spark, f"{output}/{MATRICES_DIR}", STUDY_ID
    )


def convert_and_label_studies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write matrix files with short run names and manually entered baits; return their fields."""
    output = resolve_output_folder(spark, output)
    input_paths = (
        table_path(data_dir, name)
        for name in ("peptide_report", "studies", "run_baits")
    )
    convert_studies(spark, *input_paths, output)
    return matrix_writer.read_written_fields(
        spark, f"{output}/{MATRICES_DIR}", STUDY_ID
    )


def publish_study_folders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each study's matrix and chart data under stable names and return the manifest."""
    table_names = ("peptide_report", "studies", "run_baits", "bait_scores")
    input_paths = (table_path(data_dir, name) for name in table_names)
    return publish_studies(spark, *input_paths, resolve_output_folder(spark, output))


def resume_conversion(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert all studies, stopping halfway and then resuming, and return the progress ledger."""
    output = resolve_output_folder(spark, output)
    report_path = table_path(data_dir, "peptide_report")
    studies_path = table_path(data_dir, "studies")
    convert_resumably(spark, report_path, studies_path, output, n_waves=2, stop_after=1)
    return convert_resumably(spark, report_path, studies_path, output, n_waves=1)


def export_wide_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each valid study's matrix with one named column per run; return column summaries."""
    output = resolve_output_folder(spark, output)
    export_tables(spark, table_path(data_dir, "peptide_report"), output)
    return describe_wide_tables(spark, f"{output}/{TABLES_DIR}")


def refresh_stale_matrices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite matrices that have changed since they were scored and return the change counts."""
    table_names = ("peptide_report", "report_revisions", "run_baits", "bait_scores")
    input_paths = (table_path(data_dir, name) for name in table_names)
    return refresh_matrices(spark, *input_paths, resolve_output_folder(spark, output))
