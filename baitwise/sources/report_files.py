"""Parse peptide reports exported by the instrument software, with one line per peptide and run."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from baitwise.conventions import FILE_ID, FIXED_COLUMNS
from baitwise.distributed.checkpoints import MaterializedFrame, materialize, measure
from baitwise.operators.cleaning import nullify_missing, is_aligned
from baitwise.sources.headers import MappedFiles, map_columns_by_header
from baitwise.sources.text_files import read_lines

# Maps internal column names to the header names in the export.
REPORT_HEADER = {
    "run": "R.FileName",
    "accession": "PG.ProteinAccessions",
    "weight": "PG.MolecularWeight",
    "quantity": "PEP.MS1Quantity",
    "av_log2_quantity": "PG.AvLog2Quantity",
}

# Statuses of files whose lines cannot be reliably mapped to the required columns.
UNREADABLE_REASONS = ("hidden_name", "missing_column", "long_line")


class ReportFiles(NamedTuple):
    """The rows of all report files, valid or not, and each file's validation result."""

    all_rows: DataFrame
    verdicts: MaterializedFrame

    @property
    def checks(self) -> DataFrame:
        """One row per file with its errors; ``status`` is the most severe one, or ``ok``."""
        return self.verdicts.rows

    @property
    def unreadable(self) -> DataFrame:
        """The validation results of the files that ``readable_rows`` skips."""
        return self.checks.filter(col("status").isin(*UNREADABLE_REASONS))

    @property
    def readable_rows(self) -> DataFrame:
        """The rows of the files that can be loaded."""
        with_status = self.all_rows.join(self.verdicts.side(FILE_ID, "status"), FILE_ID)
        return with_status.filter(~col("status").isin(*UNREADABLE_REASONS)).drop(
            "status"
        )


def parse_reports(lines: DataFrame) -> ReportFiles:
    """Parse and validate report files. Values remain strings; missing-value tokens become null."""
    files, rows = map_report_columns(lines)
    rows = materialize(rows)
    return ReportFiles(
        rows.select(FILE_ID, "line_no", *REPORT_HEADER),
        measure(_build_file_checks(files, rows)),
    )


def validate_report_lines(lines: DataFrame) -> DataFrame:
    """Return only the ``checks`` of ``parse_reports``, without materializing the rows."""
    return _build_file_checks(*map_report_columns(lines))


def map_report_columns(lines: DataFrame) -> MappedFiles:
    """Map report columns by header name and return the files and their unvalidated rows."""
    mapped = map_columns_by_header(lines, REPORT_HEADER, optional=["av_log2_quantity"])
    return mapped._replace(rows=nullify_missing(mapped.rows, list(REPORT_HEADER)))


def has_reserved_run() -> Column:
    """Return whether a row would add a run whose name collides with a fixed matrix column."""
    return col("run").isin(*FIXED_COLUMNS) & col("accession").isNotNull()


def summarize_report_checks(files: DataFrame, counts: DataFrame) -> DataFrame:
    """Aggregate partial row and error counts into one validation result per file.

    Spark skips files whose names start with an underscore; these get the status ``hidden_name``.
    """
    count_columns = ["n_rows", "n_long_lines", "n_mismatches", "n_reserved"]
    totals = counts.groupBy(FILE_ID).agg(
        *(F.round(F.sum(name)).cast("long").alias(name) for name in count_columns)
    )
    return (
        files.join(totals, FILE_ID, "left")
        .fillna(0, count_columns)
        .selectExpr(
            FILE_ID,
            "n_rows",
            "missing_columns",
            "n_long_lines",
            "CASE WHEN missing_columns = '' THEN n_mismatches END AS n_mismatches",
            f"""CASE WHEN missing_columns != '' AND n_rows = 0
                         AND string({FILE_ID}) RLIKE '(^|/)_[^/]*$' THEN 'hidden_name'
                     WHEN missing_columns != '' THEN 'missing_column'
                     WHEN n_long_lines > 0 THEN 'long_line'
                     WHEN n_mismatches > 0 THEN 'arity_mismatch'
                     WHEN n_reserved > 0 THEN 'reserved_run'
                     ELSE 'ok' END AS status""",
        )
    )


def _build_file_checks(files: DataFrame, rows: DataFrame) -> DataFrame:
    counts = rows.select(
        FILE_ID,
        lit(1).alias("n_rows"),
        col("is_long").cast("int").alias("n_long_lines"),
        (~is_aligned()).cast("int").alias("n_mismatches"),
        has_reserved_run().cast("int").alias("n_reserved"),
    )
    return summarize_report_checks(files, counts)


def read_report(
    spark: SparkSession,
    path: str,
    id_type: str = "string",
    skip_bad_files: bool = False,
) -> DataFrame:
    """Read the report files at ``path``. Raise on an unreadable file unless ``skip_bad_files``."""
    files = parse_reports(read_lines(spark, path, id_type))
    if not skip_bad_files and (bad_file := files.unreadable.first()):
        error_messages = {
            "hidden_name": "cannot be read under a name that begins with an underscore",
            "missing_column": f"lacks {bad_file.missing_columns}",
            "long_line": "has overlong lines",
        }
        raise ValueError(
            f"report {bad_file[FILE_ID]} {error_messages[bad_file.status]}"
        )
    return files.readable_rows
