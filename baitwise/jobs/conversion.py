"""Jobs that convert peptide reports into input matrix files for the interaction scorer."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, when, zeroifnull

from baitwise.conventions import FILE_ID, STUDY_ID
from baitwise.distributed.actions import meanwhile
from baitwise.distributed.checkpoints import materialize, measure, stage
from baitwise.functions.arrays import evaluate_once
from baitwise.operators.cells import cell_totals, merge_totals
from baitwise.operators.cleaning import (
    GROUP_COLUMNS,
    REPORT_COLUMNS,
    clean_observations,
    is_aligned,
)
from baitwise.operators.matrix import Matrices, build_matrices
from baitwise.operators.runs import (
    BaitRule,
    assign_baits,
    label_bait,
    remove_study_prefixes,
    simplify_run_names,
)
from baitwise.sources.matrix_writer import write_matrices
from baitwise.sources.report_files import (
    map_report_columns,
    has_reserved_run,
    summarize_report_checks,
)
from baitwise.sources.sheet_files import read_sheet
from baitwise.sources.tables import require_columns, write_table
from baitwise.sources.text_files import read_lines
from baitwise.sources.wide_tables import write_wide_tables

MATRICES_DIR = "matrices"
REJECTED_DIR = "refused"
TABLES_DIR = "tables"
UNLABELLED_RUNS_DIR = "unlabelled_runs"


class ConversionResult(NamedTuple):
    """Matrices for the accepted reports, and each report's ``status`` (``ok`` or an error code)."""

    matrices: Matrices
    verdicts: DataFrame

    @property
    def accepted(self) -> DataFrame:
        """The validation results for reports that passed and have a matrix."""
        return self.verdicts.filter("status = 'ok'")

    def write(
        self, output: str, single_file: bool = True, keep_others: bool = False
    ) -> None:
        """Write one matrix per accepted report to the output directory."""
        path = f"{output}/{MATRICES_DIR}"
        write_matrices(self.matrices, path, self.accepted, single_file, keep_others)

    def write_refused(self, output: str) -> None:
        """Write the rejected reports and their rejection reasons to the ``refused`` table."""
        write_table(self.verdicts.filter("status != 'ok'"), f"{output}/{REJECTED_DIR}")


def compute_validated_totals(
    report: DataFrame, by: str, *aggs: Column, per: Sequence[str] = ()
) -> DataFrame:
    """Compute ``cell_totals`` and ``n_mismatches`` in a single scan of the report.

    Rows with mismatched list lengths have their list columns nulled and are kept only to be counted.
    """
    is_valid = col("is_sound")
    validated_df = report.withColumn(
        "is_sound", evaluate_once(is_aligned())
    ).withColumns({name: when(is_valid, col(name)) for name in GROUP_COLUMNS})
    n_mismatches = count_if(~is_valid).alias("n_mismatches")
    return cell_totals(
        clean_observations(validated_df), n_mismatches, *aggs, by=by, per=per
    )


def build_conversion_result(
    totals_df: DataFrame, validation_df: DataFrame, by: str
) -> ConversionResult:
    """Build matrices for the reports whose status in ``validation_df`` is ``ok``."""
    validation = measure(validation_df)
    rejected_df = validation.side(by, "status").filter("status != 'ok'")
    if not validation.is_small:
        # The rejected keys alone may be small enough to broadcast, saving a shuffle per later pass.
        rejected_df = measure(rejected_df.select(by)).side()
    accepted_df = totals_df.join(rejected_df, by, "left_anti")
    return ConversionResult(build_matrices(accepted_df, by), validation.rows)


def convert_lines(
    lines_df: DataFrame,
    remove: str | None = None,
    rule: BaitRule | str | None = None,
    sheet: DataFrame | None = None,
) -> ConversionResult:
    """Validate and convert report files given as lines. An invalid file does not block the rest."""
    if rule is not None and sheet is not None:
        raise ValueError("baits come from a rule or from a sheet, not from both")
    files_df, report_df = map_report_columns(lines_df)
    # A line explodes into one observation per protein in its group, so weight each to count it once.
    weight = 1 / col("group_size")
    totals_df = compute_validated_totals(
        report_df,
        FILE_ID,
        F.sum(weight).alias("n_rows"),
        F.sum(when(col("is_long"), weight)).alias("n_long_lines"),
        count_if(has_reserved_run()).alias("n_reserved"),
    )
    if remove:
        totals_df = merge_totals(simplify_run_names(totals_df, remove), FILE_ID)
    totals_df = materialize(totals_df)
    # Shortening a run name can also produce a reserved name.
    reserved_flag = zeroifnull(has_reserved_run().cast("int"))
    counts_df = totals_df.withColumn("n_reserved", col("n_reserved") + reserved_flag)
    matrices, validation_df = build_conversion_result(
        totals_df, summarize_report_checks(files_df, counts_df), FILE_ID
    )
    if sheet is None:
        runs_df = label_bait(matrices.runs, rule)
    else:
        runs_df = assign_baits(matrices.runs, sheet, by=None, strict=True)
    return ConversionResult(replace(matrices, runs=runs_df), validation_df)


def convert_report(
    report: DataFrame, studies: DataFrame | None = None
) -> ConversionResult:
    """Validate and convert each study in a report table, shortening run names using ``studies``."""
    totals_df = compute_validated_totals(
        require_columns(report, [STUDY_ID, *REPORT_COLUMNS]), STUDY_ID
    )
    if studies is not None:
        totals_df = merge_totals(remove_study_prefixes(totals_df, studies))
    totals_df = stage(totals_df)
    return build_conversion_result(totals_df, validate_studies(totals_df), STUDY_ID)


def validate_studies(totals_df: DataFrame) -> DataFrame:
    """Derive each study's ``status`` and ``n_mismatches`` from ``compute_validated_totals`` output."""
    n_mismatches = F.sum("n_mismatches")
    status = (
        when(n_mismatches > 0, "arity_mismatch")
        .when(bool_or(has_reserved_run()), "reserved_run")
        .otherwise("ok")
    )
    return totals_df.groupBy(STUDY_ID).agg(
        status.alias("status"), n_mismatches.alias("n_mismatches")
    )


def convert_labelled(
    report: DataFrame, studies: DataFrame, sheet: DataFrame
) -> ConversionResult:
    """Run ``convert_report`` and add each run's ``bait`` and ``status`` from the bait sheet."""
    matrices, validation_df = convert_report(report, studies)
    runs_df = materialize(
        assign_baits(matrices.runs, remove_study_prefixes(sheet, studies))
    )
    return ConversionResult(replace(matrices, runs=runs_df), validation_df)


def convert_files(
    spark: SparkSession,
    source: str,
    output: str,
    remove: str | None = None,
    rule: BaitRule | str | None = None,
    sheet: str | None = None,
    single_file: bool = True,
) -> None:
    """Convert each report file at ``source`` to a matrix file, overwriting existing output.

    ``remove`` is removed from run names. Baits are assigned from the shortened names using either
    a ``rule`` or a ``sheet`` file. Writes ``matrices`` and ``refused`` (with rejection reasons).
    """
    sheet_df = read_sheet(spark, sheet) if sheet else None
    conversion = convert_lines(read_lines(spark, source), remove, rule, sheet_df)
    with meanwhile(spark, conversion.write_refused, output):
        conversion.write(output, single_file)


def convert_studies(
    spark: SparkSession,
    report: str,
    studies: str,
    sheet: str,
    output: str,
    single_file: bool = True,
) -> None:
    """Write each study's matrix file with shortened run names and baits from the bait sheet.

    Overwrites existing output. Writes ``matrices``, ``refused`` (rejected studies, with reasons)
    and ``unlabelled_runs`` (runs that keep the placeholder because they have no bait or several).
    """
    conversion = convert_labelled(*map(spark.read.parquet, (report, studies, sheet)))
    unlabelled_df = conversion.matrices.runs.filter("status != 'assigned'").drop("bait")
    with (
        meanwhile(spark, conversion.write_refused, output),
        meanwhile(spark, write_table, unlabelled_df, f"{output}/{UNLABELLED_RUNS_DIR}"),
    ):
        conversion.write(output, single_file)


def export_tables(spark: SparkSession, report: str, output: str) -> None:
    """Write each study's matrix as a Parquet table with one named column per run.

    Overwrites existing output. Writes ``tables/study_id=<id>`` and ``refused`` (with rejection
    reasons).
    """
    conversion = convert_report(spark.read.parquet(report))
    with meanwhile(spark, conversion.write_refused, output):
        write_wide_tables(
            conversion.matrices, f"{output}/{TABLES_DIR}", conversion.accepted
        )
