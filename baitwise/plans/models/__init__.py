"""Predictions from fitted models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from baitwise.distributed.folders import claim_output_path, resolve_output_folder
from baitwise.models import (
    calibration,
    imputation,
    lengths,
    principal_components,
    protein_quantities,
    run_baits,
)
from baitwise.operators.cells import report_cells
from baitwise.operators.cleaning import clean_observations
from baitwise.operators.runs import run_labels
from baitwise.plans.measurements import replicate_summary
from baitwise.sources.tables import read_table, read_tables, write_table


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of a true interaction for each observed score."""
    return calibration.calibrate_scores(
        *read_tables(spark, data_dir, "bait_scores", "known_pairs")
    )


def fit_length_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return rule-based and fitted protein lengths; write coefficients and errors to ``summary``."""
    report, proteins = read_tables(spark, data_dir, "peptide_report", "proteins")
    fit_result = lengths.fit_length_model(clean_observations(report), proteins)
    write_table(fit_result.summary, f"{resolve_output_folder(spark, output)}/summary")
    return fit_result.proteins


def fit_protein_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each protein's quantity per run, adjusting for which peptides were measured."""
    observations = clean_observations(read_table(spark, data_dir, "peptide_report"))
    return protein_quantities.fit_protein_quantities(observations)


def run_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each study's runs onto the first two principal components."""
    cells = report_cells(read_table(spark, data_dir, "peptide_report"))
    return principal_components.run_principal_components(cells)


def suggest_run_baits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each run's bait from its proteins and return it with the manually entered bait."""
    report, bait_sheet = read_tables(spark, data_dir, "peptide_report", "run_baits")
    return run_baits.suggest_run_baits(
        report_cells(report), run_labels(report, bait_sheet)
    )


def impute_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing quantities, and predict held-out cells to evaluate accuracy."""
    return imputation.impute_quantities(
        report_cells(read_table(spark, data_dir, "peptide_report"))
    )
