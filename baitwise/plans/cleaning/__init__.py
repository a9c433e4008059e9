"""Queries for the full peptide report cleaning pipeline and its individual steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from baitwise.conventions import STUDY_ID
from baitwise.distributed.folders import resolve_output_folder
from baitwise.jobs.loading import store_observations
from baitwise.operators import cleaning
from baitwise.sources.tables import read_table, table_path


def _read_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "peptide_report").select(
        STUDY_ID, *cleaning.REPORT_COLUMNS
    )


def clean_observations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write typed observations, one per peptide and protein, and quarantine misaligned rows."""
    report_path = table_path(data_dir, "peptide_report")
    return store_observations(spark, report_path, resolve_output_folder(spark, output))


def arity_mismatches(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return report rows whose weight and protein counts differ, or raise on any if ``strict``."""
    return cleaning.arity_mismatches(
        _read_report(spark, data_dir).drop("quantity"), strict=strict
    )


def explode_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the report's protein groups into one row per protein, with its matching weight."""
    return cleaning.explode_aligned(_read_report(spark, data_dir), strict=False)


def normalize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim whitespace from the report's ``accession`` column."""
    return cleaning.normalize_keys(_read_report(spark, data_dir), ["accession"])


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the exploded report's weights and quantities as numbers. Invalid values become null."""
    return cleaning.coerce_numeric(
        explode_aligned(spark, data_dir), ["weight", "quantity"]
    )


def estimate_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each protein's length from its weight in the exploded, parsed report."""
    return cleaning.estimate_length(coerce_numeric(spark, data_dir))


def fill_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing quantities with 0 in the exploded, parsed report."""
    return cleaning.fill_quantity(coerce_numeric(spark, data_dir))
