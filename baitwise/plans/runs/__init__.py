"""Run name simplification and bait assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from baitwise.operators import runs
from baitwise.sources.tables import read_table, read_tables


def simplify_run_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview run names with each study's prefix removed and report name collisions."""
    return runs.preview_short_names(
        *read_tables(spark, data_dir, "peptide_report", "studies")
    )


def assign_baits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measured run with its bait from the bait sheet, or the reason it has none."""
    report, bait_sheet = read_tables(spark, data_dir, "peptide_report", "run_baits")
    return runs.assign_baits(runs.measured_runs(report), bait_sheet)


def label_bait(
    spark: SparkSession, data_dir: str, rule: runs.BaitRule | str | None = None
) -> DataFrame:
    """Label each measured run with a bait using ``rule``, or the placeholder if none is given."""
    return runs.label_bait(
        runs.measured_runs(read_table(spark, data_dir, "peptide_report")), rule
    )


def label_bait_by_rule(
    spark: SparkSession,
    data_dir: str,
    rule: runs.BaitRule | str | None = runs.replicate_rule,
) -> DataFrame:
    """Derive each run's bait from its name and compare it with the bait sheet."""
    labels = runs.run_labels(
        *read_tables(spark, data_dir, "peptide_report", "run_baits")
    )
    return runs.compare_rule_with_sheet(labels, rule)
