"""Pre-scoring analysis of peptide reports: quality, replicates, abundance and protein groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baitwise.analysis import (
    abundance,
    background,
    groups,
    inference,
    quality,
    replicates,
)
from baitwise.distributed.checkpoints import MaterializedFrame
from baitwise.operators.cells import cell_totals, report_cells
from baitwise.operators.cleaning import clean_observations
from baitwise.operators.hits import meets_threshold
from baitwise.operators.runs import run_labels
from baitwise.sources.tables import read_table, read_tables


def _load_cells_and_labels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    report, bait_sheet = read_tables(spark, data_dir, "peptide_report", "run_baits")
    return report_cells(report), run_labels(report, bait_sheet)


def _load_totals_and_replicates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, MaterializedFrame]:
    report, bait_sheet = read_tables(spark, data_dir, "peptide_report", "run_baits")
    replicate_runs = replicates.get_replicate_runs(run_labels(report, bait_sheet))
    return cell_totals(clean_observations(report)), replicate_runs


def report_quality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize incomplete, protein-group and duplicate rows per study, per lab and overall."""
    return quality.compute_report_quality(
        *read_tables(spark, data_dir, "peptide_report", "studies")
    )


def run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute depth, intensity and contamination per run, and flag low-depth runs."""
    report, contaminants = read_tables(
        spark, data_dir, "peptide_report", "contaminants"
    )
    return quality.compute_run_quality(report_cells(report), contaminants)


def bait_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the abundance of each run's own bait in that run."""
    return quality.compute_bait_recovery(*_load_cells_and_labels(spark, data_dir))


def carryover_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that contain the bait of the immediately preceding run."""
    report, bait_sheet = read_tables(spark, data_dir, "peptide_report", "run_baits")
    labels = run_labels(report, bait_sheet, F.min("acquired_at").alias("acquired_at"))
    return quality.find_carryover_suspects(report_cells(report), labels)


def replicate_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between each bait's replicate runs."""
    return replicates.compute_replicate_correlation(
        *_load_cells_and_labels(spark, data_dir)
    )


def replicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate runs by bait into each prey's detection count, mean and variability."""
    cells, labels = _load_cells_and_labels(spark, data_dir)
    return replicates.summarize_replicates(cells, replicates.get_replicate_runs(labels))


def control_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prey fold changes over controls, with significance tests and false discovery rates."""
    cells, labels = _load_cells_and_labels(spark, data_dir)
    return replicates.compute_control_enrichment(
        cells, replicates.get_replicate_runs(labels)
    )


def background_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each protein's detection frequency and flag known contaminants."""
    contaminants = read_table(spark, data_dir, "contaminants")
    return background.compute_background_frequency(
        *_load_cells_and_labels(spark, data_dir), contaminants
    )


def normalized_abundance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize quantities so they are comparable across runs and proteins."""
    observations = clean_observations(read_table(spark, data_dir, "peptide_report"))
    return abundance.normalize_abundance(cell_totals(observations))


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute abundance, reproducibility and specificity for each measured bait-prey pair."""
    return abundance.compute_interaction_features(
        *_load_totals_and_replicates(spark, data_dir)
    )


def interaction_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each measured pair, using a schema compatible with the overlap analysis."""
    scores_df = abundance.score_interactions(
        *_load_totals_and_replicates(spark, data_dir)
    )
    return scores_df.withColumn("is_hit", meets_threshold())


def group_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each matrix row depends on peptides shared with other proteins."""
    return groups.summarize_group_evidence(
        clean_observations(read_table(spark, data_dir, "peptide_report"))
    )


def protein_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group proteins that are indistinguishable by peptide into families across all studies."""
    return groups.find_protein_families(read_table(spark, data_dir, "peptide_report"))


def apportion_group_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate shared quantities among a group's proteins based on their other evidence."""
    return groups.apportion_quantities(read_table(spark, data_dir, "peptide_report"))


def infer_proteins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a parsimonious protein set covering each study's peptides, with exclusion reasons."""
    report = read_table(spark, data_dir, "peptide_report")
    return inference.infer_proteins(clean_observations(report))
