"""Compare scores across thresholds and studies, and with measurements, terms and curated pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from baitwise.analysis import evidence, scores, similarity, terms
from baitwise.analysis.replicates import get_replicate_runs
from baitwise.distributed.folders import resolve_output_folder
from baitwise.operators.cells import cell_totals
from baitwise.operators.cleaning import clean_observations
from baitwise.operators.hits import filter_significant
from baitwise.operators.runs import run_labels
from baitwise.plans.measurements import interaction_scoring, replicate_summary
from baitwise.plans.overlap import prey_sets
from baitwise.sources.study_tables import write_by_study
from baitwise.sources.tables import read_table, read_tables


def hit_evidence(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each study's publication table of hits and their supporting evidence."""
    report, bait_sheet, proteins, contaminants = read_tables(
        spark, data_dir, "peptide_report", "run_baits", "proteins", "contaminants"
    )
    totals = cell_totals(clean_observations(report))
    runs = get_replicate_runs(run_labels(report, bait_sheet))
    evidence_df = evidence.hit_evidence(
        prey_sets(spark, data_dir), totals, runs, proteins, contaminants
    )
    return write_by_study(
        evidence_df, f"{resolve_output_folder(spark, output)}/hit_evidence"
    )


def reconcile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the pairs returned by the scorer with the measured pairs."""
    scores_df = read_table(spark, data_dir, "bait_scores")
    return evidence.reconcile_scores(scores_df, replicate_summary(spark, data_dir))


def scorer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare internal and external hits per study, to validate the internal scorer."""
    external_scores = read_table(spark, data_dir, "bait_scores")
    return scores.compute_scorer_agreement(
        interaction_scoring(spark, data_dir), external_scores
    )


def top_preys_per_bait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-scoring preys for each bait across all studies."""
    return scores.get_top_preys(
        *read_tables(spark, data_dir, "bait_scores", "proteins")
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each study's hits and their overlap between baits across score thresholds."""
    return scores.sweep_thresholds(read_table(spark, data_dir, "bait_scores"))


def cross_study_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the studies and labs that confirm each significant pair."""
    return scores.compute_cross_study_consensus(
        *read_tables(spark, data_dir, "bait_scores", "studies")
    )


def rescoring_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hits each study gained or lost between its first and latest scoring."""
    return scores.find_rescoring_changes(read_table(spark, data_dir, "bait_scores"))


def term_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find functional annotation terms that are over-represented among each bait's preys."""
    scores_df, proteins = read_tables(spark, data_dir, "bait_scores", "proteins")
    return terms.compute_term_enrichment(
        prey_sets(spark, data_dir), scores_df, proteins
    )


def prey_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prey pairs that frequently co-occur, which suggests they belong to one complex."""
    return similarity.count_prey_cooccurrence(
        filter_significant(read_table(spark, data_dir, "bait_scores"))
    )


def similar_baits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find baits with nearly identical prey sets across the facility."""
    return similarity.find_similar_baits(
        filter_significant(read_table(spark, data_dir, "bait_scores"))
    )
