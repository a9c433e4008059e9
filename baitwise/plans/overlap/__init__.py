"""Significant prey sets for each bait and the overlaps between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, collect_list, count_distinct, sort_array

from baitwise.analysis import clustering, cover, similarity
from baitwise.analysis.background import remove_background
from baitwise.conventions import GROUP_DELIMITER, STANDARD_BAITS, STUDY_ID
from baitwise.distributed.folders import resolve_output_folder
from baitwise.jobs.overlap import overlap_studies, store_membership
from baitwise.operators import hits, overlap
from baitwise.operators.cells import report_cells
from baitwise.operators.runs import run_labels
from baitwise.plans.measurements import interaction_scoring
from baitwise.sources.tables import read_table, read_tables, table_path

INPUT_TABLES = ("bait_scores", "studies")


def significant_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that meet the score threshold for each study's listed baits."""
    listed_hits = hits.listed_bait_hits(*read_tables(spark, data_dir, *INPUT_TABLES))
    return listed_hits.select(STUDY_ID, "bait", "prey", "score")


def bait_preys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the significant preys of each listed bait, including duplicates."""
    return hits.bait_preys(significant_hits(spark, data_dir))


def prey_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct significant preys of each listed bait."""
    return hits.prey_sets(significant_hits(spark, data_dir))


def set_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and rank of each listed bait's prey set, flagging those the chart shows."""
    scores, studies = read_tables(spark, data_dir, *INPUT_TABLES)
    members = hits.prey_sets(hits.listed_bait_hits(scores, studies))
    return overlap.ranked_set_sizes(members, hits.listed_baits(scores, studies))


def top_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of the sets shown in each study's chart."""
    return overlap.top_sets(prey_sets(spark, data_dir))


def membership_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a 0/1 membership flag per listed bait for each study and significant prey."""
    input_paths = (table_path(data_dir, name) for name in INPUT_TABLES)
    return store_membership(spark, *input_paths, resolve_output_folder(spark, output))


def exclusive_intersections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all exclusive intersections in each study and list their preys."""
    preys = array_join(sort_array(collect_list("prey")), GROUP_DELIMITER).alias("preys")
    intersections = overlap.exclusive_intersections(prey_sets(spark, data_dir), preys)
    return overlap.top_intersections(intersections, n=None)


def top_intersections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's largest exclusive intersections across all of its sets."""
    return overlap.top_intersections(
        overlap.exclusive_intersections(prey_sets(spark, data_dir))
    )


def bait_overlap(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each study's chart data: the largest intersections of its largest sets."""
    input_paths = (table_path(data_dir, name) for name in INPUT_TABLES)
    return overlap_studies(spark, *input_paths, resolve_output_folder(spark, output))


def inclusive_intersections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inclusive intersection, union and exclusive counts for each study's largest sets."""
    return overlap.inclusive_intersections(prey_sets(spark, data_dir))


def overlap_without_background(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each study's chart data, excluding contaminants and proteins in its control runs."""
    report, bait_sheet, contaminants = read_tables(
        spark, data_dir, "peptide_report", "run_baits", "contaminants"
    )
    cells = report_cells(report)
    labels = run_labels(report, bait_sheet)
    members = remove_background(prey_sets(spark, data_dir), cells, labels, contaminants)
    return overlap.bait_overlap(members).intersections


def reports_to_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each study's chart data from its report, using internal instead of external scores."""
    studies = read_table(spark, data_dir, "studies")
    internal_hits = hits.listed_bait_hits(interaction_scoring(spark, data_dir), studies)
    return overlap.bait_overlap(internal_hits).intersections


def standard_bait_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the standard baits that hit each prey in any study, with a distinct study count."""
    pooled_hits = hits.filter_significant(read_table(spark, data_dir, "bait_scores"))
    n_studies = count_distinct(STUDY_ID).alias("n_studies")
    membership = overlap.membership_columns(pooled_hits, STANDARD_BAITS, n_studies)
    return membership.toDF(*(name.lower() for name in membership.columns))


def pooled_intersections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest exclusive intersections across all baits and studies."""
    pooled_hits = hits.filter_significant(read_table(spark, data_dir, "bait_scores"))
    return overlap.pooled_intersections(pooled_hits)


def bait_pair_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prey overlap and its p-value for each pair of baits in a study."""
    scores, studies = read_tables(spark, data_dir, *INPUT_TABLES)
    return similarity.compute_bait_pair_overlap(
        hits.prey_sets(hits.listed_bait_hits(scores, studies)), scores
    )


def bait_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each study's baits by greedy set cover of preys, to plan a smaller repeat experiment."""
    return cover.compute_bait_cover(prey_sets(spark, data_dir))


def cluster_baits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hierarchically cluster all baits in each study by prey similarity."""
    return clustering.cluster_baits(significant_hits(spark, data_dir))
