"""Facility-wide approximate aggregations in bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from baitwise.analysis import sketches
from baitwise.distributed.folders import resolve_output_folder
from baitwise.operators.cleaning import clean_observations
from baitwise.operators.hits import filter_significant
from baitwise.sources.tables import read_table, read_tables, write_table


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_observations(read_table(spark, data_dir, "peptide_report"))


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write per-study sketches and use them to estimate distinct proteins and peptides per lab."""
    path = f"{resolve_output_folder(spark, output)}/study_sketches"
    sketches_df = write_table(
        sketches.study_sketches(_read_observations(spark, data_dir)), path
    )
    return sketches.estimate_distinct_counts(
        sketches_df, read_table(spark, data_dir, "studies")
    )


def approx_quantity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each protein's quantities across all studies."""
    return sketches.estimate_quantity_quantiles(_read_observations(spark, data_dir))


def approx_frequent_proteins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: proteins that account for a large share of all measurements."""
    return sketches.find_frequent_proteins(_read_observations(spark, data_dir))


def approx_lab_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overlap in significant preys for each pair of labs."""
    scores, studies = read_tables(spark, data_dir, "bait_scores", "studies")
    return sketches.estimate_lab_overlap(filter_significant(scores), studies)
