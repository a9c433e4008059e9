"""Identify and filter background proteins, which are detected regardless of the bait."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit, try_divide, when

from baitwise.conventions import CONTROL_BAIT, STUDY_ID
from baitwise.distributed.checkpoints import measure
from baitwise.operators.cells import filter_detected


def flag_contaminants(
    df: DataFrame, contaminants: DataFrame, protein_col: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` that is true where ``protein_col`` is a listed contaminant."""
    lookup = contaminants.select(
        col("accession").alias(protein_col), lit(True).alias(flag_col)
    )
    return df.join(lookup.distinct(), protein_col, "left").fillna({flag_col: False})


def compute_background_frequency(
    cells: DataFrame, labels: DataFrame, contaminants: DataFrame
) -> DataFrame:
    """Count the runs, studies, baits and control runs in which each protein is detected."""
    is_control = col("bait") == CONTROL_BAIT
    runs = measure(labels.dropna(subset=["bait"]), n_controls=count_if(is_control))
    n_control_runs = F.sum(when(is_control, col("count")).otherwise(0))
    protein_counts = (
        filter_detected(cells)
        .join(runs.side(), [STUDY_ID, "run"], "left")
        .groupBy("accession", STUDY_ID, "bait")
        .count()
        .groupBy("accession")
        .agg(
            F.sum("count").alias("n_runs"),
            count_distinct(STUDY_ID).alias("n_studies"),
            count_distinct(when(~is_control, col("bait"))).alias("n_baits"),
            n_control_runs.alias("n_control_runs"),
        )
        .withColumn(
            "control_frequency",
            try_divide("n_control_runs", lit(runs.figures["n_controls"])),
        )
    )
    return flag_contaminants(protein_counts, contaminants, "accession", "is_listed")


def remove_background(
    members: DataFrame, cells: DataFrame, labels: DataFrame, contaminants: DataFrame
) -> DataFrame:
    """Drop null preys, listed contaminants and preys detected in their study's control runs."""
    control_runs = measure(
        labels.filter(col("bait") == CONTROL_BAIT).select(STUDY_ID, "run")
    )
    control_preys = (
        filter_detected(cells)
        .join(control_runs.side(), [STUDY_ID, "run"], "left_semi")
        .selectExpr(STUDY_ID, "accession AS prey")
        .distinct()
    )
    return (
        members.dropna(subset=["prey"])
        .join(contaminants.selectExpr("accession AS prey"), "prey", "left_anti")
        .join(measure(control_preys).side(), [STUDY_ID, "prey"], "left_anti")
    )
