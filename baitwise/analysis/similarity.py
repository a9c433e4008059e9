"""Bait similarity by shared preys, and prey co-occurrence across pull-downs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, struct

from baitwise.conventions import STUDY_ID
from baitwise.distributed.joins import join_summary
from baitwise.distributed.set_joins import pairs_sharing, similar_pairs
from baitwise.functions.statistics import flush_to_zero, hypergeometric_tail

JACCARD_EXPR = "n_shared / (size_a + size_b - n_shared) AS jaccard"


def compute_bait_pair_overlap(members: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute the overlap and its p-value for each pair of baits that share preys in a study.

    The background for the hypergeometric test is all preys that the study scored.
    """
    prey_sets = members.dropna(subset=["prey"]).select(
        struct(STUDY_ID, "bait").alias("owner"),
        struct(STUDY_ID, "prey").alias("element"),
    )
    pairs = pairs_sharing(prey_sets, 1).selectExpr(
        f"owner_a.{STUDY_ID}",
        "owner_a.bait AS bait_a",
        "owner_b.bait AS bait_b",
        "size_a",
        "size_b",
        "n_shared",
        JACCARD_EXPR,
    )
    background = scores.groupBy(STUDY_ID).agg(
        count_distinct("prey").alias("n_background")
    )
    return (
        join_summary(pairs, background, [STUDY_ID])
        .withColumn(
            "p_value",
            hypergeometric_tail("n_shared", "size_a", "size_b", "n_background"),
        )
        .withColumn("p_value", flush_to_zero("p_value"))
    )


def count_prey_cooccurrence(hits: DataFrame, min_count: int = 3) -> DataFrame:
    """Return prey pairs that co-occur in at least ``min_count`` pull-downs (study and bait)."""
    pull_down_sets = hits.dropna(subset=["prey"]).select(
        col("prey").alias("owner"), struct(STUDY_ID, "bait").alias("element")
    )
    return pairs_sharing(pull_down_sets.distinct(), min_count).selectExpr(
        "owner_a AS prey_a",
        "owner_b AS prey_b",
        "n_shared AS n_together",
        "size_a AS n_a",
        "size_b AS n_b",
        JACCARD_EXPR,
    )


def find_similar_baits(hits: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return bait pairs whose cross-study prey sets have a Jaccard index >= ``threshold``."""
    prey_sets = hits.dropna(subset=["prey"]).selectExpr(
        "bait AS owner", "prey AS element"
    )
    return similar_pairs(prey_sets.distinct(), threshold).withColumnsRenamed(
        {"owner_a": "bait_a", "owner_b": "bait_b"}
    )
