"""Approximate facility-wide statistics computed from fixed-size sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from baitwise.conventions import STUDY_ID
from baitwise.distributed.checkpoints import materialize
from baitwise.distributed.ordering import number_rows
from baitwise.operators.runs import with_lab

# Sketches of 2 ** 14 entries have a standard error of 0.8%.
SKETCH_BITS = 14

# Frequent-item sketches are pre-aggregated in this many groups, so no task merges all of them.
N_MERGE_GROUPS = 256


def _hash_expr(column: str) -> str:
    """Return SQL that hashes non-null values, since sketches skip empty strings but not numbers."""
    return f"if({column} IS NULL, NULL, xxhash64({column}))"


def study_sketches(observations: DataFrame) -> DataFrame:
    """Compute each study's observation count and HyperLogLog sketches of proteins and peptides."""
    return observations.groupBy(STUDY_ID).agg(
        count("*").alias("n_observations"),
        hll_sketch_agg(expr(_hash_expr("accession")), SKETCH_BITS).alias("proteins"),
        hll_sketch_agg(expr(_hash_expr("peptide")), SKETCH_BITS).alias("peptides"),
    )


def estimate_distinct_counts(sketches: DataFrame, studies: DataFrame) -> DataFrame:
    """Estimate distinct proteins and peptides per lab and overall (null lab) from ``study_sketches``."""
    return (
        with_lab(sketches, studies)
        .rollup("lab")
        .agg(
            F.sum("n_observations").alias("n_observations"),
            hll_sketch_estimate(hll_union_agg("proteins")).alias("n_proteins"),
            hll_sketch_estimate(hll_union_agg("peptides")).alias("n_peptides"),
        )
    )


def estimate_quantity_quantiles(
    observations: DataFrame,
    percentiles: Sequence[int] = (5, 50, 95),
    rank_error: float = 0.002,
) -> DataFrame:
    """Estimate percentiles of each protein's positive quantities, within ``rank_error`` in rank."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx("quantity", probabilities, math.ceil(1 / rank_error))
    return (
        observations.filter("accession IS NOT NULL AND quantity > 0")
        .groupBy("accession")
        .agg(
            count("*").alias("n_values"),
            *(
                quantiles[index].alias(f"p{pct:02d}")
                for index, pct in enumerate(percentiles)
            ),
        )
    )


def find_frequent_proteins(
    observations: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Return all proteins with a frequency of at least ``min_support``, and none below half of it.

    Frequency is the fraction of observations. A sketch that tracks n items has an error below
    3.5 / n of the total. The sketch is sized to keep that error within a quarter of
    ``min_support``, and estimates are filtered at three quarters of it.
    """
    max_tracked = math.ceil(16 / min_support)
    top_k = math.ceil(2 / min_support)
    return (
        observations.dropna(subset=["accession"])
        .withColumn("part", spark_partition_id() % N_MERGE_GROUPS)
        .groupBy("part")
        .agg(
            count("*").alias("n"),
            expr(f"approx_top_k_accumulate(accession, {max_tracked}) AS sketch"),
        )
        # Without a grouping key, Spark fails on the empty sketch from an empty partition.
        .groupBy(lit(True))
        .agg(
            F.sum("n").alias("n_total"),
            expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        )
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {top_k}))", "n_total")
        .toDF("accession", "n_estimated", "n_total")
        .filter(col("n_estimated") >= 0.75 * min_support * col("n_total"))
    )


def estimate_lab_overlap(hits: DataFrame, studies: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of significant preys for each pair of labs.

    The result has a row for every pair of labs, but the self-join uses only one theta sketch
    per lab.
    """
    sketches = materialize(
        hits.dropna(subset=["prey"])
        .join(studies.select(STUDY_ID, "lab").dropna(), STUDY_ID)
        .groupBy("lab")
        .agg(theta_sketch_agg(xxhash64("prey"), SKETCH_BITS).alias("preys"))
    )
    labs = number_rows(sketches, [], ["lab"], "place")
    labs_b = labs.filter("place > 1").selectExpr(
        "lab AS lab_b", "preys AS preys_b", "explode(sequence(1, place - 1)) AS place"
    )
    n_union = theta_sketch_estimate(theta_union("preys", "preys_b", SKETCH_BITS))
    n_shared = theta_sketch_estimate(theta_intersection("preys", "preys_b"))
    return labs_b.join(labs, "place").select(
        col("lab").alias("lab_a"),
        "lab_b",
        n_union.alias("n_union"),
        least(n_shared, n_union).alias("n_shared"),
    )
