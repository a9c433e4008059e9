"""Abundance normalization and interaction scoring."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    try_divide,
    when,
    zeroifnull,
)

from baitwise.conventions import CONTROL_BAIT, PAIR_KEY, RUN_KEY, STUDY_ID
from baitwise.distributed.checkpoints import MaterializedFrame, materialize, measure
from baitwise.distributed.joins import join_summary
from baitwise.distributed.statistics import compute_group_medians
from baitwise.operators.cells import cells_and_lengths, filter_detected


class ScoreWeights(NamedTuple):
    """Weight of each feature in the interaction score."""

    abundance: float = 0.0
    reproducibility: float = 0.0
    specificity: float = 0.0
    enrichment: float = 0.0


# For studies whose baits belong to the same complexes and therefore share true interactors.
RELATED_BAIT_WEIGHTS = ScoreWeights(reproducibility=0.3, enrichment=0.7)

# For studies with many unrelated baits. Weights from Jaeger et al., Nature 481, 365 (2012).
UNRELATED_BAIT_WEIGHTS = ScoreWeights(
    abundance=0.006, reproducibility=0.309, specificity=0.685
)

# Fallback for preys of unknown length, in residues. Roughly the median for eukaryotic proteins.
DEFAULT_PROTEIN_LENGTH = 400


def _normalize_by_length(totals: DataFrame) -> DataFrame:
    """Return detected cells with log2 ``level`` and, if length is known, ``per_residue`` quantity."""
    cells, lengths = cells_and_lengths(totals)
    known_lengths = measure(lengths.filter("length > 0"))
    return materialize(
        filter_detected(cells)
        .join(known_lengths.side(), [STUDY_ID, "accession"], "left")
        .selectExpr(
            *RUN_KEY,
            "accession",
            "log2(mean_quantity) AS level",
            "mean_quantity",
            "mean_quantity / length AS per_residue",
            "length IS NOT NULL AS has_length",
        )
    )


def normalize_abundance(totals: DataFrame) -> DataFrame:
    """Compute two normalized values for each detected cell in the output of ``cell_totals``.

    ``levelled_log2`` is the log2 quantity, shifted so that all runs of a study have the same median.
    ``abundance`` is the protein's fraction of its run's total length-normalized quantity.
    """
    cells = _normalize_by_length(totals)
    run_stats = materialize(
        compute_group_medians(
            cells,
            RUN_KEY,
            "level",
            "run_level",
            F.sum("per_residue").alias("run_total"),
        )
    )
    medians = measure(
        join_summary(
            run_stats,
            compute_group_medians(run_stats, [STUDY_ID], "run_level", "common"),
            [STUDY_ID],
        )
    )
    return cells.join(medians.side(), RUN_KEY).selectExpr(
        *RUN_KEY,
        "accession",
        "level - run_level + common AS levelled_log2",
        "try_divide(per_residue, run_total) AS abundance",
    )


def compute_interaction_features(
    totals: DataFrame, replicates: MaterializedFrame
) -> DataFrame:
    """Compute three features for each bait-prey pair, all between 0 and 1.

    ``abundance`` is the prey's mean relative abundance over the bait's runs, ``reproducibility`` is
    its normalized entropy across those runs, and ``specificity`` is this bait's fraction of the
    prey's total abundance in the study. Control runs are treated as one additional bait.
    """
    cells = _normalize_by_length(totals).filter("per_residue IS NOT NULL")
    return _compute_pair_features(cells, replicates).drop("has_length")


def _compute_pair_features(
    cells: DataFrame, replicates: MaterializedFrame
) -> DataFrame:
    run_totals = cells.groupBy(*RUN_KEY).agg(F.sum("per_residue").alias("run_total"))
    runs = measure(run_totals.join(replicates.side(), RUN_KEY))
    fraction = try_divide("per_residue", "run_total")
    entropy = log(F.sum(fraction)) - try_divide(
        F.sum(fraction * log(fraction)), F.sum(fraction)
    )
    normalized_entropy = greatest(
        lit(0.0), least(lit(1.0), try_divide(entropy, log("n_runs")))
    )
    pairs = materialize(
        cells.join(runs.side(), RUN_KEY)
        .groupBy(
            STUDY_ID, "bait", col("accession").alias("prey"), "n_runs", "has_length"
        )
        .agg(
            (F.sum(fraction) / col("n_runs")).alias("abundance"),
            when(count("*") > 1, normalized_entropy).otherwise(0.0).alias("evenness"),
        )
    )
    prey_totals = pairs.groupBy(STUDY_ID, "prey").agg(
        F.sum("abundance").alias("with_all_baits")
    )
    return join_summary(pairs, prey_totals, [STUDY_ID, "prey"]).selectExpr(
        *PAIR_KEY,
        "abundance",
        "if(n_runs > 1, evenness, NULL) AS reproducibility",
        "try_divide(abundance, with_all_baits) AS specificity",
        "has_length",
    )


def with_enrichment(features: DataFrame) -> DataFrame:
    """Return non-control pairs with ``enrichment``, defined as abundance / (abundance + background).

    The background is the prey's abundance in the study's controls or, if there are no controls, its
    mean abundance across the other baits. If the study has only one bait (``is_alone``), the
    background is the geometric mean abundance of that bait's preys. 0.5 means no enrichment.
    """
    features = materialize(features)
    is_control = col("bait") == CONTROL_BAIT
    controls = features.filter(is_control).selectExpr(
        STUDY_ID, "prey", "abundance AS in_controls"
    )
    study_stats = features.groupBy(STUDY_ID).agg(
        bool_or(is_control).alias("has_controls"),
        count_distinct("bait").alias("n_baits"),
        exp(avg(log("abundance"))).alias("typical"),
    )
    background_expr = """CASE
        WHEN has_controls THEN coalesce(in_controls, 0)
        WHEN n_baits = 1 THEN typical
        ELSE (try_divide(abundance, specificity) - abundance) / (n_baits - 1)
    END"""
    return (
        join_summary(features.filter(~is_control), study_stats, [STUDY_ID])
        .join(controls, [STUDY_ID, "prey"], "left")
        .selectExpr(
            *features.columns,
            f"try_divide(abundance, abundance + {background_expr}) AS enrichment",
            "n_baits = 1 AS is_alone",
        )
    )


def score_interactions(
    totals: DataFrame,
    replicates: MaterializedFrame,
    weights: ScoreWeights = RELATED_BAIT_WEIGHTS,
) -> DataFrame:
    """Score each detected non-control bait-prey pair from 0 to 1, like an external scoring tool.

    ``score`` is the weighted mean of the non-null features. Enrichment replaces specificity when
    the study has only one bait. ``thin_evidence`` lists any low-confidence flags that apply
    (``single_run``, ``no_comparison``, ``unknown_length``) and is empty otherwise.
    """
    imputed_per_residue = coalesce(
        "per_residue", col("mean_quantity") / DEFAULT_PROTEIN_LENGTH
    )
    cells = _normalize_by_length(totals).withColumn("per_residue", imputed_per_residue)
    feature_cols = {name: col(name) for name in weights._fields}
    feature_cols["specificity"] = expr("if(is_alone, enrichment, specificity)")
    terms = list(zip(weights, feature_cols.values()))
    weighted_sum = sum(weight * zeroifnull(value) for weight, value in terms)
    total_weight = sum(
        weight * value.isNotNull().cast("int") for weight, value in terms
    )
    low_confidence_flags = (
        when(col("reproducibility").isNull(), "single_run"),
        when(col("is_alone"), "no_comparison"),
        when(~col("has_length"), "unknown_length"),
    )
    return with_enrichment(_compute_pair_features(cells, replicates)).select(
        *PAIR_KEY,
        *weights._fields,
        least(zeroifnull(try_divide(weighted_sum, total_weight)), lit(1.0)).alias(
            "score"
        ),
        concat_ws(",", *low_confidence_flags).alias("thin_evidence"),
    )
