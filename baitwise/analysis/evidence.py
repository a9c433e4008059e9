"""Join and reconcile interaction scores with their underlying measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from baitwise.analysis.background import flag_contaminants
from baitwise.analysis.replicates import summarize_replicates
from baitwise.analysis.scores import with_gene
from baitwise.conventions import (
    CONTROL_BAIT,
    PAIR_KEY,
    PULL_DOWN_KEY,
    SCORE_THRESHOLD,
    STUDY_ID,
)
from baitwise.distributed.checkpoints import MaterializedFrame, materialize
from baitwise.distributed.joins import join_summary
from baitwise.operators.cells import cells_and_lengths
from baitwise.operators.hits import meets_threshold


def hit_evidence(
    members: DataFrame,
    totals: DataFrame,
    replicates: MaterializedFrame,
    proteins: DataFrame,
    contaminants: DataFrame,
) -> DataFrame:
    """Annotate each significant pair with gene, length, replicate statistics and control quantity.

    ``control_quantity`` is 0 if the prey is absent from the control runs, and null if the study has
    no control runs.
    """
    is_control = col("bait") == CONTROL_BAIT
    cells, lengths = cells_and_lengths(totals)
    summary = materialize(
        summarize_replicates(cells, replicates).drop("n_runs", "sd_quantity")
    )
    control_means = summary.filter(is_control).selectExpr(
        STUDY_ID, "prey", "mean_quantity AS control"
    )
    run_counts = replicates.rows.select(*PULL_DOWN_KEY, "n_runs").distinct()
    control_defaults = (
        replicates.rows.filter(is_control)
        .selectExpr(STUDY_ID, "0D AS no_signal")
        .distinct()
    )

    hits = members.dropna(subset=["prey"]).join(summary, PAIR_KEY, "left")
    hits = join_summary(hits, run_counts, PULL_DOWN_KEY, "left")
    hits = join_summary(hits, control_defaults, [STUDY_ID], "left")
    hits = join_summary(
        hits, lengths.withColumnRenamed("accession", "prey"), [STUDY_ID, "prey"], "left"
    )
    hits = hits.join(control_means, [STUDY_ID, "prey"], "left")
    hits = flag_contaminants(
        with_gene(hits, proteins), contaminants, "prey", "is_contaminant"
    )
    return hits.fillna(0, ["n_runs", "n_detected", "mean_quantity"]).selectExpr(
        *PAIR_KEY,
        "best_score",
        "gene",
        "length",
        "is_contaminant",
        "n_runs",
        "n_detected",
        "mean_quantity",
        "coalesce(control, no_signal) AS control_quantity",
    )


def reconcile_scores(
    scores: DataFrame, measured: DataFrame, threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Count each bait's preys that appear in both ``scores`` and ``measured``, or in only one.

    A hit that was scored but never measured suggests a mismatched matrix or score file.
    """
    scored_pairs = scores.dropna(subset=["prey"]).select(
        *PAIR_KEY, lit(True).alias("scored"), meets_threshold(threshold).alias("hit")
    )
    measured_pairs = measured.selectExpr(*PAIR_KEY, "false AS scored", "false AS hit")
    return (
        scored_pairs.unionByName(measured_pairs)
        .filter(col("bait") != CONTROL_BAIT)
        .groupBy(*PAIR_KEY)
        .agg(
            expr("bool_or(scored) AS scored"),
            expr("bool_or(NOT scored) AS measured"),
            expr("bool_or(hit) AS hit"),
        )
        .groupBy(*PULL_DOWN_KEY)
        .agg(
            expr("count_if(scored AND measured) AS n_both"),
            expr("count_if(NOT scored) AS n_only_measured"),
            expr("count_if(NOT measured) AS n_only_scored"),
            expr("count_if(hit AND NOT measured) AS n_unsupported_hits"),
        )
    )
