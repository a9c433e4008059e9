"""Predict each run's bait from its detected proteins.

Three kinds of evidence cast weighted votes for a study's baits. All counts are leave-one-out: they
exclude the run being classified, so a mislabelled run cannot reinforce its own label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from baitwise.conventions import (
    CONTROL_BAIT,
    PROTEIN_KEY,
    PULL_DOWN_KEY,
    RUN_KEY,
    STUDY_ID,
)
from baitwise.distributed.checkpoints import MaterializedFrame, materialize, measure
from baitwise.distributed.joins import join_summary
from baitwise.distributed.ordering import top_n_per_group
from baitwise.operators.cells import filter_detected

# A run defaults to control unless a bait exceeds this fold change over the run's average protein.
CONTROL_VOTES = 8.0

# A protein is a marker of a bait if at least this fraction of the runs detecting it have that bait.
MARKER_SHARE = 0.25
MARKER_VOTES = 0.5

# Leave-one-out correction: 1 if the run being classified is included in the bait's counts, else 0.
IS_OWN_BAIT_SQL = "int(sheet_bait <=> bait)"


def suggest_run_baits(cells: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each run's ``suggested_bait`` and ``confidence`` alongside its ``sheet_bait``."""
    runs = measure(labels.selectExpr(*RUN_KEY, "bait AS sheet_bait"))
    baits = measure(
        runs.rows.dropna(subset=["sheet_bait"])
        .groupBy(STUDY_ID, col("sheet_bait").alias("bait"))
        .agg(count("*").alias("n_runs"))
    )
    detections = materialize(
        filter_detected(cells)
        .join(runs.side(), RUN_KEY)
        .selectExpr(*RUN_KEY, "sheet_bait", "accession", "log2(mean_quantity) AS level")
    )
    predictions = (
        _bait_protein_votes(detections, baits)
        .union(_marker_votes(detections, baits))
        .union(_default_votes(runs.rows, baits))
        .groupBy(*RUN_KEY, "bait")
        # Round so that ties do not depend on floating-point summation order.
        .agg(expr("bround(sum(votes), 6) AS votes"))
        .groupBy(*RUN_KEY)
        .agg(
            expr("min(struct(-votes, bait)).bait AS suggested_bait"),
            expr("max(votes) / (sum(votes) + 1) AS confidence"),
        )
    )
    return runs.rows.join(predictions, RUN_KEY, "left")


def _compute_votes(evidence: DataFrame, votes_sql: str) -> DataFrame:
    eligible = evidence.filter(f"n_runs > {IS_OWN_BAIT_SQL}")
    return eligible.selectExpr(*RUN_KEY, "bait", f"double({votes_sql}) AS votes")


def _bait_protein_votes(detections: DataFrame, baits: MaterializedFrame) -> DataFrame:
    """Score baits by fold change over the run average, as a bait is usually the most abundant."""
    run_means = detections.groupBy(*RUN_KEY).agg(avg("level").alias("typical"))
    detected_baits = detections.withColumnRenamed("accession", "bait").join(
        baits.side(), PULL_DOWN_KEY
    )
    return _compute_votes(
        join_summary(detected_baits, run_means, RUN_KEY),
        "pow(2, least(level - typical, 30))",
    )


def _marker_votes(detections: DataFrame, baits: MaterializedFrame) -> DataFrame:
    """Score baits by their detected markers, weighted by each marker's precision and recall."""
    counts_by_bait = materialize(
        detections.dropna(subset=["sheet_bait"])
        .groupBy(*PROTEIN_KEY, col("sheet_bait").alias("bait"))
        .agg(count("*").alias("n_showing"))
    )
    total_counts = counts_by_bait.groupBy(*PROTEIN_KEY).agg(
        F.sum("n_showing").alias("n_any")
    )
    markers = measure(
        join_summary(counts_by_bait, total_counts, PROTEIN_KEY)
        .filter(f"n_showing >= {MARKER_SHARE} * (n_any - 1)")
        .join(baits.side(), PULL_DOWN_KEY)
    )
    precision_sql = f"try_divide(n_showing - {IS_OWN_BAIT_SQL}, n_any - int(sheet_bait IS NOT NULL))"
    recall_sql = f"(n_showing - {IS_OWN_BAIT_SQL}) / (n_runs - {IS_OWN_BAIT_SQL} + 1)"
    detected_markers = detections.join(markers.side(), PROTEIN_KEY).filter(
        f"{precision_sql} >= {MARKER_SHARE}"
    )
    return _compute_votes(
        detected_markers, f"{MARKER_VOTES} * {precision_sql} * {recall_sql}"
    )


def _default_votes(runs: DataFrame, baits: MaterializedFrame) -> DataFrame:
    """Give the control prior votes. Keep two baits so leave-one-out leaves each run a candidate."""
    is_control = f"bait = '{CONTROL_BAIT}'"
    defaults = top_n_per_group(
        baits.rows, [STUDY_ID], [expr(is_control).desc(), "bait"], 2, "place"
    )
    return _compute_votes(
        join_summary(runs, defaults, [STUDY_ID]),
        f"if({is_control}, {CONTROL_VOTES}, 0)",
    )
