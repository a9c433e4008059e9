"""Statistics over the replicate runs of each bait.

As in the matrix, a prey that is missing from a run has quantity 0. These implicit zeros are handled
analytically and never materialized as rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, log2, var_pop, when

from baitwise.conventions import (
    CONTROL_BAIT,
    PAIR_KEY,
    PULL_DOWN_KEY,
    RUN_KEY,
    STUDY_ID,
)
from baitwise.distributed.checkpoints import MaterializedFrame, materialize, measure
from baitwise.distributed.joins import join_summary, salted_join
from baitwise.distributed.statistics import with_q_values
from baitwise.functions.statistics import student_t_p_value, variance_with_zeros
from baitwise.operators.cells import filter_detected

# Minimum number of shared proteins for a meaningful correlation.
MIN_SHARED_PROTEINS = 3


def get_replicate_runs(labels: DataFrame) -> MaterializedFrame:
    """Return runs with a non-null ``bait``, adding the run count per study and bait as ``n_runs``."""
    runs = materialize(labels.dropna(subset=["bait"]).select(*RUN_KEY, "bait"))
    counts = runs.groupBy(*PULL_DOWN_KEY).agg(count("*").alias("n_runs"))
    return measure(join_summary(runs, counts, PULL_DOWN_KEY))


def _compute_moments(
    cells: DataFrame, replicates: MaterializedFrame, value: Column
) -> DataFrame:
    """Compute the ``mean`` and sample ``variance`` of ``value`` across runs, per bait and prey."""
    n_runs = col("n_runs")
    # Merging partial aggregates can produce a tiny nonzero variance for identical values.
    pop_variance = when(F.min(value) == F.max(value), 0.0).otherwise(var_pop(value))
    return (
        cells.join(replicates.side(), RUN_KEY)
        .groupBy(*PULL_DOWN_KEY, col("accession").alias("prey"), "n_runs")
        .agg(
            count_if(col("mean_quantity") > 0).alias("n_detected"),
            (F.sum(value) / n_runs).alias("mean"),
            variance_with_zeros(count("*"), avg(value), pop_variance, n_runs).alias(
                "variance"
            ),
        )
        .filter("n_detected > 0")
    )


def summarize_replicates(cells: DataFrame, replicates: MaterializedFrame) -> DataFrame:
    """Compute the detection count, mean quantity and standard deviation for each bait-prey pair."""
    return _compute_moments(cells, replicates, col("mean_quantity")).selectExpr(
        *PAIR_KEY,
        "n_runs",
        "n_detected",
        "mean AS mean_quantity",
        "sqrt(variance) AS sd_quantity",
    )


def compute_control_enrichment(
    cells: DataFrame, replicates: MaterializedFrame
) -> DataFrame:
    """Run Welch's t-test on each prey's log quantity in a bait's runs versus the study's controls.

    Both groups need at least two runs. ``q_value`` is the false discovery rate within each bait.
    """
    is_control = col("bait") == CONTROL_BAIT
    log_quantity = log2(1 + col("mean_quantity"))
    moments = materialize(
        _compute_moments(filter_detected(cells), replicates, log_quantity).filter(
            "n_runs > 1"
        )
    )
    control_counts = (
        replicates.rows.filter(is_control & (col("n_runs") > 1))
        .selectExpr(STUDY_ID, "n_runs AS n_controls")
        .distinct()
    )
    control_moments = moments.filter(is_control).selectExpr(
        STUDY_ID, "prey", "mean AS control_mean", "variance AS control_variance"
    )
    differences = (
        join_summary(moments.filter(~is_control), control_counts, [STUDY_ID])
        .join(control_moments, [STUDY_ID, "prey"], "left")
        .selectExpr(
            *PAIR_KEY,
            "n_runs",
            "n_controls",
            "mean - coalesce(control_mean, 0) AS log2_fold",
            "variance / n_runs AS error",
            "coalesce(control_variance, 0) / n_controls AS control_error",
        )
    )
    t_value = expr("try_divide(log2_fold, sqrt(error + control_error))")
    degrees_of_freedom = expr(
        """try_divide(pow(error + control_error, 2),
                      pow(error, 2) / (n_runs - 1) + pow(control_error, 2) / (n_controls - 1))"""
    )
    test_results = differences.select(
        *PAIR_KEY,
        "log2_fold",
        t_value.alias("t_value"),
        student_t_p_value(t_value, degrees_of_freedom).alias("p_value"),
    )
    return with_q_values(materialize(test_results), PULL_DOWN_KEY, "prey")


def compute_replicate_correlation(cells: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the shared protein count, Jaccard index and Pearson's r for each pair of replicates.

    The result has one row per pair, so the cost is quadratic in the number of runs per bait.
    Both self-joins are salted to spread that work across tasks.
    """
    runs = measure(labels.dropna(subset=["bait"]).select(*RUN_KEY, "bait"))
    log_quantities = materialize(
        filter_detected(cells)
        .join(runs.side(), RUN_KEY)
        .select(
            *PULL_DOWN_KEY, "run", "accession", log2("mean_quantity").alias("level")
        )
    )
    depths = materialize(
        runs.rows.unionByName(log_quantities, allowMissingColumns=True)
        .groupBy(*PULL_DOWN_KEY, "run")
        .agg(count("accession").alias("depth"))
    )

    def self_join_runs(
        df: DataFrame, join_keys: list[str], value_col: str
    ) -> DataFrame:
        left, right = (
            df.selectExpr(
                *join_keys, f"run AS run_{s}", f"{value_col} AS {value_col}_{s}"
            )
            for s in "ab"
        )
        return salted_join(left, right, join_keys).filter("run_a < run_b")

    run_pair_key = [STUDY_ID, "run_a", "run_b"]
    overlap_stats = (
        self_join_runs(log_quantities, [*PULL_DOWN_KEY, "accession"], "level")
        .groupBy(*run_pair_key)
        .agg(
            count("*").alias("n_shared"),
            expr(f"""if(count(*) >= {MIN_SHARED_PROTEINS}
                       AND min(level_a) < max(level_a) AND min(level_b) < max(level_b),
                       try_divide(covar_pop(level_a, level_b),
                                  stddev_pop(level_a) * stddev_pop(level_b)),
                       NULL) AS correlation"""),
        )
    )
    return (
        self_join_runs(depths, PULL_DOWN_KEY, "depth")
        .join(overlap_stats, run_pair_key, "left")
        .fillna({"n_shared": 0})
        .selectExpr(
            *run_pair_key,
            "bait",
            "n_shared",
            "try_divide(n_shared, depth_a + depth_b - n_shared) AS jaccard",
            "if(abs(correlation) > 1, sign(correlation), correlation) AS correlation",
        )
    )
