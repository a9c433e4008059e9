"""Per-study principal component analysis (PCA) of runs."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    pandas_udf,
    posexplode,
)

from baitwise.conventions import PROTEIN_KEY, RUN_KEY, STUDY_ID
from baitwise.distributed.checkpoints import materialize, measure, stage
from baitwise.distributed.grouping import (
    GroupsBySize,
    factorize_within_groups,
    is_group_start,
)
from baitwise.distributed.iteration import UnionAccumulator, LoopCheckpointer
from baitwise.distributed.joins import join_summary
from baitwise.functions.statistics import variance_with_zeros
from baitwise.models import eigen
from baitwise.session import add_package_to_worker_path

STEP_SCHEMA = "mix array<array<double>>, variances array<double>, is_done boolean"
AXES = ("pc1", "pc2")
RESULT_COLUMNS = (*AXES, "share1", "share12")

MIN_RUNS = 3

# Track more eigenvectors than are reported, so a close third eigenvalue does not slow convergence.
BLOCK_SIZE = 4

# Maximum cells in a study solved by a single task. Affects performance only, never the result.
CELLS_PER_TASK = 4 << 20


def run_principal_components(cells: DataFrame) -> DataFrame:
    """Return each run's ``pc1`` and ``pc2`` scores and its study's explained variance ratios.

    Each run is a vector of log2(1 + quantity), centred per protein. Small studies are shuffled once
    and solved in memory within a task. Larger ones stay sparse and distributed, and are iterated
    together until each converges. Signs are chosen so that the run with the largest absolute score
    on each component is positive, with ties broken by run name.
    """
    add_package_to_worker_path(cells.sparkSession)
    level = expr("log2(1 + greatest(mean_quantity, 0)) AS level")
    levels = stage(cells.select(*RUN_KEY, "accession", level).dropna())
    studies = GroupsBySize.of(levels, [STUDY_ID], CELLS_PER_TASK)
    schema = ", ".join(["run string", *(f"{name} double" for name in RESULT_COLUMNS)])
    scores = studies.solve_small(_project_in_memory, schema, order=["run", "accession"])
    if studies.large is not None:
        run_counts = studies.large.groupBy(STUDY_ID).agg(
            count_distinct("run").alias("n_runs")
        )
        large = join_summary(
            studies.large, run_counts.where(col("n_runs") >= MIN_RUNS), [STUDY_ID]
        )
        scores = scores.unionByName(_project_distributed(stage(large)))
    scores = materialize(scores)
    flip_template = "min(struct(-round(abs({0}), 4), run, {0})).{0} < 0 AS flip_{0}"
    signs = scores.groupBy(STUDY_ID).agg(
        *(expr(flip_template.format(axis)) for axis in AXES)
    )
    return join_summary(scores, signs, [STUDY_ID]).selectExpr(
        *RUN_KEY,
        *(f"if(flip_{axis}, -{axis}, {axis}) AS {axis}" for axis in AXES),
        "share1",
        "share12",
    )


def _project_in_memory(cells: pa.Table, study: np.ndarray) -> pa.Table:
    """Compute ``RESULT_COLUMNS`` per run. ``cells`` must hold complete studies, sorted by run."""
    is_run_start = is_group_start(cells, RUN_KEY)
    run, (_, protein) = is_run_start.cumsum() - 1, factorize_within_groups(
        study, cells["accession"]
    )
    level = cells["level"].to_numpy()
    n_runs = np.bincount(study[is_run_start])
    results = np.zeros((len(RESULT_COLUMNS), n_runs.sum()))
    for start, stop in pairwise([0, *np.bincount(study).cumsum()]):
        if n_runs[study[start]] >= MIN_RUNS:
            rows = run[start:stop]
            columns = protein[start:stop]
            scores, variance_ratios = eigen.leading_axes(
                rows - rows[0], columns - columns.min(), level[start:stop], BLOCK_SIZE
            )
            study_runs = slice(rows[0], rows[-1] + 1)
            results[:2, study_runs], results[2:, study_runs] = (
                scores,
                variance_ratios[:, None],
            )
    runs = cells.select(RUN_KEY).filter(is_run_start)
    projected = pa.table([*runs.columns, *results], [*RUN_KEY, *RESULT_COLUMNS])
    return projected.filter(np.repeat(n_runs >= MIN_RUNS, n_runs))


def _project_distributed(levels: DataFrame) -> DataFrame:
    n_runs = col("n_runs")
    observed_variance = expr("if(min(level) = max(level), 0, var_pop(level))")
    variance = variance_with_zeros(count("*"), avg("level"), observed_variance, n_runs)
    totals = measure(
        levels.groupBy(*PROTEIN_KEY, "n_runs")
        .agg((variance * (n_runs - 1)).alias("squares"))
        .groupBy(STUDY_ID)
        .agg(F.sum("squares").alias("total"))
        .where("total > 0")
    )
    runs = materialize(levels.select(*RUN_KEY).distinct())
    eigenvectors = _compute_eigenvectors(
        levels, runs.join(totals.side(STUDY_ID), STUDY_ID)
    )
    scores = eigenvectors.join(totals.side(), STUDY_ID).selectExpr(
        *RUN_KEY,
        "vectors[0] * sqrt(variances[0]) AS pc1",
        "vectors[1] * sqrt(variances[1]) AS pc2",
        "least(variances[0] / total, 1) AS share1",
        "least((variances[0] + variances[1]) / total, 1) AS share12",
    )
    return materialize(runs.join(scores, RUN_KEY, "left").fillna(0.0))


def _array_per_axis(sql_template: str) -> Column:
    return expr(
        f"array({', '.join(sql_template.format(axis=axis) for axis in range(BLOCK_SIZE))})"
    )


def _multiply_by_covariance(levels: DataFrame, state: DataFrame) -> DataFrame:
    """Multiply each study's residuals by its run-by-run covariance without forming the matrix."""
    residuals = state.select(
        *RUN_KEY, F.slice("vectors", 2 * BLOCK_SIZE + 1, BLOCK_SIZE).alias("x")
    )
    means = measure(
        residuals.groupBy(STUDY_ID).agg(_array_per_axis("avg(x[{axis}])").alias("mean"))
    )
    product = residuals.join(means.side(), STUDY_ID).select(
        *RUN_KEY, _array_per_axis("x[{axis}] - mean[{axis}]").alias("x")
    )
    for join_key, group_key in ((RUN_KEY, PROTEIN_KEY), (PROTEIN_KEY, RUN_KEY)):
        terms = levels.join(measure(product).side(), join_key)
        product = terms.groupBy(*group_key).agg(
            _array_per_axis("sum(level * x[{axis}])").alias("x")
        )
    return product


def _compute_eigenvectors(levels: DataFrame, runs: DataFrame) -> DataFrame:
    """Return a ``vectors`` array per run, starting with its entries in the top two eigenvectors.

    Spark computes the matrix products over all cells and the inner products over all runs. That
    leaves a fixed-size problem per study for ``eigen.ritz_step``, which documents the vector order.
    """

    def zeros(n_blocks: int) -> Column:
        return array_repeat(lit(0.0), n_blocks * BLOCK_SIZE)

    initial_vectors = _array_per_axis("xxhash64(run, {axis}) / 1e19D")
    outer_product = expr(
        "flatten(transform(vectors, a -> transform(vectors, b -> a * b)))"
    )
    linear_combinations = expr(
        """transform(mix, weights ->
               aggregate(zip_with(vectors, weights, (a, b) -> a * b), 0D, (a, b) -> a + b))"""
    )
    ritz_step_udf = pandas_udf(eigen.ritz_steps, STEP_SCHEMA)
    is_done = col("is_done")

    checkpointer = LoopCheckpointer()
    state = runs.withColumn("vectors", concat(zeros(2), initial_vectors, zeros(2)))
    converged = UnionAccumulator(state.withColumn("variances", zeros(1)).limit(0))
    while True:
        extended = checkpointer.next(
            state.join(_multiply_by_covariance(levels, state), RUN_KEY, "left").select(
                *RUN_KEY,
                concat("vectors", coalesce("x", zeros(1)), lit([1.0])).alias("vectors"),
            )
        ).rows
        ritz_results = measure(
            extended.select(STUDY_ID, posexplode(outer_product))
            .groupBy(STUDY_ID, "pos")
            .agg(F.sum("col").alias("product"))
            .groupBy(STUDY_ID)
            .agg(
                expr(
                    "sort_array(collect_list(struct(pos, product))).product AS products"
                )
            )
            .select(STUDY_ID, ritz_step_udf("products", lit(BLOCK_SIZE)).alias("step"))
            .select(STUDY_ID, "step.*"),
            n_done=count_if(is_done),
        )
        updated = (
            extended.join(ritz_results.side(), STUDY_ID)
            .withColumn("vectors", linear_combinations)
            .drop("mix")
        )
        updated = materialize(updated)
        if ritz_results.figures["n_done"]:
            converged.add(updated.where(is_done).drop("is_done"))
        if ritz_results.figures["n_done"] == ritz_results.n_rows:
            return converged.rows
        if ritz_results.figures["n_done"]:
            levels = stage(
                levels.join(ritz_results.side().where(~is_done), STUDY_ID, "left_semi")
            )
        state = updated.where(~is_done).select(*RUN_KEY, "vectors")
