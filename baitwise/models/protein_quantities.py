"""Estimate protein quantities, correcting for differences in peptide response.

A plain mean is biased by which peptides a run happens to measure. Instead, each log quantity is
modelled as a run level plus a peptide offset and fitted by least squares. Runs are comparable only
when connected by shared peptides, so each connected component (*block*) of a protein's runs is
fitted separately.

Proteins are independent, so they are shuffled once and each is fitted in memory within a task.
Proteins too large for one task go through the same algorithm as distributed Spark jobs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    log2,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from baitwise.conventions import PROTEIN_KEY
from baitwise.distributed.checkpoints import materialize, measure, stage
from baitwise.distributed.grouping import (
    GroupsBySize,
    factorize_within_groups,
    is_group_start,
)
from baitwise.distributed.iteration import UnionAccumulator, LoopCheckpointer
from baitwise.distributed.joins import join_summary
from baitwise.network.components import contract

BLOCK_KEY = [*PROTEIN_KEY, "block"]
LEVEL_KEY = [*BLOCK_KEY, "run"]
OFFSET_KEY = [*BLOCK_KEY, "peptide"]

# A block has converged when its mean squared residual per value is near rounding error.
TOLERANCE = 1e-22

# Maximum observations of a protein fitted by one task. Affects performance only, never the result.
OBSERVATIONS_PER_TASK = 1 << 20

FITTED_SCHEMA = "run string, block string, n_peptides bigint, fitted_quantity double"


def fit_protein_quantities(observations: DataFrame) -> DataFrame:
    """Return ``block``, ``n_peptides`` and ``fitted_quantity`` for each protein and run.

    Only positive quantities with a non-null run, accession and peptide are used. Each block is
    labelled with its smallest run name, and its peptide offsets sum to 0.
    """
    positive = observations.filter("quantity > 0").select(
        *PROTEIN_KEY, "run", "peptide", "quantity"
    )
    proteins = GroupsBySize.of(positive.dropna(), PROTEIN_KEY, OBSERVATIONS_PER_TASK)
    fitted = proteins.solve_small(_fit_in_memory, FITTED_SCHEMA, order=["run"])
    return (
        fitted
        if proteins.large is None
        else fitted.union(_fit_distributed(proteins.large))
    )


def _fit_in_memory(rows: pa.Table, protein: np.ndarray) -> pa.Table:
    """Fit complete proteins in memory. Each protein's runs are indexed in name order."""
    is_run_start = is_group_start(rows, [*PROTEIN_KEY, "run"])
    run = is_run_start.cumsum() - 1
    first_rows, pair_codes = factorize_within_groups(run, rows["peptide"])
    mean = np.bincount(pair_codes, rows["quantity"].to_numpy()) / np.bincount(
        pair_codes
    )
    log_quantity = np.log(mean) / np.log(2)
    run = run[first_rows]
    peptide = factorize_within_groups(protein, rows["peptide"])[1][first_rows]
    block = _label_run_components(run, peptide)
    level = _solve_levels_in_memory(run, peptide, block, log_quantity)

    offset = np.bincount(peptide, log_quantity - level[run]) / np.bincount(peptide)
    offset_block = np.zeros(len(offset), int)
    offset_block[peptide] = block[run]
    shift = np.bincount(offset_block, offset)[block] / np.bincount(offset_block)[block]
    runs = rows.select([*PROTEIN_KEY, "run"]).filter(is_run_start)
    return (
        runs.append_column("block", runs["run"].take(block))
        .append_column("n_peptides", pa.array(np.bincount(run)))
        .append_column("fitted_quantity", pa.array(2 ** (level + shift)))
    )


def _label_run_components(run: np.ndarray, peptide: np.ndarray) -> np.ndarray:
    """Label each run with the smallest run index in its block, using vectorised union-find."""
    root = np.arange(run.max() + 1)
    first_run = np.full(peptide.max() + 1, len(root))
    np.minimum.at(first_run, peptide, run)
    edges = np.stack([first_run[peptide], run])
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        edges = root[edges]
    return root


def _solve_levels_in_memory(
    run: np.ndarray, peptide: np.ndarray, block: np.ndarray, log_quantity: np.ndarray
) -> np.ndarray:
    """Solve for run levels like ``_solve_levels``, but in memory. ``block`` is indexed by run."""
    n_peptides = np.bincount(run)
    n_runs = np.bincount(peptide)

    def sum_peptide_residuals(values: np.ndarray) -> np.ndarray:
        return np.bincount(
            run, values - (np.bincount(peptide, values) / n_runs)[peptide]
        )

    def sum_by_block(terms: np.ndarray) -> np.ndarray:
        return np.bincount(block, terms)[block]

    def divide_where_active(dividend: np.ndarray, divisor: np.ndarray) -> np.ndarray:
        return np.divide(dividend, divisor, out=np.zeros(len(block)), where=is_active)

    level = np.zeros(len(block))
    residual = sum_peptide_residuals(log_quantity)
    direction = residual / n_peptides
    error = sum_by_block(residual * direction)
    threshold = TOLERANCE * sum_by_block(n_peptides)
    while (is_active := error > threshold).any():
        matvec = sum_peptide_residuals(direction[run])
        step_size = divide_where_active(error, sum_by_block(direction * matvec))
        level += step_size * direction
        residual -= step_size * matvec
        previous_error = error
        error = sum_by_block(residual * residual / n_peptides)
        direction = (
            residual / n_peptides
            + divide_where_active(error, previous_error) * direction
        )
    return level


def _fit_distributed(observations: DataFrame) -> DataFrame:
    """Fit proteins of any size, distributing each across many tasks."""
    log_quantity = log2(avg("quantity")).alias("value")
    values = materialize(
        observations.groupBy(*PROTEIN_KEY, "run", "peptide").agg(log_quantity)
    )
    values = stage(_assign_blocks(values))
    levels = measure(_solve_levels(values))
    shifts = (
        values.join(levels.side(), LEVEL_KEY)
        .groupBy(*OFFSET_KEY)
        .agg(expr("avg(value - level) AS offset"))
        .groupBy(*BLOCK_KEY)
        .agg(avg("offset").alias("shift"))
    )
    return join_summary(levels.rows, shifts, BLOCK_KEY).selectExpr(
        *PROTEIN_KEY,
        "run",
        "block",
        "n_peptides",
        "pow(2, level + shift) AS fitted_quantity",
    )


def _assign_blocks(values: DataFrame) -> DataFrame:
    """Add ``block``: the connected component after linking runs to each peptide's smallest run."""
    first_runs = values.groupBy(*PROTEIN_KEY, "peptide").agg(
        F.min("run").alias("first")
    )
    endpoints = (
        struct(*PROTEIN_KEY, col(name).alias("run")).alias(name)
        for name in ("first", "run")
    )
    edges = (
        join_summary(values, first_runs, [*PROTEIN_KEY, "peptide"])
        .filter("first != run")
        .select(*endpoints)
    )
    components = contract(edges.distinct()).select(
        "protein.*", col("group.run").alias("group")
    )
    labels = components.groupBy(*PROTEIN_KEY, "group").agg(F.min("run").alias("block"))
    blocks = join_summary(components, labels, [*PROTEIN_KEY, "group"]).drop("group")
    return values.join(blocks, [*PROTEIN_KEY, "run"], "left").withColumn(
        "block", coalesce("block", "run")
    )


def _sum_peptide_residuals(values: DataFrame, name: str) -> DataFrame:
    """Sum each run's deviations from the peptide means into the column ``name``."""
    means = values.groupBy(*OFFSET_KEY).agg(avg("value").alias("mean"))
    return (
        join_summary(values, means, OFFSET_KEY)
        .groupBy(*LEVEL_KEY)
        .agg(expr(f"sum(value - mean) AS {name}"), count("*").alias("n_peptides"))
    )


def _solve_levels(values: DataFrame) -> DataFrame:
    """Solve each run's ``level``, up to a constant per block, by preconditioned conjugate gradients.

    The peptide offsets are eliminated, and all blocks iterate together until each converges. The
    Chronopoulos and Gear (1989) recurrence needs only one aggregation per block and iteration.
    Whenever half of the staged values have converged, the rest are staged again, so the cost of an
    iteration scales with the unconverged data.
    """
    checkpointer = LoopCheckpointer()
    initial_columns = dict.fromkeys(
        ["level", "direction", "image", "error", "stride"], lit(0.0)
    )
    state = checkpointer.next(
        _sum_peptide_residuals(values, "residual").withColumns(initial_columns)
    ).side()
    converged = UnionAccumulator(state.limit(0))
    is_active = col("new_error") > TOLERANCE * col("n_values")
    observed_keys = values.drop("value")
    n_staged = n_active = observed_keys.count()
    while n_active:
        if 2 * n_active <= n_staged:
            observed_keys = stage(observed_keys.join(state, LEVEL_KEY, "left_semi"))
            n_staged = n_active
        preconditioned = state.selectExpr(*LEVEL_KEY, "residual / n_peptides AS value")
        products = _sum_peptide_residuals(
            observed_keys.join(preconditioned, LEVEL_KEY), "effect"
        )
        joined = materialize(products.join(state.drop("n_peptides"), LEVEL_KEY))
        block_sums = joined.groupBy(*BLOCK_KEY).agg(
            expr("sum(residual * residual / n_peptides) AS new_error"),
            expr("sum(effect * residual / n_peptides) AS curvature"),
            expr("sum(n_peptides) AS n_values"),
        )
        beta = zeroifnull(try_divide("new_error", "error"))
        correction = zeroifnull(try_divide(beta * col("new_error"), "stride"))
        step_size = when(
            is_active, col("new_error") / (col("curvature") - correction)
        ).otherwise(0.0)
        direction = expr("residual / n_peptides") + beta * col("direction")
        matvec = col("effect") + beta * col("image")
        updates = {
            "level": col("level") + step_size * direction,
            "residual": col("residual") - step_size * matvec,
            "direction": direction,
            "image": matvec,
            "error": col("new_error"),
            "stride": step_size,
            "is_open": is_active,
        }
        updated = (
            join_summary(joined, block_sums, BLOCK_KEY)
            .withColumns(updates)
            .select(*state.columns, "is_open")
        )
        updated = checkpointer.next(
            updated, n_open=expr("sum(if(is_open, n_peptides, 0))")
        )
        converged.add(updated.rows.filter("NOT is_open").drop("is_open"))
        state = updated.side().filter("is_open").drop("is_open")
        n_active = updated.figures["n_open"]
    return converged.rows.select(*LEVEL_KEY, "n_peptides", "level")
