"""Analyses of shared peptides, which the conversion assigns in full to every matching protein."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    array_remove,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    transform,
    try_divide,
    when,
)

from baitwise.conventions import CELL_KEY, RUN_KEY, STUDY_ID
from baitwise.distributed.checkpoints import materialize, measure, stage
from baitwise.distributed.grouping import GroupsBySize, factorize_within_groups
from baitwise.distributed.joins import join_summary
from baitwise.functions.numbers import to_number
from baitwise.functions.text import is_present, split_tokens, strip
from baitwise.network.components import connected_components
from baitwise.operators.cleaning import is_aligned

# Maximum cells in a run for single-task apportioning. Affects performance only, not results.
CELLS_PER_TASK = 1 << 19


def _distinct_members() -> Column:
    return array_distinct(transform(split_tokens("accession"), strip))


def summarize_group_evidence(observations: DataFrame) -> DataFrame:
    """Summarize shared and unique peptide evidence for each protein in a study's matrix."""
    is_shared = col("group_size") > 1
    return (
        observations.dropna(subset=["run", "accession"])
        .groupBy(STUDY_ID, "accession")
        .agg(
            count("*").alias("n_observations"),
            count_if(is_shared).alias("n_shared"),
            count_distinct(when(~is_shared, col("peptide"))).alias("n_own_peptides"),
            F.sum("quantity").alias("whole_quantity"),
            F.sum(col("quantity") / col("group_size")).alias("split_quantity"),
        )
        .withColumn("group_only", col("n_shared") == col("n_observations"))
    )


def find_protein_families(report: DataFrame) -> DataFrame:
    """Assign each protein a ``family``: its connected component in the graph of shared groups.

    Each group adds edges only from its smallest member to the others, which yields the same
    components as adding an edge for every pair.
    """
    members = array_remove(_distinct_members(), "")
    edges = materialize(
        report.select("accession")
        .distinct()
        .filter(is_present("accession"))
        .select(members.alias("members"))
        .select(array_min("members").alias("protein_a"), "members")
        .select("protein_a", explode("members").alias("protein_b"))
        .distinct()
    )
    components = connected_components(edges.filter("protein_a != protein_b"))
    self_labels = edges.selectExpr("protein_b AS protein", "protein_b AS component")
    families = materialize(
        components.unionByName(self_labels)
        .groupBy(col("protein").alias("accession"))
        .agg(F.min("component").alias("family"))
    )
    sizes = families.groupBy("family").agg(count("*").alias("family_size"))
    return join_summary(families, sizes, ["family"]).select(
        "accession", "family", "family_size"
    )


def apportion_quantities(report: DataFrame, n_iterations: int = 10) -> DataFrame:
    """Split shared quantities among a group's proteins by expectation-maximization, per run.

    All proteins start with equal amounts. Each iteration splits every row's quantity in proportion
    to its members' amounts, then sets each amount to the total allocated to that protein. Runs are
    independent, so a single shuffle sends each to a task that performs all iterations locally. Only
    runs too large for one task are iterated as Spark jobs.
    """
    if n_iterations < 1:
        raise ValueError("n_iterations must be at least 1")
    cells = stage(
        report.filter(is_present("run") & is_present("accession") & is_aligned())
        .groupBy(*CELL_KEY)
        .agg(F.sum(greatest(to_number("quantity"), lit(0.0))).alias("quantity"))
        .filter("quantity > 0")
        .select(*RUN_KEY, _distinct_members().alias("members"), "quantity")
    )
    runs = GroupsBySize.of(cells, RUN_KEY, CELLS_PER_TASK)
    amounts = runs.solve_small(
        partial(_apportion_locally, n_iterations),
        "accession string, apportioned_quantity double, whole_quantity double",
    )
    if runs.large is None:
        return amounts
    return amounts.unionByName(_apportion_distributed(runs.large, n_iterations))


def _apportion_locally(n_iterations: int, cells: pa.Table, run: np.ndarray) -> pa.Table:
    """Apportion complete runs in memory, using flat arrays with one entry per (cell, member) pair."""
    members = pc.list_flatten(cells["members"])
    cell_idx = np.repeat(
        np.arange(len(cells)), pc.list_value_length(cells["members"]).to_numpy()
    )
    first_idx, protein_idx = factorize_within_groups(run[cell_idx], members)
    quantity = cells["quantity"].to_numpy()[cell_idx]
    is_shared = np.bincount(cell_idx)[cell_idx] > 1
    amounts = np.ones(len(first_idx))
    for _ in range(n_iterations):
        weight = amounts[protein_idx]
        total_weight = np.bincount(cell_idx, weight)[cell_idx]
        fraction = np.divide(
            weight,
            total_weight,
            out=1.0 - is_shared,
            where=is_shared & (total_weight != 0),
        )
        amounts = np.bincount(protein_idx, quantity * fraction)
    return (
        cells.select(RUN_KEY)
        .take(cell_idx[first_idx])
        .append_column("accession", members.take(first_idx))
        .append_column("apportioned_quantity", pa.array(amounts))
        .append_column("whole_quantity", pa.array(np.bincount(protein_idx, quantity)))
    )


def _apportion_distributed(cells: DataFrame, n_iterations: int) -> DataFrame:
    """Apportion runs of any size. Single-member groups keep their full quantity and skip iteration."""
    group_hash = expr("if(size(members) > 1, unhex(sha2(to_json(members), 256)), NULL)")
    memberships = materialize(
        cells.groupBy(*RUN_KEY, "members")
        .agg(F.sum("quantity").alias("quantity"))
        .withColumn("group", group_hash)
        .select(*RUN_KEY, "quantity", "group", explode("members").alias("accession"))
    )
    proteins = materialize(
        memberships.groupBy(*CELL_KEY).agg(
            F.sum("quantity").alias("whole_quantity"),
            expr("sum(if(group IS NULL, quantity, 0)) AS amount"),
            expr("count(group) > 0 AS shares"),
        )
    )
    shared = materialize(memberships.filter("group IS NOT NULL").hint("rebalance"))
    unshared_amounts = materialize(
        proteins.filter("shares").drop("shares").hint("rebalance")
    )

    # Window partitions are small: each is bounded by the accession list of one report cell.
    group_window = Window.partitionBy(STUDY_ID, "run", "group")
    allocation = col("quantity") * try_divide(
        "amount", F.sum("amount").over(group_window)
    )
    weighted = shared.withColumn("amount", lit(1.0))
    for _ in range(n_iterations):
        amounts = measure(
            weighted.select(*CELL_KEY, allocation.alias("amount"))
            .unionByName(unshared_amounts, allowMissingColumns=True)
            .groupBy(*CELL_KEY)
            .agg(
                F.sum("amount").alias("amount"),
                F.max("whole_quantity").alias("whole_quantity"),
            )
        )
        weighted = shared.join(amounts.side(*CELL_KEY, "amount"), CELL_KEY)
    ungrouped_proteins = proteins.filter("NOT shares").drop("shares")
    return amounts.rows.unionByName(ungrouped_proteins).withColumnRenamed(
        "amount", "apportioned_quantity"
    )
