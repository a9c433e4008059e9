"""Modularity-based community detection, following the Louvain method (Blondel et al., 2008)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from baitwise.distributed.checkpoints import (
    MaterializedFrame,
    materialize,
    measure,
    stage,
)
from baitwise.distributed.iteration import LoopCheckpointer
from baitwise.distributed.joins import join_summary
from baitwise.network.components import compose_merges, name_groups, relabel_edges
from baitwise.network.edges import ENDPOINT_COLUMNS, to_directed_arcs

# Gains are in units of edge weight; anything below this is treated as rounding error.
MIN_GAIN = 1e-9


def find_modules(edges: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Assign each ``protein`` to a ``module``, labelled with its smallest protein name.

    Nodes move to the neighbouring group with the highest modularity gain until no move improves
    modularity. Groups are then aggregated into the nodes of a smaller graph, and the process
    repeats until no node moves. A higher ``resolution`` gives smaller modules.
    """
    graph = measure(edges.selectExpr(*ENDPOINT_COLUMNS, "1L AS weight"))
    # Null-model term: merging two groups costs this times the product of their strengths.
    penalty = resolution / max(2 * graph.n_rows, 1)
    current, merges = graph.rows, []
    while True:
        merges.append(assignments := run_local_moving(current, penalty))
        if not assignments.figures["n_moved"]:
            return name_groups(compose_merges(merges), "module")
        current = stage(
            relabel_edges(current, assignments)
            .groupBy(*ENDPOINT_COLUMNS)
            .agg(expr("sum(weight) AS weight"))
        )


def run_local_moving(graph: DataFrame, penalty: float) -> MaterializedFrame:
    """Assign each node of a weighted graph to a locally optimal ``group``.

    Nodes move in parallel, so their gains can cancel out. A sweep that fails to improve modularity
    is replaced by non-conflicting moves, so modularity always increases and the loop terminates.
    """
    arcs = to_directed_arcs(graph.filter("protein_a != protein_b"), "weight")
    nodes = (
        to_directed_arcs(graph, "weight")
        .groupBy("protein")
        .agg(expr("sum(weight) AS strength"))
    )
    checkpointer = LoopCheckpointer()
    state = _find_best_moves(
        arcs, nodes.withColumn("group", col("protein")), penalty, checkpointer
    )
    while state.figures["n_restless"]:
        next_state = _find_best_moves(
            arcs, _apply_bulk_moves(state, checkpointer.count), penalty, checkpointer
        )
        if (
            next_state.figures["quality"]
            <= state.figures["quality"] + MIN_GAIN * state.n_rows
        ):
            next_state = _find_best_moves(
                arcs,
                _apply_disjoint_moves(state, checkpointer.count),
                penalty,
                checkpointer,
            )
        state = next_state
    return state


def _find_best_moves(
    arcs: DataFrame, nodes: DataFrame, penalty: float, checkpointer: LoopCheckpointer
) -> MaterializedFrame:
    """Find each node's best ``target`` group and compute the current assignment's ``quality``."""
    volumes = nodes.groupBy("group").agg(expr("sum(strength) AS volume"))
    assignments = measure(join_summary(nodes, volumes, ["group"]))
    targets = assignments.side("protein", "group", "volume").toDF(
        "partner", "target", "size"
    )
    current_groups = assignments.rows.selectExpr("protein", "group", "volume", "0L")
    gain_sql = (
        f"weight - {penalty!r}D * strength * (size - if(target = group, strength, 0))"
    )
    stay_bonus_sql = f"if(target = group, {MIN_GAIN!r}D * strength, 0)"
    return checkpointer.next(
        arcs.join(targets, "partner")
        .select("protein", "target", "size", "weight")
        .union(current_groups)
        .groupBy("protein", "target", "size")
        .agg(expr("sum(weight) AS weight"))
        .join(assignments.side("protein", "group", "strength"), "protein")
        .groupBy("protein", "strength", "group")
        .agg(
            expr(
                f"max(struct({gain_sql} + {stay_bonus_sql}, target)).target AS target"
            ),
            expr(f"sum(if(target = group, {gain_sql}, 0)) AS own_pull"),
        ),
        quality=F.sum("own_pull"),
        n_restless=expr("count_if(target != group)"),
        n_moved=expr("count_if(group != protein)"),
    )


def _apply_bulk_moves(state: MaterializedFrame, seed: int) -> DataFrame:
    """Apply all moves except those into a group that has outgoing moves and a higher seeded hash."""
    source_groups = state.rows.filter("target != group").selectExpr(
        "group AS target", "true AS is_left"
    )
    is_deferred = f"is_left AND xxhash64({seed}, target) > xxhash64({seed}, group)"
    return join_summary(
        state.rows, source_groups.distinct(), ["target"], "left"
    ).selectExpr("protein", "strength", f"if({is_deferred}, group, target) AS group")


def _apply_disjoint_moves(state: MaterializedFrame, seed: int) -> DataFrame:
    """Apply only moves that rank first, by seeded hash, in both their source and target groups."""
    win_counts = (
        state.rows.filter("target != group")
        .selectExpr("protein", "explode(array(group, target)) AS touched")
        .groupBy("touched")
        .agg(
            expr(f"min(struct(xxhash64({seed}, protein), protein)).protein AS protein")
        )
        .groupBy("protein")
        .count()
    )
    return state.rows.join(win_counts, "protein", "left").selectExpr(
        "protein", "strength", "if(count = 2, target, group) AS group"
    )


def describe_modules(edges: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Return each protein's ``module``, ``degree`` and within-module degree (``n_inside``).

    ``n_proteins`` and ``n_edges`` are module totals, and ``modularity`` is the module's
    contribution to the overall modularity.
    """
    graph = measure(edges.select(*ENDPOINT_COLUMNS))
    modules = measure(find_modules(graph.rows, resolution))
    proteins = materialize(
        to_directed_arcs(graph.rows)
        .join(modules.side(), "protein")
        .join(modules.side().toDF("partner", "partner_module"), "partner")
        .groupBy("protein", "module")
        .agg(
            expr("count(*) AS degree"),
            expr("count_if(module = partner_module) AS n_inside"),
        )
    )
    n_arcs = max(2 * graph.n_rows, 1)
    summaries = proteins.groupBy("module").agg(
        expr("count(*) AS n_proteins"),
        expr("sum(n_inside) div 2 AS n_edges"),
        (F.sum("n_inside") / n_arcs - F.pow(F.sum("degree") / n_arcs, 2)).alias(
            "modularity"
        ),
    )
    return join_summary(proteins, summaries, ["module"]).select(
        "protein", "module", "degree", "n_inside", "n_proteins", "n_edges", "modularity"
    )
