"""Per-protein network metrics: PageRank, k-core number and distance to the nearest bait."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, least, lit, try_divide, when

from baitwise.distributed.checkpoints import MaterializedFrame, measure
from baitwise.distributed.iteration import UnionAccumulator, LoopCheckpointer
from baitwise.network.messages import MessagePasser


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Return each protein's PageRank as ``centrality``, with a relative error below ``tolerance``.

    The residual gives two error bounds: one relative to the teleport term, and one relative to the
    degree, which is tighter around large hubs. Iteration stops when either meets the tolerance.
    Chebyshev acceleration, valid because the graph is undirected, saves about two thirds of the
    iterations.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("damping must be from 0 to below 1, and tolerance positive")
    # Use the closed form of the Chebyshev weights so that every iteration runs the same code.
    decay = (damping / (1 + math.sqrt(1 - damping**2))) ** 2
    step = col("step")
    weight = (1 + decay) * (1 + F.pow(decay, step)) / (1 + F.pow(decay, step + 1))
    relaxation = when(step == 0, 1.0).otherwise(weight)
    accelerated_rank = relaxation * col("stepped") + (1 - relaxation) * col("before")
    # Ranks have a mean of 1 while iterating and are normalised to a sum of 1 at the end.
    next_rank = (1 - damping + damping * F.sum("share")).alias("stepped")
    passthrough_aggs = [
        F.max(name).alias(name) for name in ("degree", "guess", "before", "step")
    ]
    residual = expr("abs(stepped - before)")
    degree = col("degree")
    degree_bound = F.max(residual / degree) * F.max(
        try_divide(degree, F.abs("stepped"))
    )
    error_bound = least(F.max(residual), degree_bound) / (1 - damping)

    with MessagePasser(edges) as network:
        initial_state = network.degrees.rows.selectExpr(
            "*", "1D AS guess", "1D AS before", "0 AS step"
        )
        state, error = measure(initial_state), math.inf
        while error > tolerance / (1 + tolerance):
            contributions = network.send(state).selectExpr(
                "partner AS protein", "guess / degree AS share"
            )
            state = measure(
                state.rows.unionByName(contributions, allowMissingColumns=True)
                .groupBy("protein")
                .agg(*passthrough_aggs, next_rank)
                .withColumns(
                    {
                        "guess": accelerated_rank,
                        "before": col("guess"),
                        "step": step + 1,
                    }
                ),
                error=error_bound,
            )
            error = state.figures["error"] or 0.0
    centrality = try_divide("stepped", lit(state.n_rows))
    return state.rows.select("protein", "degree", centrality.alias("centrality"))


def core_numbers(edges: DataFrame) -> DataFrame:
    """Return each protein's ``core_number``: the largest k for which it belongs to the k-core.

    Each protein's upper bound starts at its degree and is lowered to the h-index of its neighbours'
    bounds (the largest k such that k neighbours have a bound of at least k) until no bound changes
    (Lü et al., Nature Communications 7, 2016). After the first iteration, only neighbours of
    proteins whose bound just changed are recomputed.
    """
    with MessagePasser(edges) as network:
        degrees = network.degrees.rows
        # Bounds only decrease, so a protein's current bound is the minimum recorded so far.
        initial_bounds = degrees.selectExpr("protein", "degree AS bound")
        bound_updates, active = (
            UnionAccumulator(initial_bounds.limit(0)),
            network.degrees,
        )
        checkpointer = LoopCheckpointer()
        while active.n_rows:
            active_arcs = network.send(active).select("protein", "partner")
            active_arcs = measure(
                active_arcs.union(active.rows.select("protein", "protein"))
            )
            tightened = checkpointer.next(
                _tighten_core_bounds(
                    active_arcs, initial_bounds.union(bound_updates.rows)
                )
            )
            bound_updates.add(tightened.rows)
            active = measure(
                network.send(tightened).selectExpr("partner AS protein").distinct()
            )
    final_bounds = bound_updates.rows.groupBy("protein").agg(
        F.min("bound").alias("bound")
    )
    return degrees.join(final_bounds, "protein", "left").selectExpr(
        "protein", "degree", "int(coalesce(bound, degree)) AS core_number"
    )


def _tighten_core_bounds(
    active_arcs: MaterializedFrame, bounds: DataFrame
) -> DataFrame:
    """Return the bounds that decrease, given each active protein's arcs plus a self-loop."""
    # Count neighbours per bound before the window. Distinct bounds sum to at most twice the number
    # of edges, so the window partition stays small even for a hub.
    descending_window = Window.partitionBy("protein").orderBy(desc("bound"))
    return (
        bounds.toDF("partner", "bound")
        .join(active_arcs.side(), "partner")
        .groupBy("protein", "partner")
        .agg(F.min("bound").alias("bound"))
        .groupBy("protein", "bound")
        .agg(
            expr("count_if(partner != protein) AS n"),
            expr("any(partner = protein) AS own"),
        )
        .withColumn("supported", least("bound", F.sum("n").over(descending_window)))
        .groupBy("protein")
        .agg(expr("max(supported) AS bound"), expr("max(if(own, bound, 0)) AS before"))
        .filter("bound < before")
        .drop("before")
    )


def nearest_source_distances(edges: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Return each protein's ``hops`` to the ``nearest`` of ``sources``, or null if unreachable.

    Uses multi-source breadth-first search. A frontier's neighbours can only be in the previous,
    current or next frontier, so no iteration needs to scan the full visited set.
    """
    with MessagePasser(edges) as network:
        proteins = network.degrees.rows.select("protein")
        source_nodes = proteins.filter(col("protein").isin(list(sources)))
        frontier = previous_frontier = measure(
            source_nodes.selectExpr("protein", "0 AS hops", "protein AS nearest")
        )
        visited = UnionAccumulator(frontier.rows)
        while frontier.n_rows:
            candidates = network.send(frontier).selectExpr(
                "partner", "hops + 1", "nearest"
            )
            recently_visited = frontier.rows.union(previous_frontier.rows).withColumn(
                "hops", lit(0)
            )
            previous_frontier = frontier
            frontier = measure(
                recently_visited.union(candidates)
                .groupBy("protein")
                .agg(expr("min(hops) AS hops"), expr("min(nearest) AS nearest"))
                .filter("hops > 0")
            )
            visited.add(frontier.rows)
    return proteins.join(visited.rows, "protein", "left")
