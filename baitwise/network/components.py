"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from baitwise.distributed.checkpoints import MaterializedFrame, materialize, measure
from baitwise.distributed.iteration import LoopCheckpointer
from baitwise.distributed.joins import join_summary
from baitwise.network.edges import (
    ENDPOINT_COLUMNS,
    to_directed_arcs,
    degrees,
    canonical_edge,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``protein`` to a ``component``, labelled with its smallest protein name."""
    return name_groups(contract(edges.select(*ENDPOINT_COLUMNS)), "component")


def contract(edges: DataFrame) -> DataFrame:
    """Map each node of a two-column edge list to a representative of its connected component.

    Each iteration merges every node into the lowest-ranked of itself and its neighbours. The first
    iteration ranks by name, which collapses every star centred on its smallest node. Later ones
    rank by hash, which shrinks the graph by a constant factor, so even long paths converge quickly.
    """
    checkpointer = LoopCheckpointer()
    remaining = measure(edges.toDF(*ENDPOINT_COLUMNS))
    merges: list[MaterializedFrame] = []
    while remaining.n_rows or not merges:
        rank_template = f"xxhash64('{checkpointer.count}', {{0}})" if merges else "0"
        node_rank, partner_rank = (
            f"struct({rank_template.format(endpoint)} AS draw, {endpoint} AS name)"
            for endpoint in ("protein", "partner")
        )
        merge = measure(
            to_directed_arcs(remaining.rows)
            .groupBy("protein")
            .agg(expr(f"min(least({node_rank}, {partner_rank})).name AS group"))
        )
        merges.append(merge)
        cross_group_edges = relabel_edges(remaining.rows, merge).filter(
            "protein_a != protein_b"
        )
        remaining = checkpointer.next(cross_group_edges.distinct())
    return compose_merges(merges)


def relabel_edges(edges: DataFrame, mapping: MaterializedFrame) -> DataFrame:
    """Replace both endpoints of each edge with their ``group`` in ``mapping``."""
    joined = edges
    for endpoint in ENDPOINT_COLUMNS:
        joined = joined.join(
            mapping.side("protein", "group").toDF(endpoint, f"{endpoint}_group"),
            endpoint,
        )
    extra_columns = edges.drop(*ENDPOINT_COLUMNS).columns
    return joined.select(
        *canonical_edge(*(f"{endpoint}_group" for endpoint in ENDPOINT_COLUMNS)),
        *extra_columns,
    )


def compose_merges(merges: list[MaterializedFrame]) -> DataFrame:
    """Return each protein's final ``group``, where each merge remaps the previous merge's groups.

    Merges are composed in reverse, smallest first, so the large initial one is joined only once.
    """
    composed = merges[-1].rows.select("protein", "group")
    for merge in reversed(merges[:-1]):
        composed = merge.rows.join(
            composed.toDF("group", "later"), "group", "left"
        ).select("protein", coalesce("later", "group").alias("group"))
    return materialize(composed)


def name_groups(assignments: DataFrame, output_column: str) -> DataFrame:
    """Label each ``group`` with its smallest protein name, stored in ``output_column``."""
    labels = assignments.groupBy("group").agg(F.min("protein").alias(output_column))
    return join_summary(assignments, labels, ["group"]).select("protein", output_column)


def describe_components(edges: DataFrame) -> DataFrame:
    """Return each protein's ``component`` and ``degree``, with component node and edge counts."""
    edges = materialize(edges.select(*ENDPOINT_COLUMNS))
    proteins = materialize(
        connected_components(edges).join(degrees(to_directed_arcs(edges)), "protein")
    )
    sizes = proteins.groupBy("component").agg(
        count("*").alias("n_proteins"), expr("sum(degree) div 2 AS n_edges")
    )
    return join_summary(proteins, sizes, ["component"]).select(
        "protein", "component", "n_proteins", "n_edges", "degree"
    )
