"""Triangle enumeration, clustering coefficients and k-truss detection of dense complexes."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr

from baitwise.distributed.checkpoints import materialize, measure
from baitwise.distributed.iteration import UnionAccumulator, LoopCheckpointer
from baitwise.network.components import describe_components
from baitwise.network.edges import ENDPOINT_COLUMNS, to_directed_arcs, degrees

VERTEX_COLUMNS = ("first", "second", "third")


def find_triangles(edges: DataFrame) -> DataFrame:
    """Return each triangle once, with its vertices sorted by name. Scans ``edges`` several times.

    Each edge is oriented towards its higher-degree endpoint. This caps out-degree at the square
    root of twice the edge count, even for hubs, so adjacency lists are small enough to intersect.
    """
    node_degrees = measure(degrees(to_directed_arcs(edges)))
    for endpoint in ENDPOINT_COLUMNS:
        edges = edges.join(
            node_degrees.side().toDF(endpoint, f"{endpoint}_degree"), endpoint
        )
    is_forward = "protein_a_degree <= protein_b_degree"
    adjacency_lists = measure(
        edges.groupBy(expr(f"if({is_forward}, protein_a, protein_b) AS low")).agg(
            expr(f"collect_list(if({is_forward}, protein_b, protein_a)) AS above")
        )
    )
    return (
        adjacency_lists.rows.filter("size(above) > 1")
        .withColumn("middle", explode("above"))
        .join(adjacency_lists.side().toDF("middle", "above_middle"), "middle")
        .selectExpr(
            "low", "middle", "explode(array_intersect(above, above_middle)) AS high"
        )
        .selectExpr("array_sort(array(low, middle, high)) AS corners")
        .selectExpr(
            *(
                f"corners[{index}] AS {name}"
                for index, name in enumerate(VERTEX_COLUMNS)
            )
        )
    )


def clustering(edges: DataFrame) -> DataFrame:
    """Return each protein's triangle count and local clustering coefficient."""
    edges = materialize(edges.select(*ENDPOINT_COLUMNS))
    triangle_counts = (
        find_triangles(edges)
        .select(explode(array(*VERTEX_COLUMNS)).alias("protein"))
        .groupBy("protein")
        .agg(count("*").alias("n_triangles"))
    )
    return (
        degrees(to_directed_arcs(edges))
        .join(triangle_counts, "protein", "left")
        .fillna({"n_triangles": 0})
        .withColumn(
            "clustering", expr("try_divide(n_triangles, degree / 2 * (degree - 1))")
        )
    )


def find_truss(edges: DataFrame, support: int) -> DataFrame:
    """Return the maximal subgraph in which every edge is in at least ``support`` triangles.

    Triangles are enumerated and counted once. Each iteration then peels the edges that just fell
    below ``support``, removes their triangles, and decrements only the affected edges' counts.
    """
    if support < 1:
        raise ValueError("support must be positive")
    vertex_pairs = ", ".join(map(", ".join, combinations(VERTEX_COLUMNS, 2)))
    edges_sql = f"stack(3, {vertex_pairs}) AS ({', '.join(ENDPOINT_COLUMNS)})"
    triangles = materialize(
        find_triangles(materialize(edges.select(*ENDPOINT_COLUMNS)))
    )
    initial_counts = materialize(
        triangles.selectExpr(edges_sql).groupBy(*ENDPOINT_COLUMNS).count()
    )
    removed = UnionAccumulator(triangles.limit(0))
    checkpointer = LoopCheckpointer()

    def compute_support(edge_subset: DataFrame | None = None) -> DataFrame:
        entries = initial_counts.union(removed.rows.selectExpr(edges_sql, "-1L"))
        entries = (
            entries
            if edge_subset is None
            else entries.join(edge_subset, list(ENDPOINT_COLUMNS))
        )
        return entries.groupBy(*entries.drop("count").columns).agg(
            F.sum("count").alias("count")
        )

    edges_to_peel = measure(
        initial_counts.filter(col("count") < support).select(*ENDPOINT_COLUMNS)
    )
    while edges_to_peel.n_rows:
        affected = triangles.selectExpr("*", edges_sql).join(
            edges_to_peel.side(), list(ENDPOINT_COLUMNS)
        )
        affected = measure(affected.select(*VERTEX_COLUMNS).distinct())
        newly_removed = checkpointer.next(
            affected.rows.subtract(
                removed.rows.join(affected.side(), list(VERTEX_COLUMNS))
            )
        ).rows
        decrements = measure(
            newly_removed.selectExpr(edges_sql)
            .groupBy(*ENDPOINT_COLUMNS)
            .agg(count("*").alias("lost"))
        )
        drops_below_support = f"count >= {support:d} AND count - lost < {support:d}"
        edges_to_peel = measure(
            compute_support(decrements.side())
            .filter(drops_below_support)
            .select(*ENDPOINT_COLUMNS)
        )
        removed.add(newly_removed)
    return compute_support().filter(col("count") >= support).select(*ENDPOINT_COLUMNS)


def dense_complexes(edges: DataFrame, support: int = 2) -> DataFrame:
    """Return the truss components, where every edge has at least ``support`` common neighbours."""
    return describe_components(find_truss(edges, support)).withColumnsRenamed(
        {"component": "complex_id", "degree": "n_partners"}
    )
