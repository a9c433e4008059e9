"""The interaction network pooled from the hits of all studies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from baitwise.conventions import STANDARD_BAITS
from baitwise.distributed.folders import resolve_output_folder
from baitwise.network import centrality, communities, components, edges, triangles
from baitwise.operators.hits import filter_significant
from baitwise.sources.tables import read_table, write_table


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return edges.interaction_network(
        filter_significant(read_table(spark, data_dir, "bait_scores"))
    )


def interaction_network(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the undirected edge list, flagging edges observed in both directions."""
    return write_table(
        _edges(spark, data_dir), f"{resolve_output_folder(spark, output)}/edges"
    )


def network_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles per protein, i.e. pairs of its neighbors that interact with each other."""
    return triangles.clustering(_edges(spark, data_dir))


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each protein to its connected component."""
    return components.describe_components(_edges(spark, data_dir)).drop("degree")


def network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each protein's PageRank."""
    return centrality.page_rank(_edges(spark, data_dir))


def standard_bait_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest-path distance from each protein to the nearest standard bait."""
    distances = centrality.nearest_source_distances(
        _edges(spark, data_dir), STANDARD_BAITS
    )
    return distances.withColumnRenamed("nearest", "nearest_bait")


def network_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each protein's core number in the k-core decomposition."""
    return centrality.core_numbers(_edges(spark, data_dir))


def dense_complexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate complexes: subgraphs in which every edge has at least two common neighbors."""
    return triangles.dense_complexes(_edges(spark, data_dir))


def network_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the network into communities of proteins that interact mostly with each other."""
    return communities.describe_modules(_edges(spark, data_dir))
