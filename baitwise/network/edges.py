"""Build the network's edge list and convert it to directed arcs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, greatest, least

from baitwise.conventions import STUDY_ID

ENDPOINT_COLUMNS = ("protein_a", "protein_b")


def canonical_edge(left: str, right: str) -> tuple[Column, Column]:
    """Order two non-null protein columns as ``protein_a`` and ``protein_b``, smaller name first."""
    return least(left, right).alias(ENDPOINT_COLUMNS[0]), greatest(left, right).alias(
        ENDPOINT_COLUMNS[1]
    )


def interaction_network(hits: DataFrame) -> DataFrame:
    """Aggregate hits into undirected edges, excluding self-loops.

    An edge is ``reciprocal`` if it has hits in both directions.
    """
    is_forward = col("bait") < col("prey")
    return (
        hits.filter("bait != prey")
        .groupBy(*canonical_edge("bait", "prey"))
        .agg(
            F.max("score").alias("best_score"),
            count_distinct(STUDY_ID).alias("n_studies"),
            (F.min(is_forward) != F.max(is_forward)).alias("reciprocal"),
        )
    )


def to_directed_arcs(edges: DataFrame, *extra_columns: str) -> DataFrame:
    """Expand each undirected edge into two directed *arcs*, from ``protein`` to ``partner``."""
    endpoints_sql = (
        "stack(2, protein_a, protein_b, protein_b, protein_a) AS (protein, partner)"
    )
    return edges.selectExpr(endpoints_sql, *extra_columns)


def degrees(arcs: DataFrame) -> DataFrame:
    """Return each protein's ``degree``, its number of neighbours."""
    return arcs.groupBy("protein").agg(count("*").alias("degree"))
