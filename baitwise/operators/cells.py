"""Aggregate observations per protein and run (one *cell* of the matrix) and per protein."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, when

from baitwise.conventions import STUDY_ID
from baitwise.distributed.checkpoints import materialize
from baitwise.operators.cleaning import clean_observations


def mean_quantity(
    observations: DataFrame, *aggs: Column, by: str = STUDY_ID
) -> DataFrame:
    """Compute ``mean_quantity``, ``n_observations`` and any extra ``aggs`` per protein and run."""
    return (
        observations.dropna(subset=["run", "accession"])
        .groupBy(by, "run", "accession")
        .agg(
            avg("quantity").alias("mean_quantity"),
            count("*").alias("n_observations"),
            *aggs,
        )
    )


def report_cells(report: DataFrame, by: str = STUDY_ID) -> DataFrame:
    """Clean a raw report and aggregate it to one cell per protein and run."""
    return mean_quantity(clean_observations(report), by=by)


def filter_detected(cells: DataFrame) -> DataFrame:
    """Keep the cells with a positive mean quantity."""
    return cells.filter("mean_quantity > 0")


def mean_length(observations: DataFrame, by: str = STUDY_ID) -> DataFrame:
    """Compute each protein's mean estimated ``length``, including observations with a null run."""
    return (
        observations.dropna(subset=["accession"])
        .groupBy(by, "accession")
        .agg(avg("length").alias("length"))
    )


def length_stats(observations: DataFrame, by: str = STUDY_ID) -> DataFrame:
    """Compute ``mean_length`` with weight statistics, flagging proteins with multiple weights."""
    row_count = col("n")
    has_weight = col("weight").isNotNull()
    return (
        observations.dropna(subset=["accession"])
        .groupBy(by, "accession", "weight", "length")
        .agg(count("*").alias("n"))
        .groupBy(by, "accession")
        .agg(
            (
                F.sum(col("length") * row_count) / F.sum(when(has_weight, row_count))
            ).alias("length"),
            count("weight").alias("n_weights"),
            F.min("weight").alias("min_weight"),
            F.max("weight").alias("max_weight"),
            F.sum(when(has_weight, 0).otherwise(row_count)).alias("n_without_weight"),
        )
        .withColumn("conflicting", col("n_weights") > 1)
    )


def cell_totals(
    observations: DataFrame,
    *sum_aggs: Column,
    by: str = STUDY_ID,
    per: Sequence[str] = (),
) -> DataFrame:
    """Pre-aggregate the sums and counts per protein and run needed to derive cells and lengths.

    This lets jobs that need both, or extra ``sum_aggs``, scan the report only once. ``per`` lists
    additional grouping columns. Rows with null keys are kept.
    """
    return observations.groupBy(by, "run", "accession", *per).agg(
        F.sum("quantity").alias("quantity_sum"),
        count("*").alias("n_observations"),
        F.sum("length").alias("length_sum"),
        count("length").alias("n_lengths"),
        *sum_aggs,
    )


def merge_totals(totals: DataFrame, by: str = STUDY_ID) -> DataFrame:
    """Re-aggregate ``cell_totals`` rows with duplicate keys, e.g. after renaming runs."""
    group_keys = [by, "run", "accession"]
    sum_aggs = (
        F.sum(name).alias(name) for name in totals.columns if name not in group_keys
    )
    return totals.groupBy(*group_keys).agg(*sum_aggs)


def mean_quantity_from_totals() -> Column:
    """Return an expression for the mean quantity of a ``cell_totals`` row."""
    return expr("quantity_sum / n_observations")


def mean_length_from_totals() -> Column:
    """Aggregate a protein's ``cell_totals`` rows to its mean length, or null without a weight."""
    return expr("try_divide(sum(length_sum), sum(n_lengths))")


def cells_and_lengths(
    totals: DataFrame, by: str = STUDY_ID
) -> tuple[DataFrame, DataFrame]:
    """Derive the ``mean_quantity`` and ``mean_length`` results from ``cell_totals``."""
    totals = materialize(totals).dropna(subset=["accession"])
    cells = totals.dropna(subset=["run"]).select(
        by,
        "run",
        "accession",
        mean_quantity_from_totals().alias("mean_quantity"),
        "n_observations",
    )
    return cells, totals.groupBy(by, "accession").agg(
        mean_length_from_totals().alias("length")
    )
