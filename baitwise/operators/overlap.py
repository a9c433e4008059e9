"""Compute the overlap between the baits' prey sets, as input for an intersection chart.

``members`` always has one row per set and element, with columns ``by``, ``bait`` and ``prey``.
Preys are grouped by the combination of baits they belong to, so empty combinations add no cost.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_or,
    bit_xor,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from baitwise.conventions import CHART_INTERSECTIONS, CHART_SETS, STUDY_ID
from baitwise.distributed.checkpoints import MaterializedFrame, materialize, measure
from baitwise.distributed.ordering import number_rows, top_n_per_group
from baitwise.operators.matrix import array_positions, fill_gaps, collect_entries

BAIT_SEPARATOR = "&"

# Inclusive intersections enumerate every combination of the selected sets: 2 ** n - 1 per study.
MAX_INCLUSIVE_SETS = 10


class Overlap(NamedTuple):
    """Data for an intersection chart: intersection sizes (main bars) and set sizes (side bars)."""

    intersections: DataFrame
    set_sizes: DataFrame


class Membership(NamedTuple):
    """An array of 0/1 ``flags`` per prey, and the ``position`` of each bait in those arrays."""

    rows: DataFrame
    baits: DataFrame


def _rank_by_size(
    df: DataFrame, by: str, order_by: Sequence[Column | str], n: int | None
) -> DataFrame:
    if n is not None:
        return top_n_per_group(df, [by], order_by, n, "size_rank")
    ranked = number_rows(df, [by], order_by, "size_rank")
    return ranked.withColumn("size_rank", col("size_rank").cast("int"))


def label_baits(combinations: DataFrame) -> DataFrame:
    """Concatenate the sorted ``baits`` array into a single label."""
    return combinations.withColumn("baits", array_join("baits", BAIT_SEPARATOR))


def set_sizes(
    members: DataFrame, baits: DataFrame | None = None, by: str = STUDY_ID
) -> DataFrame:
    """Compute the ``size`` of each set. Any ``baits`` without members get size 0."""
    counts = members.select(by, "bait", lit(1).alias("size"))
    if baits is not None:
        counts = counts.unionByName(baits.select(by, "bait", lit(0).alias("size")))
    return counts.groupBy(by, "bait").agg(F.sum("size").alias("size"))


def rank_sets(sizes: DataFrame, n: int | None = None, by: str = STUDY_ID) -> DataFrame:
    """Add ``size_rank`` by descending size, breaking ties by bait name, and keep the top ``n``."""
    return _rank_by_size(sizes, by, [desc("size"), "bait"], n)


def ranked_set_sizes(members: DataFrame, baits: DataFrame) -> DataFrame:
    """Return the set size, rank and ``in_top_sets`` flag for all ``baits``."""
    ranked = rank_sets(set_sizes(members, baits))
    return ranked.withColumn("in_top_sets", col("size_rank") <= CHART_SETS)


def _largest_sets(
    members: DataFrame, n: int | None, by: str, baits: DataFrame | None = None
) -> tuple[DataFrame, MaterializedFrame]:
    members = materialize(members.select(by, "bait", "prey"))
    ranked_sets = measure(rank_sets(set_sizes(members, baits, by), n, by))
    return (
        members.join(ranked_sets.side(by, "bait", "size_rank"), [by, "bait"]),
        ranked_sets,
    )


def top_sets(
    members: DataFrame, n: int | None = CHART_SETS, by: str = STUDY_ID
) -> DataFrame:
    """Return the members of the ``n`` largest sets, each with its set's ``size_rank``."""
    return _largest_sets(members, n, by)[0]


def exclusive_intersections(
    members: DataFrame, *aggs: Column, by: str = STUDY_ID
) -> DataFrame:
    """Count each prey once, grouped by the sorted array of all ``baits`` it belongs to.

    Returns ``degree``, ``size`` and any extra ``aggs`` over each combination's preys.
    """
    return (
        members.groupBy(by, "prey")
        .agg(sort_array(collect_list("bait")).alias("baits"))
        .groupBy(by, "baits", size("baits").alias("degree"))
        .agg(count("*").alias("size"), *aggs)
    )


def top_intersections(
    intersections: DataFrame, n: int | None = CHART_INTERSECTIONS, by: str = STUDY_ID
) -> DataFrame:
    """Rank and label the ``n`` largest intersections. Ties go to lower degree, then bait names."""
    ranked = _rank_by_size(intersections, by, [desc("size"), "degree", "baits"], n)
    return label_baits(ranked).select(by, "size_rank", *intersections.drop(by).columns)


def bait_overlap(
    members: DataFrame,
    n_sets: int | None = CHART_SETS,
    n_intersections: int | None = CHART_INTERSECTIONS,
    by: str = STUDY_ID,
    baits: DataFrame | None = None,
) -> Overlap:
    """Compute the largest exclusive intersections of the largest sets.

    Pass ``None`` to disable either limit. Any ``baits`` without members are treated as empty sets.
    """
    top_members, ranked_sets = _largest_sets(members, n_sets, by, baits)
    intersections = exclusive_intersections(top_members, by=by)
    return Overlap(
        top_intersections(intersections, n_intersections, by), ranked_sets.rows
    )


def membership_matrix(
    members: DataFrame, baits: DataFrame | None = None, by: str = STUDY_ID
) -> Membership:
    """Flag which of its study's ``baits`` each prey belongs to, and count them as ``degree``."""
    positions = array_positions(members if baits is None else baits, by, "bait")
    indexed_members = members.join(positions.side(), [by, "bait"])
    degree = count("*").cast("int").alias("degree")
    rows = fill_gaps(
        collect_entries(indexed_members, [by, "prey"], lit(1), degree), "flags", 0
    )
    return Membership(
        rows.select(by, "prey", "flags", "degree"), positions.rows.drop("width")
    )


def membership_columns(
    hits: DataFrame, baits: Sequence[str], *aggs: Column
) -> DataFrame:
    """Return one row per prey of ``baits``, with a 0/1 column per bait and any extra ``aggs``."""
    bait = col("bait")
    flags = (F.max((bait == name).cast("int")).alias(name) for name in baits)
    return hits.filter(bait.isin(list(baits))).groupBy("prey").agg(*flags, *aggs)


def inclusive_intersections(
    members: DataFrame, n_sets: int = CHART_SETS, by: str = STUDY_ID
) -> DataFrame:
    """Compute intersection, union and exclusive counts for every combination of the largest sets.

    Each set maps to bit ``size_rank - 1`` of ``mask``. All three metrics derive from the prey
    count per bitmask, so the preys are counted once rather than once per combination.
    """
    if not 1 <= n_sets <= MAX_INCLUSIVE_SETS:
        raise ValueError(f"n_sets must be between 1 and {MAX_INCLUSIVE_SETS}")
    top_members, ranked_sets = _largest_sets(members, n_sets, by)
    bit = expr("shiftleft(1, size_rank - 1)")
    mask = col("mask")
    mask_counts = (
        top_members.groupBy(by, "prey")
        .agg(bit_or(bit).alias("held_by"))
        .groupBy(by, "held_by")
        .count()
        .groupBy(by)
        .agg(collect_list(struct("held_by", "count")).alias("counts"))
    )
    bait_bits = ranked_sets.rows.groupBy(by).agg(
        sort_array(collect_list(struct("bait", bit.alias("bit")))).alias("sets")
    )

    def count_preys(predicate) -> Column:
        matching = F.filter("counts", lambda entry: predicate(entry["held_by"]))
        return aggregate(matching["count"], lit(0).cast("long"), lambda acc, x: acc + x)

    combinations = bait_bits.join(mask_counts, by).withColumn(
        "mask", expr("explode(sequence(1, shiftleft(1, size(sets)) - 1))")
    )
    return combinations.select(
        by,
        "mask",
        F.filter("sets", lambda entry: entry["bit"].bitwiseAND(mask) != 0)[
            "bait"
        ].alias("baits"),
        count_preys(lambda prey_mask: prey_mask.bitwiseAND(mask) == mask).alias(
            "n_in_all"
        ),
        count_preys(lambda prey_mask: prey_mask.bitwiseAND(mask) != 0).alias(
            "n_in_any"
        ),
        count_preys(lambda prey_mask: prey_mask == mask).alias("n_exclusive"),
    ).transform(label_baits)


def pooled_intersections(hits: DataFrame, n: int = CHART_INTERSECTIONS) -> DataFrame:
    """Return the ``n`` largest exclusive intersections over all baits, pooled across studies.

    A sticky (non-specific) prey can belong to a large share of all baits. Combinations are
    therefore counted by a 256-bit fingerprint first, and bait names are collected only for the
    top-``n`` candidates.
    """
    members = materialize(hits.select("bait", "prey").distinct())
    hash_cols = [f"word_{seed}" for seed in range(4)]
    fingerprint = (
        bit_xor(xxhash64(lit(seed), "bait")).alias(name)
        for seed, name in enumerate(hash_cols)
    )
    combinations = materialize(
        members.groupBy("prey")
        .agg(
            count("*").cast("int").alias("degree"),
            F.min("bait").alias("first"),
            *fingerprint,
        )
        .groupBy("degree", "first", *hash_cols)
        .agg(count("*").alias("size"), F.min("prey").alias("example"))
        .select(
            "example",
            "degree",
            "size",
            expr("struct(-size, degree, first) AS standing"),
        )
    )
    cutoff = (
        combinations.select("standing")
        .orderBy("standing")
        .limit(n)
        .agg(F.max("standing"))
    )
    candidates = measure(
        combinations.filter(col("standing") <= cutoff.scalar()).drop("standing")
    )
    top_combinations = (
        members.join(candidates.side(), col("prey").eqNullSafe(col("example")))
        .groupBy("example", "degree", "size")
        .agg(sort_array(collect_list("bait")).alias("baits"))
        .select(expr("struct(-size, degree, baits, size) AS bar"))
        .orderBy("bar")
        .limit(n)
    )
    return (
        top_combinations.agg(sort_array(collect_list("bar")).alias("bars"))
        .select(posexplode("bars").alias("index", "bar"))
        .selectExpr("index + 1 AS size_rank", "bar.baits", "bar.degree", "bar.size")
        .transform(label_baits)
    )
