"""Filter scored bait-prey pairs and build each bait's set of significant preys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, explode, expr, isnan

from baitwise.conventions import SCORE_THRESHOLD, STUDY_ID


def meets_threshold(
    threshold: float = SCORE_THRESHOLD, score_col: str = "score"
) -> Column:
    """Return true where the score is at least ``threshold``.

    NaN is excluded explicitly because Spark treats it as greater than any number.
    """
    return (col(score_col) >= threshold) & ~isnan(score_col)


def is_complete() -> Column:
    """Return true for score rows that have a bait, a prey and a numeric score. Never null."""
    return expr(
        "bait IS NOT NULL AND prey IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)"
    )


def filter_significant(
    scores: DataFrame,
    baits: Sequence[str] | None = None,
    threshold: float = SCORE_THRESHOLD,
) -> DataFrame:
    """Return the *hits*: rows meeting the threshold, for ``baits`` or else any non-null bait."""
    bait = col("bait")
    bait_filter = bait.isNotNull() if baits is None else bait.isin(list(baits))
    return scores.filter(bait_filter & meets_threshold(threshold))


def listed_bait_hits(
    scores: DataFrame, studies: DataFrame, threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Return the hits for each study's ``listed_baits``, or all its hits if it has no list."""
    bait_lists = studies.select(STUDY_ID, "listed_baits").filter(
        "listed_baits IS NOT NULL"
    )
    return (
        filter_significant(scores, threshold=threshold)
        .join(bait_lists, STUDY_ID, "left")
        .filter("listed_baits IS NULL OR array_contains(listed_baits, bait)")
        .drop("listed_baits")
    )


def listed_baits(scores: DataFrame, studies: DataFrame) -> DataFrame:
    """Return the baits to compare in each study, including those without hits.

    Uses the study's ``listed_baits``, falling back to all its scored baits if it has no list.
    """
    bait_lists = studies.filter("listed_baits IS NOT NULL")
    explicit_baits = bait_lists.select(
        STUDY_ID, explode(array_distinct("listed_baits")).alias("bait")
    )
    fallback_baits = (
        scores.select(STUDY_ID, "bait")
        .distinct()
        .join(bait_lists, STUDY_ID, "left_anti")
    )
    return explicit_baits.unionByName(fallback_baits).dropna(subset=["bait"])


def bait_preys(hits: DataFrame, by: str = STUDY_ID) -> DataFrame:
    """Select the bait-prey pair of each hit, keeping duplicates."""
    return hits.select(by, "bait", "prey")


def prey_sets(hits: DataFrame, by: str = STUDY_ID) -> DataFrame:
    """Deduplicate hits into each bait's set *members*. Null preys count as a single member."""
    return hits.groupBy(by, "bait", "prey").agg(
        F.max("score").alias("best_score"), count("*").alias("n_hits")
    )
