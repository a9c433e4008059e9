"""Overlap analysis jobs that turn scores into the tables for the intersection chart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, when

from baitwise.conventions import (
    CHART_INTERSECTIONS,
    CHART_SETS,
    FILE_ID,
    SCORE_THRESHOLD,
)
from baitwise.distributed.actions import meanwhile
from baitwise.distributed.checkpoints import materialize
from baitwise.operators.hits import (
    listed_baits,
    listed_bait_hits,
    prey_sets,
    meets_threshold,
    filter_significant,
)
from baitwise.operators.overlap import Overlap, bait_overlap, membership_matrix
from baitwise.sources.score_files import SCORE_COLUMN, parse_scores
from baitwise.sources.tables import write_table
from baitwise.sources.text_files import read_lines


def _write_chart(overlap: Overlap, output: str) -> DataFrame:
    set_sizes = overlap.set_sizes
    with meanwhile(
        set_sizes.sparkSession, write_table, set_sizes, f"{output}/set_sizes"
    ):
        return write_table(overlap.intersections, f"{output}/intersections")


def overlap_files(
    spark: SparkSession,
    source: str,
    output: str,
    baits: Sequence[str] | None = None,
    threshold: float = SCORE_THRESHOLD,
    n_sets: int | None = CHART_SETS,
    n_intersections: int | None = CHART_INTERSECTIONS,
    score_column: str = SCORE_COLUMN,
) -> DataFrame:
    """Compute the bait overlap for each score file at ``source``.

    Compares ``baits`` if given, otherwise all baits in the file. Writes ``set_sizes``, ``refused``
    (files with a missing column) and ``intersections``, and returns ``intersections``.
    """
    parsed = parse_scores(read_lines(spark, source), score_column)
    # Rows below the threshold only contribute their bait, so deduplicate them to one row per bait.
    masked_cols = {
        name: when(meets_threshold(threshold), col(name)) for name in ("prey", "score")
    }
    with meanwhile(spark, write_table, parsed.skipped, f"{output}/refused"):
        scores_df = materialize(
            parsed.scores.withColumns(masked_cols)
            .select(FILE_ID, "bait", *masked_cols)
            .distinct()
        )
    bait_col = col("bait") if baits is None else explode(lit(list(baits)))
    baits_df = scores_df.select(FILE_ID, bait_col.alias("bait")).dropna()
    members_df = prey_sets(filter_significant(scores_df, baits, threshold), FILE_ID)
    return _write_chart(
        bait_overlap(members_df, n_sets, n_intersections, FILE_ID, baits_df), output
    )


def overlap_studies(
    spark: SparkSession,
    scores: str,
    studies: str,
    output: str,
    threshold: float = SCORE_THRESHOLD,
    n_sets: int | None = CHART_SETS,
    n_intersections: int | None = CHART_INTERSECTIONS,
) -> DataFrame:
    """Compute the overlap between the listed baits of each study.

    Writes ``set_sizes`` and ``intersections``, and returns ``intersections``.
    """
    scores_df = spark.read.parquet(scores)
    studies_df = spark.read.parquet(studies)
    members_df = prey_sets(listed_bait_hits(scores_df, studies_df, threshold))
    baits_df = listed_baits(scores_df, studies_df)
    return _write_chart(
        bait_overlap(members_df, n_sets, n_intersections, baits=baits_df), output
    )


def store_membership(
    spark: SparkSession,
    scores: str,
    studies: str,
    output: str,
    threshold: float = SCORE_THRESHOLD,
) -> DataFrame:
    """Write each study's binary ``membership`` matrix and ordered ``baits``; return the matrix."""
    scores_df = spark.read.parquet(scores)
    studies_df = spark.read.parquet(studies)
    members_df = prey_sets(listed_bait_hits(scores_df, studies_df, threshold))
    membership = membership_matrix(members_df, listed_baits(scores_df, studies_df))
    with meanwhile(spark, write_table, membership.baits, f"{output}/baits"):
        return write_table(membership.rows, f"{output}/membership")
