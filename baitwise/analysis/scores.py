"""Score analyses across thresholds, scoring runs and studies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    when,
)

from baitwise.conventions import PAIR_KEY, SCORE_THRESHOLD, STUDY_ID
from baitwise.distributed.checkpoints import measure
from baitwise.distributed.ordering import top_n_per_group
from baitwise.operators.hits import is_complete, meets_threshold


def with_gene(df: DataFrame, proteins: DataFrame) -> DataFrame:
    """Add the ``gene`` of each row's prey, or null if the prey is not in the protein catalogue."""
    return df.join(proteins.selectExpr("accession AS prey", "gene"), "prey", "left")


def get_top_preys(scores: DataFrame, proteins: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` preys per bait across studies, with the study of each best score."""
    best_scores = (
        scores.filter(is_complete() & (col("bait") != col("prey")))
        .groupBy("bait", "prey")
        .agg(expr(f"min(struct(-score AS negated, {STUDY_ID})) AS best"))
        .selectExpr("bait", "prey", "-best.negated AS best_score", f"best.{STUDY_ID}")
    )
    top_preys = top_n_per_group(
        best_scores, ["bait"], [desc("best_score"), "prey"], n, "score_rank"
    )
    return with_gene(top_preys, proteins).select(
        "bait", "score_rank", "prey", "gene", "best_score", STUDY_ID
    )


def sweep_thresholds(
    scores: DataFrame, percentages: Sequence[int] = range(50, 100, 5)
) -> DataFrame:
    """Count the passing pairs, baits, preys and shared preys per study and threshold."""
    thresholds = {percent: f"{percent / 100!r}D" for percent in percentages}
    best_scores = scores.groupBy(*PAIR_KEY).agg(
        F.max(when(is_complete(), col("score"))).alias("best")
    )
    # Count each pair once for its bait and once for its prey, for all thresholds in a single pass.
    protein_counts = (
        best_scores.selectExpr(
            STUDY_ID, "best", "stack(2, true, prey, false, bait) AS (is_prey, protein)"
        )
        .groupBy(STUDY_ID, "is_prey", "protein")
        .agg(
            *(
                expr(f"count_if(best >= {t}) AS `{pct}`")
                for pct, t in thresholds.items()
            )
        )
    )
    return (
        protein_counts.unpivot(
            [STUDY_ID, "is_prey"], [str(pct) for pct in thresholds], "percent", "n"
        )
        .groupBy(STUDY_ID, col("percent").cast("int").alias("threshold_pct"))
        .agg(
            expr("sum(if(is_prey, n, 0)) AS n_pairs"),
            expr("count_if(NOT is_prey AND n > 0) AS n_baits"),
            expr("count_if(is_prey AND n > 0) AS n_preys"),
            expr("count_if(is_prey AND n > 1) AS n_shared_preys"),
        )
    )


def compute_cross_study_consensus(
    scores: DataFrame, studies: DataFrame, threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """For each pair that is a hit in any study, count the studies that scored and confirmed it."""
    is_hit = col("score") >= threshold
    return (
        scores.filter(is_complete())
        .groupBy(*PAIR_KEY)
        .agg(F.max("score").alias("score"))
        .join(studies.select(STUDY_ID, "lab"), STUDY_ID, "left")
        .groupBy("bait", "prey")
        .agg(
            count("*").alias("n_studies"),
            count_if(is_hit).alias("n_hit_studies"),
            count_distinct(when(is_hit, col("lab"))).alias("n_hit_labs"),
            avg("score").alias("mean_score"),
        )
        .filter("n_hit_studies > 0")
    )


def find_rescoring_changes(
    scores: DataFrame, threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Return the hits each study ``gained`` or ``lost`` between its first and latest scoring."""
    valid_scores = scores.filter(is_complete())
    rescored_studies = measure(
        valid_scores.groupBy(STUDY_ID)
        .agg(F.min("scored_at").alias("first_at"), F.max("scored_at").alias("last_at"))
        .filter("first_at < last_at")
    )
    was_hit, is_hit = (
        coalesce(col(name) >= threshold, lit(False))
        for name in ("first_score", "last_score")
    )
    return (
        valid_scores.join(rescored_studies.side(), STUDY_ID)
        .groupBy(*PAIR_KEY)
        .agg(
            expr("max(if(scored_at = first_at, score, NULL)) AS first_score"),
            expr("max(if(scored_at = last_at, score, NULL)) AS last_score"),
        )
        .filter(was_hit != is_hit)
        .withColumn("outcome", when(is_hit, "gained").otherwise("lost"))
    )


def compute_scorer_agreement(
    our_scores: DataFrame, their_scores: DataFrame, threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Compute per-study hit agreement between two score tables, over the pairs present in both."""
    our_scores, their_scores = (
        scores.filter(is_complete())
        .groupBy(*PAIR_KEY)
        .agg(bool_or(meets_threshold(threshold)).alias(name))
        for scores, name in ((our_scores, "our_hit"), (their_scores, "their_hit"))
    )
    return (
        our_scores.join(their_scores, PAIR_KEY)
        .groupBy(STUDY_ID)
        .agg(
            expr("count(*) AS n_pairs"),
            expr("count_if(our_hit AND their_hit) AS n_both"),
            expr("count_if(our_hit AND NOT their_hit) AS n_only_ours"),
            expr("count_if(their_hit AND NOT our_hit) AS n_only_theirs"),
        )
        .withColumn(
            "jaccard", expr("try_divide(n_both, n_both + n_only_ours + n_only_theirs)")
        )
    )
