"""Enrichment analysis of functional annotation terms among each bait's preys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, explode

from baitwise.conventions import PULL_DOWN_KEY, STUDY_ID
from baitwise.distributed.checkpoints import materialize
from baitwise.distributed.joins import join_summary
from baitwise.distributed.statistics import with_q_values
from baitwise.functions.statistics import flush_to_zero, hypergeometric_tail


def _count_terms(
    preys: DataFrame, proteins: DataFrame, by: list[str], count_col: str, size_col: str
) -> DataFrame:
    """Count catalogued ``preys`` per group and term (``count_col``) and per group (``size_col``)."""
    annotations = proteins.selectExpr(
        "accession AS prey", "array_distinct(array_compact(terms)) AS terms"
    )
    prey_terms = materialize(preys.join(annotations, "prey").select(*by, "terms"))
    term_counts = (
        prey_terms.select(*by, explode("terms").alias("term"))
        .groupBy(*by, "term")
        .agg(count("*").alias(count_col))
    )
    return join_summary(
        term_counts, prey_terms.groupBy(*by).agg(count("*").alias(size_col)), by
    )


def compute_term_enrichment(
    members: DataFrame, scores: DataFrame, proteins: DataFrame
) -> DataFrame:
    """Compute a hypergeometric p-value and FDR q-value for each term annotating a bait's preys.

    The background is every catalogued prey that the study scored, significant or not.
    """
    scored_preys = scores.select(STUDY_ID, "prey").distinct()
    background = _count_terms(
        scored_preys, proteins, [STUDY_ID], "n_term", "n_background"
    )
    count_cols = ("n_both", "n_set", "n_term", "n_background")
    p_values = (
        _count_terms(members, proteins, PULL_DOWN_KEY, "n_both", "n_set")
        .join(background, [STUDY_ID, "term"])
        .select(
            *PULL_DOWN_KEY,
            "term",
            *count_cols,
            hypergeometric_tail(*count_cols).alias("p_value"),
        )
        .withColumn("p_value", flush_to_zero("p_value"))
    )
    return with_q_values(materialize(p_values), PULL_DOWN_KEY, "term")
