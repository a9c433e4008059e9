"""Linear regression of protein length on molecular weight, to validate the fixed residue mass."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, regr_intercept, regr_slope, when

from baitwise.distributed.checkpoints import measure
from baitwise.distributed.statistics import compute_medians_from_counts
from baitwise.operators.cleaning import estimate_length


class LengthModel(NamedTuple):
    """Rule-based and fitted lengths per protein, and a one-row summary of coefficients and RMSEs."""

    proteins: DataFrame
    summary: DataFrame


def fit_length_model(observations: DataFrame, catalogue: DataFrame) -> LengthModel:
    """Regress the catalogue's ``residues`` on each protein's median weight by least squares."""
    counts = (
        observations.filter("accession IS NOT NULL AND weight > 0")
        .groupBy("accession", "weight")
        .count()
    )
    median_weights = compute_medians_from_counts(
        counts, ["accession"], "weight", "count", "weight"
    )
    training_weight = when(col("residues").isNotNull(), col("weight"))
    has_variance = F.min(training_weight) < F.max(training_weight)
    fitted = measure(
        median_weights.join(
            catalogue.select("accession", "residues"), "accession", "left"
        ),
        intercept=when(has_variance, regr_intercept("residues", "weight")),
        slope=when(has_variance, regr_slope("residues", "weight")),
    )
    intercept, slope = (
        lit(fitted.figures[name]).cast("double") for name in fitted.figures
    )
    proteins = (
        estimate_length(fitted.rows)
        .withColumnRenamed("length", "rule_length")
        .withColumn("fitted_length", intercept + slope * col("weight"))
    )
    summary = proteins.agg(
        intercept.alias("intercept"),
        slope.alias("slope"),
        expr("count(residues) AS n_training"),
        expr("sqrt(avg(pow(rule_length - residues, 2))) AS rule_rmse"),
        expr("sqrt(avg(pow(fitted_length - residues, 2))) AS fit_rmse"),
    )
    return LengthModel(proteins, summary)
