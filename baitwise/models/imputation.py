"""Quantity imputation for proteins that a run identified but could not quantify."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, log2, when

from baitwise.conventions import PROTEIN_KEY, RUN_KEY
from baitwise.distributed.checkpoints import MaterializedFrame, materialize, measure
from baitwise.distributed.ordering import SortedGroups

# Hold out every fifth quantified cell of each protein to measure the model's error.
HOLD_OUT_EVERY = 5


def impute_quantities(
    cells: DataFrame, n_iterations: int = 2, shrinkage: float = 4.0
) -> DataFrame:
    """Predict the log2 quantity of unquantified cells (``gap``) and of held-out ones (``test``).

    The model is a protein effect plus a run offset, which reflects how much sample was loaded. The
    two are fitted alternately. Offsets are shrunk towards 0 as if each run had ``shrinkage`` extra
    cells with zero offset. ``baseline_log2`` is the protein's unadjusted mean, for comparison.
    """
    if n_iterations < 1:
        raise ValueError("n_iterations must be at least 1")
    is_quantified = col("mean_quantity") > 0
    split = (
        when(~is_quantified, "gap")
        .when(col("turn") % HOLD_OUT_EVERY == 0, "test")
        .otherwise("train")
    )
    cells = materialize(
        SortedGroups.of(
            cells.select(*RUN_KEY, "accession", "mean_quantity"), PROTEIN_KEY, ["run"]
        )
        .with_running_sum("turn", is_quantified.cast("int"))
        .rows.select(
            *RUN_KEY,
            "accession",
            split.alias("kind"),
            log2("mean_quantity").alias("level"),
        )
    )
    training = cells.filter("kind = 'train'")
    log2_quantity = col("level")

    def fit_protein_effects(df: DataFrame, offset: Column) -> MaterializedFrame:
        aggregates = avg(log2_quantity - offset).alias("usual"), avg(
            log2_quantity
        ).alias("baseline_log2")
        return measure(df.groupBy(*PROTEIN_KEY).agg(*aggregates))

    protein_effects = fit_protein_effects(training, lit(0.0))
    for _ in range(n_iterations):
        offset = F.sum(log2_quantity - col("usual")) / (count("*") + shrinkage)
        per_run = training.join(protein_effects.side(), PROTEIN_KEY).groupBy(*RUN_KEY)
        run_offsets = measure(per_run.agg(offset.alias("offset")))
        protein_effects = fit_protein_effects(
            training.join(run_offsets.side(), RUN_KEY), col("offset")
        )
    return (
        cells.filter("kind != 'train'")
        .join(protein_effects.side(), PROTEIN_KEY)
        .join(run_offsets.side(), RUN_KEY, "left")
        .selectExpr(
            *RUN_KEY,
            "accession",
            "kind",
            "level AS observed_log2",
            "baseline_log2",
            "usual + coalesce(offset, 0) AS predicted_log2",
        )
    )
