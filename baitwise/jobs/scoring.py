"""Score labelled matrix files on the cluster instead of with an external scoring tool."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from baitwise.analysis.abundance import (
    RELATED_BAIT_WEIGHTS,
    ScoreWeights,
    score_interactions,
)
from baitwise.analysis.replicates import get_replicate_runs
from baitwise.conventions import FILE_ID, STUDY_ID
from baitwise.distributed.checkpoints import measure
from baitwise.operators.cells import cell_totals
from baitwise.sources.matrix_reader import (
    check_matrices,
    melt_matrices,
    parse_matrices,
    extract_run_columns,
)
from baitwise.sources.score_files import write_scores
from baitwise.sources.tables import write_table
from baitwise.sources.text_files import read_lines


def score_matrices(
    spark: SparkSession,
    source: str,
    output: str,
    weights: ScoreWeights = RELATED_BAIT_WEIGHTS,
) -> DataFrame:
    """Score the bait-prey pairs in each labelled matrix file at ``source``.

    Writes and returns the ``scores`` table. Also writes ``score_files`` (the same scores, as input
    for the overlap analysis) and ``refused`` (files that failed validation, with their errors).
    """
    parsed = parse_matrices(read_lines(spark, source))
    validation = measure(check_matrices(parsed))

    def select_valid_as_studies(df: DataFrame, *columns: str) -> DataFrame:
        # Run names are not unique within a file, so identify runs by column position.
        valid_df = df.join(validation.side(FILE_ID, "ready"), FILE_ID).filter("ready")
        return valid_df.selectExpr(
            f"{FILE_ID} AS {STUDY_ID}", "field_no AS run", *columns
        )

    cells = select_valid_as_studies(
        melt_matrices(parsed), "prey AS accession", "length", "quantity"
    )
    runs = get_replicate_runs(
        select_valid_as_studies(extract_run_columns(parsed), "bait")
    )
    interactions = score_interactions(cell_totals(cells), runs, weights)
    scores = write_table(
        interactions.withColumnRenamed(STUDY_ID, FILE_ID), f"{output}/scores"
    )
    write_scores(scores, f"{output}/score_files")
    write_table(validation.rows.filter("NOT ready"), f"{output}/refused")
    return scores
