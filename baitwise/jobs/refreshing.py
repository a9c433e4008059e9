"""Detect studies with stale scores and regenerate their matrices.

A study's scores are based on its matrix as of the last scoring. Late-arriving rows, re-exported
runs and bait corrections change that matrix. Both versions of each matrix are computed in a single
pass over the exports, which aggregates all rows alongside the rows received by the scoring time.
"""

from __future__ import annotations

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, greatest, isnotnull, lit, when

from baitwise.conventions import CELL_KEY, PLACEHOLDER_BAIT, RUN_KEY, STUDY_ID
from baitwise.distributed.actions import meanwhile
from baitwise.distributed.checkpoints import MaterializedFrame, measure, stage
from baitwise.functions.text import is_present
from baitwise.jobs.conversion import (
    ConversionResult,
    compute_validated_totals,
    validate_studies,
    build_conversion_result,
)
from baitwise.jobs.merging import CurrentSheet
from baitwise.operators.cells import mean_quantity_from_totals
from baitwise.operators.cleaning import REPORT_COLUMNS
from baitwise.sources.tables import require_columns, write_table

# Sentinel revision for a run's first export; sorts below any 32-bit revision number.
INITIAL_REVISION = -(1 << 32)
# Tolerance for comparing two means, relative to the one with the larger magnitude.
TOLERANCE = 1e-9
CHANGE_COUNT_COLUMNS = ["n_added", "n_removed", "n_changed", "n_relabelled"]


class RefreshResult(NamedTuple):
    """Per-study change counts and the conversion result for the stale studies."""

    changes: DataFrame
    conversion: ConversionResult


def refresh_matrices(
    spark: SparkSession,
    report: str,
    revisions: str,
    sheet: str,
    scores: str,
    output: str,
) -> DataFrame:
    """Write the current matrix of each study that is unscored or has changed since it was scored.

    Existing output is fully overwritten, so files of studies scored in the meantime are removed.
    Writes ``matrices``, ``refused`` (rejected studies, with the reason) and ``changes``, and
    returns ``changes``.
    """
    changes, conversion = find_stale_studies(
        *map(spark.read.parquet, (report, revisions, sheet, scores))
    )
    with meanwhile(spark, conversion.write_refused, output):
        conversion.write(output)
    return write_table(changes, f"{output}/changes")


def find_stale_studies(
    report: DataFrame, revisions: DataFrame, sheet: DataFrame, scores: DataFrame
) -> RefreshResult:
    """Diff each study's current matrix against the one as of its latest ``scored_at`` (inclusive).

    ``changes`` counts added, removed and changed cells, and runs that appear in both matrices with
    different baits. A scored study with no changes has status ``current``. All others are
    ``written``, or ``refused`` if their current rows cannot be converted.
    """
    scoring_times = measure(
        scores.groupBy(STUDY_ID).agg(F.max("scored_at").alias("scored_at"))
    )
    totals = _compute_revision_totals(report, revisions, scoring_times)
    current_totals = totals.filter("is_present")
    baits = measure(_get_current_and_scored_baits(sheet, scoring_times))
    is_current = isnotnull("scored_at") & (greatest(*CHANGE_COUNT_COLUMNS) == 0)
    validated = (
        validate_studies(current_totals)
        .join(scoring_times.side(), STUDY_ID, "left")
        .join(_count_changes(totals, baits), STUDY_ID, "left")
        .fillna(0, CHANGE_COUNT_COLUMNS)
        .withColumn("status", when(is_current, "current").otherwise(col("status")))
    )
    matrices, study_statuses = build_conversion_result(
        current_totals, validated, STUDY_ID
    )
    runs = matrices.runs.join(baits.side(*RUN_KEY, "bait"), RUN_KEY, "left")
    labelled_matrices = replace(matrices, runs=runs.fillna(PLACEHOLDER_BAIT, "bait"))
    stale_studies = study_statuses.filter("status != 'current'").select(
        STUDY_ID, "status", "n_mismatches"
    )
    status_expr = "CASE status WHEN 'current' THEN status WHEN 'ok' THEN 'written' ELSE 'refused' END"
    changes = study_statuses.selectExpr(
        STUDY_ID, "scored_at", *CHANGE_COUNT_COLUMNS, f"{status_expr} AS status"
    )
    return RefreshResult(changes, ConversionResult(labelled_matrices, stale_studies))


def _compute_revision_totals(
    report: DataFrame, revisions: DataFrame, scoring_times: MaterializedFrame
) -> DataFrame:
    """Run ``compute_validated_totals`` per revision, adding the totals as of the scoring time.

    ``is_present`` flags a run's latest revision, and ``was_scored`` its latest revision as of the
    scoring time. ``is_revised`` flags all rows of a re-exported run.
    """
    columns = [STUDY_ID, *REPORT_COLUMNS, "received_at", "revision"]
    initial_rows = report.withColumn("revision", lit(INITIAL_REVISION))
    initial_rows, revision_rows = (
        require_columns(df, columns).select(columns) for df in (initial_rows, revisions)
    )
    # Revision rows without a run supersede nothing. Keep them as blank rows to retain their study.
    blank_rows = revision_rows.filter(~is_present("run")).select(
        STUDY_ID, lit(INITIAL_REVISION).alias("revision")
    )
    rows = initial_rows.union(revision_rows.filter(is_present("run"))).unionByName(
        blank_rows, allowMissingColumns=True
    )
    is_on_time = col("received_at") <= col("scored_at")
    totals = stage(
        compute_validated_totals(
            rows.join(scoring_times.side(), STUDY_ID, "left"),
            STUDY_ID,
            F.sum(when(is_on_time, col("quantity"))).alias("scored_sum"),
            count_if(is_on_time).alias("n_scored"),
            per=["revision"],
        )
    )
    latest_revisions = measure(
        totals.filter(col("revision") > INITIAL_REVISION)
        .groupBy(*RUN_KEY)
        .agg(
            F.max("revision").alias("highest"),
            expr("max(revision) FILTER (WHERE n_scored > 0) AS highest_scored"),
        )
    )
    flagged_totals = totals.join(latest_revisions.side(), RUN_KEY, "left").selectExpr(
        *totals.columns,
        f"revision = coalesce(highest, {INITIAL_REVISION}) AS is_present",
        f"revision = coalesce(highest_scored, {INITIAL_REVISION}) AS was_scored",
        "highest IS NOT NULL AS is_revised",
    )
    # The result is scanned several times, so stage it to avoid recomputing a shuffle join.
    return flagged_totals if latest_revisions.is_small else stage(flagged_totals)


def _get_current_and_scored_baits(
    sheet: DataFrame, scoring_times: MaterializedFrame
) -> DataFrame:
    """Return each sheet run's current ``bait`` and its ``scored_bait`` at scoring time, if any."""
    on_time_entries = sheet.join(scoring_times.side(), STUDY_ID).filter(
        "entered_at <= scored_at"
    )
    scored_baits = CurrentSheet.of(on_time_entries).selectExpr(
        *RUN_KEY, "bait AS scored_bait"
    )
    return (
        CurrentSheet.of(sheet)
        .select(*RUN_KEY, "bait")
        .join(scored_baits, RUN_KEY, "left")
    )


def _compute_current_and_scored_means(totals: DataFrame) -> DataFrame:
    """Return each cell's current ``mean`` and its mean at scoring time (``scored``), or null.

    The two values can be in different rows only for revised runs, so only those rows are shuffled.
    """
    means = (
        totals.filter("is_present OR was_scored")
        .dropna(subset=["run", "accession"])
        .select(
            *CELL_KEY,
            when(col("is_present"), mean_quantity_from_totals()).alias("mean"),
            expr("if(was_scored, try_divide(scored_sum, n_scored), NULL) AS scored"),
            "is_revised",
        )
    )
    revised_means = (
        means.filter("is_revised")
        .groupBy(*CELL_KEY)
        .agg(F.max("mean").alias("mean"), F.max("scored").alias("scored"))
    )
    return means.filter("NOT is_revised").drop("is_revised").unionByName(revised_means)


def _count_changes(totals: DataFrame, baits: MaterializedFrame) -> DataFrame:
    cells = _compute_current_and_scored_means(totals)
    is_changed = expr(
        f"abs(mean - scored) > {TOLERANCE} * greatest(abs(mean), abs(scored))"
    )
    run_changes = cells.groupBy(*RUN_KEY).agg(
        expr("count(mean) FILTER (WHERE scored IS NULL) AS n_added"),
        expr("count(scored) FILTER (WHERE mean IS NULL) AS n_removed"),
        count_if(is_changed).alias("n_changed"),
        expr("count(mean) > 0 AND count(scored) > 0 AS is_shared"),
    )
    return (
        run_changes.join(baits.side(), RUN_KEY, "left")
        .fillna(PLACEHOLDER_BAIT, ["bait", "scored_bait"])
        .withColumn("n_relabelled", expr("int(is_shared AND bait != scored_bait)"))
        .groupBy(STUDY_ID)
        .agg(*(F.sum(name).alias(name) for name in CHANGE_COUNT_COLUMNS))
    )
