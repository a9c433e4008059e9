"""Quality control checks for reports and runs, applied before scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, log2, zeroifnull

from baitwise.analysis.background import flag_contaminants
from baitwise.conventions import CONTROL_BAIT, RUN_KEY, STUDY_ID
from baitwise.distributed.checkpoints import materialize, measure
from baitwise.distributed.copies import aggregate_duplicates
from baitwise.distributed.joins import join_summary
from baitwise.distributed.ordering import number_rows
from baitwise.distributed.statistics import compute_group_medians
from baitwise.functions.numbers import to_number
from baitwise.functions.text import is_present, token_count
from baitwise.operators.cleaning import is_aligned
from baitwise.operators.runs import with_lab


def compute_report_quality(report: DataFrame, studies: DataFrame) -> DataFrame:
    """Count the rows that the conversion drops, zero-fills, splits or double-counts.

    Returns one row per study, one per lab and one overall, identified by ``grain``. Rows that
    differ only in ``received_at`` count as duplicates.
    """
    checks = {
        "n_no_run": ~is_present("run"),
        "n_no_accession": ~is_present("accession"),
        "n_no_quantity": ~is_present("quantity"),
        "n_text_quantity": is_present("quantity") & to_number("quantity").isNull(),
        "n_groups": token_count("accession") > 1,
        "n_mismatches": ~is_aligned(),
    }
    row_count = col("count")
    records = report.drop("received_at")
    per_study = (
        aggregate_duplicates(
            records, records.columns, RUN_KEY, count("*").alias("count")
        )
        .groupBy(STUDY_ID)
        .agg(
            F.sum(row_count).alias("n_rows"),
            *(
                F.sum(row_count * condition.cast("int")).alias(name)
                for name, condition in checks.items()
            ),
            F.sum(row_count - 1).alias("n_repeats"),
        )
    )
    metric_cols = per_study.columns[1:]
    grain = expr(
        "CASE grouping_id() WHEN 0 THEN 'study' WHEN 1 THEN 'lab' ELSE 'all' END"
    )
    return (
        with_lab(per_study, studies)
        .rollup("lab", STUDY_ID)
        .agg(grain.alias("grain"), *(F.sum(name).alias(name) for name in metric_cols))
        .select("grain", "lab", STUDY_ID, *metric_cols)
    )


def compute_run_quality(
    cells: DataFrame, contaminants: DataFrame, min_depth_ratio: float = 0.5
) -> DataFrame:
    """Compute depth, intensity and contamination metrics for each run.

    ``is_thin`` flags runs that detect fewer proteins than ``min_depth_ratio`` times the study median.
    """
    signal = expr("if(mean_quantity > 0, mean_quantity, NULL)")
    flagged = flag_contaminants(cells, contaminants, "accession", "is_listed")
    intensities = materialize(
        flagged.select(
            *RUN_KEY, "is_listed", signal.alias("signal"), log2(signal).alias("level")
        )
    )
    run_stats = materialize(
        compute_group_medians(
            intensities,
            RUN_KEY,
            "level",
            "median_log2",
            count("*").alias("n_proteins"),
            count("signal").alias("n_detected"),
            zeroifnull(F.sum("signal")).alias("total_quantity"),
            expr(
                "sum(if(is_listed, coalesce(signal, 0), 0)) / sum(signal) AS contaminant_share"
            ),
        )
    )
    return join_summary(
        run_stats,
        compute_group_medians(run_stats, [STUDY_ID], "n_detected", "usual"),
        [STUDY_ID],
    ).select(
        *RUN_KEY,
        "n_proteins",
        "n_detected",
        "total_quantity",
        "median_log2",
        "contaminant_share",
        (col("n_detected") < col("usual") * min_depth_ratio).alias("is_thin"),
    )


def compute_bait_recovery(cells: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the quantity, rank and share of each run's bait. Failed pull-downs lack the bait."""
    cells = materialize(cells.select(*RUN_KEY, "accession", "mean_quantity"))
    bait_quantities = cells.selectExpr(
        *RUN_KEY, "accession AS bait", "mean_quantity AS bait_quantity"
    )
    pull_downs = measure(
        labels.filter(col("bait") != CONTROL_BAIT)
        .join(bait_quantities, [*RUN_KEY, "bait"], "left")
        .fillna({"bait_quantity": 0.0})
    )
    bait_stats = (
        cells.filter("mean_quantity > 0")
        .join(pull_downs.side(*RUN_KEY, "bait_quantity"), RUN_KEY)
        .filter("bait_quantity > 0")
        .groupBy(*RUN_KEY)
        .agg(
            expr("count_if(mean_quantity > bait_quantity) + 1 AS bait_rank"),
            expr("max(bait_quantity) / sum(mean_quantity) AS bait_share"),
        )
    )
    return pull_downs.rows.withColumn("recovered", col("bait_quantity") > 0).join(
        bait_stats, RUN_KEY, "left"
    )


def find_carryover_suspects(cells: DataFrame, labels: DataFrame) -> DataFrame:
    """Find runs that detect the preceding run's bait when it differs from their own.

    ``labels`` must include ``acquired_at``; runs where it is null are excluded.
    """
    timestamped = labels.dropna(subset=["acquired_at"])
    ordered_runs = number_rows(timestamped, [STUDY_ID], ["acquired_at", "run"], "turn")
    previous_runs = ordered_runs.filter(col("bait") != CONTROL_BAIT).selectExpr(
        STUDY_ID, "turn + 1 AS turn", "run AS previous_run", "bait AS accession"
    )
    # For each pair of consecutive runs, look up the earlier run's bait in both runs.
    lookup_keys = measure(
        ordered_runs.join(previous_runs, [STUDY_ID, "turn"])
        .filter("bait IS DISTINCT FROM accession")
        .selectExpr(STUDY_ID, "run AS later_run", "previous_run", "accession")
        .withColumn("run", explode(array("later_run", "previous_run")))
    )
    return (
        cells.join(lookup_keys.side(), [*RUN_KEY, "accession"])
        .groupBy(STUDY_ID, "later_run", "previous_run", "accession")
        .agg(
            expr("sum(if(run = later_run, mean_quantity, 0)) AS quantity"),
            expr("sum(if(run = previous_run, mean_quantity, 0)) AS previous_quantity"),
        )
        .filter("quantity > 0")
        .withColumnsRenamed({"later_run": "run", "accession": "carried_bait"})
    )
