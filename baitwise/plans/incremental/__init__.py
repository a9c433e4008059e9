"""Incremental table loads and streaming backfills over historical data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from baitwise.distributed.folders import resolve_output_folder
from baitwise.jobs.merging import CurrentScores, CurrentSheet, RevisedMeans
from baitwise.sources.tables import read_in_batches, read_table
from baitwise.streaming.backfill import backfill
from baitwise.streaming.monitoring import AcquisitionBatches, BaitCheck, DailyIntake
from baitwise.streaming.reports import CellMeans, ReportConversion, ReportIngestion
from baitwise.streaming.scores import FirstHits, LiveOverlap

N_LOADS = 3


def merge_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge all score batches and return the latest score for each bait-prey pair."""
    scores_table = CurrentScores(spark, resolve_output_folder(spark, output))
    for index, batch_df in enumerate(
        read_in_batches(spark, data_dir, "bait_scores", N_LOADS)
    ):
        scores_table.load(f"history-{index}", batch_df)
    return scores_table.read()


def merge_bait_corrections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge all bait entries and corrections and return the latest bait for each run."""
    baits_table = CurrentSheet(spark, resolve_output_folder(spark, output))
    for index, batch_df in enumerate(
        read_in_batches(spark, data_dir, "run_baits", N_LOADS)
    ):
        baits_table.load(f"history-{index}", batch_df)
    return baits_table.read()


def merge_revised_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge re-exported runs into the protein-by-run means table and return the result."""
    means_table = RevisedMeans(spark, resolve_output_folder(spark, output))
    means_table.start(read_table(spark, data_dir, "peptide_report"))
    means_table.load("history", read_table(spark, data_dir, "report_revisions"))
    return means_table.read()


def stream_convert_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert report files as they arrive and return one status row per file."""
    return backfill(
        ReportConversion(spark, resolve_output_folder(spark, output), id_type="bigint"),
        data_dir,
    )


def stream_land_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest and deduplicate measurements; return ingested and quarantined counts per run."""
    return backfill(
        ReportIngestion(spark, resolve_output_folder(spark, output)), data_dir
    )


def stream_cell_means(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update protein-by-run means as rows arrive."""
    return backfill(CellMeans(spark, resolve_output_folder(spark, output)), data_dir)


def stream_daily_intake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report data volume, late arrivals and missing quantities per lab and acquisition date."""
    studies = read_table(spark, data_dir, "studies")
    return backfill(
        DailyIntake(spark, resolve_output_folder(spark, output), studies), data_dir
    )


def stream_bait_check(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check whether each manually entered bait was detected in its run within a week of entry."""
    return backfill(BaitCheck(spark, resolve_output_folder(spark, output)), data_dir)


def stream_acquisition_batches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each study's measurements into acquisition batches split by inactivity gaps."""
    return backfill(
        AcquisitionBatches(spark, resolve_output_folder(spark, output)), data_dir
    )


def stream_overlap(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each study's exclusive intersections as incoming scores add and retract hits."""
    return backfill(LiveOverlap(spark, resolve_output_folder(spark, output)), data_dir)


def stream_first_hits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the first discovery of each significant pair, emitting one notification per pair."""
    return backfill(FirstHits(spark, resolve_output_folder(spark, output)), data_dir)
