"""Incremental merges of scores, bait entries and revised runs into persistent tables.

Loads are idempotent and order-independent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from baitwise.conventions import (
    CELL_KEY,
    PAIR_KEY,
    PLACEHOLDER_BAIT,
    RUN_KEY,
    SCORE_THRESHOLD,
)
from baitwise.distributed.checkpoints import materialize
from baitwise.distributed.joins import join_summary
from baitwise.functions.text import is_present, normalize_bait
from baitwise.operators.cells import report_cells
from baitwise.operators.cleaning import clean_observations, is_aligned
from baitwise.operators.hits import is_complete, meets_threshold
from baitwise.sources.load_tables import AppendTable, KeyedTable, KeyLookup
from baitwise.sources.tables import SCHEMAS


class CurrentScores:
    """Stores the latest score per study, bait and prey, breaking ties by highest score."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{SCHEMAS['bait_scores']}, first_scored_at timestamp_ntz"
        self.table = KeyedTable(spark, f"{folder}/scores", schema, PAIR_KEY)
        self.quarantine = AppendTable(
            spark, f"{folder}/quarantine", SCHEMAS["bait_scores"]
        )

    def load(self, load_id: str, scores: DataFrame) -> None:
        """Merge score rows, quarantining those without a bait, a prey or a numeric score."""
        self.quarantine.append(load_id, scores.filter(~is_complete()))
        self.merge(load_id, scores)

    def merge(self, load_id: str, scores: DataFrame) -> None:
        """Like ``load``, but drop incomplete rows instead of quarantining them."""
        valid_df = scores.filter(is_complete()).withColumn(
            "first_scored_at", col("scored_at")
        )
        self.table.merge(load_id, valid_df, self._winners)

    def read(self, threshold: float = SCORE_THRESHOLD) -> DataFrame:
        """Return the current scores with an ``is_hit`` column."""
        return self.table.read().withColumn("is_hit", meets_threshold(threshold))

    @staticmethod
    def _winners(scores: DataFrame) -> DataFrame:
        return (
            scores.groupBy(*PAIR_KEY)
            .agg(
                F.max(struct("scored_at", "score")).alias("winner"),
                F.min("first_scored_at").alias("first_scored_at"),
            )
            .select(*PAIR_KEY, "winner.*", "first_scored_at")
        )


class CurrentSheet:
    """Stores each run's bait according to its latest sheet entries.

    The minimum and maximum bait at the latest timestamp are stored. That is enough to detect
    conflicts, even when entries with the same timestamp arrive in different loads.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = "study_id bigint, run string, entered_at timestamp_ntz, low string, high string"
        self.table = KeyedTable(spark, f"{folder}/sheet", schema, RUN_KEY)
        self.quarantine = AppendTable(
            spark, f"{folder}/quarantine", SCHEMAS["run_baits"]
        )

    def load(self, load_id: str, entries_df: DataFrame) -> None:
        """Merge sheet entries, quarantining those without a run."""
        self.quarantine.append(load_id, entries_df.filter("run IS NULL"))
        self.table.merge(load_id, self._accepted(entries_df), self._latest)

    def read(self) -> DataFrame:
        """Return each run's current bait and status: ``assigned``, ``conflict`` or ``cleared``."""
        return self._judged(self.table.read())

    @classmethod
    def of(cls, entries_df: DataFrame) -> DataFrame:
        """Compute what ``read`` would return after loading these entries, without storing them."""
        return cls._judged(cls._latest(cls._accepted(entries_df)))

    @staticmethod
    def _accepted(entries_df: DataFrame) -> DataFrame:
        bait = normalize_bait("bait")
        return entries_df.filter("run IS NOT NULL").withColumns(
            {"low": bait, "high": bait}
        )

    @staticmethod
    def _judged(latest_df: DataFrame) -> DataFrame:
        is_assigned = col("low") == col("high")
        status = (
            when(is_assigned, "assigned")
            .when(~is_assigned, "conflict")
            .otherwise("cleared")
        )
        return latest_df.select(
            *RUN_KEY,
            when(is_assigned, col("low")).otherwise(PLACEHOLDER_BAIT).alias("bait"),
            status.alias("status"),
            "entered_at",
        )

    @staticmethod
    def _latest(entries_df: DataFrame) -> DataFrame:
        return (
            entries_df.groupBy(*RUN_KEY, "entered_at")
            .agg(F.min("low").alias("low"), F.max("high").alias("high"))
            .groupBy(*RUN_KEY)
            .agg(F.max(struct("entered_at", "low", "high")).alias("latest"))
            .select(*RUN_KEY, "latest.*")
        )


class RevisedMeans:
    """Stores protein-by-run means, where a revised export of a run replaces the entire run.

    Revised rows are retained in ``exports``, and a run's cells are recomputed from its highest
    revision. A revision can therefore span several loads, and a stale revision cannot overwrite a
    newer one. Each row is weighted by its maximum duplicate count in any single load, so
    redelivered rows have no effect.
    """

    FIRST_LOAD = "start"

    def __init__(self, spark: SparkSession, folder: str):
        schema = (
            "study_id bigint, run string, accession string, mean_quantity double, "
            "n_observations bigint, revision int"
        )
        self.table = KeyedTable(
            spark, f"{folder}/means", schema, CELL_KEY, bucket_by=RUN_KEY
        )
        exports_schema = f"{SCHEMAS['report_revisions']}, n_copies bigint"
        self.exports = AppendTable(
            spark, f"{folder}/exports", exports_schema, bucket_by=RUN_KEY
        )
        self.quarantine = AppendTable(
            spark, f"{folder}/quarantine", SCHEMAS["report_revisions"]
        )

    def start(self, report: DataFrame) -> None:
        """Initialize the table from the original report, unless it is already initialized."""
        cells_df = report_cells(report).withColumn("revision", lit(None).cast("int"))
        self.table.upsert(self.FIRST_LOAD, cells_df)

    def load(self, load_id: str, revisions: DataFrame) -> None:
        """Merge revised exports, quarantining rows with no run or with mismatched list lengths."""
        if not self.table.has(self.FIRST_LOAD):
            raise ValueError(
                "the table must be started from a report before it can be revised"
            )
        self.quarantine.append(
            load_id, revisions.filter(~is_present("run") | ~is_aligned())
        )
        if self.table.has(load_id):
            return
        columns = self.quarantine.read().columns
        counts_df = revisions.filter(is_present("run")).groupBy(*columns).count()
        self.exports.append(load_id, counts_df.withColumnRenamed("count", "n_copies"))

        affected_runs = KeyLookup.of(
            revisions.filter(is_present("run")).select(*RUN_KEY).distinct(), RUN_KEY
        )
        grouped_exports = self.exports.matching(affected_runs).groupBy(*columns)
        deduped_df = materialize(
            grouped_exports.agg(F.max("n_copies").alias("n_copies"))
        )
        max_revision_df = deduped_df.groupBy(*RUN_KEY).agg(
            F.max("revision").alias("revision")
        )
        cells_df = (
            clean_observations(
                join_summary(deduped_df, max_revision_df, [*RUN_KEY, "revision"])
            )
            .dropna(subset=["accession"])
            .groupBy(*CELL_KEY, "revision")
            .agg(
                expr("sum(quantity * n_copies) / sum(n_copies) AS mean_quantity"),
                expr("sum(n_copies) AS n_observations"),
            )
        )
        self.table.replace(load_id, affected_runs, cells_df)

    def read(self) -> DataFrame:
        """Return the current cells, marked ``kept``, ``updated`` or ``inserted`` since the first load."""
        cells_df = self.table.read()
        lookup = KeyLookup.of(cells_df.filter("revision IS NOT NULL"), CELL_KEY)
        initial_df = self.table.matching(lookup, as_of=self.FIRST_LOAD)
        revised_df = lookup.rows.join(
            initial_df.selectExpr(*CELL_KEY, "'updated' AS outcome"), CELL_KEY, "left"
        )
        unchanged_df = cells_df.filter("revision IS NULL").withColumn(
            "outcome", lit("kept")
        )
        return unchanged_df.unionByName(revised_df.fillna({"outcome": "inserted"}))


def merge_scores(spark: SparkSession, scores: str, output: str, load_id: str) -> None:
    """Merge one load of scores into the current scores table in the output directory."""
    CurrentScores(spark, output).load(load_id, spark.read.parquet(scores))


def merge_sheet(spark: SparkSession, sheet: str, output: str, load_id: str) -> None:
    """Merge one load of bait entries into the current sheet table in the output directory."""
    CurrentSheet(spark, output).load(load_id, spark.read.parquet(sheet))


def merge_runs(
    spark: SparkSession, report: str, revisions: str, output: str, load_id: str
) -> None:
    """Merge one load of revised runs into the means table, initializing it from the report if needed."""
    means = RevisedMeans(spark, output)
    means.start(spark.read.parquet(report))
    means.load(load_id, spark.read.parquet(revisions))
