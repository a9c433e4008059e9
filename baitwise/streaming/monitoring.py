"""Streaming jobs that monitor the facility's incoming measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lag,
    lit,
    transform,
    when,
)

from baitwise.conventions import CONTROL_BAIT, RUN_KEY, STUDY_ID
from baitwise.distributed.checkpoints import materialize, measure
from baitwise.distributed.joins import join_summary
from baitwise.distributed.ordering import SortedGroups
from baitwise.functions.numbers import to_number
from baitwise.functions.text import (
    is_present,
    missing_to_null,
    split_tokens,
    strip,
    normalize_bait,
)
from baitwise.operators.runs import with_lab
from baitwise.sources.load_tables import AppendTable, KeyedTable, KeyLookup
from baitwise.streaming.job import StreamJob

INTAKE_METRICS = ("n_rows", "n_runs", "n_late", "n_unquantified")
LAB_DAY_KEY = ("acquired_on", "lab")
RUN_BAIT_KEY = (STUDY_ID, "run", "bait")


class DailyIntake(StreamJob):
    """Maintains ``days``: row, run, late and unquantified counts per lab and acquisition date.

    Each batch's counts are added to the stored totals. The ``runs`` table tracks which runs have
    already been counted for each date, so the stream itself is stateless.
    """

    inputs = ("peptide_report",)

    def __init__(
        self, spark: SparkSession, output: str, studies: DataFrame, late_hours: int = 24
    ):
        super().__init__(spark, output)
        self.studies = studies
        self.late_hours = late_hours
        days_schema = "lab string, acquired_on date, " + ", ".join(
            f"{name} bigint" for name in INTAKE_METRICS
        )
        runs_schema = "study_id bigint, run string, acquired_on date"
        self.runs = AppendTable(spark, f"{output}/runs", runs_schema, bucket_by=RUN_KEY)
        self.days = KeyedTable(spark, f"{output}/days", days_schema, LAB_DAY_KEY)

    def apply(self, load_id: str, batch_df: DataFrame) -> None:
        is_late = expr(
            f"received_at > acquired_at + INTERVAL {self.late_hours:d} HOURS"
        )
        acquired_on = col("acquired_at").cast("date").alias("acquired_on")
        counts_df = batch_df.groupBy(
            STUDY_ID, missing_to_null("run").alias("run"), acquired_on
        ).agg(
            count("*").alias("n_rows"),
            count_if(is_late).alias("n_late"),
            count_if(to_number("quantity").isNull()).alias("n_unquantified"),
        )
        incoming = KeyLookup.of(
            with_lab(counts_df, self.studies), [*RUN_KEY, "acquired_on"]
        )
        new_runs_df = materialize(self.runs.lacking(incoming).dropna(subset=["run"]))
        increments_df = incoming.rows.withColumn("n_runs", lit(0)).unionByName(
            new_runs_df.selectExpr(*LAB_DAY_KEY, "1 AS n_runs"),
            allowMissingColumns=True,
        )
        # Write days first, so a retry after a failure between the writes still detects new runs.
        self.days.merge(load_id, increments_df, self._add_up)
        self.runs.append(load_id, new_runs_df)

    def result(self) -> DataFrame:
        return self.days.read()

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        return df.groupBy(*LAB_DAY_KEY).agg(
            *(F.sum(name).alias(name) for name in INTAKE_METRICS)
        )


class AcquisitionBatches(StreamJob):
    """Maintains ``batches``: each study's acquisition sessions, split at gaps over ``gap_hours``.

    Rows are pre-aggregated by run and time slot. Slots are ``gap_hours`` long, so a session gap
    cannot fit inside one, and sessions can be derived from each slot's first and last timestamps.
    """

    inputs = ("peptide_report",)

    def __init__(self, spark: SparkSession, output: str, gap_hours: int = 6):
        super().__init__(spark, output)
        self.gap_hours = gap_hours
        time_fields = "started_at timestamp_ntz, ended_at timestamp_ntz"
        slots_schema = (
            f"study_id bigint, slot bigint, run string, {time_fields}, n_rows bigint"
        )
        batches_schema = f"study_id bigint, {time_fields}, n_runs bigint, n_rows bigint"
        self.slots = KeyedTable(
            spark, f"{output}/slots", slots_schema, [STUDY_ID, "slot", "run"]
        )
        self.batches = KeyedTable(
            spark, f"{output}/batches", batches_schema, [STUDY_ID, "started_at"]
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        (report_df,) = streams
        hours_expr = (
            "timestampdiff(HOUR, TIMESTAMP_NTZ '0001-01-01 00:00:00', acquired_at)"
        )
        return report_df.filter(
            is_present("run") & col("acquired_at").isNotNull()
        ).selectExpr(
            STUDY_ID,
            f"{hours_expr} div {self.gap_hours:d} AS slot",
            "run",
            "acquired_at AS started_at",
            "acquired_at AS ended_at",
            "1L AS n_rows",
        )

    def apply(self, load_id: str, batch_df: DataFrame) -> None:
        incoming = KeyLookup.of(self._add_up(batch_df), [STUDY_ID])
        self.slots.merge(load_id, incoming.rows, self._add_up)
        self.batches.replace(
            load_id, incoming, self._batches(self.slots.matching(incoming))
        )

    def result(self) -> DataFrame:
        return self.batches.read()

    @staticmethod
    def _add_up(
        df: DataFrame, group_cols: tuple[str, ...] = (STUDY_ID, "slot", "run")
    ) -> DataFrame:
        return df.groupBy(*group_cols).agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_rows").alias("n_rows"),
        )

    def _batches(self, slots_df: DataFrame) -> DataFrame:
        slots_df = materialize(slots_df)
        # Window partitions stay small: a few slots per day, regardless of a study's row count.
        window = Window.partitionBy(STUDY_ID).orderBy("slot")
        gap_cutoff = lag("ended_at").over(window) + expr(
            f"INTERVAL {self.gap_hours:d} HOURS"
        )
        start_slot = when(
            gap_cutoff.isNull() | (col("started_at") > gap_cutoff), col("slot")
        )
        slot_to_batch_df = (
            self._add_up(slots_df, (STUDY_ID, "slot"))
            .withColumn("opening", start_slot)
            .select(STUDY_ID, "slot", F.max("opening").over(window).alias("batch"))
        )
        return (
            join_summary(slots_df, slot_to_batch_df, [STUDY_ID, "slot"])
            .groupBy(STUDY_ID, "batch")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                count_distinct("run").alias("n_runs"),
                F.sum("n_rows").alias("n_rows"),
            )
            .drop("batch")
        )


class BaitCheck(StreamJob):
    """Maintains ``checks``: the number of report rows confirming each run sheet entry's bait.

    A row counts if it reports that bait in the same run, within ``within_days`` of the entry.
    Entries and protein detections share one ``events`` table. When either arrives, the counts for
    that run and protein are recomputed from the table.
    """

    inputs = ("run_baits", "peptide_report")

    def __init__(self, spark: SparkSession, output: str, within_days: int = 7):
        super().__init__(spark, output)
        self.within_days = within_days
        key_fields = "study_id bigint, run string, bait string"
        events_schema = (
            f"{key_fields}, happened_at timestamp_ntz, is_entry boolean, n_rows bigint"
        )
        checks_schema = f"{key_fields}, entered_at timestamp_ntz, n_rows bigint"
        self.events = AppendTable(
            spark, f"{output}/events", events_schema, bucket_by=RUN_KEY
        )
        self.checks = KeyedTable(
            spark, f"{output}/checks", checks_schema, [*RUN_BAIT_KEY, "entered_at"]
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        sheet_df, report_df = streams
        proteins = explode(array_distinct(transform(split_tokens("accession"), strip)))
        entries_df = sheet_df.select(
            STUDY_ID, "run", normalize_bait("bait"), "entered_at", lit(True)
        )
        detections_df = report_df.select(
            STUDY_ID, "run", proteins, "received_at", lit(False)
        )
        return (
            entries_df.union(detections_df)
            .toDF(*RUN_BAIT_KEY, "happened_at", "is_entry")
            .filter(col("run").isNotNull() & (col("bait") != CONTROL_BAIT))
        )

    def apply(self, load_id: str, batch_df: DataFrame) -> None:
        counts_df = batch_df.groupBy(*batch_df.columns).agg(count("*").alias("n_rows"))
        incoming = KeyLookup.of(counts_df, RUN_BAIT_KEY)
        self.events.append(load_id, incoming.rows)
        events_df = materialize(self.events.matching(incoming))
        entries = measure(
            events_df.filter("is_entry").select(*RUN_BAIT_KEY, "happened_at").distinct()
        )
        detections_df = events_df.filter("NOT is_entry").join(
            entries.side(), list(RUN_BAIT_KEY), "left_semi"
        )
        self.checks.upsert(load_id, self._count_in_reach(entries.rows, detections_df))

    def result(self) -> DataFrame:
        return self.checks.read().withColumn("confirmed", col("n_rows") > 0)

    def _count_in_reach(
        self, entries_df: DataFrame, detections_df: DataFrame
    ) -> DataFrame:
        """Count detections in each entry's time range, using running sums to avoid a range join."""
        interval = f"INTERVAL {self.within_days:d} DAYS"
        bounds_df = entries_df.selectExpr(
            *RUN_BAIT_KEY,
            "happened_at AS entered_at",
            f"stack(2, -1, happened_at - {interval}, 1, happened_at + {interval}) AS (side, moment)",
            "0L AS n_rows",
        )
        counts_df = detections_df.selectExpr(
            *RUN_BAIT_KEY, "NULL", "0", "happened_at", "n_rows"
        )
        return (
            SortedGroups.of(
                bounds_df.union(counts_df), RUN_BAIT_KEY, ["moment", "side"]
            )
            .with_running_sum("so_far", "n_rows")
            .rows.filter("side != 0")
            .groupBy(*RUN_BAIT_KEY, "entered_at")
            .agg(expr("sum(side * so_far) AS n_rows"))
        )
