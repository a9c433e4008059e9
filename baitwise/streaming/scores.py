"""Streaming jobs that process incoming scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from baitwise.conventions import SCORE_THRESHOLD, STUDY_ID
from baitwise.jobs.merging import CurrentScores
from baitwise.operators.hits import filter_significant
from baitwise.operators.overlap import exclusive_intersections, label_baits
from baitwise.sources.load_tables import AppendTable, KeyedTable, KeyLookup
from baitwise.streaming.job import StreamJob

POOLED_PAIR_KEY = ("bait", "prey")


class LiveOverlap(StreamJob):
    """Maintains ``intersections``: each study's exclusive intersections for its current scores.

    Rescoring can retract a hit, so each batch replaces all rows for the affected studies.
    """

    inputs = ("bait_scores",)

    def __init__(
        self, spark: SparkSession, output: str, threshold: float = SCORE_THRESHOLD
    ):
        super().__init__(spark, output)
        self.threshold = threshold
        self.scores = CurrentScores(spark, output)
        schema = (
            "study_id bigint, first_prey string, baits string, degree int, size bigint"
        )
        key_cols = [STUDY_ID, "first_prey"]
        self.intersections = KeyedTable(
            spark, f"{output}/intersections", schema, key_cols
        )

    def apply(self, load_id: str, batch_df: DataFrame) -> None:
        self.scores.merge(load_id, batch_df)
        affected_studies = KeyLookup.of(
            batch_df.select(STUDY_ID).distinct(), [STUDY_ID]
        )
        hits_df = filter_significant(
            self.scores.table.matching(affected_studies), threshold=self.threshold
        )
        intersections_df = exclusive_intersections(
            hits_df, F.min("prey").alias("first_prey")
        )
        self.intersections.replace(
            load_id, affected_studies, label_baits(intersections_df)
        )

    def result(self) -> DataFrame:
        return self.intersections.read()


class FirstHits(StreamJob):
    """Appends one notification to ``notices`` the first time a bait-prey pair is a hit.

    ``record`` stores each pair's earliest hit. A late-arriving earlier hit updates it without
    triggering a second notification.
    """

    inputs = ("bait_scores",)

    def __init__(
        self, spark: SparkSession, output: str, threshold: float = SCORE_THRESHOLD
    ):
        super().__init__(spark, output)
        self.threshold = threshold
        schema = "bait string, prey string, study_id bigint, score double, scored_at timestamp_ntz"
        self.notices = AppendTable(spark, f"{output}/notices", schema)
        self.record = KeyedTable(
            spark, f"{output}/record", schema, POOLED_PAIR_KEY, POOLED_PAIR_KEY
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        (scores_df,) = streams
        return filter_significant(scores_df, threshold=self.threshold).dropna(
            subset=["prey"]
        )

    def apply(self, load_id: str, batch_df: DataFrame) -> None:
        incoming = KeyLookup.of(self._earliest(batch_df), POOLED_PAIR_KEY)
        existing_df = self.record.matching(incoming)
        # Write notices first, so a retry after a failure between the writes still finds new pairs.
        self.notices.append(
            load_id, incoming.rows.join(existing_df, incoming.on, "left_anti")
        )
        self.record.upsert(
            load_id, self._earliest(incoming.rows.unionByName(existing_df))
        )

    def result(self) -> DataFrame:
        return self.record.read()

    @staticmethod
    def _earliest(hits_df: DataFrame) -> DataFrame:
        earliest_hit = expr(
            f"min(struct(scored_at, -score, {STUDY_ID}, score)) AS first"
        )
        return (
            hits_df.groupBy(*POOLED_PAIR_KEY)
            .agg(earliest_hit)
            .select(
                *POOLED_PAIR_KEY, f"first.{STUDY_ID}", "first.score", "first.scored_at"
            )
        )
