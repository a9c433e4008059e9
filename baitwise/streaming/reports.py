"""Streaming jobs that process incoming report files and report rows."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, expr, lit, when, zeroifnull
from pyspark.sql.streaming import DataStreamReader

from baitwise.conventions import CELL_KEY, FILE_ID, RUN_KEY, STUDY_ID
from baitwise.distributed.copies import aggregate_duplicates
from baitwise.functions.text import missing_to_null
from baitwise.jobs.conversion import convert_lines
from baitwise.operators.cleaning import clean_observations, is_aligned
from baitwise.operators.matrix import matrix_shapes
from baitwise.sources.load_tables import AppendTable, KeyedTable, KeyLookup
from baitwise.sources.report_files import validate_report_lines
from baitwise.sources.tables import SCHEMAS
from baitwise.sources.text_files import (
    build_blank_lines,
    number_lines,
    scan_text,
    find_skipped_files,
    write_lines,
)
from baitwise.streaming.job import StreamJob


class ReportConversion(StreamJob):
    """Converts each report file arriving in a directory and records the outcome in ``ledger``.

    Files are identified by path, as in ``read_lines``; backfilled archive files keep their numeric
    IDs. Empty and hidden files produce no rows in the stream, so the job checks for them on startup
    and after each batch, and records them as rejected.
    """

    inputs = ("report_lines",)

    def __init__(self, spark: SparkSession, output: str, id_type: str = "string"):
        super().__init__(spark, output)
        self.id_type = id_type
        self._inbox: str | None = None
        schema = (
            f"file_id {id_type}, status string, missing_columns string, "
            "n_preys bigint, n_runs bigint, total_quantity double"
        )
        self.ledger = AppendTable(spark, f"{output}/ledger", schema)

    def read_inbox(
        self, reader: DataStreamReader, table: str, input_dir: str
    ) -> DataFrame:
        self._inbox = input_dir
        self._enter_unread_files()
        return scan_text(self.spark, reader, input_dir)

    def deliver(self, df: DataFrame, input_dir: str) -> None:
        write_lines(df, input_dir, keep_others=True)

    def apply(self, load_id: str, batch_df: DataFrame) -> None:
        if self.ledger.has(load_id):
            return
        conversion = convert_lines(number_lines(batch_df, self.id_type))
        conversion.write(self.output, keep_others=True)
        shapes_df = matrix_shapes(conversion.matrices)
        metrics = {
            name: when(col("status") == "ok", zeroifnull(name))
            for name in shapes_df.columns[1:]
        }
        outcomes_df = conversion.verdicts.join(shapes_df, FILE_ID, "left").withColumns(
            metrics
        )
        self.ledger.append(load_id, outcomes_df)
        self._enter_unread_files()

    def result(self) -> DataFrame:
        return self.ledger.read().drop("missing_columns")

    def _enter_unread_files(self) -> None:
        skipped_df = (
            find_skipped_files(self.spark, self._inbox, self.id_type)
            if self._inbox
            else None
        )
        if skipped_df is None:
            return
        if not (
            new_files_df := self.ledger.lacking(KeyLookup.of(skipped_df, [FILE_ID]))
        ).isEmpty():
            null_metrics = dict.fromkeys(
                ["n_preys", "n_runs", "total_quantity"], lit(None)
            )
            rejected_df = validate_report_lines(
                build_blank_lines(new_files_df)
            ).withColumns(null_metrics)
            self.ledger.append(f"unread-{uuid.uuid4().hex}", rejected_df)


class ReportIngestion(StreamJob):
    """Deduplicates measurements into ``landed``, or ``quarantine`` if their list lengths differ.

    The deduplication key is every column except ``received_at``. Incoming rows are compared with
    the stored rows for the same runs, so duplicates are detected no matter how late they arrive.
    """

    inputs = ("peptide_report",)

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = SCHEMAS["peptide_report"]
        self.landed = AppendTable(spark, f"{output}/landed", schema, bucket_by=RUN_KEY)
        self.quarantine = AppendTable(
            spark, f"{output}/quarantine", schema, bucket_by=RUN_KEY
        )

    def apply(self, load_id: str, batch_df: DataFrame) -> None:
        dedup_cols = batch_df.drop("received_at").columns
        affected_runs = KeyLookup.of(batch_df.select(*RUN_KEY).distinct(), RUN_KEY)
        aggs = F.min("received_at").alias("received_at"), bool_and("is_new").alias(
            "is_new"
        )
        for table, condition in (
            (self.landed, is_aligned()),
            (self.quarantine, ~is_aligned()),
        ):
            incoming_df = batch_df.filter(condition).withColumn("is_new", lit(True))
            existing_df = table.matching(affected_runs).select(
                *dedup_cols, lit(False).alias("is_new")
            )
            combined_df = incoming_df.unionByName(existing_df, allowMissingColumns=True)
            table.append(
                load_id,
                aggregate_duplicates(combined_df, dedup_cols, RUN_KEY, *aggs).filter(
                    "is_new"
                ),
            )

    def result(self) -> DataFrame:
        """Return the landed and quarantined measurement counts per run."""
        landed_df = self.landed.read().selectExpr(STUDY_ID, "run", "true AS landed")
        return (
            landed_df.union(self.quarantine.read().selectExpr(STUDY_ID, "run", "false"))
            .groupBy(STUDY_ID, missing_to_null("run").alias("run"))
            .agg(
                expr("count_if(landed) AS n_landed"),
                expr("count_if(NOT landed) AS n_quarantined"),
            )
        )


class CellMeans(StreamJob):
    """Maintains the mean quantity per protein and run, stored as a sum and count in ``cells``."""

    inputs = ("peptide_report",)

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = (
            "study_id bigint, run string, accession string, quantity double, "
            "n_observations bigint, received_at timestamp_ntz"
        )
        self.cells = KeyedTable(
            spark, f"{output}/cells", schema, CELL_KEY, bucket_by=RUN_KEY
        )
        self.quarantine = AppendTable(
            spark, f"{output}/quarantine", SCHEMAS["peptide_report"]
        )

    def apply(self, load_id: str, batch_df: DataFrame) -> None:
        self.quarantine.append(load_id, batch_df.filter(~is_aligned()))
        observations_df = clean_observations(batch_df).dropna(
            subset=["run", "accession"]
        )
        self.cells.merge(
            load_id, observations_df.withColumn("n_observations", lit(1)), self._add_up
        )

    def result(self) -> DataFrame:
        return self.cells.read().selectExpr(
            *CELL_KEY,
            "quantity / n_observations AS mean_quantity",
            "n_observations",
            "received_at AS last_received_at",
        )

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        return df.groupBy(*CELL_KEY).agg(
            F.sum("quantity").alias("quantity"),
            F.sum("n_observations").alias("n_observations"),
            F.max("received_at").alias("received_at"),
        )
