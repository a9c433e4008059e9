"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from baitwise.sources.tables import SCHEMAS

# By default, Spark ignores files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE = "3650000d"


class StreamJob(ABC):
    """A streaming job that loads each micro-batch into tables under ``output``.

    On restart, Spark replays the unfinished batch with the same ID, and the tables skip loads that
    are already committed. These idempotent writes provide exactly-once semantics.
    """

    # Input table names, each with its own input directory.
    inputs: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Return the single stream whose micro-batches are passed to ``apply``."""
        (stream,) = streams
        return stream

    @abstractmethod
    def apply(self, load_id: str, batch_df: DataFrame) -> None:
        """Update the stored tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result for all batches processed so far."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, or with ``availableNow`` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.option("checkpointLocation", f"{self.output}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(
                lambda batch_df, batch_id: self.apply(f"batch-{batch_id}", batch_df)
            )
            .start()
        )

    def watch(
        self,
        *input_dirs: str,
        every: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the query on files arriving in ``input_dirs``, one directory per input table."""
        options = {"maxFileAge": UNLIMITED_FILE_AGE}
        if files_per_batch:
            options["maxFilesPerTrigger"] = str(files_per_batch)
        streams = (
            self.read_inbox(self.spark.readStream.options(**options), table, input_dir)
            for table, input_dir in zip(self.inputs, input_dirs, strict=True)
        )
        return self.start(*streams, every=every)

    def read_inbox(
        self, reader: DataStreamReader, table: str, input_dir: str
    ) -> DataFrame:
        """Stream Parquet files from an input directory using the table's declared schema."""
        return reader.schema(SCHEMAS[table]).parquet(input_dir)

    def deliver(self, df: DataFrame, input_dir: str) -> None:
        """Append rows to an input directory in the format that ``read_inbox`` expects."""
        df.write.mode("append").parquet(input_dir)
