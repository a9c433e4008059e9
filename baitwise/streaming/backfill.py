"""Backfill a new streaming job with historical data."""

from __future__ import annotations

from itertools import zip_longest

from pyspark.sql import DataFrame

from baitwise.distributed.folders import exists
from baitwise.session import listing_in_bulk
from baitwise.sources.tables import read_in_batches
from baitwise.streaming.job import StreamJob


def backfill(job: StreamJob, data_dir: str, n_batches: int = 3) -> DataFrame:
    """Replay the tables in ``data_dir`` through a job in arrival order and return its result.

    Each batch is written to ``<output>/inbox/<table>``, then the job resumes from its checkpoint
    and processes all available data. It can keep streaming from the same directories afterwards.
    """
    if exists(job.spark, f"{job.output}/inbox"):
        raise FileExistsError(
            f"{job.output} has been backfilled; its rows would count twice"
        )
    input_dirs = [f"{job.output}/inbox/{table}" for table in job.inputs]
    table_batches = (
        read_in_batches(job.spark, data_dir, table, n_batches) for table in job.inputs
    )
    for batches in zip_longest(*table_batches):
        for batch_df, input_dir in zip(batches, input_dirs):
            if batch_df is not None:
                job.deliver(batch_df, input_dir)
        with listing_in_bulk(job.spark):
            job.watch(*input_dirs).awaitTermination()
    return job.result()
