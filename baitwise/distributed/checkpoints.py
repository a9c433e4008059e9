"""Checkpoint intermediate results so they are computed once and survive executor loss."""

from __future__ import annotations

import gc
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, count, expr
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from baitwise.distributed.folders import (
    scratch_folder,
    get_shared_folder,
    create_temp_folder,
)
from baitwise.session import get_broadcast_threshold, is_single_machine

OBSERVATION_NAME = "measured"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared folder and return the checkpointed DataFrame."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``frame`` and compute numeric or string aggregate metrics in the same pass."""
    observed_df = frame.observe(OBSERVATION_NAME, *metrics.values())
    materialized_df = materialize(observed_df)
    # An Observation would wait for a listener event, which a busy application can drop, and in
    # Spark 4.1 fitted MLlib models no longer serialize once their session has used one.
    metrics_row = (
        observed_df._jdf.queryExecution().observedMetrics().apply(OBSERVATION_NAME)
    )
    return materialized_df, {
        name: metrics_row.get(index) for index, name in enumerate(metrics)
    }


def stage(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as a temporary Parquet table.

    Unlike a checkpoint, the table is compressed, supports column pruning and gives the planner an
    accurate size. Upstream shuffle files are released immediately; the table is kept until the
    application ends.
    """
    return _materialize_as_parquet(frame, create_temp_folder(frame.sparkSession))


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Like ``stage``, but delete the table on exit. Use for large tables read only in the block."""
    with scratch_folder(frame.sparkSession) as folder:
        yield _materialize_as_parquet(frame, folder)


def _materialize_as_parquet(frame: DataFrame, folder: str) -> DataFrame:
    spark = frame.sparkSession
    path = f"{folder}/table"
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(frame.schema).parquet(path)


def release_finished_jobs(spark: SparkSession) -> None:
    """Trigger garbage collection on the driver to free the state of unreferenced jobs.

    Spark cleans up their broadcasts and shuffle metadata only after a garbage collection, which it
    requests every 30 minutes. Until then the heap grows with each job. This is a no-op on a single
    machine, where tasks share the driver's heap and trigger collections anyway.
    """
    if not is_single_machine(spark):
        gc.collect()
        spark._jvm.System.gc()


@dataclass(frozen=True)
class MaterializedFrame:
    """A materialized DataFrame with its exact row count, size in bytes and requested metrics."""

    rows: DataFrame
    n_rows: int
    n_bytes: int
    figures: dict[str, Any]

    @property
    def is_small(self) -> bool:
        """Whether the measured size is within the session's broadcast threshold."""
        return self.n_bytes <= get_broadcast_threshold(self.rows.sparkSession)

    def side(self, *columns: Column | str) -> DataFrame:
        """Return the DataFrame, optionally projected to ``columns``, as the lookup side of a join.

        It is broadcast only if ``is_small``. Otherwise the join shuffles, and adaptive query
        execution handles skewed keys.
        """
        lookup_df = self.rows.select(*columns) if columns else self.rows
        return broadcast(lookup_df) if self.is_small else lookup_df


def measure(frame: DataFrame, **metrics: Column) -> MaterializedFrame:
    """Like ``materialize_with_metrics``, but also compute the row count and size in bytes."""
    width_exprs = [str(8 * (len(frame.columns) + 1))] + [
        f"coalesce(octet_length(cast(`{field.name}` AS string)), 0)"
        for field in frame.schema
        if isinstance(field.dataType, VARIABLE_WIDTH_TYPES)
    ]
    n_bytes = expr(f"coalesce(sum({' + '.join(width_exprs)}), 0)")
    df, stats = materialize_with_metrics(
        frame, _n_rows=count("*"), _n_bytes=n_bytes, **metrics
    )
    return MaterializedFrame(df, stats.pop("_n_rows"), stats.pop("_n_bytes"), stats)
