"""Parquet tables partitioned so that a single study can be read without a full scan.

One partition per study would create millions of small files. Instead, studies with adjacent ids
share a partition, and each file is sorted by study so that Parquet statistics can prune the rest.
A very large study is written by several tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftright

from baitwise.conventions import STUDY_ID
from baitwise.distributed.folders import claim_output_path

BLOCK_COLUMN = "study_block"

# Each partition holds the 64 studies whose ids differ only in the lowest six bits.
BLOCK_BITS = 6


def write_by_study(
    frame: DataFrame,
    path: str,
    expand: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Overwrite the table at ``path`` with ``frame`` and return the written table.

    ``expand`` converts compact rows to their storage format after the shuffle and sort.
    """
    partitioned_df = expand(
        frame.withColumn(BLOCK_COLUMN, shiftright(STUDY_ID, BLOCK_BITS))
        .hint("rebalance", BLOCK_COLUMN)
        .sortWithinPartitions(BLOCK_COLUMN, STUDY_ID)
    )
    (
        partitioned_df.write.partitionBy(BLOCK_COLUMN)
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .parquet(claim_output_path(frame.sparkSession, path))
    )
    return (
        frame.sparkSession.read.schema(partitioned_df.schema)
        .parquet(path)
        .drop(BLOCK_COLUMN)
    )


def read_study(spark: SparkSession, path: str, study_id: int) -> DataFrame:
    """Read one study's rows from a table written by ``write_by_study``."""
    study_filter = (col(BLOCK_COLUMN) == (study_id >> BLOCK_BITS)) & (
        col(STUDY_ID) == study_id
    )
    return spark.read.parquet(path).filter(study_filter).drop(BLOCK_COLUMN)
