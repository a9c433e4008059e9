"""Exact duplicate detection for large tables of mostly unique rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from baitwise.distributed import grouping

SALT_COLUMN = "_salt"


def aggregate_duplicates(
    df: DataFrame,
    columns: Sequence[str],
    partition_cols: Sequence[str],
    *agg_exprs: Column,
) -> DataFrame:
    """Group mostly unique rows by ``columns`` and aggregate with ``agg_exprs``.

    Map-side aggregation would not shrink the shuffle and would hold a whole input split in memory,
    so the rows are repartitioned first. Rows with the same ``partition_cols``, a subset of
    ``columns``, are co-located so that they compress well. If any such group is too large for one
    task, the keys are salted.
    """
    n_rows, max_group_size = (
        df.groupBy(*partition_cols).count().agg(F.sum("count"), F.max("count")).first()
    )
    n_salts = math.ceil((max_group_size or 1) / grouping.ROWS_PER_TASK)
    salted_df = df.withColumn(SALT_COLUMN, pmod(xxhash64(*columns), lit(n_salts)))
    partitioned_df = grouping.repartition_by_row_count(
        salted_df, [*partition_cols, SALT_COLUMN], n_rows or 0
    )
    return (
        partitioned_df.groupBy(*columns, SALT_COLUMN).agg(*agg_exprs).drop(SALT_COLUMN)
    )
