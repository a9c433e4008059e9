"""Skew-tolerant joins that distribute a hot key across many tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from baitwise.distributed.checkpoints import measure
from baitwise.session import get_task_count

ROWS_PER_SALT = 64


def join_summary(
    df: DataFrame, summary_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a just-aggregated ``summary_df``, with one row per key, back to ``df``.

    Adaptive query execution (AQE) splits a skewed key only if both sides of the join come directly
    from a shuffle. An aggregate already partitioned by the join key would skip that shuffle, so
    its key is passed through a generator to hide the partitioning from Spark.
    """
    return df.join(summary_df.withColumn(on[0], explode(array(on[0]))), list(on), how)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys to spread their matches across tasks.

    Such a join can be expensive even when its inputs are small, so AQE does not help. Each key's
    ``left`` rows are hashed into salt buckets of about ``rows_per_salt`` rows, and its ``right``
    rows are replicated to every bucket. ``left`` is scanned twice and should be cheap to read.
    """
    on = list(on)
    hot_keys = measure(
        left.groupBy(*on)
        .agg(ceil(count("*") / rows_per_salt).alias("_salts"))
        .filter("_salts > 1")
    )
    if hot_keys.n_rows == 0:
        return left.join(right, on)

    n_salts = coalesce("_salts", lit(1))
    salted_left = left.join(hot_keys.side(), on, "left").select(
        *left.columns, pmod(xxhash64(*left.columns), n_salts).alias("_salt")
    )
    replicated_right = right.join(hot_keys.side(), on, "left").select(
        *right.columns, explode(sequence(lit(0), n_salts - 1)).alias("_salt")
    )
    n_tasks = get_task_count(left.sparkSession)
    keys = [*on, "_salt"]
    shuffled_right = replicated_right.repartition(n_tasks, *keys)
    return (
        salted_left.repartition(n_tasks, *keys)
        .hint("merge")
        .join(shuffled_right, keys)
        .drop("_salt")
    )
