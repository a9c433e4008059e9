"""Exact per-group order statistics that do not require a group to fit in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    least,
    lit,
    median,
    percentile_approx,
    try_divide,
    when,
)

from baitwise.distributed.checkpoints import measure
from baitwise.distributed.joins import join_summary
from baitwise.distributed.ordering import SortedGroups

SKETCH_ACCURACY = 10_000


def compute_group_medians(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    output_col: str,
    *extra_aggs: Column,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Compute the exact median of ``value_col`` and any ``extra_aggs`` per group.

    Spark's ``median`` keeps a count for every distinct value of a group in one task. For groups
    larger than ``accuracy``, a quantile sketch first finds bounds guaranteed to contain the median.
    Clamping values to those bounds preserves the median and leaves only about ``8 / accuracy`` of
    the values distinct. ``df`` is scanned more than once.
    """
    large_groups = measure(df.groupBy(*by).count().filter(col("count") > accuracy))
    value = col(value_col)
    if large_groups.n_rows:
        margin = 3 / accuracy
        bounds = measure(
            df.join(large_groups.side(*by), list(by))
            .groupBy(*by)
            .agg(
                percentile_approx(
                    value_col, [0.5 - margin, 0.5 + margin], accuracy
                ).alias("_ends")
            )
        )
        df = df.join(bounds.side(), list(by), "left")
        low, high = col("_ends")[0], col("_ends")[1]
        value = when(value < low, low).when(value > high, high).otherwise(value)
    return df.groupBy(*by).agg(median(value).alias(output_col), *extra_aggs)


def compute_medians_from_counts(
    counts_df: DataFrame,
    by: Sequence[str],
    value_col: str,
    count_col: str,
    output_col: str,
) -> DataFrame:
    """Compute the exact median per group from distinct values and their frequencies."""
    sorted_groups = SortedGroups.of(counts_df, by, [value_col])
    totals_df = sorted_groups.rows.groupBy(*by).agg(F.sum(count_col).alias("_total"))
    cumulative = col("_reached")
    total = col("_total")
    return (
        join_summary(
            sorted_groups.with_running_sum("_reached", count_col).rows, totals_df, by
        )
        .filter(
            (2 * cumulative >= total) & (2 * (cumulative - col(count_col)) <= total)
        )
        .groupBy(*by)
        .agg(avg(value_col).alias(output_col))
    )


def with_q_values(
    tests_df: DataFrame, by: Sequence[str], test_id_col: str
) -> DataFrame:
    """Add ``q_value``: the Benjamini-Hochberg adjustment of each group's non-null ``p_value``."""
    p_value = col("p_value")
    n_tests = col("_n_tests")
    sorted_groups = SortedGroups.of(
        tests_df, by, [p_value.desc_nulls_last(), test_id_col]
    )
    test_counts = measure(
        sorted_groups.rows.groupBy(*by).agg(count(p_value).alias("_n_tests"))
    )
    adjusted_p_value = try_divide(p_value * n_tests, n_tests - col("_from_top") + 1)
    return (
        sorted_groups.joined(test_counts.side())
        .with_row_number("_from_top")
        .with_running_min("q_value", adjusted_p_value)
        .rows.select(
            *tests_df.columns,
            when(p_value.isNotNull(), least("q_value", lit(1.0))).alias("q_value"),
        )
    )
