"""Ranks and running aggregates within arbitrarily large groups.

A window over ``partitionBy(group)`` sorts each group in a single task. This module instead
range-partitions rows by group *and* sort key, so a large group spans many partitions (slices).
Each slice is scanned independently, then combined with the aggregates of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    first,
    greatest,
    isnull,
    least,
    lit,
    percentile_approx,
    pmod,
    row_number,
    spark_partition_id,
    struct,
)

from baitwise.distributed.checkpoints import materialize_with_metrics

SLICE_COLUMN = "_slice"
CARRY_COLUMN = "_carried"
HEADER_COLUMN = "_header"


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``rank_col``.

    Up to the window group limit threshold, Spark prunes each input partition to ``n`` rows per
    group before the shuffle. For larger ``n``, groups are ranked using range partitioning.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n <= threshold:
        ranked_df = df.withColumn(
            rank_col, row_number().over(Window.partitionBy(*by).orderBy(*order))
        )
    else:
        ranked_df = number_rows(df, by, order, rank_col)
    return ranked_df.filter(col(rank_col) <= n).withColumn(
        rank_col, col(rank_col).cast("int")
    )


def number_rows(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group as a bigint column."""
    return SortedGroups.of(df, by, order).with_row_number(output_col).rows


def build_range_predicates(df: DataFrame, column: str, n: int) -> list[Column]:
    """Return up to ``n`` predicates that split ``df`` into ranges with similar row counts.

    ``column`` must be numeric or temporal. Every non-null value matches exactly one predicate.
    Unlike hash predicates, range predicates let scans skip files.
    """
    bounds = []
    if n > 1:
        quantiles = percentile_approx(
            column, [index / n for index in range(1, n)], 100 * n
        )
        # Collect bounds as strings so that timestamps round-trip without time zone conversion.
        bounds = (
            df.agg(array_distinct(quantiles).cast("array<string>")).first()[0] or []
        )
    data_type = df.schema[column].dataType
    above_bounds = [col(column) > lit(bound).cast(data_type) for bound in bounds]
    return [
        low & ~high for low, high in pairwise([lit(True), *above_bounds, lit(False)])
    ]


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


@dataclass(frozen=True)
class SortedGroups:
    """Rows range-partitioned into ordered slices, with chainable running aggregates."""

    sliced: DataFrame
    by: tuple[str, ...]
    order: tuple[Column | str, ...]
    n_slices: int

    @classmethod
    def of(
        cls, df: DataFrame, by: Sequence[str], order: Sequence[Column | str]
    ) -> SortedGroups:
        """Range-partition ``df``. ``by`` must be non-null and ``order`` unique within a group."""
        return cls.of_ranges(df.repartitionByRange(*by, *order), by, order)

    @classmethod
    def of_ranges(
        cls, df: DataFrame, by: Sequence[str], order: Sequence[Column | str]
    ) -> SortedGroups:
        """Like ``of``, for a DataFrame that is already range-partitioned on ``by`` and ``order``.

        Range bounds are sampled, so the slices are materialized to keep them stable.
        """
        with_slice_id = df.withColumn(SLICE_COLUMN, spark_partition_id())
        sliced_df, metrics = materialize_with_metrics(
            with_slice_id, last=F.max(SLICE_COLUMN)
        )
        return cls(sliced_df, tuple(by), tuple(order), (metrics["last"] or 0) + 1)

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far, without the slice ID."""
        return self.sliced.drop(SLICE_COLUMN)

    def joined(self, group_df: DataFrame) -> SortedGroups:
        """Join ``group_df``, which must have one row for every group."""
        return replace(self, sliced=self.sliced.join(group_df, list(self.by)))

    def headed(self, group_df: DataFrame) -> DataFrame:
        """Return the sorted rows, with a header row before each group in each partition.

        A header holds only ``by`` and the struct ``HEADER_COLUMN``, which contains the group's
        other columns from ``group_df``. These are shuffled once per group and slice rather than
        once per row. An empty group yields only a header, in an arbitrary partition.
        """
        order = (*self.by, isnull(HEADER_COLUMN), *self.order)
        return (
            self._with_headers(group_df).sortWithinPartitions(*order).drop(SLICE_COLUMN)
        )

    def in_order_with(self, group_df: DataFrame) -> DataFrame:
        """Return the sorted rows, each with its group's columns from ``group_df``.

        Unlike a join followed by a sort, this copies those columns only after the final shuffle
        and sort.
        """
        window = Window.partitionBy(SLICE_COLUMN, *self.by).orderBy(
            isnull(HEADER_COLUMN), *self.order
        )
        header = first(HEADER_COLUMN).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            self._with_headers(group_df)
            .withColumn(CARRY_COLUMN, header)
            .filter(isnull(HEADER_COLUMN))
            .select(*self.rows.columns, f"{CARRY_COLUMN}.*")
        )

    def with_row_number(self, output_col: str) -> SortedGroups:
        """Add a 1-based row number within each group."""
        return self.with_running_sum(output_col, lit(1))

    def with_running_sum(self, output_col: str, value: Column | str) -> SortedGroups:
        """Add the running sum of ``value`` within each group."""
        return self._with_running(output_col, value, F.sum, _null_safe_add)

    def with_running_min(self, output_col: str, value: Column | str) -> SortedGroups:
        """Add the running minimum of ``value`` within each group."""
        return self._with_running(output_col, value, F.min, least)

    def with_running_max(self, output_col: str, value: Column | str) -> SortedGroups:
        """Add the running maximum of ``value`` within each group."""
        return self._with_running(output_col, value, F.max, greatest)

    def _with_headers(self, group_df: DataFrame) -> DataFrame:
        """Union the rows with their headers, using the slice ID as the partition ID."""
        group_slices = self.sliced.select(*self.by, SLICE_COLUMN).distinct()
        fallback_slice = pmod(F.hash(*self.by), lit(self.n_slices))
        headers_df = group_df.join(group_slices, list(self.by), "left").select(
            *self.by,
            coalesce(SLICE_COLUMN, fallback_slice).alias(SLICE_COLUMN),
            struct(*group_df.drop(*self.by).columns).alias(HEADER_COLUMN),
        )
        combined_df = self.sliced.unionByName(headers_df, allowMissingColumns=True)
        return combined_df.repartitionById(self.n_slices, SLICE_COLUMN)

    def _with_running(
        self,
        output_col: str,
        value: Column | str,
        aggregate: Callable[[Column | str], Column],
        combine: Callable[[Column, Column], Column],
    ) -> SortedGroups:
        slice_keys = [*self.by, SLICE_COLUMN]
        slice_window = Window.partitionBy(*slice_keys).orderBy(*self.order)
        running_agg = aggregate(value).over(
            slice_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        partial_df = self.sliced.withColumn(output_col, running_agg)
        if self.n_slices == 1:
            return replace(self, sliced=partial_df)

        group_window = Window.partitionBy(*self.by).orderBy(SLICE_COLUMN)
        carry = aggregate(CARRY_COLUMN).over(
            group_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        # Only a slice's first group can span earlier slices, so this has at most one row per slice.
        carry_df = (
            self.sliced.groupBy(*slice_keys)
            .agg(aggregate(value).alias(CARRY_COLUMN))
            .withColumn(CARRY_COLUMN, carry)
            .filter(col(CARRY_COLUMN).isNotNull())
        )
        result_df = partial_df.join(broadcast(carry_df), slice_keys, "left").withColumn(
            output_col, combine(col(output_col), col(CARRY_COLUMN))
        )
        return replace(self, sliced=result_df.select(*partial_df.columns))
