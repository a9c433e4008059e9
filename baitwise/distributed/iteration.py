"""Helpers that keep query plans small in iterative algorithms, regardless of iteration count."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame

from baitwise.distributed.checkpoints import MaterializedFrame, measure, stage

MAX_FRAMES_PER_STAGE = 32


class LoopCheckpointer:
    """Checkpoints loop state and resets Spark's size estimate for it.

    A regular checkpoint preserves the estimate. If the state is self-joined, the estimate is
    squared on every iteration until query planning stalls.
    """

    def __init__(self) -> None:
        self.count = 0

    def next(self, state: DataFrame, **metrics: Column) -> MaterializedFrame:
        """End an iteration by materializing ``state`` and collecting ``metrics`` via ``measure``."""
        self.count += 1
        spark = state.sparkSession
        materialized = measure(state, **metrics)
        jdf = materialized.rows._jdf
        jdf_without_stats = spark._jsparkSession.internalCreateDataFrame(
            jdf.queryExecution().toRdd(), jdf.schema(), False
        )
        return replace(materialized, rows=DataFrame(jdf_without_stats, spark))


class UnionAccumulator:
    """Accumulates the union of the materialized DataFrames produced by a loop."""

    def __init__(self, first: DataFrame):
        self._pieces = [first]

    def add(self, df: DataFrame) -> None:
        """Append a DataFrame with the same columns as the first."""
        self._pieces.append(df)
        if len(self._pieces) > MAX_FRAMES_PER_STAGE:
            self._pieces = [stage(self.rows.hint("rebalance"))]

    @property
    def rows(self) -> DataFrame:
        """The union of all DataFrames added so far."""
        return reduce(DataFrame.unionByName, self._pieces)
