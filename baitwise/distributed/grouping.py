"""Process many small groups with a single shuffle, keeping task size independent of table size."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if
from pyspark.sql.types import StructType

from baitwise.distributed.checkpoints import materialize_with_metrics, measure
from baitwise.session import add_package_to_worker_path

# Target number of rows per task. Affects performance only, never the result.
ROWS_PER_TASK = 500_000

# Takes a table of complete groups and the zero-based group index of each row.
GroupFunction = Callable[[pa.Table, np.ndarray], pa.Table]


class GroupsBySize(NamedTuple):
    """Rows split into ``small`` groups that fit in one task and ``large`` groups, if any."""

    small: DataFrame
    large: DataFrame | None
    by: list[str]
    n_rows: int

    @classmethod
    def of(cls, rows: DataFrame, by: Sequence[str], max_rows: int) -> GroupsBySize:
        """Split off groups with more than ``max_rows`` rows. The ``by`` columns must be non-null."""
        by, is_large = list(by), col("count") > max_rows
        group_sizes, metrics = materialize_with_metrics(
            rows.groupBy(*by).count(), n_rows=F.sum("count"), n_large=count_if(is_large)
        )
        if not metrics["n_large"]:
            return cls(rows, None, by, metrics["n_rows"] or 0)
        large_keys = measure(group_sizes.filter(is_large).select(*by)).side()
        return cls(
            rows.join(large_keys, by, "anti"),
            rows.join(large_keys, by, "semi"),
            by,
            metrics["n_rows"],
        )

    def solve_small(
        self, solver: GroupFunction, result_ddl: str, order: Sequence[str] = ()
    ) -> DataFrame:
        """Apply ``solver`` to batches of complete small groups, each sorted by ``order``.

        ``solver`` must return the ``by`` columns followed by those declared in ``result_ddl``.
        """
        add_package_to_worker_path(self.small.sparkSession)
        schema = StructType(
            [*self.small.select(*self.by).schema, *StructType.fromDDL(result_ddl)]
        )
        return (
            repartition_by_row_count(self.small, self.by, self.n_rows)
            .sortWithinPartitions(*self.by, *order)
            .mapInArrow(partial(_apply_to_batches, solver, self.by), schema)
        )


def repartition_by_row_count(
    rows: DataFrame, by: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition on ``by``, scaling the partition count with ``n_rows`` to bound task size."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(n_cores, math.ceil(n_rows / ROWS_PER_TASK)), *by)


def factorize_within_groups(
    group_ids: np.ndarray, values: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode distinct (group, value) pairs. Return each code's first row index and each row's code."""
    encoded = values.combine_chunks().dictionary_encode()
    pair_keys = group_ids * len(encoded.dictionary) + encoded.indices.to_numpy()
    return np.unique(pair_keys, return_index=True, return_inverse=True)[1:]


def is_group_start(rows: pa.Table, by: Sequence[str]) -> np.ndarray:
    """Return a mask of the rows whose ``by`` key differs from the previous row's."""
    key_changes = [
        pc.not_equal(rows[name][1:], rows[name][:-1]).to_numpy() for name in by
    ]
    return np.r_[True, np.any(key_changes, axis=0)]


def _apply_to_batches(
    solver: GroupFunction, by: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in _rebatch_by_group(batches, by):
        yield from solver(table, is_group_start(table, by).cumsum() - 1).to_batches()


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], by: Sequence[str]
) -> Iterator[pa.Table]:
    """Re-split sorted batches at group boundaries so that no group spans two of them."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        previous_row = [previous_batch[-1:] for previous_batch in buffered[-1:]]
        is_start = is_group_start(pa.Table.from_batches([*previous_row, batch]), by)
        if last_start := np.flatnonzero(is_start)[-1]:
            split_index = last_start - len(previous_row)
            yield pa.Table.from_batches([*buffered, batch[:split_index]])
            buffered, batch = [], batch[split_index:]
        buffered.append(batch)
    if buffered:
        yield pa.Table.from_batches(buffered)
