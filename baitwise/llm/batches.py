"""Helpers for running vectorized code on size-limited Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from baitwise.session import add_package_to_worker_path

MAX_BATCH_ROWS = 4096
MAX_BATCH_BYTES = 4 << 20
COUNTERS_PER_ROW = 1 << 14
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)
Columns = Sequence[pa.Array | np.ndarray | list]


def to_valid_utf8(column: str) -> Column:
    """Convert a text column to valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def split_batches(rows: Rows, max_rows: int = MAX_BATCH_ROWS) -> Iterator[Rows]:
    """Yield consecutive slices of at most ``max_rows`` rows and ``MAX_BATCH_BYTES`` bytes.

    A row that exceeds the byte limit is yielded as its own slice.
    """
    if len(rows) > 1 and (len(rows) > max_rows or rows.nbytes > MAX_BATCH_BYTES):
        yield from split_batches(rows[: len(rows) // 2], max_rows)
        yield from split_batches(rows[len(rows) // 2 :], max_rows)
    elif len(rows):
        yield rows


def add_columns(
    df: DataFrame,
    input_col: Column,
    schema: str,
    compute: Callable[[pa.Array], Columns],
    max_rows: int = MAX_BATCH_ROWS,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to batches of ``input_col``.

    Existing columns with the same names are overwritten, but ``input_col`` can still reference
    them. No shuffle is needed, and the other columns stay in the JVM.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)
    broadcast_fn = share(df, compute)

    @arrow_udf(output_schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for sub_batch in split_batches(batch, max_rows):
                yield to_record_batch(
                    broadcast_fn.value(sub_batch), arrow_schema
                ).to_struct_array()

    # Wrap the UDF in a generator so it runs once even if its output is both filtered and selected.
    temp_names = {f"_added_{name}": name for name in output_schema.names}
    computed_df = df.select(
        "*", inline(array(compute_udf(input_col))).alias(*temp_names)
    )
    return computed_df.drop(*output_schema.names).withColumnsRenamed(temp_names)


def map_batches(
    df: DataFrame,
    schema: StructType | str,
    compute: Callable[[pa.RecordBatch], Columns],
) -> DataFrame:
    """Apply ``compute`` to each batch of ``df``. Each call may return any number of rows."""
    output_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(output_schema)
    broadcast_fn = share(df, compute)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in split_batches(batch):
                yield to_record_batch(broadcast_fn.value(sub_batch), arrow_schema)

    return df.mapInArrow(map_partition, output_schema)


def sum_counters(
    df: DataFrame,
    input_col: Column,
    size: int,
    count: Callable[[pa.Array], np.ndarray],
    max_rows: int = MAX_BATCH_ROWS,
) -> np.ndarray:
    """Apply ``count`` to each batch of ``input_col`` and sum its ``size`` counters element-wise.

    Each task pre-aggregates its own batches and a shuffle merges the partial sums, so only one set
    of counters is collected to the driver.
    """
    schema = "start long, counters array<long>"
    broadcast_fn = share(df, count)

    def make_row(start: int, counters: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"start": [start], "counters": [counters]})

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for sub_batch in split_batches(batch.column(0), max_rows):
                total += broadcast_fn.value(sub_batch)
        for start in range(0, size if total.any() else 0, COUNTERS_PER_ROW):
            yield make_row(start, total[start : start + COUNTERS_PER_ROW])

    def merge_partial_sums(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = (
            part.values.to_numpy() for batch in batches for part in batch["counters"]
        )
        yield make_row(key[0].as_py(), sum(partial_sums))

    partial_sums_df = df.select(input_col).mapInArrow(sum_partition, schema)
    range_sums = (
        partial_sums_df.groupBy("start")
        .applyInArrow(merge_partial_sums, schema)
        .toArrow()
    )
    counters = np.zeros(size, np.int64)
    for start, part in zip(range_sums["start"].to_pylist(), range_sums["counters"]):
        counters[start : start + len(part)] = part.values
    return counters


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from array-like columns, matched to ``schema`` by position."""
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def share(df: DataFrame, func: Callable) -> Broadcast:
    """Broadcast a function and its bound fixed-size model, once per worker instead of per task.

    Spark holds several copies of each text batch while transferring it to Python. Unless the
    session already limits the Arrow batch size, this sets a limit low enough that batches need no
    further splitting.
    """
    spark = df.sparkSession
    add_package_to_worker_path(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, MAX_BATCH_BYTES * 7 // 8)
    return spark.sparkContext.broadcast(func)
