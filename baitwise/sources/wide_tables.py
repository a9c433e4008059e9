"""Store matrices as wide Parquet tables with one named column per run, for notebooks and SQL.

Each matrix has its own schema, but a Spark write supports only one. To avoid a job per study, the
tasks of a single job encode the sorted sparse rows as size-limited Parquet files and pass the bytes
to Spark's writer. A large matrix is split across multiple files and tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, regexp_extract, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

from baitwise.conventions import FILLER_CELL, FIXED_COLUMNS, STUDY_ID
from baitwise.distributed.ordering import HEADER_COLUMN
from baitwise.operators.matrix import Matrices, run_names, sort_preys
from baitwise.session import listing_in_bulk, add_package_to_worker_path
from baitwise.sources.whole_files import write_files

VALUES_PER_FILE = 4 << 20
PARQUET_MAGIC = "PAR1"
FILE_NAME_TEMPLATE = "part-{number:06d}.parquet"

COLUMN_STATS_SCHEMA = pa.schema(
    {
        STUDY_ID: pa.int64(),
        "column_no": pa.int32(),
        "column_name": pa.string(),
        "n_values": pa.int64(),
        "total": pa.float64(),
        "top_value": pa.float64(),
        "top_prey": pa.string(),
    }
)


def write_wide_tables(
    matrices: Matrices,
    path: str,
    studies: DataFrame,
    values_per_file: int = VALUES_PER_FILE,
) -> None:
    """Write the matrix of each study in ``studies`` as a table at ``<path>/study_id=<id>``.

    The columns are ``Prey``, ``#``, ``Length``, ``BaitSims`` and one per run. Reading the files in
    name order yields the preys in sorted order. A study without cells produces an empty table with
    the four fixed columns. Existing output is overwritten.
    """
    add_package_to_worker_path(studies.sparkSession)
    run_names_df = studies.select(STUDY_ID).join(
        run_names(matrices.runs), STUDY_ID, "left"
    )
    files_df = (
        sort_preys(matrices)
        .headed(run_names_df)
        .mapInArrow(
            partial(_encode_files, values_per_file),
            f"{STUDY_ID} bigint, content binary",
        )
    )
    write_files(files_df, path, STUDY_ID, PARQUET_MAGIC, FILE_NAME_TEMPLATE)


def read_wide_table(spark: SparkSession, path: str, study_id: int) -> DataFrame:
    """Read one study's table. Use backticks to select column names containing dots or spaces.

    Run names may differ only in case, so the table is read in a case-sensitive copy of the session.
    """
    case_sensitive_spark = spark.newSession()
    for key, value in (
        spark.conf.getAll.items() - case_sensitive_spark.conf.getAll.items()
    ):
        case_sensitive_spark.conf.set(key, value)
    case_sensitive_spark.conf.set("spark.sql.caseSensitive", "true")
    return case_sensitive_spark.read.parquet(f"{path}/{STUDY_ID}={study_id}")


def describe_wide_tables(spark: SparkSession, path: str) -> DataFrame:
    """Scan all tables under ``path`` and return one row of statistics per table column.

    Each row has the column's 1-based position, name and non-null count (``n_values``). Non-empty
    numeric columns also have a ``total`` and the ``top_prey`` with the highest value, with ties
    broken by the prey that sorts first.
    """
    add_package_to_worker_path(spark)
    with listing_in_bulk(spark):
        binary_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    files_df = binary_df.select(
        regexp_extract("path", rf"{STUDY_ID}=(-?[0-9]+)/[^/]*\z", 1).cast("bigint"),
        "content",
    )
    sort_key = when(isnotnull("top_prey"), struct(-col("top_value"), "top_prey"))
    return (
        files_df.mapInArrow(_describe_files, from_arrow_schema(COLUMN_STATS_SCHEMA))
        .groupBy(STUDY_ID, "column_no", "column_name")
        .agg(
            F.sum("n_values").alias("n_values"),
            F.sum("total").alias("total"),
            F.min(sort_key)["top_prey"].alias("top_prey"),
        )
    )


class _TableFileEncoder:
    """Encodes one task's sparse rows of a single matrix as size-limited Parquet files."""

    def __init__(self, header: dict, values_per_file: int):
        self._study = header[STUDY_ID]
        self._runs = header[HEADER_COLUMN]["runs"] or []
        self._rows_per_file = max(
            1, values_per_file // (len(FIXED_COLUMNS) + len(self._runs))
        )
        self._waiting: list[pa.RecordBatch] = []

    def add(self, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Buffer rows and yield full files, always leaving the final file for ``last``."""
        buffered = pa.Table.from_batches([*self._waiting, rows])
        while len(buffered) > self._rows_per_file:
            yield self._file(buffered[: self._rows_per_file])
            buffered = buffered[self._rows_per_file :]
        self._waiting = buffered.to_batches() or [rows]

    def last(self) -> pa.RecordBatch:
        """Encode the buffered rows as the final file, which is empty only for an empty matrix."""
        return self._file(pa.Table.from_batches(self._waiting))

    def _file(self, rows: pa.Table) -> pa.RecordBatch:
        entries = rows["entries"].combine_chunks()
        positions, values = (field.to_numpy() for field in entries.flatten().flatten())
        quantities = np.zeros((len(self._runs), len(rows)))
        quantities[positions - 1, pc.list_parent_indices(entries).to_numpy()] = values
        filler = pa.repeat(FILLER_CELL, len(rows))
        columns = [rows["prey"], filler, rows["length"], filler, *quantities]
        sink = pa.BufferOutputStream()
        table = pa.table(columns, [*FIXED_COLUMNS, *self._runs])
        pq.write_table(table, sink, store_schema=False)
        return pa.record_batch(
            {STUDY_ID: [self._study], "content": [sink.getvalue().to_pybytes()]}
        )


def _encode_files(
    values_per_file: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in batches:
        is_header = batch[HEADER_COLUMN].is_valid().to_numpy(zero_copy_only=False)
        for start, stop in pairwise(
            sorted({0, *np.flatnonzero(is_header), len(batch)})
        ):
            rows = batch[start:stop]
            if is_header[start]:
                if encoder:
                    yield encoder.last()
                encoder = _TableFileEncoder(rows[:1].to_pylist()[0], values_per_file)
                rows = rows[1:]
            yield from encoder.add(rows)
    if encoder:
        yield encoder.last()


def _describe_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for study_id, content in zip(*batch.columns):
            table = pq.ParquetFile(content.as_buffer()).read(use_threads=False)
            rows = [
                (
                    study_id.as_py(),
                    position,
                    name,
                    *_compute_column_stats(column, table.column(0)),
                )
                for position, (name, column) in enumerate(
                    zip(table.column_names, table.columns), 1
                )
            ]
            yield pa.record_batch(list(zip(*rows)), schema=COLUMN_STATS_SCHEMA)


def _compute_column_stats(column: pa.ChunkedArray, preys: pa.ChunkedArray) -> tuple:
    n_values = len(column) - column.null_count
    if not n_values or not pa.types.is_floating(column.type):
        return n_values, None, None, None
    max_value = pc.max(column)
    top_prey = pc.min(preys.filter(pc.equal(column, max_value)))
    return n_values, pc.sum(column).as_py(), max_value.as_py(), top_prey.as_py()
