"""Helpers for building small test inputs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from baitwise.sources.tables import SCHEMAS, table_path

REPORT_SCHEMA = (
    "study_id bigint, run string, accession string, weight string, quantity string"
)
CELLS_SCHEMA = "study_id bigint, run string, accession string, mean_quantity double"
LABELS_SCHEMA = "study_id bigint, run string, bait string"
MEMBERS_SCHEMA = "study_id bigint, bait string, prey string"

LARGE_CLUSTER_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def at(days: float = 0, **offset: float) -> datetime:
    return datetime(2024, 3, 1) + timedelta(days=days, **offset)


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    fields = [field.split() for field in schema.split(", ")]
    rows = list(rows)
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], ARROW_TYPES[data_type])
            for index, (name, data_type) in enumerate(fields)
        }
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame, where ``schema`` is either a DDL string or a known table name."""
    return spark.createDataFrame(make_arrow_table(rows, SCHEMAS.get(schema, schema)))


def write_test_table(data_dir: Path | str, name: str, rows: Iterable[tuple]) -> str:
    """Write a Parquet table to a data directory and return its path."""
    path = table_path(str(data_dir), name)
    pq.write_table(make_arrow_table(rows, SCHEMAS[name]), path)
    return path


def make_measurement(
    study, run, accession, weight="110", quantity="1", acquired=None, received=None
):
    return (
        study,
        run,
        accession,
        weight,
        quantity,
        None,
        "PEPTIDE",
        acquired,
        received or at(),
    )


def make_tsv(*lines: str) -> str:
    """Build TSV content from lines that use ``|`` in place of tabs."""
    return "".join(line.replace("|", "\t") + "\n" for line in lines)


def read_partition_texts(output_dir: Path) -> dict[str, str]:
    """Read each ``<column>=<value>`` partition, concatenating its part files in name order."""
    return {
        unquote(partition_dir.name.partition("=")[2]): "".join(
            part_file.read_bytes().decode()
            for part_file in sorted(partition_dir.iterdir())
        )
        for partition_dir in output_dir.glob("*=*")
    }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)
