"""Schemas and I/O helpers for the facility's Parquet tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from baitwise.distributed.folders import claim_output_path
from baitwise.distributed.ordering import build_range_predicates

_MEASUREMENT_SCHEMA = (
    "run string, accession string, weight string, quantity string, av_log2_quantity string, "
    "peptide string, acquired_at timestamp_ntz, received_at timestamp_ntz"
)
_LINES_SCHEMA = "file_id bigint, line_no bigint, line string"

SCHEMAS = {
    "peptide_report": f"study_id bigint, {_MEASUREMENT_SCHEMA}",
    "report_revisions": f"study_id bigint, revision int, {_MEASUREMENT_SCHEMA}",
    "studies": (
        "study_id bigint, title string, lab string, run_prefix string, listed_baits array<string>"
    ),
    "run_baits": "study_id bigint, run string, bait string, entered_at timestamp_ntz",
    "bait_scores": (
        "study_id bigint, bait string, prey string, score double, scored_at timestamp_ntz"
    ),
    "proteins": (
        "accession string, gene string, description string, residues int, terms array<string>"
    ),
    "contaminants": "accession string, origin string",
    "known_pairs": (
        "pair_id bigint, protein_a string, protein_b string, interacts boolean, "
        "curated_at timestamp_ntz"
    ),
    "report_lines": _LINES_SCHEMA,
    "score_lines": _LINES_SCHEMA,
    "matrix_lines": _LINES_SCHEMA,
}

# The column that defines the arrival order of each table's rows.
ARRIVAL_TIME_COLUMNS = {
    "peptide_report": "received_at",
    "report_revisions": "received_at",
    "run_baits": "entered_at",
    "bait_scores": "scored_at",
    "report_lines": "file_id",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    if name not in SCHEMAS:
        raise ValueError(
            f"unknown table {name!r}; expected one of {', '.join(SCHEMAS)}"
        )
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir``, in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_in_batches(
    spark: SparkSession, data_dir: str, name: str, n_batches: int
) -> list[DataFrame]:
    """Read a table as up to ``n_batches`` batches of similar size, in arrival order."""
    table = read_table(spark, data_dir, name)
    return [
        table.filter(predicate)
        for predicate in build_range_predicates(
            table, ARRIVAL_TIME_COLUMNS[name], n_batches
        )
    ]


def require_columns(frame: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return ``frame``, or fail fast with a ``ValueError`` that lists all missing columns."""
    if missing := [name for name in columns if name not in frame.columns]:
        raise ValueError(f"the table lacks the columns {', '.join(missing)}")
    return frame


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``frame`` and return the written table."""
    frame.write.mode("overwrite").parquet(claim_output_path(frame.sparkSession, path))
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
