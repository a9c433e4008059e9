"""Read manually maintained bait sheets: tab-separated files with ``Run`` and ``Bait`` columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from baitwise.conventions import FILE_ID
from baitwise.sources.headers import map_columns_by_header
from baitwise.sources.text_files import read_lines

SHEET_HEADER = {"run": "Run", "bait": "Bait"}


def read_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read the bait sheets at ``path`` into ``run`` and ``bait`` columns."""
    mapped = map_columns_by_header(read_lines(spark, path), SHEET_HEADER)
    if bad_file := mapped.files.filter("missing_columns != ''").first():
        raise ValueError(
            f"bait sheet {bad_file[FILE_ID]} lacks {bad_file.missing_columns}"
        )
    return mapped.rows.select(*SHEET_HEADER)
