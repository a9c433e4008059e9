"""Read and write text files as a *lines* table with ``file_id``, ``line_no`` and ``line``.

All file formats are parsed from this table, whether it comes from a directory or from a Parquet
archive. Large files are read in splits by multiple tasks.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
    Window,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    sort_array,
    struct,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from baitwise.conventions import FILE_ID, STUDY_ID
from baitwise.distributed import folders
from baitwise.distributed.checkpoints import materialize, measure
from baitwise.distributed.ordering import SortedGroups
from baitwise.functions.text import token_count
from baitwise.functions.tsv import QUOTE
from baitwise.session import listing_in_bulk, get_task_count

# Output layout: one partition directory per key, holding numbered part files or a matrix file.
MATRIX_FILE = "matrix.tsv"
OUTPUT_FILE_PATTERN = (
    rf"(?:{FILE_ID}|{STUDY_ID})=([^/]*)/"
    rf"(?:part-[0-9]+-[0-9a-f-]+\.c[0-9]+\.txt|{re.escape(MATRIX_FILE)})\z"
)

# Matches checksum files, job markers and in-progress copies.
NON_DATA_FILE_PATTERN = re.compile(r"\A\.|\A_SUCCESS\Z|\._COPYING_\Z")

# On the local filesystem, Hadoop writes a hidden checksum next to each file and refuses to read
# the file once it has been edited. Disable checksums, since users edit these files to enter baits.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def _decode_path(path: Column) -> Column:
    return url_decode(replace(path, lit("+"), lit("%2B")))


def _root_pattern(spark: SparkSession, path: str) -> Column:
    """Return a regex for the base directory of ``path``, however Spark formats the URI scheme."""
    root = re.split(r"[*?\[{]", path)[0]
    if root != path or not folders.is_folder(spark, path):
        root = root.rpartition("/")[0] or "."
    scheme_pattern = r"\A[^/]*/+"
    root_without_scheme = re.sub(scheme_pattern, "", folders.qualify_path(spark, root))
    return lit(f"{scheme_pattern}{re.escape(root_without_scheme)}/").alias("root")


def _file_id(id_type: str) -> Column:
    relative_path = regexp_replace(_decode_path(col("uri")), col("root"), lit(""))
    key = _decode_path(regexp_replace(relative_path, OUTPUT_FILE_PATTERN, "$1"))
    return (
        when(relative_path.rlike(OUTPUT_FILE_PATTERN), key)
        .otherwise(relative_path)
        .cast(id_type)
        .alias(FILE_ID)
    )


def scan_text(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Scan the text files under ``path``, as a batch or a stream, for use with ``number_lines``."""
    with listing_in_bulk(spark):
        text_df = reader.text(path, lineSep="\n", recursiveFileLookup=True)
    return text_df.select(
        _root_pattern(spark, path),
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line"),
    )


def number_lines(
    scanned: DataFrame,
    id_type: str = "string",
    files: DataFrame | None = None,
    join_quoted: bool = False,
) -> DataFrame:
    """Number the lines of ``scan_text`` from 1 per file, without shuffling their text.

    Row ids are consecutive within a split, so each split only needs the preceding line count. Any
    file in ``files`` that produced no lines gets a blank one, so validation rejects it instead of
    missing it. With ``join_quoted``, a line break inside a quoted field does not end a line.
    """
    split_keys = ["uri", "split_start"]
    lines = materialize(scanned.withColumn("row_id", monotonically_increasing_id()))
    n_preceding = F.sum("n").over(
        Window.partitionBy(FILE_ID).orderBy(*split_keys)
    ) - col("n")
    has_multiline = F.max(_quote_parity() if join_quoted else lit(0)).alias("is_cut")
    offsets = measure(
        lines.groupBy("root", *split_keys)
        .agg(count("*").alias("n"), F.min("row_id").alias("first_id"), has_multiline)
        .withColumn(FILE_ID, _file_id(id_type))
        .select(
            FILE_ID,
            *split_keys,
            (n_preceding - col("first_id") + 1).alias("shift"),
            "is_cut",
        ),
        any_cut=F.max("is_cut"),
    )
    numbered = lines.join(offsets.side(), split_keys).selectExpr(
        FILE_ID, "row_id + shift AS line_no", "line"
    )
    if (
        files is not None
        and (empty_files := measure(files.join(offsets.side(), FILE_ID, "anti"))).n_rows
    ):
        numbered = numbered.union(build_blank_lines(empty_files.rows))
    return (
        _merge_multiline_records(numbered) if offsets.figures["any_cut"] else numbered
    )


def build_blank_lines(files: DataFrame) -> DataFrame:
    """Return one blank line per file."""
    return files.selectExpr(FILE_ID, "1L AS line_no", "'' AS line")


def list_file_ids(
    spark: SparkSession, path: str, id_type: str, scanned: DataFrame
) -> DataFrame:
    """Return the ids of all files of a batch ``scan_text``, including empty and hidden files."""
    # Keep the file listing in the JVM, where the scan already holds it.
    visible_files = spark._jsparkSession.createDataset(
        folders.to_scala_seq(spark, scanned._jdf.inputFiles()),
        getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING(),
    )
    uris = DataFrame(visible_files.toDF(), spark).toDF("uri")
    if hidden_files := folders.list_hidden_files(spark, path):
        uris = uris.union(_build_uri_df(spark, hidden_files))
    return _extract_file_ids(uris, path, id_type)


def find_skipped_files(
    spark: SparkSession, path: str, id_type: str
) -> DataFrame | None:
    """Return the ids of the files under ``path`` that yield no lines, or None if there are none.

    These are empty files and files hidden by a leading underscore. Requires one file listing.
    """
    skipped_paths = [
        file.path
        for file in folders.Storage(spark, path).files(
            path, enters=_is_visible_to_spark
        )
        if not NON_DATA_FILE_PATTERN.search(file.name)
        and not (file.n_bytes and _is_visible_to_spark(file.name))
    ]
    return (
        _extract_file_ids(_build_uri_df(spark, skipped_paths), path, id_type)
        if skipped_paths
        else None
    )


def _is_visible_to_spark(name: str) -> bool:
    """Return whether a file or directory with this name is visible to Spark's readers."""
    return not NON_DATA_FILE_PATTERN.search(name) and (
        not name.startswith("_") or "=" in name
    )


def _build_uri_df(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return spark.createDataFrame(pa.table({"uri": list(map(quote, paths))}))


def _extract_file_ids(uris: DataFrame, path: str, id_type: str) -> DataFrame:
    return uris.select("uri", _root_pattern(uris.sparkSession, path)).select(
        _file_id(id_type)
    )


def read_lines(spark: SparkSession, path: str, id_type: str = "string") -> DataFrame:
    """Read lines from a file, directory or glob, or from a lines table if the path ends in .parquet.

    A file's id is its path relative to the base directory, cast to ``id_type``. Output from
    ``write_lines`` uses its partition key as the id, and all its part files count as one file.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select(FILE_ID, "line_no", "line")
    scanned = scan_text(spark, spark.read, path)
    return number_lines(scanned, id_type, list_file_ids(spark, path, id_type, scanned))


def _quote_parity() -> Column:
    return (token_count("line", QUOTE) - 1) % 2


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge records that were split by a line break inside a quoted field, and renumber them."""
    quote_parity = _quote_parity()
    starts_outside_quotes = ((col("n_toggles") - quote_parity) % 2 == 0).cast("int")
    return (
        SortedGroups.of(lines, [FILE_ID], ["line_no"])
        .with_running_sum("n_toggles", quote_parity)
        .with_running_sum("record_no", starts_outside_quotes)
        .rows.groupBy(FILE_ID, "record_no")
        .agg(sort_array(collect_list(struct("line_no", "line"))).alias("parts"))
        .select(
            FILE_ID,
            col("record_no").alias("line_no"),
            array_join("parts.line", "\n").alias("line"),
        )
    )


def sort_by_range(lines: DataFrame, *sort_columns: str) -> DataFrame:
    """Range-partition and sort the lines, so that a large file is spread across many tasks."""
    # Fix the task count: many small files are slow to write even when their total size is small.
    n_tasks = get_task_count(lines.sparkSession)
    return lines.repartitionByRange(n_tasks, *sort_columns).sortWithinPartitions(
        *sort_columns
    )


def write_lines(
    lines: DataFrame,
    path: str,
    by: str = FILE_ID,
    sort_columns: Sequence[str] = ("line_no",),
    keep_others: bool = False,
) -> None:
    """Sort the lines and write them with ``write_parts``."""
    write_parts(sort_by_range(lines, by, *sort_columns), path, by, keep_others)


def write_parts(
    lines: DataFrame,
    path: str,
    by: str,
    keep_others: bool = False,
    separator: str = "\n",
    lines_per_part: int = 0,
) -> None:
    """Write the sorted ``line`` column to one directory ``<by>=<value>`` per value of ``by``.

    Output that spans several tasks, or exceeds a positive ``lines_per_part``, is split into part
    files that concatenate in name order. Each file is written atomically. All existing output is
    overwritten or, with ``keep_others``, only the partitions being written.
    """
    (
        text_writer(lines.select(by, "line"), path, lines_per_part)
        .partitionBy(by)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if keep_others else "static")
        .text(folders.claim_output_path(lines.sparkSession, path), lineSep=separator)
    )


def text_writer(
    lines: DataFrame, path: str, lines_per_part: int = 0
) -> DataFrameWriter:
    """Return a writer for user-editable files at ``path``, overriding ``maxRecordsPerFile``."""
    is_local = folders.qualify_path(lines.sparkSession, path).startswith("file:")
    options = NO_CHECKSUM_OPTIONS if is_local else {}
    return lines.write.options(maxRecordsPerFile=lines_per_part, **options)
