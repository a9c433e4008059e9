"""Write single files with deterministic names to any storage that Spark supports.

Data goes through Spark's readers and writers on the executors, so mounts, credentials and retries
work as they do for any table. Spark generates its own part file names, so the driver renames the
files afterwards, as it does when committing a job.

On a local or mounted filesystem, Hadoop without its native library spawns a process for every file
and directory it creates. In that case, ``drafted_texts`` writes many small files much faster.
"""

from __future__ import annotations

import codecs
import os
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    concat_ws,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)

from baitwise.distributed.actions import map_in_threads, run_jobs
from baitwise.distributed.folders import (
    Storage,
    claim_output_path,
    qualify_path,
    scratch_folder,
)
from baitwise.session import add_package_to_worker_path
from baitwise.sources.text_files import text_writer, write_parts

# Characters that Spark escapes as %XX in partition directory names.
PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
GLOB_CHAR_PATTERN = re.compile(r"[*?\\\[\]{}]")
# Part file names contain the task number and the file's sequence number within that task.
PART_FILE_PATTERN = re.compile(r"part-([0-9]+)-.*c([0-9]+)\.txt")


class _MultipartFile(NamedTuple):
    """A text file written in parts: the part directory, ordered part paths and target path."""

    folder: str
    parts: list[str]
    target: str


class StagedOutput(NamedTuple):
    """Partitions staged in one hidden directory per task, ready to be moved under ``path``."""

    storage: Storage
    by_task: list[str]
    path: str

    def clash(self) -> bool:
        """Return whether any staged partition directory already exists under ``path``."""
        return any(self.storage.exists(target) for _, target in self._moves())

    def publish(self) -> None:
        """Move each staged partition directory, with its complete file, under ``path``."""
        for source, target in self._moves():
            self.storage.move(source, target)

    def _moves(self) -> Iterator[tuple[str, str]]:
        for task_dir in self.by_task:
            for name in self.storage.names(task_dir):
                yield f"{task_dir}/{name}", f"{self.path}/{name}"


@contextmanager
def drafted_texts(
    lines: DataFrame, path: str, by: str, name: str, keep_others: bool = False
) -> Iterator[StagedOutput]:
    """Stage the ``line`` column as ``<by>=<value>/<name>`` files to publish under ``path``.

    ``path`` must be mounted on all executors, and each key's lines must be contiguous within one
    partition. Unless ``keep_others`` is set, files are staged next to ``path``, so it can be
    overwritten in the meantime. Unpublished files and failed task output are discarded on exit.
    """
    spark = lines.sparkSession
    add_package_to_worker_path(spark)
    storage = Storage(spark, path)
    path = qualify_path(spark, claim_output_path(spark, path))
    with scratch_folder(
        spark, within=path if keep_others else path.rpartition("/")[0]
    ) as scratch:
        encoded_df = lines.select(by, concat("line", lit("\n")).cast("binary"))
        stage_partition = partial(_stage_files, storage.mounted_path(scratch), by, name)
        attempts = encoded_df.mapInArrow(stage_partition, "attempt string").collect()
        yield StagedOutput(
            storage, [f"{scratch}/{attempt}" for (attempt,) in attempts], path
        )


def join_parts(keys_df: DataFrame, path: str, target_template: str) -> None:
    """Merge the newly written part files under ``path`` into one file per key.

    ``keys_df`` contains only the partition column. ``target_template`` is the output path relative
    to ``path``, with placeholders ``{key}`` for the key and ``{folder}`` for its partition
    directory. Each file is published atomically.

    A key with a single part file only needs a rename. With range partitioning, fewer keys span
    multiple parts than there were tasks; one task concatenates each, without a shuffle or sort.
    """
    spark, (partition_col,) = keys_df.sparkSession, keys_df.columns
    storage = Storage(spark, path)

    def rename_if_single_part(key: str) -> _MultipartFile | None:
        name = _partition_dir_name(partition_col, key)
        folder = f"{path}/{name}"
        target = f"{path}/{target_template.format(key=key, folder=name)}"
        file = _MultipartFile(folder, _parts(storage, folder), target)
        if len(file.parts) > 1:
            return file
        if file.parts:
            storage.move(file.parts[0], target)
            _clean_up_parts(storage, file._replace(parts=[]))
        elif not storage.exists(target):
            raise FileNotFoundError(f"{folder} holds no parts")
        return None

    keys = (str(key) for (key,) in keys_df.toLocalIterator(prefetchPartitions=True))
    multipart_files = [
        file for file in map_in_threads(rename_if_single_part, keys) if file
    ]
    run_jobs(
        spark, [partial(_concatenate, spark, storage, file) for file in multipart_files]
    )


def write_files(
    files_df: DataFrame, path: str, by: str, trailer: str, name: str
) -> None:
    """Write each row's binary ``content`` to a separate file in the ``<by>=<value>`` directory.

    This lets one job write files with different schemas, or in a format Spark does not support.
    Spark's text writer appends a separator to each row, so the format must end in a fixed ASCII
    ``trailer`` that can act as the separator. In ``name``, ``{number}`` is the file's index within
    its directory. Existing output is overwritten.
    """
    body = expr(f"substring(content, 1, length(content) - {len(trailer)})").cast(
        "string"
    )
    write_parts(
        files_df.select(by, body.alias("line")),
        path,
        by,
        separator=trailer,
        lines_per_part=1,
    )
    storage = Storage(files_df.sparkSession, path)

    def rename_parts(folder: str) -> None:
        for index, part in enumerate(_parts(storage, folder)):
            storage.move(part, f"{folder}/{name.format(number=index)}")

    for _ in map_in_threads(rename_parts, storage.subfolders(path)):
        pass


def _partition_dir_name(by: str, key: str) -> str:
    return f"{by}=" + PARTITION_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", key
    )


def _stage_files(
    scratch: str, by: str, name: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    attempt_id = uuid.uuid4().hex
    # Fails on an executor without the shared mount, whose files would otherwise be lost.
    os.mkdir(f"{scratch}/{attempt_id}")
    rows = (
        row
        for batch in batches
        for row in zip(batch[0].to_pylist(), batch[1].to_pylist())
    )
    for key, group in groupby(rows, itemgetter(0)):
        if key in (None, ""):
            raise ValueError(f"a text without a {by} cannot name its folder")
        os.mkdir(
            folder := f"{scratch}/{attempt_id}/{_partition_dir_name(by, str(key))}"
        )
        with open(f"{folder}/{name}", "xb") as file:
            file.writelines(line for _, line in group)
    yield pa.record_batch({"attempt": [attempt_id]})


def _parts(storage: Storage, folder: str) -> list[str]:
    matches = filter(None, map(PART_FILE_PATTERN.fullmatch, storage.names(folder)))
    sorted_parts = sorted((int(match[1]), int(match[2]), match[0]) for match in matches)
    return [f"{folder}/{name}" for *_, name in sorted_parts]


def _total_part_size(storage: Storage, folder: str) -> int:
    return sum(
        entry.n_bytes
        for entry in storage.entries(folder)
        if PART_FILE_PATTERN.fullmatch(entry.name)
    )


def _concatenate(spark: SparkSession, storage: Storage, text: _MultipartFile) -> None:
    lines = _chained(
        [_read_part_lines(spark, storage, part) for part in text.parts]
    ).coalesce(1)
    with scratch_folder(spark, within=text.folder) as scratch:
        staging_dir = f"{scratch}/whole"
        text_writer(lines, staging_dir).text(staging_dir, lineSep="\n")
        (merged_file,) = _parts(storage, staging_dir)
        if _total_part_size(storage, staging_dir) != _total_part_size(
            storage, text.folder
        ):
            raise OSError(
                f"the copy of the parts in {text.folder} differs from them in size"
            )
        storage.move(merged_file, text.target)
    _clean_up_parts(storage, text)


def _read_part_lines(spark: SparkSession, storage: Storage, part: str) -> DataFrame:
    """Read a part file into one partition, restoring any leading BOM that the reader strips."""
    lines = spark.read.text(
        GLOB_CHAR_PATTERN.sub(r"\\\g<0>", part), lineSep="\n"
    ).coalesce(1)
    if not storage.starts_with(part, codecs.BOM_UTF8):
        return lines
    bom = when(monotonically_increasing_id() == 0, codecs.BOM_UTF8.decode())
    return lines.select(concat_ws("", bom, "value").alias("value"))


def _chained(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames in order, as a balanced tree to keep query planning fast for many parts."""
    mid = len(dfs) // 2
    return _chained(dfs[:mid]).union(_chained(dfs[mid:])) if mid else dfs[0]


def _clean_up_parts(storage: Storage, text: _MultipartFile) -> None:
    """Delete a published file's parts, and their directory unless it contains the target file."""
    for part in text.parts:
        storage.remove(part)
    if not text.target.startswith(f"{text.folder}/"):
        storage.remove(text.folder)
