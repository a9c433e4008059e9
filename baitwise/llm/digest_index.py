"""Exact string lookups using sorted arrays of 64-bit xxHash digests.

Spark partitions the entries into shards by digest, and tasks serialize each shard as an Arrow file
of sorted digests alongside the entries and their full keys. A lookup is a vectorized binary search.
Every hit is verified against the stored key, so hash collisions cannot cause false matches.

If its measured size is within the limit, the index is distributed to each executor once and
memory-mapped. All workers on a machine then share its pages, and only the pages that searches touch
are read. A larger index stays partitioned, and the distinct lookup keys are shuffled to its shards.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    shiftright,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from baitwise.distributed.checkpoints import materialize, measure, stage
from baitwise.distributed.folders import Storage, create_temp_folder
from baitwise.distributed.joins import join_summary
from baitwise.llm.batches import Columns, add_columns
from baitwise.llm.text import expand_ranges
from baitwise.session import add_package_to_worker_path
from baitwise.sources.whole_files import write_files

ARROW_MAGIC = "ARROW1"


@dataclass(frozen=True)
class IndexLayout:
    """Storage settings for an index. They affect performance but never results."""

    max_shipped_bytes: int = 512 << 20
    shard_bytes: int = 32 << 20
    digest_bits: int = 64

    def digest(self, key: Column) -> Column:
        """Return the digest used to sort and search for a key."""
        return shiftright(xxhash64(key), 64 - self.digest_bits)


@dataclass(frozen=True)
class DigestIndex:
    """The serialized ``content`` of each ``shard``, plus file names if distributed to executors."""

    shards: DataFrame
    n_shards: int
    entry: StructType
    layout: IndexLayout
    files: tuple[str, ...] | None

    @classmethod
    def build(
        cls, entries: DataFrame, layout: IndexLayout = IndexLayout()
    ) -> DigestIndex:
        """Index rows by their unique, non-null ``key``, for the lifetime of the application."""
        add_package_to_worker_path(entries.sparkSession)
        measured = measure(entries)
        n_shards = max(1, math.ceil(measured.n_bytes / layout.shard_bytes))
        keyed_df = measured.rows.select("key", struct("*").alias("entry"))
        shards = stage(
            _assign_shards(keyed_df, layout, n_shards)
            .drop("key")
            .groupBy("shard")
            .applyInArrow(_serialize_shard, "shard long, content binary")
        )
        files = (
            _distribute_shards(shards)
            if measured.n_bytes <= layout.max_shipped_bytes
            else None
        )
        return cls(shards, n_shards, entries.schema, layout, files)

    def look_up(self, df: DataFrame, keys: Column, output_col: str) -> DataFrame:
        """Add ``output_col``, an unordered array of the entries that match ``keys``."""
        if self.files is None:
            return self._look_up_in_place(df, keys, output_col)
        hashed_keys = transform(
            keys,
            lambda key: struct(
                self.layout.digest(key).alias("digest"), key.alias("key")
            ),
        )
        schema = f"{output_col} array<{self.entry.simpleString()}>"
        search = partial(_search_files, self.files, self.n_shards)
        return add_columns(
            df.withColumn(output_col, hashed_keys), col(output_col), schema, search
        )

    def _look_up_in_place(
        self, df: DataFrame, keys: Column, output_col: str
    ) -> DataFrame:
        keyed_df = materialize(df.withColumn(output_col, keys))
        exploded_df = (
            keyed_df.select(output_col)
            .distinct()
            .withColumn("key", explode(output_col))
        )
        distinct_keys = measure(exploded_df.select("key").distinct())
        # Salt and replicate the shards so that each task's keys stay within about one shard's size.
        n_salts = max(
            1,
            math.ceil(
                distinct_keys.n_bytes / (self.n_shards * self.layout.shard_bytes)
            ),
        )
        salt = pmod(F.hash("key"), lit(n_salts))
        salted_keys_df = _assign_shards(
            distinct_keys.rows, self.layout, self.n_shards
        ).withColumn("salt", salt)
        salted_shards_df = self.shards.withColumn(
            "salt", expr(f"explode(sequence(0, {n_salts - 1}))")
        )
        hits_df = (
            salted_keys_df.groupBy("shard", "salt")
            .cogroup(salted_shards_df.groupBy("shard", "salt"))
            .applyInArrow(_search_content, StructType().add("entry", self.entry))
        )
        matches_df = (
            exploded_df.join(hits_df.select("entry", "entry.key"), "key")
            .groupBy(output_col)
            .agg(collect_list("entry").alias("_entries"))
        )
        joined_df = join_summary(keyed_df, matches_df, [output_col], "left")
        return joined_df.withColumn(output_col, coalesce("_entries", array())).drop(
            "_entries"
        )


def search_shard(
    shard: pa.RecordBatch, digests: np.ndarray, keys: pa.Array
) -> tuple[np.ndarray, pa.StructArray]:
    """Return the indices of the keys found in the shard, and their entries."""
    stored_digests = shard["digest"].to_numpy(zero_copy_only=True)
    bounds = (stored_digests.searchsorted(digests, side) for side in ("left", "right"))
    key_indices, entry_indices = expand_ranges(*bounds)
    entries = shard["entry"].take(entry_indices)
    is_match = pc.equal(entries.field("key"), keys.take(key_indices))
    return key_indices[is_match.to_numpy(zero_copy_only=False)], entries.filter(
        is_match
    )


def _assign_shards(df: DataFrame, layout: IndexLayout, n_shards: int) -> DataFrame:
    hashed_df = df.withColumn("digest", layout.digest(col("key")))
    return hashed_df.withColumn("shard", pmod("digest", lit(n_shards)))


def _serialize_shard(entries: pa.Table) -> pa.Table:
    shard = entries.drop_columns("shard").sort_by("digest")
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, shard.schema) as writer:
        writer.write_table(shard.combine_chunks())
    return pa.table(
        {"shard": entries["shard"][:1], "content": [sink.getvalue().to_pybytes()]}
    )


def _distribute_shards(shards: DataFrame) -> tuple[str, ...]:
    """Write the shards to shared storage and distribute them to current and future executors."""
    spark = shards.sparkSession
    index_id = uuid.uuid4().hex
    folder = f"{create_temp_folder(spark)}/shards"
    tagged_df = shards.withColumn("index", lit(index_id))
    write_files(
        tagged_df, folder, "index", ARROW_MAGIC, f"digests-{index_id}-{{number}}.arrow"
    )
    files = Storage(spark, folder).entries(f"{folder}/index={index_id}")
    for file in files:
        spark.sparkContext.addFile(file.path)
    return tuple(file.name for file in files)


@lru_cache(maxsize=8)
def _memory_map_shards(files: tuple[str, ...]) -> list[pa.RecordBatch]:
    # In local mode, files are fetched to the parent of the session's own directory.
    root_dir = Path(SparkFiles.getRootDirectory())
    paths = (
        root_dir / name if (root_dir / name).exists() else root_dir.parent / name
        for name in files
    )
    return [pa.ipc.open_file(pa.memory_map(str(path))).get_batch(0) for path in paths]


def _search_files(
    files: tuple[str, ...], n_shards: int, asked: pa.ListArray
) -> Columns:
    if not files:
        return ([[]] * len(asked),)
    digests, keys = asked.flatten().flatten()
    digests = digests.to_numpy()
    parent_indices = pc.list_parent_indices(asked).to_numpy()
    shard_ids = digests % n_shards
    row_indices = []
    entries = []
    for shard in _memory_map_shards(files):
        key_indices = np.flatnonzero(shard_ids == shard["digest"][0].as_py() % n_shards)
        hits, matched_entries = search_shard(
            shard, digests[key_indices], keys.take(key_indices)
        )
        row_indices.append(parent_indices[key_indices[hits]])
        entries.append(matched_entries)
    order = np.argsort(row_indices := np.concatenate(row_indices))
    offsets = (
        row_indices[order].searchsorted(np.arange(len(asked) + 1)).astype(np.int32)
    )
    return (pa.ListArray.from_arrays(offsets, pa.concat_arrays(entries).take(order)),)


def _search_content(keys: pa.Table, shards: pa.Table) -> pa.Table:
    if not len(keys) or not len(shards):
        return pa.table({})
    shard = pa.ipc.open_file(shards["content"][0].as_buffer()).get_batch(0)
    _, entries = search_shard(
        shard, keys["digest"].to_numpy(), keys["key"].combine_chunks()
    )
    return pa.table({"entry": entries})
