"""Log-structured Parquet tables with atomic, idempotent incremental loads.

Each load is written to its own segment directory and is committed once its marker file exists.
Readers ignore uncommitted segments left by an interrupted write, and a load that is already
committed is skipped. Nothing is overwritten or deleted, so the cost of a load is proportional to
its changes. A table supports one writer at a time.

Files are sorted by a hash bucket of some key columns. A lookup filters on its buckets, so Parquet
statistics can prune the files, row groups and pages of all other buckets.

To limit read amplification, the most recent segments are compacted into a new one once there are
enough of similar size. Each compaction combines at least twice the bytes of any one input segment,
so a row is rewritten only a logarithmic number of times, and small loads never trigger a rewrite
of a large one.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, concat_ws, desc, expr, lit, pmod
from pyspark.sql.types import StructType

from baitwise.distributed import folders
from baitwise.distributed.checkpoints import MaterializedFrame, materialize, measure
from baitwise.distributed.ordering import top_n_per_group

COMMIT_MARKER = "_COMMITTED"
SNAPSHOT = "snapshot"
VERSION_COLUMN = "_version"
DELETED_COLUMN = "_deleted"
BUCKET_COLUMN = "_bucket"
N_BUCKETS = 4096

# Minimum number of segments per compaction.
MERGE_WIDTH = 16


class Segment(NamedTuple):
    """A directory that holds the table versions from ``first`` through ``version``.

    A single load is named ``<version>.<load id>``, a compacted range ``<version>-from-<first>``,
    and a full snapshot ``<version>-snapshot``.
    """

    version: int
    first: int
    load_id: str | None
    path: str


def count_segments_to_compact(sizes: Sequence[int]) -> int:
    """Return how many segments to compact, given their sizes from newest to oldest.

    Picks the longest prefix in which no segment is larger than the others combined, or returns 0
    if no such prefix has at least ``MERGE_WIDTH`` segments.
    """
    prefix_stats = enumerate(zip(accumulate(sizes), accumulate(sizes, max)), 1)
    candidates = [
        n
        for n, (total, largest) in prefix_stats
        if n >= MERGE_WIDTH and 2 * largest <= total
    ]
    return max(candidates, default=0)


class AppendTable:
    """An append-only table. Lookups must include the ``bucket_by`` columns."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, bucket_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path
        self._stored = StructType.fromDDL(f"{schema}, {BUCKET_COLUMN} int")
        self._bucket_by = list(bucket_by) or self._stored.names[:1]

    def has(self, load_id: str) -> bool:
        """Return whether this load has already been committed."""
        return any(
            self._counts(segment)
            for segment in self._folders()
            if segment.load_id == load_id
        )

    def read(self) -> DataFrame:
        """Return all rows of the table."""
        return self._scan(self._live_loads())

    def matching(self, lookup: KeyLookup) -> DataFrame:
        """Return the rows that match ``lookup`` on its join keys."""
        return self._scan(self._live_loads(), lookup)

    def lacking(self, lookup: KeyLookup) -> DataFrame:
        """Return the rows of ``lookup`` that have no match in the table."""
        return _null_safe_filter_join(
            lookup.rows, self.matching(lookup), lookup.on, "left_anti"
        )

    def append(self, load_id: str, rows: DataFrame) -> None:
        """Append ``rows``, unless this load has already been committed."""
        if not re.fullmatch(r"[\w.-]+", load_id, re.ASCII):
            raise ValueError(
                f"load id {load_id!r} may hold only letters, digits and _ . -"
            )
        if not self.has(load_id):
            self._commit(f".{load_id}", rows.withColumn(BUCKET_COLUMN, self._bucket()))
        self._merge_latest()

    def compact(self) -> None:
        """Write a full snapshot, with few buckets per file, so readers skip earlier segments."""
        self._rewrite(
            f"-{SNAPSHOT}", self.read().withColumn(DELETED_COLUMN, lit(False))
        )

    def _merge_latest(self) -> None:
        live = self._live_loads()
        if len(live) < MERGE_WIDTH:
            return
        to_compact = live[
            : count_segments_to_compact(
                [folders.get_total_bytes(self.spark, segment.path) for segment in live]
            )
        ]
        if to_compact == live:
            self.compact()
        elif to_compact:
            self._rewrite(f"-from-{to_compact[-1].first}", self._changes(to_compact))

    def _changes(self, segments: Sequence[Segment]) -> DataFrame:
        """Return the net changes of ``segments`` as the rows of a single equivalent segment."""
        return self._scan(segments)

    def _rewrite(self, suffix: str, rows: DataFrame) -> None:
        rows = rows.withColumn(BUCKET_COLUMN, self._bucket())
        # Partition on the full-row hash too, so a skewed bucket can span several tasks.
        self._commit(
            suffix, rows.repartitionByRange(BUCKET_COLUMN, F.hash(*rows.columns))
        )

    def _bucket(self) -> Column:
        columns = (
            col(name).cast(self._stored[name].dataType) for name in self._bucket_by
        )
        return pmod(F.hash(*columns), lit(N_BUCKETS))

    def _folders(self) -> list[Segment]:
        names = folders.list_child_names(self.spark, self.path)
        pattern = rf"(?P<version>\d+)(?:\.(?P<id>.+)|-from-(?P<first>\d+)|-{SNAPSHOT})"
        segments = []
        for match in filter(None, (re.fullmatch(pattern, name) for name in names)):
            version = int(match["version"])
            first_version = version if match["id"] else int(match["first"] or 0)
            segments.append(
                Segment(version, first_version, match["id"], f"{self.path}/{match[0]}")
            )
        return segments

    def _counts(self, segment: Segment) -> bool:
        return folders.exists(self.spark, f"{segment.path}/{COMMIT_MARKER}")

    def _live_loads(self, as_of: str | None = None) -> list[Segment]:
        live: list[Segment] = []
        for segment in reversed(self._folders()):
            is_next = (
                segment.version < live[-1].first
                if live
                else as_of in (None, segment.load_id)
            )
            if is_next and self._counts(segment):
                live.append(segment)
        return live

    def _scan(
        self, segments: Sequence[Segment], lookup: KeyLookup | None = None
    ) -> DataFrame:
        rows = self.spark.read.schema(self._stored).parquet(
            *(segment.path for segment in segments)
        )
        if lookup is not None and segments:
            bucket_ids_expr = concat_ws(
                ",", lit(-1), collect_set(self._bucket().cast("string"))
            )
            (bucket_ids,) = lookup.rows.agg(bucket_ids_expr).first()
            # Segments written before the table was bucketed have a null bucket.
            rows = rows.filter(
                f"{BUCKET_COLUMN} IN ({bucket_ids}) OR {BUCKET_COLUMN} IS NULL"
            )
            rows = _null_safe_filter_join(
                rows, lookup.measured.side(), lookup.on, "left_semi"
            )
        return rows.drop(BUCKET_COLUMN)

    def _commit(self, suffix: str, rows: DataFrame) -> None:
        version = 1 + max((segment.version for segment in self._folders()), default=0)
        segment_path = f"{self.path}/{version:010d}{suffix}"
        output_df = rows.withColumn(VERSION_COLUMN, lit(version)).to(self._stored)
        output_df.sortWithinPartitions(BUCKET_COLUMN).write.parquet(segment_path)
        folders.create_marker(self.spark, f"{segment_path}/{COMMIT_MARKER}")


class KeyedTable(AppendTable):
    """A table with one row per ``key``, in which each load inserts, updates and deletes rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        bucket_by: Sequence[str] = (),
    ):
        schema = f"{schema}, {VERSION_COLUMN} bigint, {DELETED_COLUMN} boolean"
        super().__init__(spark, path, schema, bucket_by or key[:1])
        self.key = list(key)

    def read(self, as_of: str | None = None) -> DataFrame:
        """Return the current rows, or the table state right after the load ``as_of``.

        The oldest segment is usually by far the largest, so it is filtered with an anti join
        instead of being sorted and deduplicated with the newer ones.
        """
        segments = self._live_loads(as_of)
        delta_segments = segments[:-1]
        base_segments = segments[-1:]
        base_df = self._latest(self._scan(base_segments), base_segments)
        if not delta_segments:
            return base_df
        changes = self._scan(delta_segments)
        return _null_safe_filter_join(base_df, changes, self.key, "left_anti").union(
            self._latest(changes, delta_segments)
        )

    def matching(self, lookup: KeyLookup, as_of: str | None = None) -> DataFrame:
        """Return the rows of ``read`` that match ``lookup`` on its join keys."""
        segments = self._live_loads(as_of)
        return self._latest(self._scan(segments, lookup), segments)

    def upsert(
        self, load_id: str, rows: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        """Atomically upsert ``rows`` and delete the keys in ``deletes``.

        Keys must be unique across both inputs.
        """
        changes = rows.withColumn(DELETED_COLUMN, lit(False))
        if deletes is not None:
            tombstones = deletes.select(*self.key, lit(True).alias(DELETED_COLUMN))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self.append(load_id, changes)

    def merge(
        self, load_id: str, rows: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Merge ``rows`` into the table. ``combine`` must reduce its input to one row per key."""
        if self.has(load_id):
            return
        updates = combine(rows)
        if self._live_loads():
            lookup = KeyLookup.of(updates, self.key)
            updates = combine(lookup.rows.unionByName(self.matching(lookup)))
        self.upsert(load_id, updates)

    def replace(self, load_id: str, lookup: KeyLookup, rows: DataFrame) -> None:
        """Replace all rows that match ``lookup`` with ``rows``."""
        if self.has(load_id):
            return
        rows = materialize(rows)
        self.upsert(
            load_id,
            rows,
            _null_safe_filter_join(self.matching(lookup), rows, self.key, "left_anti"),
        )

    def _changes(self, segments: Sequence[Segment]) -> DataFrame:
        # Keep tombstones, since the rows they delete may be in earlier segments.
        return self._last_per_key(self._scan(segments))

    def _last_per_key(self, changes: DataFrame) -> DataFrame:
        return top_n_per_group(
            changes, self.key, [desc(VERSION_COLUMN)], 1, "_age"
        ).drop("_age")

    def _latest(self, changes: DataFrame, segments: Sequence[Segment]) -> DataFrame:
        if len(segments) > 1:
            changes = self._last_per_key(changes)
        return changes.filter(~col(DELETED_COLUMN)).drop(VERSION_COLUMN, DELETED_COLUMN)


class KeyLookup(NamedTuple):
    """Materialized rows used to look up the stored rows a load affects, by the join keys ``on``."""

    measured: MaterializedFrame
    on: list[str]

    @classmethod
    def of(cls, rows: DataFrame, on: Sequence[str]) -> KeyLookup:
        """Materialize ``rows`` and create a lookup on the join keys ``on``."""
        return cls(measure(rows), list(on))

    @property
    def rows(self) -> DataFrame:
        """The materialized lookup rows."""
        return self.measured.rows


def _null_safe_filter_join(
    rows: DataFrame, other_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform a semi or anti join using null-safe equality."""
    keys = other_df.selectExpr(*(f"{name} AS _other_{name}" for name in on))
    return rows.join(
        keys, expr(" AND ".join(f"{name} <=> _other_{name}" for name in on)), how
    )
