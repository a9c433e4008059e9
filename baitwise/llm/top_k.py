"""Exact top-k search by inner product, with distributed histogram selection.

Query blocks are scored against candidate shards in tiles of bounded size, so the full score matrix
is never shuffled. Each pass sums the tile histograms per query and narrows the query's score range
to the bin containing its k-th score. A final pass keeps only candidates at or above that threshold.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    desc,
    explode,
    expr,
    floor,
    forall,
    greatest,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from baitwise.distributed.checkpoints import MaterializedFrame, measure
from baitwise.distributed.ordering import top_n_per_group
from baitwise.session import add_package_to_worker_path, get_task_count

BIN_BITS = 9
N_BINS = 1 << BIN_BITS
SCORE_BATCH_SIZE = 1 << 20
TILE_COMPONENTS = 1 << 22
# Scores are exact below this magnitude. Larger ones are clamped, and raise an error if in the top k.
MAX_SCORE = 2**63 - 1

Scan = Callable[[np.ndarray, np.ndarray, pa.Table, np.ndarray], list]


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``; null and non-finite components become null.

    Raises an error if a finite vector has a quantized component that overflows 64 bits.
    """
    is_finite = forall(vector, lambda value: F.abs(value.cast("double")) < math.inf)
    overflow_error = raise_error(
        "a quantized component does not fit 64 bits; use a smaller scale"
    )

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled)).when(
            is_finite, overflow_error
        )

    return transform(vector, quantize_component)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "vector",
    tile_components: int = TILE_COMPONENTS,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id, rank, <key>, score``.

    Keys and components are integers. Ties go to the smaller key, and no query matches its own key.
    Rows with a null key, vector or component are dropped. Shorter vectors are treated as
    zero-padded. Neither queries nor candidates are deduplicated. Other columns are ignored, and
    the result is empty if either input is. Vectors may have any norm, but an error is raised if
    the magnitude of a score in the result reaches ``MAX_SCORE``.

    ``tile_components`` is the approximate limit on vector components per task for each input.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    metrics = {"norm": F.max("norm"), "width": F.max(size("vector"))}
    corpus = measure(_filter_valid_vectors(candidates, key, vector), **metrics)
    # Bound the scores by the Cauchy-Schwarz inequality, with a margin for rounding error.
    norm_product = col("norm") * (corpus.figures["norm"] or 0.0) * 1.001
    bound = when(norm_product < 2.0**62, ceil(norm_product) + 1).otherwise(MAX_SCORE)
    shift = greatest(floor(log2(bound)) + 2 - BIN_BITS, lit(0)).cast("int")
    ranges = _filter_valid_vectors(queries, key, vector).select(
        monotonically_increasing_id().alias("query"),
        "key",
        F.slice("vector", 1, corpus.figures["width"] or 0).alias("vector"),
        (-bound).alias("low"),
        shift.alias("shift"),
        lit(True).alias("is_open"),
    )
    scan_corpus = partial(_scan_tiles, corpus, tile_components)
    state = measure(ranges, n_open=count_if("is_open"))
    while n_open := state.figures["n_open"]:
        counts = scan_corpus(
            state.rows.filter("is_open"),
            n_open,
            partial(_score_histograms, k),
            "bin",
            "n",
        )
        state = measure(
            _narrow_score_ranges(state.rows, counts, k), n_open=count_if("is_open")
        )

    matches = scan_corpus(
        state.rows,
        state.n_rows,
        partial(_select_candidates, k),
        "query_id",
        "key",
        "score",
    )
    ranked = top_n_per_group(matches, ["query"], [desc("score"), "key"], k, "rank")
    return ranked.select("query_id", "rank", col("key").alias(key), "score")


def _filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    vectors = df.select(col(key).cast("long"), col(vector).cast("array<long>"))
    norm = expr("sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))")
    with_norm = vectors.toDF("key", "vector").withColumn("norm", norm)
    return with_norm.filter(col("key").isNotNull() & col("norm").isNotNull())


def _narrow_score_ranges(ranges: DataFrame, counts: DataFrame, k: int) -> DataFrame:
    """Narrow each query's score range to the bin containing its k-th score.

    A range has ``N_BINS`` bins of width ``2 ** shift``, starting at ``low``. It is closed once the
    selected bin has width 1, or at most ``k`` scores fall in or above that bin.
    """
    descending_bins = Window.partitionBy("query").orderBy(desc("bin"))
    kth_bins = (
        counts.groupBy("query", "bin")
        .agg(F.sum("n").alias("n"))
        .withColumn("reaching", F.sum("n").over(descending_bins))
        .filter(col("reaching") >= k)
        .groupBy("query")
        .agg(F.max("bin").alias("bin"), F.min("reaching").alias("reaching"))
    )
    return ranges.join(kth_bins, "query", "left").selectExpr(
        "query",
        "key",
        "vector",
        # Use decimal arithmetic: the difference between two scores can overflow a signed long.
        "bigint(low + cast(coalesce(bin, 0) AS decimal(4)) * shiftleft(1L, shift)) AS low",
        f"greatest(shift - {BIN_BITS}, 0) AS shift",
        f"coalesce(shift > 0 AND reaching > {k}, false) AS is_open",
    )


def _scan_tiles(
    corpus: MaterializedFrame,
    tile_components: int,
    queries: DataFrame,
    n_queries: int,
    scan: Scan,
    *columns: str,
) -> DataFrame:
    """Score queries against the corpus; ``scan`` reduces the scores to ``query`` and ``columns``."""
    spark = queries.sparkSession
    add_package_to_worker_path(spark)
    width = max(corpus.figures["width"] or 0, 1)
    n_blocks = max(math.ceil(n_queries * width / tile_components), 1)
    n_shards = max(
        math.ceil(corpus.n_rows * width / tile_components),
        math.ceil(spark.sparkContext.defaultParallelism / n_blocks),
    )
    schema = pa.schema([(name, pa.int64()) for name in ("query", *columns)])

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ):
        # The input is checkpointed, so a retried task generates the same row IDs.
        bucket = pmod(xxhash64(monotonically_increasing_id()), lit(n_buckets)).cast(
            "int"
        )
        replica = explode(sequence(lit(0), lit(n_replicas - 1)))
        replicated = df.withColumn(bucket_col, bucket).withColumn(replica_col, replica)
        return replicated.repartition(get_task_count(spark), "block", "shard").groupBy(
            "block", "shard"
        )

    def score_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        results = [schema.empty_table()]
        if len(block) and len(shard):
            shard = shard.sort_by("key")
            keys = shard["key"].to_numpy()
            left = _to_matrix(block["vector"], width)
            right = _to_matrix(shard["vector"], width)
            score_bound = _max_abs(left) * _max_abs(right) * width
            # Floating point is much faster, and exact for integers below 2 ** 53.
            if score_bound < 2**53:
                left = left.astype(np.float64)
                right = right.astype(np.float64)
            matmul = np.matmul if score_bound < MAX_SCORE else _saturating_matmul
            batch_size = max(SCORE_BATCH_SIZE // max(len(keys), N_BINS), 1)
            for start in range(0, len(block), batch_size):
                batch = block.slice(start, batch_size)
                scores = matmul(left[start : start + batch_size], right.T).astype(
                    np.int64
                )
                is_in = scores >= batch["low"].to_numpy()[:, None]
                is_in &= batch["key"].to_numpy()[:, None] != keys
                results.append(
                    pa.table(scan(scores, is_in, batch, keys), schema=schema)
                )
        return pa.concat_tables(results).combine_chunks()

    blocks = group_by_tile(queries, "block", n_blocks, "shard", n_shards)
    shards = group_by_tile(
        corpus.rows.select("key", "vector"), "shard", n_shards, "block", n_blocks
    )
    return blocks.cogroup(shards).applyInArrow(
        score_tile, ", ".join(f"{n} long" for n in schema.names)
    )


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    has_value = np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _max_abs(matrix: np.ndarray) -> int:
    return max(int(matrix.max()), -int(matrix.min()))


def _saturating_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right`` clamped to +/-``MAX_SCORE``, using Python ints to avoid overflow."""
    scores = left @ right
    may_overflow = (
        np.abs(left.astype(np.float64)) @ np.abs(right.astype(np.float64)) >= 2.0**62
    )
    for row in np.flatnonzero(may_overflow.any(axis=1)):
        exact = left[row].astype(object) @ right[:, may_overflow[row]].astype(object)
        scores[row, may_overflow[row]] = exact.clip(-MAX_SCORE, MAX_SCORE)
    return scores


def _score_histograms(
    k: int, scores: np.ndarray, is_in: np.ndarray, queries: pa.Table, keys: np.ndarray
) -> list:
    """Count each query's scores per bin, with an overflow bin for scores above the range.

    Bins below the tile's local k-th score cannot contain the global k-th score and are omitted.
    """
    offsets = (scores - queries["low"].to_numpy()[:, None]).view(np.uint64)
    offsets >>= queries["shift"].to_numpy().astype(np.uint64)[:, None]
    bins = np.where(is_in, np.minimum(offsets, N_BINS).view(np.int64), -1)
    bins += 1 + (N_BINS + 2) * np.arange(len(queries))[:, None]
    counts = np.bincount(bins.ravel(), minlength=(N_BINS + 2) * len(queries))
    counts = counts.reshape(len(queries), -1)[:, 1:]
    n_higher = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    query_idx, bin_idx = np.nonzero((counts > 0) & (n_higher < k))
    return [queries["query"].take(query_idx), bin_idx, counts[query_idx, bin_idx]]


def _select_candidates(
    k: int, scores: np.ndarray, is_in: np.ndarray, queries: pa.Table, keys: np.ndarray
) -> list:
    """Select candidates scoring above ``low``, plus up to ``k`` tied at it, smallest keys first."""
    is_tied = is_in & (scores == queries["low"].to_numpy()[:, None])
    query_idx, key_idx = np.nonzero(is_in & (~is_tied | (is_tied.cumsum(axis=1) <= k)))
    top_scores = scores[query_idx, key_idx]
    if (np.abs(top_scores) == MAX_SCORE).any():
        raise OverflowError(
            "one of the best scores does not fit 64 bits; use a smaller scale"
        )
    return [
        queries["query"].take(query_idx),
        queries["key"].take(query_idx),
        keys[key_idx],
        top_scores,
    ]
