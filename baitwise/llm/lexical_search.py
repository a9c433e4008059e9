"""Exact top-k BM25 search with integer scores over a document-sharded index.

1. Compute term frequencies in one pass over the texts, keeping only those of query terms.
2. Aggregate over all documents to get each term's IDF weight and each document's length norm.
3. Hash documents into shards of bounded size, so common terms and duplicate documents do not skew
   tasks. Each shard sorts its postings by impact and answers all queries with the No Random Access
   (NRA) algorithm.
4. Search the shards in batches of increasing size. A query's current k-th best score is the minimum
   for the next batch, so later shards terminate early and return few rows, even with many shards.

Queries are processed in blocks of bounded size. The only query-document pairs that are shuffled
are the candidates returned by the shards.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from baitwise.distributed.checkpoints import materialize, measure, staged
from baitwise.distributed.iteration import UnionAccumulator
from baitwise.distributed.ordering import top_n_per_group
from baitwise.llm.batches import Columns, add_columns, share, to_valid_utf8
from baitwise.llm.impact_lists import ImpactLists
from baitwise.llm.text import Words

WAVE_GROWTH_FACTOR = 8
# Translation table: lowercase ASCII letters, keep digits and non-ASCII bytes, map the rest to spaces.
TERM_BYTES = bytes(
    (
        byte
        if byte > 0x7F or chr(byte) in string.ascii_letters + string.digits
        else ord(" ")
    )
    for byte in range(256)
).lower()


@dataclass(frozen=True)
class Ranking:
    """BM25 parameters k1 and b. The shard and block sizes affect performance only, not results."""

    k1_tenths: int = 20
    b_percent: int = 50
    postings_per_shard: int = 1 << 20
    query_bytes_per_block: int = 2 << 20

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must be from 0 to 100 percent"
            )

    def impacts(self, term_freqs: np.ndarray | int, norms: np.ndarray) -> np.ndarray:
        """Return the BM25 term frequency component in millionths, given length norms in percent."""
        return 10**9 * term_freqs // (1000 * term_freqs + self.k1_tenths * norms)


def search(
    queries: DataFrame,
    docs: DataFrame,
    k: int = 50,
    ranking: Ranking = Ranking(),
    query_key: str = "item_id",
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the top ``k`` documents with a positive score for each query.

    The output columns are the query key, ``rank``, the document key and ``score``.

    Terms are runs of ASCII letters, digits and non-ASCII characters; only A-Z are lowercased. Given
    N documents with at least one term, a term with document frequency df has the weight
    ``floor(1000 ln((2N + 2) / (2df + 1)))``. The score is the sum of weight times
    ``Ranking.impacts`` over the query's distinct terms. Ranks start at 1, and ties are broken by
    ascending key with nulls last.

    Null and empty texts have no terms and never match. Long texts are not truncated. Every row of
    ``docs`` is a document, including duplicates. Every distinct (key, text) pair in ``queries`` is
    a query, even if its key is null. Other columns are ignored, and empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be positive")
    unique_queries = measure(
        queries.select(col(query_key).alias("name"), to_valid_utf8(text).alias("text"))
        .distinct()
        .withColumn("query", monotonically_increasing_id())
    )
    texts = docs.select(col(key).alias("key"), to_valid_utf8(text).alias("text"))
    n_blocks = max(1, math.ceil(unique_queries.n_bytes / ranking.query_bytes_per_block))
    block_id = pmod(xxhash64("query"), lit(n_blocks))
    blocks = (
        unique_queries.rows.filter(block_id == block).drop("name")
        for block in range(n_blocks)
    )
    block_dfs = (
        _search_query_block(_QueryBlock.of(block.toArrow()), texts, k, ranking)
        for block in blocks
    )
    results = UnionAccumulator(next(block_dfs))
    for block_df in block_dfs:
        results.add(block_df)
    joined_df = results.rows.join(unique_queries.side("query", "name"), "query")
    return joined_df.select("name", "rank", "key", "score").toDF(
        query_key, "rank", key, "score"
    )


def split_terms(texts: pa.Array) -> Words:
    """Tokenize texts into search terms."""
    validity, offsets, data = pa.concat_arrays([texts]).buffers()
    normalized = pa.py_buffer(data.to_pybytes().translate(TERM_BYTES))
    return Words.of(
        pa.Array.from_buffers(texts.type, len(texts), [validity, offsets, normalized])
    )


@dataclass(frozen=True)
class _QueryBlock:
    """A block of query IDs, with each query's distinct ``terms`` as indices into ``vocabulary``."""

    numbers: np.ndarray
    vocabulary: pa.Array
    terms: pa.ListArray

    @classmethod
    def of(cls, queries: pa.Table) -> _QueryBlock:
        texts = queries["text"].combine_chunks()
        vocabulary = split_terms(texts).vocabulary
        return cls(
            queries["query"].to_numpy(), vocabulary, _count_terms(vocabulary, texts)[1]
        )


def _count_terms(vocabulary: pa.Array, texts: pa.Array) -> Columns:
    """Return each text's total term count, its in-vocabulary term IDs and their frequencies."""
    words = split_terms(texts)
    vocab_size = max(len(vocabulary), 1)
    terms = (
        pc.index_in(words.vocabulary, vocabulary).fill_null(-1).to_numpy()[words.ids]
    )
    pair_ids, counts = np.unique(
        words.rows[terms >= 0] * vocab_size + terms[terms >= 0], return_counts=True
    )
    offsets = np.searchsorted(pair_ids, np.arange(len(texts) + 1) * vocab_size).astype(
        np.int32
    )
    values = (array.astype(np.int32) for array in (pair_ids % vocab_size, counts))
    return words.per_text, *(
        pa.ListArray.from_arrays(offsets, array) for array in values
    )


def _search_query_block(
    block: _QueryBlock, texts: DataFrame, k: int, ranking: Ranking
) -> DataFrame:
    """Return the top ``k`` (``query``, ``key``, ``score``, ``rank``) rows per query in the block."""
    schema = "length long, terms array<int>, counts array<int>"
    counts_df = add_columns(
        texts, col("text"), schema, partial(_count_terms, block.vocabulary)
    )
    shard_hash = xxhash64(monotonically_increasing_id())
    with staged(
        counts_df.drop("text").filter("length > 0").withColumn("draw", shard_hash)
    ) as index_df:
        n_documents, n_terms, n_postings = index_df.agg(
            count("*"), zeroifnull(F.sum("length")), zeroifnull(F.sum(size("terms")))
        ).first()
        weights = _term_weights(index_df, n_documents, len(block.vocabulary))
        n_shards = math.ceil(n_postings / ranking.postings_per_shard)
        b = ranking.b_percent
        sharded_df = index_df.filter("size(terms) > 0").selectExpr(
            f"int(pmod(draw, {n_shards})) AS shard",
            f"{100 - b} + length * {b * n_documents}BD div {n_terms} AS norm",
            "key",
            "terms",
            "counts",
        )
        top_k_df = texts.limit(0).selectExpr(
            "0L AS query", "key", "0L AS score", "0 AS rank"
        )
        for shard_ids in _shard_batches(
            n_shards, texts.sparkSession.sparkContext.defaultParallelism
        ):
            min_scores = dict(
                top_k_df.filter(col("rank") == k).select("query", "score").collect()
            )
            search_fn = partial(_search_shard, block, weights, min_scores, k, ranking)
            prev_df = top_k_df.drop("rank")
            hits_df = prev_df.union(
                _search_shard_batch(
                    sharded_df, shard_ids, search_fn, prev_df.schema.toNullable()
                )
            )
            order = [desc("score"), asc_nulls_last("key")]
            top_k_df = materialize(
                top_n_per_group(hits_df, ["query"], order, k, "rank")
            )
        return top_k_df


def _term_weights(index_df: DataFrame, n_documents: int, vocab_size: int) -> np.ndarray:
    idf_expr = f"floor(1000 * ln({2 * n_documents + 2}D / (2 * count + 1))) AS weight"
    doc_freqs = index_df.select(explode("terms").alias("term")).groupBy("term").count()
    table = doc_freqs.selectExpr("term", idf_expr).toArrow()
    weights = np.zeros(vocab_size, np.int64)
    weights[table["term"].to_numpy()] = table["weight"].to_numpy()
    return weights


def _shard_batches(n_shards: int, first_batch_size: int) -> Iterator[range]:
    start, stop = 0, first_batch_size
    while start < n_shards:
        yield range(start, min(stop, n_shards))
        start, stop = stop, stop * WAVE_GROWTH_FACTOR


def _search_shard_batch(
    sharded_df: DataFrame,
    shard_ids: range,
    search_fn: Callable[[pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    broadcast_fn = share(sharded_df, search_fn)
    return (
        sharded_df.filter(col("shard").between(shard_ids[0], shard_ids[-1]))
        .repartitionById(len(shard_ids), "shard")
        .groupBy("shard")
        .applyInArrow(lambda shard: broadcast_fn.value(shard), schema)
    )


def _search_shard(
    block: _QueryBlock,
    weights: np.ndarray,
    floors: dict,
    k: int,
    ranking: Ranking,
    shard: pa.Table,
) -> pa.Table:
    # Sort by key so that breaking ties by document index is the same as breaking them by key.
    shard = shard.sort_by("key")
    doc_indices = pc.list_parent_indices(shard["terms"]).to_numpy()
    norms = shard["norm"].to_numpy()
    terms, counts = (
        pc.list_flatten(shard[name]).to_numpy() for name in ("terms", "counts")
    )
    impacts = ranking.impacts(counts.astype(np.int64), norms[doc_indices])
    postings = ImpactLists.of(terms, doc_indices, impacts, ranking.impacts(1, norms))
    results = [
        postings.best(query_terms, weights[query_terms], k, floors.get(query_id, 1))
        for query_id, query_terms in zip(
            block.numbers, (row.values.to_numpy() for row in block.terms)
        )
    ]
    return pa.table(
        {
            "query": np.repeat(block.numbers, [len(hits.scores) for hits in results]),
            "key": shard["key"].take(
                np.concatenate([hits.documents for hits in results])
            ),
            "score": np.concatenate([hits.scores for hits in results]),
        }
    )
