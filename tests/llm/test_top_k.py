"""Tests for histogram-based top-k selection against a full sort of all scores."""

import random
from operator import mul

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from baitwise.llm.top_k import quantize, top_k
from tests.comparing import assert_same_rows
from tests.llm.corpus import with_conflicting_columns


def make_vectors_df(spark, rows, element_type=pa.int64()):
    vec_ids, vectors = zip(*rows)
    columns = {
        "vec_id": pa.array(vec_ids, pa.int64()),
        "vector": pa.array(vectors, pa.list_(element_type)),
    }
    return spark.createDataFrame(pa.table(columns))


def brute_force_top_k(queries, candidates, k):
    for query_id, query_vector in queries:
        scored = sorted(
            (-sum(map(mul, query_vector, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        )


@pytest.mark.parametrize("spread", [2, 10**8])
def test_handles_ties_duplicates_and_large_scores_across_tiles(
    spark, as_at_scale, spread
):
    rng = random.Random(spread)
    rows = [
        (vec_id, [rng.randint(-spread, spread) for _ in range(4)])
        for vec_id in range(200)
    ]
    rows += [(vec_id, [spread] * 4) for vec_id in range(200, 300)]
    rows += [
        (300, [0] * 4),
        (301, []),
        (302, [1, -1]),
        (303, [1] * 6),
        rows[205],
        rows[0],
    ]
    queries = rows[::25] + rows[300:]
    candidates_df = with_conflicting_columns(
        make_vectors_df(spark, rows), "score", "rank", "norm", "low"
    )
    result_df = top_k(
        make_vectors_df(spark, queries), candidates_df, k=5, tile_components=60
    )
    assert_same_rows(result_df, brute_force_top_k(queries, rows, 5))


def test_skips_invalid_vectors_and_ranks_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [1.0, None],
        [float("nan"), 0.0],
        [float("-inf"), 0.0],
        [1e30, float("nan")],
    ]
    rows = [
        (1, [0.5, -0.001]),
        (2, [1.0, 1.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 3),
    ]
    vectors_df = make_vectors_df(spark, rows, pa.float32()).withColumn(
        "vector", quantize("vector")
    )
    assert_same_rows(
        top_k(vectors_df, vectors_df, 5), [(1, 1, 2, 127 * 256), (2, 1, 1, 127 * 256)]
    )


def test_large_norm_vector_is_valid_as_candidate_and_query(spark):
    rows = [(1, [0.5, 0.0]), (2, [1.0, 1.0]), (3, [2.0**30, 0.0])]
    vectors_df = make_vectors_df(spark, rows, pa.float32()).withColumn(
        "vector", quantize("vector")
    )
    expected = [(1, 1, 3, 2**45), (2, 1, 3, 2**46), (3, 1, 2, 2**46)]
    assert_same_rows(top_k(vectors_df, vectors_df, 1), expected)


def test_int64_scores_are_exact_despite_overflow_outside_top_k(spark):
    rows = [(vec_id, [2**62 - vec_id, 2**62 - 2]) for vec_id in range(1, 6)]
    rows += [(6, [-(2**63), -(2**63)]), (7, [2**62, 2**62 - 9]), (8, [1, 2])]
    queries = [(10, [1, 1]), (11, [2**40, -(2**40)]), (12, [0, 0])]
    result_df = top_k(make_vectors_df(spark, queries), make_vectors_df(spark, rows), 3)
    assert_same_rows(result_df, brute_force_top_k(queries, rows, 3))


@pytest.mark.parametrize("other", [1e30, 2.0**24, -(2.0**24)])
def test_raises_on_int64_overflow(spark, other):
    rows = [(1, [2.0**24, 0.0]), (2, [other, 0.0])]
    vectors_df = make_vectors_df(spark, rows, pa.float32()).withColumn(
        "vector", quantize("vector")
    )
    with pytest.raises(PySparkException, match="does not fit 64 bits"):
        top_k(vectors_df, vectors_df, 1).collect()


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = make_vectors_df(spark, [(1, [1]), (2, [2])])
    assert top_k(vectors_df, vectors_df.limit(0), 3).count() == 0
    assert top_k(vectors_df.limit(0), vectors_df, 3).count() == 0
