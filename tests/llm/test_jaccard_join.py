"""Test the Jaccard join and its signature trees against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from baitwise.distributed import checkpoints
from baitwise.llm import jaccard_join, signature_tree
from baitwise.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_components,
)
from baitwise.llm.signature_tree import common_bits, find_similar_pairs
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_docs_df,
    prose,
    with_conflicting_columns,
)


def linked_pairs(sets, threshold):
    return {
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and len(a & b) >= threshold * (len(a) + len(b) - len(a & b))
    }


def brute_force_clusters(texts, similarity):
    shingle_sets = []
    for words in ((text or "").encode().lower().split() for text in texts):
        starts = range(max(len(words) - similarity.width + 1, 1) if words else 0)
        shingle_sets.append(
            {tuple(words[start : start + similarity.width]) for start in starts}
        )
    components, n_links = list(range(len(texts))), [0] * len(texts)
    for pair in linked_pairs(shingle_sets, similarity.ratio):
        low, high = sorted(components[doc] for doc in pair)
        components = [
            low if component == high else component for component in components
        ]
        for doc in pair:
            n_links[doc] += 1
    return list(zip(range(len(texts)), map(len, shingle_sets), components, n_links))


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(3)] = prose(rng, rng.randrange(3)).split()
    return " ".join(words)


def make_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 9), min_size=1), st.booleans()), min_size=1
    ),
    st.sampled_from([Fraction(1, 3), Fraction(4, 5), Fraction(1)]),
)
def test_dual_traversal_finds_each_pair_once(rows, threshold):
    sets, sides = zip(*rows)
    arrays = [np.array(sorted(tokens)) for tokens in sets]
    expected = linked_pairs(sets, threshold)
    cross_pairs = {(i, j) for i, j in expected if sides[i] != sides[j]}
    for side_mask, pairs in ((None, expected), (np.array(sides), cross_pairs)):
        actual = zip(*find_similar_pairs(arrays, threshold, side_mask))
        assert sorted(tuple(sorted(pair)) for pair in actual) == sorted(pairs)


def test_unrelated_subtrees_are_pruned_above_the_leaves(monkeypatch):
    comparison_counts = []

    def common_bits_spy(a, b, a_indices, b_indices):
        comparison_counts.append(len(a_indices))
        return common_bits(a, b, a_indices, b_indices)

    monkeypatch.setattr(signature_tree, "common_bits", common_bits_spy)
    sets = [np.arange(30) + 100 * (index % 256) for index in range(512)]
    assert len(find_similar_pairs(sets, Fraction(4, 5))[0]) == 256
    assert sum(comparison_counts) < 5 * len(sets)


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(4, 0.85, block_documents=7),
        SimilarityConfig(2, 0.5, n_counters=3),
    ],
)
def test_components_and_link_counts_are_exact(spark, as_at_scale, similarity):
    rng = random.Random(1)
    passage, hot_text = prose(rng, 60), prose(rng, 90)
    texts = [*EDGE_CASE_TEXTS, None, "TWICE  the\nsame", "ÉA b", "éa B"]
    texts += [apply_random_edits(rng, hot_text, rng.randrange(4)) for _ in range(90)]
    texts += [f"{passage} {prose(rng, rng.randrange(30))}" for _ in range(50)]
    # Add a chain of overlapping texts, then pairs exactly at and just below the 0.85 threshold.
    texts += [make_numbered_words(3 * step, 3 * step + 50) for step in range(40)]
    texts += [
        make_numbered_words(500, 523),
        make_numbered_words(500, 520),
        make_numbered_words(600, 625),
        make_numbered_words(600, 621),
    ]
    rng.shuffle(texts)
    docs = with_conflicting_columns(
        make_docs_df(spark, texts), "component_id", "digest"
    ).repartition(3)
    expected = brute_force_clusters(texts, similarity)
    assert_same_rows(jaccard_components(docs, similarity, count_links=True), expected)
    representatives = [
        (doc_id,) for doc_id, _, component, _ in expected if doc_id == component
    ]
    assert_same_rows(
        drop_near_duplicates(docs, similarity).select("doc_id"), representatives
    )


@pytest.mark.parametrize(
    ("join", "column", "n_rows"),
    [(drop_near_duplicates, "doc_id", 1), (jaccard_components, "component_id", 600)],
)
def test_tile_replication_is_bounded_for_large_near_duplicate_group(
    spark, monkeypatch, join, column, n_rows
):
    tile_row_counts = []
    original_traverse = jaccard_join._traverse_tiles

    def traverse_spy(tiles, similarity):
        tile_row_counts.append(tiles.count())
        return original_traverse(tiles, similarity)

    monkeypatch.setattr(jaccard_join, "_traverse_tiles", traverse_spy)
    texts = [f"{make_numbered_words(0, 80)} ending{number}" for number in range(600)]
    result = join(make_docs_df(spark, texts), SimilarityConfig(block_documents=10))
    assert_same_rows(result.select(column), [(0,)] * n_rows)
    assert sum(tile_row_counts) < 4 * len(texts)


@pytest.mark.parametrize(("limit", "n_contractions"), [(12, 0), (11, 1)])
def test_iterative_contraction_runs_only_above_link_limit(
    spark, monkeypatch, limit, n_contractions
):
    monkeypatch.setattr(jaccard_join, "LINKS_PER_TASK", limit)
    chains = spark.range(12, numPartitions=3).selectExpr(
        "binary(string(id)) AS class", "binary(string(id + 3)) AS root"
    )
    with patch.object(
        jaccard_join, "contract", wraps=jaccard_join.contract
    ) as contract_spy:
        actual = [
            (int(node), int(root))
            for node, root in jaccard_join._compute_components(chains).collect()
        ]
    assert contract_spy.call_count == n_contractions
    assert sorted(node for node, _ in actual) == list(range(15))
    assert all(node % 3 == root % 3 for node, root in actual)
    assert len({root for _, root in actual}) == 3


def test_driver_runs_gc_between_steps_on_a_cluster(spark, monkeypatch):
    monkeypatch.setattr(checkpoints, "is_single_machine", lambda spark: False)
    docs = make_docs_df(
        spark,
        [
            make_numbered_words(0, 50),
            make_numbered_words(0, 51),
            make_numbered_words(100, 150),
        ],
    )
    with patch.object(checkpoints, "gc") as mock_gc:
        deduplicated = drop_near_duplicates(docs)
    assert mock_gc.collect.call_count == 4
    assert_same_rows(deduplicated.select("doc_id"), [(0,), (2,)])


def test_deduplication_handles_null_keys_duplicate_keys_and_conflicting_columns(spark):
    a, b, c, d = (
        make_numbered_words(start, start + 40) for start in (0, 100, 200, 300)
    )
    expected = [(1, a), (1, b), (None, c), (5, d), (7, None), (8, "")]
    rows = [*expected, (1, a), (2, f"{a} more"), (None, b), (None, c), (9, d.upper())]
    docs = with_conflicting_columns(
        make_df(spark, rows, DOCS_SCHEMA), "identity", "digest", "component_id"
    )
    result = drop_near_duplicates(docs)
    assert result.dtypes == docs.dtypes
    assert_same_rows(result.select("doc_id", "text"), expected)


def test_empty_input(spark):
    assert jaccard_components(make_docs_df(spark, [])).count() == 0
