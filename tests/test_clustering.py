"""Tests for hierarchical bait clustering against a sequential reference using exact fractions."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, pairwise, product

import pytest

from baitwise.analysis.clustering import cluster_baits
from baitwise.plans import overlap
from tests.building import MEMBERS_SCHEMA, make_df
from tests.comparing import assert_same_rows, run_reference_query, collect_rows


def average_linkage(preys_by_bait, cluster_a, cluster_b):
    pairs = [
        (preys_by_bait[bait_a], preys_by_bait[bait_b])
        for bait_a, bait_b in product(cluster_a, cluster_b)
    ]
    return sum(Fraction(len(x & y), len(x | y)) for x, y in pairs) / len(pairs)


def reference_clustering(members):
    studies = defaultdict(lambda: defaultdict(set))
    for study_id, bait, prey, *_ in members:
        if prey is not None:
            studies[study_id][bait].add(prey)
    for study_id, preys_by_bait in studies.items():
        clusters = {(bait,) for bait in preys_by_bait}
        for step in range(1, len(preys_by_bait)):
            pairs = combinations(sorted(clusters), 2)
            neg_similarity, a, b = min(
                (-average_linkage(preys_by_bait, *pair), *pair) for pair in pairs
            )
            clusters ^= {a, b, a + b}
            yield study_id, step, a[0], b[0], float(-neg_similarity), len(a + b)


def test_matches_hand_computed_dendrogram(spark):
    preys_by_bait = {"b": "wx", "c": "wx", "D": "xy", "a": "1", "Z": "2"}
    rows = [
        (1, bait, prey) for bait, preys in preys_by_bait.items() for prey in preys * 2
    ]
    rows += [(1, "a", None), (1, "Z", None), (1, "none", None), (2, "alone", "x")]
    assert_same_rows(
        cluster_baits(make_df(spark, rows, MEMBERS_SCHEMA)),
        [
            (1, 1, "b", "c", 1.0, 2),
            (1, 2, "D", "b", 1 / 3, 3),
            (1, 3, "D", "Z", 0.0, 4),
            (1, 4, "D", "a", 0.0, 5),
        ],
    )


@pytest.mark.parametrize("clusters_per_task", [1, 7, 100])
def test_tie_breaking_is_independent_of_clusters_per_task(spark, clusters_per_task):
    randrange = random.Random(5).randrange
    rows = [
        (
            study_id,
            f"b{randrange(2 + study_id % 10)}",
            f"p{randrange(2 + study_id // 4)}",
        )
        for study_id in range(120)
        for _ in range(20)
    ]
    merges = sorted(
        collect_rows(
            cluster_baits(make_df(spark, rows, MEMBERS_SCHEMA), clusters_per_task)
        )
    )
    assert_same_rows(merges, reference_clustering(rows))
    assert all(
        next_merge[4] <= merge[4]
        for merge, next_merge in pairwise(merges)
        if merge[0] == next_merge[0]
    )


def test_query_matches_reference_on_edge_cases(spark, awkward_dir, as_at_scale):
    expected = reference_clustering(run_reference_query(awkward_dir, "prey_sets"))
    assert_same_rows(overlap.cluster_baits(spark, awkward_dir), expected)
