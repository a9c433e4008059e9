"""Test the graph algorithms against single-machine reference implementations."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from baitwise.conventions import STANDARD_BAITS
from baitwise.network import centrality, communities, messages, triangles
from baitwise.network.centrality import page_rank
from baitwise.plans import network
from tests.building import at, make_df, write_test_table
from tests.comparing import assert_same_rows, collect_rows


def names(prefix, n):
    return [f"{prefix}{index:03d}" for index in range(n)]


def normalize_edges(pairs):
    return sorted({tuple(sorted(pair)) for pair in pairs})


def make_edges_df(spark, edges):
    return make_df(spark, edges, "protein_a string, protein_b string")


@pytest.fixture
def scored(tmp_path):
    """Return a function that writes edges as bait scores, with duplicates and non-edge rows."""

    def write_scores(edges):
        hits = edges[::2] + [edge[::-1] for edge in edges[1::2]] + edges[::5]
        non_edges = [
            ("x", "x", 1.0),
            ("x", None, 1.0),
            (None, "x", 1.0),
            ("x", "y", math.nan),
        ]
        rows = [(*pair, 0.75) for pair in hits] + non_edges + [("x", edges[0][0], 0.74)]
        write_test_table(
            tmp_path,
            "bait_scores",
            [(index % 3, *row, at()) for index, row in enumerate(rows)],
        )
        return str(tmp_path)

    return write_scores


@pytest.fixture
def rows_per_step(monkeypatch):
    """Return a function that patches a module's `measure` to record intermediate row counts."""

    def track_row_counts(module):
        row_counts, original_measure = [], module.measure

        def measure_spy(*args, **kwargs):
            measured = original_measure(*args, **kwargs)
            row_counts.append(measured.n_rows)
            return measured

        monkeypatch.setattr(module, "measure", measure_spy)
        return row_counts

    return track_row_counts


def build_adjacency(edges):
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return dict(adjacency)


def bfs_distances(adjacency, source):
    distances, queue = {source: 0}, [source]
    for protein in queue:
        for neighbor in adjacency[protein] - distances.keys():
            distances[neighbor] = distances[protein] + 1
            queue.append(neighbor)
    return distances


def reference_components(edges):
    adjacency = build_adjacency(edges)
    components = {protein: bfs_distances(adjacency, protein) for protein in adjacency}
    return [
        (
            p,
            min(nodes),
            len(nodes),
            sum(len(adjacency[q]) for q in nodes) // 2,
            len(adjacency[p]),
        )
        for p, nodes in components.items()
    ]


@pytest.fixture(scope="module")
def edges():
    """Build a random graph with a tail, a hub, a clique with a triangle strip and an isolated edge."""
    rng = random.Random(6)
    strip = ["k000", "k001", *names("s", 5)]
    return normalize_edges(
        [
            *(rng.sample(names("r", 30), 2) for _ in range(110)),
            *pairwise(["r000", *names("t", 5)]),
            *(("hub", leaf) for leaf in [*names("leaf", 80), "r001", "r002"]),
            *combinations(names("k", 5), 2),
            *pairwise(strip),
            *zip(strip, strip[2:]),
            ("", "\N{MICROSCOPE}"),
        ]
    )


def test_connected_components_with_long_chain(spark, edges, scored):
    edges = edges + normalize_edges(pairwise(names("chain", 300)))
    expected = [row[:4] for row in reference_components(edges)]
    assert_same_rows(network.network_components(spark, scored(edges)), expected)


def test_triangle_counts_and_clustering_coefficients(spark, edges, scored, as_at_scale):
    adjacency = build_adjacency(edges)
    expected = []
    for protein, neighbors in adjacency.items():
        is_closed = [b in adjacency[a] for a, b in combinations(neighbors, 2)]
        coefficient = sum(is_closed) / len(is_closed) if is_closed else None
        expected.append((protein, len(neighbors), sum(is_closed), coefficient))
    assert_same_rows(network.network_triangles(spark, scored(edges)), expected)


def test_dense_complexes_match_reference_k_truss(spark, edges, scored, rows_per_step):
    # Attach an open triangulated cylinder to the clique. It is pruned ring by ring from the far end.
    rings = [names("k", 4), *(names(f"ring{index}_", 4) for index in range(5))]
    for inner, outer in pairwise(rings):
        rotated = outer[1:] + outer[:1]
        edges = edges + normalize_edges(
            [*zip(inner, outer), *zip(inner, rotated), *zip(outer, rotated)]
        )
    row_counts = rows_per_step(triangles)
    remaining, previous = edges, None
    while remaining != previous:
        previous, adjacency = remaining, build_adjacency(remaining)
        remaining = [
            (a, b) for a, b in remaining if len(adjacency[a] & adjacency[b]) >= 2
        ]
    assert 0 < len(remaining) < len(edges)
    assert_same_rows(
        network.dense_complexes(spark, scored(edges)), reference_components(remaining)
    )
    assert len(row_counts) > 20 and max(row_counts[-10:]) <= 12


def test_core_numbers_match_reference_peeling(
    spark, edges, scored, as_at_scale, monkeypatch, rows_per_step
):
    monkeypatch.setattr(messages, "ARCS_PER_SALT", 8)
    edges = edges + normalize_edges(pairwise(["t004", *names("u", 8)]))
    row_counts = rows_per_step(centrality)
    adjacency = build_adjacency(edges)
    remaining, core, expected = set(adjacency), 0, []
    while remaining:
        degree, protein = min((len(adjacency[p] & remaining), p) for p in remaining)
        core = max(core, degree)
        remaining.remove(protein)
        expected.append((protein, len(adjacency[protein]), core))
    assert_same_rows(network.network_cores(spark, scored(edges)), expected)
    assert len(row_counts) > 20 and max(row_counts[-10:-4]) <= 6


def test_salting_spreads_hub_messages_across_partitions(
    spark, edges, as_at_scale, monkeypatch
):
    monkeypatch.setattr(messages, "ARCS_PER_SALT", 8)
    with messages.MessagePasser(make_edges_df(spark, edges)) as passer:
        messages_df = passer.send(passer.degrees).withColumn(
            "task", spark_partition_id()
        )
        rows = collect_rows(messages_df, "protein", "partner", "task")
    assert_same_rows([row[:2] for row in rows], edges + [edge[::-1] for edge in edges])
    assert (
        len({partition_id for protein, _, partition_id in rows if protein == "hub"}) > 2
    )


def test_distances_have_no_upper_limit(spark, edges, scored):
    bait_edges = zip(STANDARD_BAITS, ("r003", "r007", "leaf000"))
    edges = edges + normalize_edges([*bait_edges, *pairwise(["t004", *names("u", 32)])])
    adjacency = build_adjacency(edges)
    distances = {source: bfs_distances(adjacency, source) for source in STANDARD_BAITS}
    expected = [
        (
            p,
            *min(
                ((hops[p], s) for s, hops in distances.items() if p in hops),
                default=(None, None),
            ),
        )
        for p in adjacency
    ]
    assert_same_rows(network.standard_bait_distance(spark, scored(edges)), expected)


def test_distances_ignore_standard_baits_missing_from_network(spark, scored):
    distances_df = network.standard_bait_distance(spark, scored([("A", "Bait2")]))
    assert_same_rows(distances_df, [("A", 1, "Bait2"), ("Bait2", 0, "Bait2")])


def test_page_rank_matches_exact_solution_within_tolerance(spark, edges):
    adjacency = build_adjacency(edges)
    transition = np.array(
        [
            [(p in neighbors) / len(neighbors) for neighbors in adjacency.values()]
            for p in adjacency
        ]
    )
    exact = np.linalg.solve(
        np.eye(len(transition)) - 0.85 * transition,
        np.full(len(transition), 0.15 / len(transition)),
    )
    ranks_df = page_rank(make_edges_df(spark, edges), tolerance=0.005)
    actual = dict(collect_rows(ranks_df, "protein", "centrality"))
    assert [actual[protein] for protein in adjacency] == pytest.approx(exact, rel=0.005)
    assert sum(actual.values()) == pytest.approx(1, abs=1e-9)


def test_community_detection_recovers_planted_cliques_in_one_component(spark, scored):
    cliques = [names(f"c{index}_", 6) for index in range(8)]
    ring = pairwise(clique[0] for clique in [*cliques, cliques[0]])
    edges = normalize_edges(
        [*ring, *(pair for clique in cliques for pair in combinations(clique, 2))]
    )
    communities_df = network.network_communities(spark, scored(edges)).drop(
        "degree", "n_inside"
    )
    modularity_term = 15 / len(edges) - (1 / 8) ** 2
    expected = [
        (protein, clique[0], 6, 15, modularity_term)
        for clique in cliques
        for protein in clique
    ]
    assert_same_rows(communities_df, expected)


def test_local_moving_converges_to_local_modularity_optimum(
    spark, edges, rows_per_step
):
    row_counts = rows_per_step(communities)
    adjacency = build_adjacency(edges)
    penalty = 0.5 / len(edges)
    edges_df = make_edges_df(spark, edges).withColumn("weight", lit(1))
    result = communities.run_local_moving(edges_df, penalty)
    membership = dict(collect_rows(result.rows, "protein", "group"))
    volume = Counter()
    for protein, neighbors in adjacency.items():
        volume[membership[protein]] += len(neighbors)
    for protein, neighbors in adjacency.items():
        n_edges, other_volume = Counter(
            map(membership.get, neighbors)
        ), volume - Counter({membership[protein]: len(neighbors)})
        gain = {
            label: n_edges[label] - penalty * len(neighbors) * other_volume[label]
            for label in volume
        }
        assert max(gain[label] for label in n_edges) <= gain[membership[protein]] + 1e-6
    assert len(row_counts) > 5
