"""Test against small synthetic studies with hand-calculated results, including ties and nulls."""

from math import log

import pytest

from baitwise.plans import measurements, models, overlap, scores
from tests.building import at, make_measurement, write_test_table
from tests.comparing import assert_same_rows, collect_rows

# Study 1: run -> (day, annotated bait, protein quantities). Only A and B have a molecular weight.
RUNS = {
    "a1": (1, "A", {"A": 8, "B": 8, "K": 2, "X": 0}),
    "a2": (2, "A", {"A": 32, "B": 32, "K": 8}),
    "b1": (2, "B", {"A": 2}),
    "c1": (3, "CONTROL", {"B": 4, "K": 16}),
    "c2": (None, "CONTROL", {"A": 0}),
}
WEIGHTS = {"A": "110", "B": "330"}
SCORES = {
    "A": {"A": 0.9, "B": 0.75, "K": 0.8, "Y": 0.9, None: 0.9, "Z": 0.1},
    "B": {"A": 0.7, "Y": 0.8, None: 0.8},
    "C": {"Y": 1.0},
}
CATALOGUE = [
    ("A", "geneA", None, 2, ["t", "t", "u"]),
    ("B", None, None, 4, ["t", None]),
    ("Y", "geneY", None, None, None),
    ("Z", "geneZ", None, 7, ["u"]),
]


@pytest.fixture(scope="module")
def study(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    report_rows = [
        make_measurement(
            1, run, protein, WEIGHTS.get(protein), str(quantity), day and at(day)
        )
        for run, (day, _, quantities) in RUNS.items()
        for protein, quantity in quantities.items()
    ]
    write_test_table(data_dir, "peptide_report", report_rows)
    write_test_table(
        data_dir,
        "run_baits",
        [(1, run, bait, at()) for run, (_, bait, _) in RUNS.items()],
    )
    score_rows = [
        (1, bait, *prey_score, at())
        for bait, preys in SCORES.items()
        for prey_score in preys.items()
    ]
    write_test_table(data_dir, "bait_scores", score_rows + score_rows[:2])
    write_test_table(data_dir, "studies", [(1, None, None, None, None)])
    write_test_table(data_dir, "proteins", CATALOGUE)
    write_test_table(data_dir, "contaminants", [("K", "skin"), ("K", "hair")])
    return str(data_dir)


def test_run_quality(spark, study):
    # The median depth is 2, so a run with one detected protein just avoids the low-depth flag.
    expected = [
        (1, "a1", 4, 3, 18.0, 3.0, 1 / 9, False),
        (1, "a2", 3, 3, 72.0, 5.0, 1 / 9, False),
        (1, "b1", 1, 1, 2.0, 1.0, 0.0, False),
        (1, "c1", 2, 2, 20.0, 3.0, 0.8, False),
        (1, "c2", 1, 0, 0.0, None, None, True),
    ]
    assert_same_rows(measurements.run_quality(spark, study), expected)


def test_bait_recovery(spark, study):
    expected = [
        (1, "a1", "A", 8.0, True, 1, 4 / 9),
        (1, "a2", "A", 32.0, True, 1, 4 / 9),
        (1, "b1", "B", 0.0, False, None, None),
    ]
    assert_same_rows(measurements.bait_recovery(spark, study), expected)


def test_carryover_suspects(spark, study):
    # a2 and b1 share a timestamp, so run name breaks the tie; c2 has a null timestamp.
    expected = [(1, "b1", "a2", "A", 2.0, 32.0), (1, "c1", "b1", "B", 4.0, 0.0)]
    assert_same_rows(measurements.carryover_suspects(spark, study), expected)


def test_replicate_correlation(spark, study):
    expected = [
        (1, "a1", "a2", "A", 3, 1.0, 1.0),
        (1, "c1", "c2", "CONTROL", 0, 0.0, None),
    ]
    assert_same_rows(measurements.replicate_correlation(spark, study), expected)


def test_normalized_abundance(spark, study):
    # The per-run median log2 quantities are 3, 5, 1 and 3, so the median across runs is 3.
    expected = [
        *((1, run, "A", 3.0, 0.75) for run in ("a1", "a2")),
        *((1, run, "B", 3.0, 0.25) for run in ("a1", "a2")),
        *((1, run, "K", 1.0, None) for run in ("a1", "a2")),
        (1, "b1", "A", 3.0, 1.0),
        (1, "c1", "B", 2.0, 1.0),
        (1, "c1", "K", 4.0, None),
    ]
    assert_same_rows(measurements.normalized_abundance(spark, study), expected)


def test_interaction_features(spark, study):
    expected = [
        (1, "A", "A", 0.75, 1.0, 3 / 7),
        (1, "A", "B", 0.25, 1.0, 1 / 3),
        (1, "B", "A", 1.0, None, 4 / 7),
        (1, "CONTROL", "B", 0.5, 0.0, 2 / 3),
    ]
    assert_same_rows(measurements.interaction_features(spark, study), expected)


def test_uneven_replicate_abundance_lowers_reproducibility(spark, tmp_path):
    rows = [("r1", "P", "110", "1"), ("r2", "P", "110", "1"), ("r2", "Q", "110", "2")]
    write_test_table(
        tmp_path, "peptide_report", [make_measurement(1, *row) for row in rows]
    )
    write_test_table(
        tmp_path, "run_baits", [(1, run, "A", at()) for run in ("r1", "r2")]
    )
    entropy = -(0.75 * log(0.75) + 0.25 * log(0.25)) / log(2)
    features_df = measurements.interaction_features(spark, str(tmp_path))
    assert_same_rows(
        collect_rows(features_df, "prey", "reproducibility"),
        [("P", entropy), ("Q", 0.0)],
    )


def test_hit_evidence(spark, study):
    expected = [
        (1, "A", "A", 0.9, "geneA", 1.0, False, 2, 2, 20.0, 0.0),
        (1, "A", "B", 0.75, None, 3.0, False, 2, 2, 20.0, 2.0),
        (1, "A", "K", 0.8, None, None, True, 2, 2, 5.0, 8.0),
        (1, "A", "Y", 0.9, "geneY", None, False, 2, 0, 0.0, 0.0),
        (1, "B", "Y", 0.8, "geneY", None, False, 1, 0, 0.0, 0.0),
        (1, "C", "Y", 1.0, "geneY", None, False, 0, 0, 0.0, 0.0),
    ]
    assert_same_rows(scores.hit_evidence(spark, study), expected)


def test_term_enrichment(spark, study):
    # Of the four ways to sample three of four proteins, two include both proteins annotated with t.
    expected = [
        (1, "A", "t", 2, 3, 2, 4, 0.5, 1.0),
        (1, "A", "u", 1, 3, 2, 4, 1.0, 1.0),
    ]
    assert_same_rows(scores.term_enrichment(spark, study), expected)


def test_scorer_agreement(spark, study):
    # Both scorers accept A-A. B and K are detected in controls; only the external scorer rejects B-A.
    assert_same_rows(scores.scorer_agreement(spark, study), [(1, 4, 1, 1, 2, 0.25)])


def test_bait_pair_overlap(spark, study):
    # The background is A, B, K, Y and Z, so a single prey overlaps a set of four with probability 0.8.
    expected = [
        (1, "A", "B", 4, 1, 1, 0.25, 5, 0.8),
        (1, "A", "C", 4, 1, 1, 0.25, 5, 0.8),
        (1, "B", "C", 1, 1, 1, 1.0, 5, 0.2),
    ]
    assert_same_rows(overlap.bait_pair_overlap(spark, study), expected)


def test_inclusive_intersections(spark, study):
    # The null prey counts as a single member shared by A and B.
    expected = [
        (1, 1, "A", 5, 5, 3),
        (1, 2, "B", 2, 2, 0),
        (1, 3, "A&B", 2, 5, 1),
        (1, 4, "C", 1, 1, 0),
        (1, 5, "A&C", 1, 5, 0),
        (1, 6, "B&C", 1, 2, 0),
        (1, 7, "A&B&C", 1, 5, 1),
    ]
    assert_same_rows(overlap.inclusive_intersections(spark, study), expected)


def test_overlap_without_background(spark, study):
    # B and K are filtered out. A is kept because a control quantity of 0 does not count as a detection.
    expected = [(1, 1, "A", 1, 1), (1, 2, "A&B&C", 3, 1)]
    assert_same_rows(overlap.overlap_without_background(spark, study), expected)


@pytest.mark.parametrize(
    ("weight_of_b", "fitted"), [(330, (2.0, 4.0, 11.0)), (110, [None] * 3)]
)
def test_fit_length_model(spark, tmp_path, weight_of_b, fitted):
    weights = [
        ("A", 100),
        ("A", 120),
        ("A", -5),
        ("B", weight_of_b),
        ("Y", 1100),
        ("Z", 0),
    ]
    write_test_table(
        tmp_path,
        "peptide_report",
        [make_measurement(1, "r", protein, str(w)) for protein, w in weights],
    )
    write_test_table(tmp_path, "proteins", CATALOGUE)
    expected = [
        ("A", 110.0, 2, 1.0, fitted[0]),
        ("B", float(weight_of_b), 4, weight_of_b / 110, fitted[1]),
        ("Y", 1100.0, None, 10.0, fitted[2]),
    ]
    assert_same_rows(models.fit_length_model(spark, str(tmp_path)), expected)
