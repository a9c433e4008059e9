"""Test protein inference against a sequential greedy set cover reference implementation."""

import random
from collections import defaultdict

from baitwise.analysis.inference import infer_proteins
from baitwise.plans import measurements
from tests.building import make_df
from tests.comparing import assert_same_rows, run_reference_query

OBSERVATIONS_SCHEMA = "study_id bigint, run string, accession string, peptide string"


def reference_protein_inference(observations):
    evidence_by_study = defaultdict(lambda: defaultdict(set))
    for study_id, run, accession, peptide, *_ in observations:
        if accession and None not in (run, peptide):
            evidence_by_study[study_id][accession].add(peptide)
    for study_id, evidence in evidence_by_study.items():
        groups = defaultdict(list)
        for accession in sorted(evidence):
            groups[frozenset(evidence[accession])].append(accession)
        uncovered, assigned_counts = set().union(*groups), defaultdict(int)
        while uncovered:
            best = min(
                groups,
                key=lambda peptides: (
                    -len(peptides & uncovered),
                    -len(peptides),
                    groups[peptides][0],
                ),
            )
            assigned_counts[best], uncovered = len(best & uncovered), uncovered - best
        for peptides, members in groups.items():
            unselected_status = (
                "subset" if any(peptides < other for other in groups) else "covered"
            )
            summary = (
                len(members),
                len(peptides),
                assigned_counts[peptides],
                "kept" if assigned_counts[peptides] else unselected_status,
            )
            yield from ((study_id, member, members[0], *summary) for member in members)


def test_inference_matches_hand_computed_example(spark):
    evidence = {"A": "abc", "a": "abc", "B": "cd", "C": "de", "D": "ab", "Z": "cde"}
    rows = [
        (1, "r", accession, peptide)
        for accession, peptides in evidence.items()
        for peptide in peptides * 2
    ]
    rows += [
        (1, None, "D", "x"),
        (1, "r", "", "x"),
        (1, "r", None, "x"),
        (1, "r", "E", None),
    ]
    assert_same_rows(
        infer_proteins(
            make_df(spark, [*rows, (2, "r", "D", "a")], OBSERVATIONS_SCHEMA)
        ),
        [
            (1, "A", "A", 2, 3, 3, "kept"),
            (1, "a", "A", 2, 3, 3, "kept"),
            (1, "B", "B", 1, 2, 0, "subset"),
            (1, "C", "C", 1, 2, 0, "subset"),
            (1, "D", "D", 1, 2, 0, "subset"),
            (1, "Z", "Z", 1, 3, 2, "kept"),
            (2, "D", "D", 1, 1, 1, "kept"),
        ],
    )


def test_inference_handles_overlapping_evidence_with_widely_shared_peptide(
    spark, as_at_scale
):
    randrange = random.Random(3).randrange
    rows = [
        (randrange(3), "r", f"P{randrange(60)}", f"p{randrange(25)}")
        for _ in range(420)
    ]
    rows += [(0, "r", f"P{index}", "common") for index in range(30, 200)]
    expected = list(reference_protein_inference(rows))
    assert {row[-1] for row in expected} == {"kept", "subset", "covered"}
    assert_same_rows(
        infer_proteins(make_df(spark, rows, OBSERVATIONS_SCHEMA)), expected
    )


def test_inference_query_matches_reference_on_edge_cases(spark, awkward_dir):
    expected = reference_protein_inference(
        run_reference_query(awkward_dir, "clean_observations")
    )
    assert_same_rows(measurements.infer_proteins(spark, awkward_dir), expected)
