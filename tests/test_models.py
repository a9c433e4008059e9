import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from baitwise.models import protein_quantities
from baitwise.models.calibration import calibrate_scores
from baitwise.models.imputation import impute_quantities
from baitwise.models.principal_components import run_principal_components
from baitwise.models.protein_quantities import fit_protein_quantities
from baitwise.models.run_baits import suggest_run_baits
from baitwise.plans import measurements, models
from baitwise.sources.tables import read_table
from tests.building import (
    CELLS_SCHEMA,
    LABELS_SCHEMA,
    at,
    make_df,
    make_measurement,
    write_test_table,
)
from tests.comparing import assert_same_rows, run_reference_query, collect_rows, run_sql


def test_scoring_separates_strong_and_weak_preys_with_single_bait_and_run(
    spark, tmp_path
):
    preys = [
        ("strong", "44000", "1000000"),
        ("weak", "44000", "1"),
        ("unweighed", None, "1000"),
    ]
    write_test_table(
        tmp_path, "peptide_report", [make_measurement(1, "r", *prey) for prey in preys]
    )
    write_test_table(tmp_path, "run_baits", [(1, "r", "B", at())])
    scored_df = measurements.interaction_scoring(spark, str(tmp_path))
    assert_same_rows(
        collect_rows(scored_df, "prey", "score", "is_hit", "thin_evidence"),
        [
            ("strong", 1000 / 1001, True, "single_run,no_comparison"),
            ("unweighed", 0.5, False, "single_run,no_comparison,unknown_length"),
            ("weak", 1 / 1001, False, "single_run,no_comparison"),
        ],
    )


def test_calibration_pools_adjacent_violators(spark, any_dir, as_at_scale):
    labels = defaultdict(list)
    for *_, label, score in run_reference_query(any_dir, "labelled_scores"):
        labels[score].append(label)
    pools = []
    for score in sorted(labels):
        pools.append((score, list(labels[score])))
        while len(pools) > 1 and np.mean(pools[-2][1]) > np.mean(pools[-1][1]):
            pools[-2][1].extend(pools.pop()[1])

    def predict(score):
        return np.mean(
            next((pool for start, pool in pools[::-1] if start <= score), pools[0][1])
        )

    scores = run_sql(
        any_dir, "SELECT DISTINCT score FROM bait_scores WHERE NOT isnan(score)"
    )[1]
    expected = [
        (score, len(labels.get(score, ())), predict(score)) for (score,) in scores
    ]
    assert_same_rows(models.calibrate_scores(spark, any_dir), expected)


def test_calibration_returns_null_probability_without_known_pairs(spark):
    scores_df = make_df(spark, [(1, "A", "B", 0.5, at())], "bait_scores")
    assert collect_rows(
        calibrate_scores(scores_df, make_df(spark, [], "known_pairs"))
    ) == [(0.5, 0, None)]


def assert_matches_reference_pca(actual, log_quantities):
    centred = np.pad(log_quantities - log_quantities.mean(axis=0), ((0, 0), (0, 1)))
    vectors, singular_values, _ = np.linalg.svd(centred, full_matrices=False)
    coordinates = vectors[:, :2] * singular_values[:2]
    extremes = coordinates[np.abs(coordinates).argmax(axis=0), [0, 1]]
    assert actual[:, :2] == pytest.approx(coordinates * np.sign(extremes), abs=1e-4)
    assert actual[0, 2:] == pytest.approx(
        np.cumsum(singular_values**2)[:2] / np.sum(singular_values**2)
    )


def test_pca_handles_small_studies_zero_variance_and_tied_eigenvalues(spark):
    rng = np.random.default_rng(8)
    clustered = rng.uniform(0, 20, (3, 40))[rng.integers(0, 3, 24)] + rng.random(
        (24, 40)
    )
    matrices = {
        1: np.where(clustered > 6, clustered, 0),
        2: rng.uniform(1, 20, (3, 5)),
        3: rng.uniform(1, 20, (6, 1)),
        4: np.full((3, 2), 0.1),
        5: np.ones((2, 2)),
        6: 3 * np.eye(9),
    }
    cells = [
        (study, f"r{run:02d}", f"p{protein}", 2**log_quantity - 1)
        for study, matrix in matrices.items()
        for (run, protein), log_quantity in np.ndenumerate(matrix)
        if log_quantity
    ]
    actual = sorted(
        collect_rows(run_principal_components(make_df(spark, cells, CELLS_SCHEMA)))
    )
    assert {row[0] for row in actual} == {1, 2, 3, 4, 6}
    assert {row[2:] for row in actual if row[0] == 4} == {(0.0, 0.0, 0.0, 0.0)}
    for study in (1, 2, 3):
        assert_matches_reference_pca(
            np.array([row[2:] for row in actual if row[0] == study]), matrices[study]
        )
    tied = np.array([row[2:] for row in actual if row[0] == 6])
    assert tied[:, :2].T @ tied[:, :2] == pytest.approx(9 * np.eye(2), abs=1e-9)
    assert [*tied[:, :2].sum(axis=0), *tied[0, 2:]] == pytest.approx(
        [0, 0, 1 / 8, 2 / 8]
    )


def test_fitted_quantities_match_least_squares_solution_per_block(spark):
    rng = random.Random(4)
    blocks = [
        {
            (f"a{run}", f"A{peptide}")
            for run in range(5)
            for peptide in rng.sample(range(5), 3)
        },
        {(f"b{run}", f"B{run + offset}") for run in range(7) for offset in (0, 1)},
        {("c", "C1"), ("c", "C2")},
    ]
    rows = [
        (1, "P", "c", "A0", 0.0),
        (1, "P", "c", None, 1.0),
        (1, "P", None, "X", 1.0),
    ]
    expected = []
    for block in map(sorted, blocks):
        runs, peptides = (sorted(set(names)) for names in zip(*block))
        values = [rng.uniform(5, 25) for _ in block]
        rows += [
            (1, "P", *key, 2**v * factor)
            for key, v in zip(block, values)
            for factor in (0.5, 1.5)
        ]
        design = [
            [name in key for name in runs + peptides] for key in [*block, peptides]
        ]
        coefficients = np.linalg.lstsq(np.array(design, float), [*values, 0])[0]
        n_peptides = Counter(run for run, _ in block)
        expected += [
            (1, "P", r, runs[0], n_peptides[r], 2**x)
            for r, x in zip(runs, coefficients)
        ]
    schema = (
        "study_id bigint, accession string, run string, peptide string, quantity double"
    )
    assert_same_rows(fit_protein_quantities(make_df(spark, rows, schema)), expected)


def test_later_solver_iterations_read_only_unconverged_blocks(spark, monkeypatch):
    staged_counts = []
    original_stage = protein_quantities.stage

    def stage_spy(df):
        staged_counts.append((staged_df := original_stage(df)).count())
        return staged_df

    monkeypatch.setattr(protein_quantities, "stage", stage_spy)
    chain = [
        (1, "P", f"r{run}", f"p{run + offset}", 2.0**run)
        for run in range(5)
        for offset in (0, 1)
    ]
    singletons = [(1, f"S{index}", "r0", "p", 1.0) for index in range(500)]
    schema = (
        "study_id bigint, accession string, run string, peptide string, quantity double"
    )
    fitted_df = fit_protein_quantities(make_df(spark, chain + singletons, schema))
    expected = [(f"r{run}", 2.0**run) for run in range(5)] + [("r0", 1.0)] * 500
    assert_same_rows(fitted_df.select("run", "fitted_quantity"), expected)
    assert staged_counts == []

    monkeypatch.setattr(protein_quantities, "OBSERVATIONS_PER_TASK", 0)
    fitted_df = fit_protein_quantities(make_df(spark, chain + singletons, schema))
    assert_same_rows(fitted_df.select("run", "fitted_quantity"), expected)
    assert staged_counts == [510, 10]


def test_suggested_baits_match_most_manual_labels(spark, medium_dir):
    rows = collect_rows(models.suggest_run_baits(spark, medium_dir))
    n_runs = Counter(
        (study, label) for study, _, label, *_ in rows if label is not None
    )
    matches = [
        label == suggested
        for study, _, label, suggested, _ in rows
        if n_runs[study, label] > 1
    ]
    assert np.mean(matches) > 0.9
    for study, _, label, suggested, confidence in rows:
        assert n_runs[study, suggested] > (label == suggested)
        assert 0 <= confidence <= 1


def test_bait_suggestion_ignores_target_run_label(spark):
    true_baits = {
        "a1": "A",
        "a2": "A",
        "b1": "B",
        "b2": "B",
        "c": "CONTROL",
        "judged": "A",
    }
    target_labels = dict(enumerate(["A", "B", "CONTROL", "lone", None]))
    cells = []
    labels = [(9, "only", "A"), (9, "blank", None)]
    for study, target_label in target_labels.items():
        for run, bait in true_baits.items():
            cells += [
                (study, run, *cell)
                for cell in (("x", 10.0), ("y", 12.0), (bait[0], 900.0))
            ]
            labels.append((study, run, target_label if run == "judged" else bait))
    rows = collect_rows(
        suggest_run_baits(
            make_df(spark, cells, CELLS_SCHEMA), make_df(spark, labels, LABELS_SCHEMA)
        )
    )
    suggestions = [row[3:] for row in rows if row[1] == "judged"]
    assert_same_rows(suggestions, [("A", suggestions[0][1])] * len(target_labels))
    expected_without_cells = [
        (9, "only", "A", None, None),
        (9, "blank", None, "A", 0.0),
    ]
    assert_same_rows([row for row in rows if row[0] == 9], expected_without_cells)


def test_imputation_outperforms_protein_mean_on_held_out_cells(spark, medium_dir):
    held_out_df = models.impute_quantities(spark, medium_dir).where("kind = 'test'")
    observed, baseline, predicted = np.array(
        [row[4:] for row in collect_rows(held_out_df)]
    ).T
    assert len(observed) > 1000
    assert np.mean((predicted - observed) ** 2) < 0.9 * np.mean(
        (baseline - observed) ** 2
    )


def test_imputation_holds_out_every_fifth_quantified_cell(spark):
    quantities = {
        "a": 4.0,
        "b": 0.0,
        "c": 4.0,
        "d": 4.0,
        "e": 4.0,
        "f": 1024.0,
        "g": 4.0,
    }
    cells = [(1, run, "P", quantity) for run, quantity in quantities.items()] + [
        (1, "a", "Q", 0.0)
    ]
    expected = [
        (1, "b", "P", "gap", None, 2.0, 2.0),
        (1, "f", "P", "test", 10.0, 2.0, 2.0),
    ]
    assert_same_rows(impute_quantities(make_df(spark, cells, CELLS_SCHEMA)), expected)
