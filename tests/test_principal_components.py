"""Test that PCA shuffles its input once and that single-task and distributed solvers agree."""

import numpy as np

from baitwise.models import eigen, principal_components
from baitwise.models.principal_components import run_principal_components
from tests.building import CELLS_SCHEMA, make_df
from tests.comparing import collect_rows
from tests.test_models import assert_matches_reference_pca
from tests.test_physical_plans import measure_shuffle_bytes


def assert_pca_coordinates(spark, matrices):
    cells = [
        (study, f"r{run:04d}", f"p{protein}", 2**log_quantity - 1)
        for study, matrix in enumerate(matrices)
        for (run, protein), log_quantity in np.ndenumerate(matrix)
        if log_quantity or not protein
    ]
    actual = sorted(
        collect_rows(run_principal_components(make_df(spark, cells, CELLS_SCHEMA)))
    )
    for study, matrix in enumerate(matrices):
        assert_matches_reference_pca(
            np.array([row[2:] for row in actual if row[0] == study]), matrix
        )


def make_random_matrices(*shapes):
    rng = np.random.default_rng(3)
    return [rng.uniform(-10, 20, shape).clip(min=0) for shape in shapes]


def test_shuffle_size_does_not_grow_with_iterations_for_close_eigenvalues(
    spark, as_at_scale
):
    matrices = make_random_matrices((eigen.MAX_DENSE_ROWS + 1, 30), (40, 100))
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: assert_pca_coordinates(spark, matrices)
    )
    assert 0 < shuffle_bytes < 60 * sum(map(np.count_nonzero, matrices))


def test_pca_handles_mix_of_single_task_and_distributed_studies(spark, monkeypatch):
    monkeypatch.setattr(principal_components, "CELLS_PER_TASK", 20)
    assert_pca_coordinates(spark, make_random_matrices((4, 5), (4, 30), (12, 30)))
