"""Tests that apportioning uses a fixed number of shuffles regardless of the iteration count."""

import random

from baitwise.analysis import groups
from baitwise.analysis.groups import apportion_quantities
from tests.building import REPORT_SCHEMA, make_df
from tests.comparing import assert_same_rows, collect_rows
from tests.test_physical_plans import measure_shuffle_bytes


def report(spark):
    rng = random.Random(6)
    rows = [
        (
            1,
            run,
            ";".join(members),
            ";".join("1" * len(members)),
            str(rng.randrange(1000)),
        )
        for run, n_rows in (("large", 300), ("small", 10))
        for _ in range(n_rows)
        for members in [
            rng.choices(["A", " A", "B", "C", "D", ""], k=rng.randint(1, 3))
        ]
    ]
    return make_df(spark, rows, REPORT_SCHEMA)


def test_shuffle_size_does_not_grow_with_iterations(spark, as_at_scale):
    def get_shuffle_bytes(n_iterations):
        return measure_shuffle_bytes(
            spark,
            lambda: collect_rows(apportion_quantities(report(spark), n_iterations)),
        )

    assert 0 < get_shuffle_bytes(10) < 1.1 * get_shuffle_bytes(1)


def test_results_are_unchanged_when_run_exceeds_task_limit(spark, monkeypatch):
    expected = collect_rows(apportion_quantities(report(spark)))
    monkeypatch.setattr(groups, "CELLS_PER_TASK", 10)
    assert_same_rows(apportion_quantities(report(spark)), expected)
