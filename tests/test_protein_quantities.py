"""Test that the peptide-aware fit shuffles its input once and gives the same result with either solver."""

import random

from baitwise.models import protein_quantities
from baitwise.models.protein_quantities import fit_protein_quantities
from tests.building import make_df, settings
from tests.comparing import assert_same_rows, collect_rows
from tests.test_physical_plans import measure_shuffle_bytes

OBSERVATIONS_SCHEMA = (
    "study_id bigint, accession string, run string, peptide string, quantity double"
)


def test_shuffle_size_does_not_grow_with_iterations_for_long_chain(spark, as_at_scale):
    run_names = random.Random(1).sample([f"r{run:02d}" for run in range(20)], 20)
    chain = [
        (name, f"p{n + offset}", 2.0**n)
        for n, name in enumerate(run_names)
        for offset in (0, 1)
    ]
    rows = [
        (1, f"P{protein}", *observation)
        for protein in range(50)
        for observation in chain
    ]
    expected = {(*row[:3], "r00", 2, row[-1]) for row in rows}

    def fit_and_check():
        assert_same_rows(
            fit_protein_quantities(make_df(spark, rows, OBSERVATIONS_SCHEMA)), expected
        )

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}):
        assert 0 < measure_shuffle_bytes(spark, fit_and_check) < 100 * len(rows)


def test_distributed_fit_matches_single_task_fit(spark, monkeypatch):
    rng = random.Random(2)
    run_peptide_keys = ["éA", "éB", "zA", "zA", "zB", "zC", "😀C", "aD", "BD", "cE"]
    rows = [(1, "large", *key, rng.uniform(1, 1e6)) for key in run_peptide_keys]
    rows += [(1, "small", *key, rng.uniform(1, 1e6)) for key in run_peptide_keys[:4]]
    single_task_rows = collect_rows(
        fit_protein_quantities(make_df(spark, rows, OBSERVATIONS_SCHEMA))
    )
    assert {row[3] for row in single_task_rows} == {"z", "B", "c"}
    monkeypatch.setattr(protein_quantities, "OBSERVATIONS_PER_TASK", 4)
    assert_same_rows(
        fit_protein_quantities(make_df(spark, rows, OBSERVATIONS_SCHEMA)),
        single_task_rows,
    )
    assert fit_protein_quantities(make_df(spark, [], OBSERVATIONS_SCHEMA)).isEmpty()
