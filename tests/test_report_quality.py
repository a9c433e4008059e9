"""Test that duplicate counting scales by adding tasks rather than using more memory per task."""

from baitwise.analysis.quality import compute_report_quality
from baitwise.distributed import grouping
from tests.building import at, make_df, make_measurement
from tests.comparing import collect_rows


def test_rows_are_repartitioned_before_aggregation(spark, monkeypatch, capsys):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 100)
    rows = [
        make_measurement(1, "r", "A", quantity=str(n % 1000), received=at(n))
        for n in range(1300)
    ]
    quality_df = compute_report_quality(
        make_df(spark, rows, "peptide_report"), make_df(spark, [], "studies")
    )
    quality_df.explain()
    plan_lines = capsys.readouterr().out.splitlines()
    first_operator = [
        line for line in plan_lines if "Exchange" in line or "Aggregate" in line
    ]
    first_operator = [line for line in first_operator if "run#" in line][-1]
    assert "Exchange" in first_operator and ", 13)" in first_operator
    assert collect_rows(quality_df, "n_rows", "n_repeats") == [(1300, 300)] * 3
