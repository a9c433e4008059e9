import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import upper

from baitwise.conventions import PLACEHOLDER_BAIT
from baitwise.operators.runs import (
    assign_baits,
    label_bait,
    replicate_rule,
    simplify_run_names,
)
from tests.building import LABELS_SCHEMA, make_df
from tests.comparing import assert_same_rows, collect_rows


def make_runs_df(spark, *names):
    return make_df(spark, [(1, name) for name in names], "study_id bigint, run string")


def test_simplify_run_names_removes_all_prefix_occurrences_in_one_pass(spark):
    simplified_df = simplify_run_names(
        make_runs_df(spark, "x.a_x.b", "xx..", "xya", None), "x."
    )
    assert collect_rows(simplified_df, "run") == [("a_b",), ("x.",), ("xya",), (None,)]


def test_replicate_rule_extracts_bait_from_run_name(spark):
    matched = {"x_Q1_rep2.raw": "Q1", "Q1_rep12": "Q1", "a_rep1_rep2": "rep1"}
    unmatched = dict.fromkeys(
        ["x__rep1", "Q1_REP1", "Q1_rep1 ", "Q1_rep1\n"], PLACEHOLDER_BAIT
    )
    labelled_df = label_bait(make_runs_df(spark, *matched, *unmatched), replicate_rule)
    assert dict(collect_rows(labelled_df, "run", "bait")) == matched | unmatched


@pytest.mark.parametrize(
    ("rule", "bait"), [(None, PLACEHOLDER_BAIT), ("Q9", "Q9"), (upper, "R")]
)
def test_label_bait_accepts_none_constant_or_callable_rule(spark, rule, bait):
    assert collect_rows(label_bait(make_runs_df(spark, "r"), rule), "bait") == [(bait,)]


def test_assign_baits_flags_assigned_unmapped_and_conflicting_runs(spark):
    runs_df = make_runs_df(spark, "one", "none", "two")
    entries = [
        ("one", "A"),
        ("one", " A"),
        ("none", PLACEHOLDER_BAIT),
        ("two", "A"),
        ("two", "a"),
    ]
    run_baits_df = make_df(
        spark, [(2, "none", "B"), *((1, *entry) for entry in entries)], LABELS_SCHEMA
    )
    expected = [
        (1, "one", "A", "assigned", 1),
        (1, "none", PLACEHOLDER_BAIT, "unmapped", 0),
        (1, "two", PLACEHOLDER_BAIT, "conflict", 2),
    ]
    assert_same_rows(assign_baits(runs_df, run_baits_df), expected)
    with pytest.raises(PySparkException, match="several baits for two"):
        assign_baits(runs_df, run_baits_df, strict=True).collect()
