"""Tests for analyses not fully expressible in SQL, using Python reference implementations."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from baitwise.analysis import sketches as sketch_operators
from baitwise.functions.text import MISSING_TOKENS, WHITE_SPACE
from baitwise.plans import measurements, sketches
from baitwise.plans.definitions import SQL_MACROS
from tests.building import make_df
from tests.comparing import assert_same_rows, run_reference_query, collect_rows, run_sql


def split_tokens(value):
    return {token.strip(WHITE_SPACE) for token in value.split(";")}


def is_present(value):
    return value is not None and value not in MISSING_TOKENS


def student_t_p_value(t, dof):
    """Compute the two-sided p-value using a trigonometric substitution and the midpoint rule."""
    start = math.atan(abs(t) / math.sqrt(dof))
    angles = start + (np.arange(20_000) + 0.5) / 20_000 * (math.pi / 2 - start)
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        math.pi
    )
    return 2 * scale * np.mean(np.cos(angles) ** (dof - 1)) * (math.pi / 2 - start)


@pytest.fixture
def observations(any_dir):
    return run_reference_query(any_dir, "clean_observations")


def test_protein_families_merge_groups_transitively(spark, awkward_dir):
    family_by_protein = {}
    for (accession,) in run_sql(
        awkward_dir, "SELECT DISTINCT accession FROM peptide_report"
    )[1]:
        members = split_tokens(accession) - {""} if is_present(accession) else set()
        merged = members.union(
            *(family_by_protein.get(member, ()) for member in members)
        )
        family_by_protein.update(dict.fromkeys(merged, merged))
    expected = [
        (protein, min(members), len(members))
        for protein, members in family_by_protein.items()
    ]
    assert_same_rows(measurements.protein_families(spark, awkward_dir), expected)


def test_apportioning_matches_row_by_row_reference(spark, awkward_dir):
    quantity_expr = SQL_MACROS["NUMBER"].format("quantity")
    query = (
        f"SELECT study_id, run, accession, weight, {quantity_expr} FROM peptide_report"
    )
    rows = [
        ([(study_id, run, member) for member in split_tokens(accession)], quantity)
        for study_id, run, accession, weight, quantity in run_sql(awkward_dir, query)[1]
        if is_present(run) and is_present(accession) and (quantity or 0) > 0
        if accession.count(";") == (weight or "").count(";")
    ]
    amounts = defaultdict(lambda: 1.0)
    for _ in range(10):
        apportioned, raw_totals = Counter(), Counter()
        for members, quantity in rows:
            total = sum(amounts[member] for member in members)
            apportioned.update(
                {member: quantity * amounts[member] / total for member in members}
            )
            raw_totals.update(dict.fromkeys(members, quantity))
        amounts = apportioned
    expected = [
        (*member, amount, raw_totals[member]) for member, amount in amounts.items()
    ]
    assert_same_rows(
        measurements.apportion_group_quantity(spark, awkward_dir), expected
    )


def test_distinct_counts_are_within_five_percent(spark, any_dir, observations):
    lab_by_study = dict(
        run_sql(any_dir, "SELECT study_id, lab FROM studies WHERE lab IS NOT NULL")[1]
    )
    rows_by_lab = defaultdict(list, {None: observations})
    for row in observations:
        rows_by_lab[lab_by_study.get(row[0], "(none)")].append(row)
    actual = collect_rows(sketches.approx_distinct_counts(spark, any_dir))
    assert {row[0]: row[1] for row in actual} == {
        lab: len(rows) for lab, rows in rows_by_lab.items()
    }
    for lab, _, *estimates in actual:
        exact = [
            len({row[column] for row in rows_by_lab[lab]} - {None}) for column in (2, 3)
        ]
        assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_quantile_rank_error_is_within_one_percent(spark, any_dir, observations):
    quantities = defaultdict(list)
    for _, _, accession, *_, quantity in observations:
        if accession is not None and quantity > 0:
            quantities[accession].append(quantity)
    actual = collect_rows(sketches.approx_quantity_quantiles(spark, any_dir))
    assert {row[0]: row[1] for row in actual} == {
        key: len(values) for key, values in quantities.items()
    }
    for accession, n, *quantiles in actual:
        values = np.array(quantities[accession])
        for probability, quantile in zip((0.05, 0.5, 0.95), quantiles):
            assert quantile in values
            assert (values < quantile).sum() <= (probability + 0.01) * n
            assert (values <= quantile).sum() >= (probability - 0.01) * n


def test_finds_frequent_proteins_when_cardinality_exceeds_sketch_capacity(spark):
    expr = """CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 1500 IN (1, 2, 4) THEN ''
                   WHEN id % 1500 = 5 THEN 'rare' ELSE string(id) END AS accession"""
    actual = collect_rows(
        sketch_operators.find_frequent_proteins(spark.range(300_000).selectExpr(expr))
    )
    assert {total for *_, total in actual} == {300_000}
    assert {row[0]: row[1] for row in actual} == pytest.approx(
        {"hot": 100_000, "": 600}, abs=300
    )


def test_lab_overlap_error_is_within_five_percent_of_union_size(spark):
    preys_by_lab = {
        "a": range(90_000),
        "b": range(60_000, 120_000),
        "c": range(3),
        "d": range(-5, 0),
    }
    labs_df = make_df(
        spark, [*enumerate(preys_by_lab), (9, None)], "study_id bigint, lab string"
    )
    hits_df = spark.sql(
        "VALUES (9L, 'x'), (8L, 'x'), (0L, NULL) AS hits (study_id, prey)"
    )
    for study_id, ids in enumerate(preys_by_lab.values()):
        hits_df = hits_df.union(
            spark.range(ids.start, ids.stop).selectExpr(str(study_id), "string(id)")
        )
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(sketch_operators.estimate_lab_overlap(hits_df, labs_df))
    }
    assert actual.keys() == set(combinations(preys_by_lab, 2))
    for (a, b), estimates in actual.items():
        exact = len({*preys_by_lab[a], *preys_by_lab[b]}), len(
            set(preys_by_lab[a]) & set(preys_by_lab[b])
        )
        assert estimates == pytest.approx(exact, abs=0.05 * exact[0])
