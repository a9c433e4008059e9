import math

import pytest
from pyspark.errors import PySparkException

from baitwise.operators.cleaning import (
    arity_mismatches,
    clean_observations,
    estimate_length,
    explode_aligned,
    fill_quantity,
    normalize_keys,
)
from tests.building import REPORT_SCHEMA, make_df
from tests.comparing import assert_same_rows, collect_rows

GROUPS_SCHEMA = "accession string, weight string"


def test_explode_aligned_preserves_empty_and_duplicate_tokens(spark):
    df = make_df(spark, [("A;", "110;"), ("B; B", "1;2 "), (None, None)], GROUPS_SCHEMA)
    expected = [("A", "110"), ("", ""), ("B", "1"), ("B", "2"), (None, None)]
    assert_same_rows(explode_aligned(df), expected)


@pytest.mark.parametrize("delimiter", [".", "||", "\N{MICRO SIGN}"])
def test_explode_aligned_supports_custom_columns_and_literal_delimiters(
    spark, delimiter
):
    values = [delimiter.join(pair) for pair in ("ab", "cd", "ef", "gh")]
    df = make_df(spark, [values], "x string, y string, z string, kept string")
    expected = [("a", "c", "e", values[3]), ("b", "d", "f", values[3])]
    assert_same_rows(explode_aligned(df, ["x", "y", "z"], delimiter), expected)


@pytest.mark.parametrize(
    ("row", "counts"),
    [(("A;B", "110"), (2, 1)), (("A;B", None), (2, 1)), ((None, "1;2"), (1, 2))],
)
def test_length_mismatches_raise_in_strict_mode_and_are_reported_otherwise(
    spark, row, counts
):
    df = make_df(spark, [row, ("C", "110")], GROUPS_SCHEMA)
    with pytest.raises(
        PySparkException, match=rf"differ in length: \[{counts[0]}, {counts[1]}\]"
    ):
        explode_aligned(df).count()
    with pytest.raises(
        ValueError, match=rf"differ in length: \[{counts[0]}, {counts[1]}\]"
    ):
        arity_mismatches(df, strict=True)
    assert collect_rows(explode_aligned(df, strict=False)) == [("C", "110")]
    assert collect_rows(arity_mismatches(df)) == [(*row, *counts)]


def test_each_protein_in_group_gets_full_quantity(spark):
    report_df = make_df(
        spark,
        [(1, "NA", "A;NA", "220;x", "30"), (1, " r", "NA", "-1", "1d")],
        REPORT_SCHEMA,
    )
    expected = [
        (1, None, "A", 220.0, 30.0, 2, 2.0),
        (1, None, "NA", None, 30.0, 2, None),
        (1, " r", None, -1.0, 0.0, 1, -1.0),
    ]
    assert_same_rows(clean_observations(report_df), expected)


def test_length_is_floored(spark):
    weights_df = make_df(
        spark, [(219.9,), (220.0,), (-1.0,), (math.nan,)], "weight double"
    )
    assert collect_rows(estimate_length(weights_df), "length") == [
        (1.0,),
        (2.0,),
        (-1.0,),
        (None,),
    ]
    assert collect_rows(estimate_length(weights_df, residue_mass=100), "length")[0] == (
        2.0,
    )


def test_null_and_nan_quantities_are_filled(spark):
    quantities_df = make_df(spark, [(None,), (math.nan,), (2.0,)], "quantity double")
    assert collect_rows(fill_quantity(quantities_df, 1)) == [(1.0,), (1.0,), (2.0,)]


def test_keys_are_cast_to_trimmed_strings(spark):
    keys_df = make_df(
        spark, [(7, "\t a b\N{NO-BREAK SPACE}")], "number bigint, text string"
    )
    assert collect_rows(normalize_keys(keys_df, keys_df.columns)) == [("7", "a b")]
