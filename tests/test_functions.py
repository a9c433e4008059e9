import csv
import io
import math
import random
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit

from baitwise.functions.arrays import densify
from baitwise.functions.numbers import floor_double, format_number, to_number
from baitwise.functions.statistics import hypergeometric_tail, student_t_p_value
from baitwise.functions.text import MISSING_TOKENS, WHITE_SPACE, missing_to_null, strip
from baitwise.functions.tsv import quote, split_fields
from tests.building import make_df
from tests.comparing import collect_rows

hypothesis_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def evaluate(spark, expression, values, data_type="string"):
    df = make_df(spark, [(value,) for value in values], f"x {data_type}")
    return [result for (result,) in collect_rows(df.select(expression))]


def test_to_number_parses_supported_formats(spark):
    texts = [
        " 12 ",
        "+7.",
        ".5",
        "1.2E+05",
        "-1e-3",
        "\N{NO-BREAK SPACE}3\t",
        "007",
        "1" * 305,
    ]
    expected = [12.0, 7.0, 0.5, 120000.0, -0.001, 3.0, 7.0, float("1" * 305)]
    assert evaluate(spark, to_number("x"), texts) == expected


def test_to_number_returns_null_for_invalid_input(spark):
    texts = [
        "1,5",
        "1d",
        "2f",
        "0x1p3",
        "inf",
        "NaN",
        "1e999",
        "9" * 400,
        ".",
        "1 2",
        "",
        None,
    ]
    assert evaluate(spark, to_number("x"), texts) == [None] * len(texts)


def test_floor_double_preserves_large_values_and_maps_nan_to_null(spark):
    actual = evaluate(
        spark, floor_double(col("x")), [1.9, -0.1, 1e300, math.nan, None], "double"
    )
    assert actual == [1.0, -1.0, 1e300, None, None]


def test_format_number_matches_python_float_repr(spark):
    rng = random.Random(1)
    values = [0.0, 500.0, 1e7, 12345678.5, -2e9, 0.0005, 1e-4, 1.5e-5, 1e16, 2.5e-100]
    values += [rng.random() * 10 ** rng.randint(-7, 14) for _ in range(2000)]
    assert evaluate(spark, format_number("x"), values, "double") == list(
        map(repr, values)
    )


@hypothesis_settings
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=20))
def test_formatted_numbers_round_trip_exactly(spark, values):
    formatted = evaluate(spark, format_number("x"), values, "double")
    assert evaluate(spark, to_number("x"), formatted) == values


@hypothesis_settings
@given(st.lists(st.text(WHITE_SPACE + "a~!é\x00\x1f" * 5, max_size=4), min_size=40))
def test_strip_removes_only_surrounding_whitespace(spark, texts):
    assert evaluate(spark, strip("x"), texts) == [
        text.strip(WHITE_SPACE) for text in texts
    ]


def test_missing_to_null_requires_exact_token_match(spark):
    assert set(evaluate(spark, missing_to_null("x"), MISSING_TOKENS)) == {None}
    assert evaluate(spark, missing_to_null("x"), [" NA", "na", "NA;NA"]) == [
        " NA",
        "na",
        "NA;NA",
    ]


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.text('a\t" ', max_size=4), min_size=2, max_size=4), min_size=20
    )
)
def test_split_fields_parses_csv_writer_output(spark, rows):
    buffer = io.StringIO()
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        csv.writer(buffer, delimiter="\t", quoting=quoting).writerows(rows)
    assert (
        evaluate(spark, split_fields("x"), buffer.getvalue().splitlines()) == rows * 2
    )


def test_split_fields_handles_very_long_quoted_field(spark):
    line = '"' + 'a""\t' * 100_000 + '"\tb'
    assert evaluate(spark, split_fields("x"), [line]) == [['a"\t' * 100_000, "b"]]


def test_quotes_fields_only_when_needed(spark):
    fields = ["#", " a ", "", "a\tb", 'a"b', "a\nb"]
    assert evaluate(spark, quote("x"), fields) == [
        "#",
        " a ",
        "",
        '"a\tb"',
        '"a""b"',
        '"a\nb"',
    ]


def test_densify_fills_gaps_at_both_ends(spark):
    entries = expr(
        "array(struct(2 AS position, 7 AS value), struct(4 AS position, 9 AS value))"
    )
    assert evaluate(spark, densify(entries, lit(5), lit(0)), [""]) == [[0, 7, 0, 9, 0]]


def test_student_t_p_values_match_closed_forms(spark):
    t_values = [0.0, -0.5, 2.0, 40.0]
    cauchy_p_values = [1 - 2 * math.atan(abs(t)) / math.pi for t in t_values]
    two_dof_p_values = [1 - abs(t) / math.sqrt(2 + t * t) for t in t_values]
    for dof, expected in ((1.0, cauchy_p_values), (2.0, two_dof_p_values)):
        actual = evaluate(
            spark, student_t_p_value(col("x"), lit(dof)), t_values, "double"
        )
        assert actual == pytest.approx(expected, rel=1e-9)


def test_hypergeometric_tails_match_exact_fractions(spark):
    cases = [
        (1, 1, 1, 1),
        (2, 3, 4, 10),
        (4, 3, 4, 10),
        (5, 8, 7, 10),
        (120, 120, 130, 5000),
    ]
    cases += [(k, 2000, 3000, 9000) for k in (1, 500, 640, 700, 1000)]
    df = make_df(spark, cases, "k bigint, n bigint, m bigint, total bigint")
    actual = collect_rows(df.select(hypergeometric_tail("k", "n", "m", "total")))
    for (k, n, m, total), (tail,) in zip(cases, actual):
        n_outcomes = sum(
            math.comb(m, i) * math.comb(total - m, n - i) for i in range(k, n + 1)
        )
        assert tail == pytest.approx(
            float(Fraction(n_outcomes, math.comb(total, n))), rel=1e-9, abs=0
        )
