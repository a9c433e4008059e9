import pytest

from baitwise.operators import matrix
from baitwise.operators.cells import mean_length, mean_quantity
from baitwise.operators.cleaning import clean_observations
from tests.building import CELLS_SCHEMA, REPORT_SCHEMA, make_df
from tests.comparing import assert_same_rows, collect_rows

EXAMPLE_REPORT = [
    (1, "run2", "Q1", "55000", "100"),
    (1, "run2", "Q1", "55000", "Filtered"),
    (1, "run10", "Q1; Q2", "55110;21999.9", "30"),
    (1, "run2", "Q2", "21999.9", "12345678.5"),
    (1, "Run3", "Q3", None, "7"),
    (1, None, "Q1", "55220", "999"),
    (1, None, "Q4", "11000", "5"),
    (1, "run9", None, "11000", "5"),
    (1, "run10", "Q10", "109", "NaN"),
    (2, "other", "Q1", "110", "1"),
]


def make_single_protein_report(spark, *runs):
    return make_df(
        spark,
        [(1, run, "A", "110", str(i)) for i, run in enumerate(runs)],
        REPORT_SCHEMA,
    )


def test_matrix_matches_hand_computed_example(spark):
    wide_df = matrix.to_wide_matrix(
        matrix.report_to_matrix(make_df(spark, EXAMPLE_REPORT, REPORT_SCHEMA)), 1
    )
    assert wide_df.columns == [
        "Prey",
        "#",
        "Length",
        "BaitSims",
        "Run3",
        "run10",
        "run2",
    ]
    assert collect_rows(wide_df) == [
        ("Q1", "#", 500.75, "#", 0.0, 30.0, 50.0),
        ("Q10", "#", 0.0, "#", 0.0, 0.0, 0.0),
        ("Q2", "#", 199.0, "#", 0.0, 30.0, 12345678.5),
        ("Q3", "#", None, "#", 7.0, 0.0, 0.0),
    ]


def test_single_pass_matches_chained_operators(spark):
    report_df = make_df(spark, EXAMPLE_REPORT, REPORT_SCHEMA)
    observations_df = clean_observations(report_df)
    pivoted = matrix.pivot_runs(mean_quantity(observations_df))
    chained_df = matrix.rename_accession_to_prey(
        matrix.attach_length(pivoted, mean_length(observations_df)).rows
    )
    single_pass_df = matrix.report_to_matrix(report_df.repartition(7)).rows
    assert_same_rows(single_pass_df, collect_rows(chained_df, *single_pass_df.columns))


def test_preserves_row_order_and_run_names_when_study_spans_partitions(
    spark, as_at_scale
):
    study_sizes = {5: 2, 7: 900, 9: 3}
    preys = [
        (study_id, f"P{n * 7919 % 1000}", n)
        for study_id in study_sizes
        for n in range(study_sizes[study_id])
    ]
    report_rows = [
        (study_id, f"r{study_id}.{n % 2}", prey, "110", "4")
        for study_id, prey, n in preys
    ]
    matrix_df = matrix.report_to_matrix(
        make_df(spark, report_rows, REPORT_SCHEMA).repartition(5)
    ).rows
    assert collect_rows(matrix_df) == [
        (
            study_id,
            prey,
            1.0,
            [f"r{study_id}.0", f"r{study_id}.1"],
            [[4.0, 0.0], [0.0, 4.0]][n % 2],
        )
        for study_id, prey, n in sorted(preys)
    ]
    study_partitions = collect_rows(
        matrix_df.selectExpr("study_id", "spark_partition_id()")
    )
    assert (
        len(
            {
                partition_id
                for study_id, partition_id in study_partitions
                if study_id == 7
            }
        )
        > 2
    )


def test_pivot_fills_missing_quantities_and_leaves_unknown_length_null(
    spark, as_at_scale
):
    cells_df = make_df(
        spark,
        [(1, "a", "P", 1.0), (1, "b", "Q", 2.0), (2, "c", "P", 3.0)],
        CELLS_SCHEMA,
    )
    length_rows = [(1, "P", 9.0), (1, "other", 8.0)]
    lengths_df = make_df(
        spark, length_rows, "study_id bigint, accession string, length double"
    )
    assert_same_rows(
        matrix.attach_length(matrix.pivot_runs(cells_df, fill=-1.0), lengths_df).rows,
        [
            (1, "P", 9.0, ["a", "b"], [1.0, -1.0]),
            (1, "Q", None, ["a", "b"], [-1.0, 2.0]),
            (2, "P", None, ["c"], [3.0]),
        ],
    )


def test_run_names_with_dots_or_different_case_get_distinct_columns(spark):
    wide_df = matrix.to_wide_matrix(
        matrix.report_to_matrix(make_single_protein_report(spark, "a.raw", "a", "A")), 1
    )
    assert wide_df.columns[4:] == ["A", "a", "a.raw"]
    assert tuple(wide_df.first())[4:] == (2.0, 1.0, 0.0)


def test_runs_with_colliding_names_are_averaged_over_all_rows(spark):
    merged = matrix.report_to_matrix(
        make_single_protein_report(spark, "x_r1", "x_r1", "r1"), remove="x_"
    )
    assert collect_rows(merged.runs) == [(1, "r1", 1)]
    assert collect_rows(merged.rows, "quantities") == [([1.0],)]


def test_to_wide_matrix_rejects_reserved_run_name(spark):
    with pytest.raises(ValueError, match="fixed matrix column: Length"):
        matrix.to_wide_matrix(
            matrix.report_to_matrix(make_single_protein_report(spark, "Length")), 1
        )


def test_pivot_max_values_limits_only_wide_format(spark):
    runs = [f"r{index:05d}" for index in range(12_000)]
    matrices = matrix.report_to_matrix(make_single_protein_report(spark, *runs))
    assert collect_rows(matrices.rows, "quantities") == [
        ([float(i) for i in range(12_000)],)
    ]
    with pytest.raises(ValueError, match="pivotMaxValues"):
        matrix.to_wide_matrix(matrices, 1)
