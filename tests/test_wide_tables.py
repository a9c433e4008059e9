"""Test wide tables (one named column per run) by reading them with Spark, PyArrow and DuckDB."""

import duckdb
import pyarrow.parquet as pq

from baitwise.cli import main
from baitwise.operators.matrix import report_to_matrix, to_wide_matrix
from baitwise.sources.wide_tables import (
    describe_wide_tables,
    read_wide_table,
    write_wide_tables,
)
from tests.building import REPORT_SCHEMA, make_df, make_measurement, write_test_table
from tests.comparing import assert_same_rows, collect_rows

FIXED_COLUMN_TYPES = [
    ("Prey", "string"),
    ("#", "string"),
    ("Length", "double"),
    ("BaitSims", "string"),
]


def export_wide_tables(local_dir, spark_path, rows):
    write_test_table(
        local_dir, "peptide_report", [make_measurement(*row) for row in rows]
    )
    main(["export-tables", f"{spark_path}/peptide_report.parquet", f"{spark_path}/out"])
    return f"{spark_path}/out/tables"


def test_export_preserves_column_names_and_types_on_mounted_storage(
    spark, tmp_path, mounted
):
    runs = [" a", "A", "a", "a\t`b`", "a.raw", "prey", "study_id", "é,;{}()="]
    rows = [(1, run, "P", "220", str(index)) for index, run in enumerate(runs)]
    rows += [
        (1, "a", " ", None, "-3"),
        (-2, "r", None),
        (3, "r", "A;B"),
        (4, "Length", "A"),
    ]
    tables_path = export_wide_tables(tmp_path, mounted, rows)

    wide_df = read_wide_table(spark, tables_path, 1)
    assert wide_df.dtypes == FIXED_COLUMN_TYPES + [(run, "double") for run in runs]
    assert collect_rows(wide_df) == [
        ("", "#", None, "#", 0.0, 0.0, -3.0, 0.0, 0.0, 0.0, 0.0, 0.0),
        ("P", "#", 2.0, "#", 0.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0),
    ]
    assert collect_rows(wide_df.filter("Prey = 'P'"), "A", "a", "`a.raw`") == [
        (1.0, 2.0, 4.0)
    ]
    empty_df = read_wide_table(spark, tables_path, -2)
    assert empty_df.dtypes == FIXED_COLUMN_TYPES and empty_df.count() == 0
    rejected_df = spark.read.parquet(f"{mounted}/out/refused").select(
        "study_id", "status"
    )
    assert_same_rows(rejected_df, [(3, "arity_mismatch"), (4, "reserved_run")])

    export_wide_tables(tmp_path, mounted, [(5, "r", "P")])
    assert [path.name for path in tmp_path.glob("out/tables/*=*")] == ["study_id=5"]


def test_column_stats_include_zero_filled_cells(spark, tmp_path):
    rows = [
        (1, "r", "A", None, "-1"),
        (1, "s", "C", None, "4"),
        (1, "s", "B", None, "4"),
    ]
    stats_df = describe_wide_tables(
        spark, export_wide_tables(tmp_path, tmp_path, [*rows, (2, None, "A")])
    )
    assert_same_rows(
        stats_df,
        [
            (1, 1, "Prey", 3, None, None),
            (1, 2, "#", 3, None, None),
            (1, 3, "Length", 0, None, None),
            (1, 4, "BaitSims", 3, None, None),
            (1, 5, "r", 3, -1.0, "B"),
            (1, 6, "s", 3, 8.0, "B"),
            *(
                (2, position, name, 0, None, None)
                for position, (name, _) in enumerate(FIXED_COLUMN_TYPES, 1)
            ),
        ],
    )


def test_large_matrix_is_split_into_ordered_size_limited_files(
    spark, tmp_path, as_at_scale
):
    report = [
        (1, f"r{n % 6}", f"P{n * 7919 % 700}", "330", str(n % 50)) for n in range(2000)
    ]
    report = make_df(
        spark,
        [*report, (0, "x", "P1", "110", "1"), (2, "y", "P1", "110", "1")],
        REPORT_SCHEMA,
    )
    matrices = report_to_matrix(report)
    path = str(tmp_path / "tables")
    write_wide_tables(
        matrices, path, report.select("study_id").distinct(), values_per_file=400
    )

    files = sorted(tmp_path.glob("tables/study_id=1/*"))
    assert len(files) > 17 and all(
        0 < pq.read_metadata(file).num_rows <= 40 for file in files
    )
    expected = collect_rows(to_wide_matrix(matrices, 1))
    relation = duckdb.read_parquet(
        f"{path}/study_id=1/*.parquet", hive_partitioning=False
    )
    assert relation.fetchall() == expected
    last_run_stats_df = describe_wide_tables(spark, path).filter("column_name = 'r5'")
    _, top_prey = min((-row[-1], row[0]) for row in expected)
    assert_same_rows(
        last_run_stats_df,
        [(1, 10, "r5", 700, sum(row[-1] for row in expected), top_prey)],
    )
