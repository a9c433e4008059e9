"""End-to-end tests on real files, mostly through the CLI. All test data is synthetic."""

import gzip
from unittest.mock import patch

import pytest

from baitwise.cli import main
from baitwise.jobs.loading import store_observations
from baitwise.plans import matrix
from baitwise.sources import matrix_writer
from baitwise.sources.report_files import read_report
from baitwise.sources.score_files import read_scores
from baitwise.sources.study_tables import read_study
from baitwise.sources.text_files import read_lines
from baitwise.sources.whole_files import join_parts
from tests.building import (
    at,
    make_df,
    make_measurement,
    settings,
    write_test_table,
    make_tsv,
    read_partition_texts,
)
from tests.comparing import assert_matches_reference, assert_same_rows, collect_rows

HEADER = "R.FileName|PG.ProteinAccessions|PG.MolecularWeight|PEP.MS1Quantity"

REPORT = make_tsv(
    HEADER,
    "run2|Q1|55000|100",
    "run2|Q1|55000|Filtered",
    "run10|Q1; Q2|55110;21999.9|30",
    "run2|Q2|21999.9|12345678.5",
    "Run3|Q3||7",
    "|Q1|55220|999",
    "|Q4|11000|5",
    "run9||11000|5",
    "run10|Q10|109|NaN",
)

MATRIX = make_tsv(
    "#|#|#|Exps|Run3|run10|run2",
    "#|#|#|Baits|[INSERT BAIT]|[INSERT BAIT]|[INSERT BAIT]",
    "Prey|#|Length|BaitSims|[INSERT BAIT]|[INSERT BAIT]|[INSERT BAIT]",
    "Q1|#|500.75|#|0.0|30.0|50.0",
    "Q10|#|0.0|#|0.0|0.0|0.0",
    "Q2|#|199.0|#|0.0|30.0|12345678.5",
    "Q3|#||#|7.0|0.0|0.0",
)

SCORES = make_tsv(
    "Bait|Prey|Confidence",
    *(
        f"Bait1|{row}"
        for row in ("A|0.9", "A|0.8", "B|0.75", "C|0.7499", "E|0.8", "F|0.99")
    ),
    *(f"Bait2|{row}" for row in ("A|0.8", "B|0.95", "C|0.76", "E|0.85")),
    *(f"Bait3|{row}" for row in ("A|1.0", "D|NA", "G|NaN")),
    "Bait4|B|0.99",
)


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "in box+1"
    input_dir.mkdir()
    return input_dir


@pytest.fixture
def output(spark, tmp_path):
    return tmp_path / "out"


def run(*args):
    main([str(arg) for arg in args])


def table(spark, path, *columns):
    return sorted(collect_rows(spark.read.parquet(str(path)), *columns))


def test_converts_valid_reports_and_rejects_invalid_ones(spark, inbox, output):
    (inbox / "a.tsv").write_text(REPORT)
    windows_report = REPORT.replace("\n", "\r\n").encode("utf-8-sig")
    (inbox / "b.tsv.gz").write_bytes(gzip.compress(windows_report))
    (inbox / "bare.tsv").write_text(make_tsv(HEADER))
    (inbox / "lacking.tsv").write_text(make_tsv("R.FileName|PEP.MS1Quantity", "r|1"))
    (inbox / "long.tsv").write_text(make_tsv(HEADER, "r|A|1|1|1"))
    (inbox / "reserved.tsv").write_text(make_tsv(HEADER, "Length|A|1|1"))
    (inbox / "unequal 100%.tsv").write_text(make_tsv(HEADER, "r|A;B|1|1"))
    (inbox / "void.tsv").write_text("")
    (inbox / "lab").mkdir()
    for hidden_name in ("_b.tsv", "lab/_c 1%.tsv", "_SUCCESS"):
        (inbox / hidden_name).write_text(REPORT)
    run("convert-files", inbox, output)
    header_only = make_tsv("#|#|#|Exps", "#|#|#|Baits", "Prey|#|Length|BaitSims")
    expected = {"a.tsv": MATRIX, "b.tsv.gz": MATRIX, "bare.tsv": header_only}
    assert read_partition_texts(output / "matrices") == expected
    assert table(spark, output / "refused", "file_id", "status") == [
        ("_b.tsv", "hidden_name"),
        ("lab/_c 1%.tsv", "hidden_name"),
        ("lacking.tsv", "missing_column"),
        ("long.tsv", "long_line"),
        ("reserved.tsv", "reserved_run"),
        ("unequal 100%.tsv", "arity_mismatch"),
        ("void.tsv", "missing_column"),
    ]

    run("convert-files", inbox / "a.tsv", output, "--bait", "Q7")
    assert read_partition_texts(output / "matrices") == {
        "a.tsv": MATRIX.replace("[INSERT BAIT]", "Q7")
    }


def test_matrix_round_trips_with_shortened_run_names_and_sample_sheet(
    spark, inbox, output, tmp_path
):
    (inbox / "a.tsv").write_text(
        make_tsv(HEADER, '"x.r|1"|"A""1"|220|4', "x.r2|B|330|0.00005")
    )
    (inbox / "b.tsv").write_text(make_tsv(HEADER, "x.Prey|A|1|1"))
    (tmp_path / "sheet.tsv").write_text(make_tsv("Bait|Run", ' Q1|"r|1"', "CONTROL|r2"))
    run(
        "convert-files",
        inbox,
        output,
        "--remove",
        "x.",
        "--sheet",
        tmp_path / "sheet.tsv",
    )
    assert read_partition_texts(output / "matrices") == {
        "a.tsv": make_tsv(
            '#|#|#|Exps|"r|1"|r2',
            "#|#|#|Baits|Q1|CONTROL",
            "Prey|#|Length|BaitSims|Q1|CONTROL",
            '"A""1"|#|2.0|#|4.0|0.0',
            "B|#|3.0|#|0.0|5e-05",
        )
    }
    assert table(spark, output / "refused", "file_id", "status") == [
        ("b.tsv", "reserved_run")
    ]
    run("check-matrices", output / "matrices", output)
    assert table(spark, output / "matrix_checks", "n_runs", "ready") == [(2, True)]
    run("load-matrices", output / "matrices", output)
    cells = table(spark, output / "cells", "prey", "run", "bait", "quantity")
    assert cells == [('A"1', "r\t1", "Q1", 4.0), ("B", "r2", "CONTROL", 0.00005)]


def test_reads_manually_edited_bait_labels(spark, inbox, output):
    (inbox / "a.tsv").write_text(REPORT)
    run("convert-files", inbox, output)
    (matrix_path,) = output.glob("matrices/*/*")
    assert matrix_path == output / "matrices" / "file_id=a.tsv" / "matrix.tsv"
    matrix_path.write_text(MATRIX.replace("[INSERT BAIT]", "Q1"))
    run("check-matrices", output / "matrices", output)
    assert table(spark, output / "matrix_checks", "ready") == [(True,)]


@pytest.mark.usefixtures("cut_matrices")
def test_part_files_concatenate_to_full_matrix(spark, inbox, output, as_at_scale):
    (inbox / "a.tsv").write_text(REPORT)
    run("convert-files", inbox / "*.tsv", output, "--in-parts")
    assert len(list(output.glob("matrices/*/part-*"))) > 1
    assert read_partition_texts(output / "matrices") == {"a.tsv": MATRIX}
    expected = [("a.tsv", *line) for line in enumerate(MATRIX.splitlines(), 1)]
    assert_same_rows(read_lines(spark, str(output / "matrices")), expected)


@pytest.mark.usefixtures("cut_matrices")
def test_large_matrix_is_sorted_across_tasks_and_merged_into_one_file(
    spark, inbox, output
):
    preys = [f"P{index * 7919 % 5000:04d}" for index in range(5000)]
    (inbox / "lab #1").mkdir()
    (inbox / "lab #1" / "a=ü.tsv").write_text(
        make_tsv(HEADER, *(f"r|{p}|110|2" for p in preys))
    )
    with patch.object(matrix_writer, "join_parts"):
        run("convert-files", inbox, output)
    assert len(list(output.glob("matrices/*/part-*"))) > 2

    # Merge twice to simulate a task retry.
    for _ in range(2):
        keys_df = make_df(spark, [("lab #1/a=ü.tsv",)], "file_id string")
        join_parts(keys_df, str(output / "matrices"), "{folder}/matrix.tsv")
    (matrix_path,) = output.glob("matrices/*/*")
    assert matrix_path.read_text().splitlines()[3:] == [
        f"{p}\t#\t1.0\t#\t2.0" for p in sorted(preys)
    ]


def test_preserves_line_numbers_across_input_splits(spark, inbox):
    lines = [f"line {index}" * (index % 4) for index in range(3000)]
    for name in "ab":
        (inbox / name).write_text(make_tsv(*lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        expected = [
            (name, line_no, line)
            for name in "ab"
            for line_no, line in enumerate(lines, 1)
        ]
        assert_same_rows(read_lines(spark, str(inbox)), expected)


def test_reader_errors_list_missing_columns(spark, inbox):
    (inbox / "a.tsv").write_text(make_tsv("R.FileName|PEP.MS1Quantity|Bait|Score"))
    with pytest.raises(
        ValueError, match="a.tsv lacks PG.MolecularWeight,PG.ProteinAccessions"
    ):
        read_report(spark, str(inbox))
    with pytest.raises(ValueError, match="a.tsv lacks Prey"):
        read_scores(spark, str(inbox))


def test_overlap_matches_hand_computed_example(spark, inbox, output):
    (inbox / "a.tsv").write_text(SCORES)
    (inbox / "b.tsv").write_text(make_tsv("Bait|Prey"))
    options = ["--score-column", "Confidence", "--sets", "all"]
    run(
        "overlap-files",
        inbox,
        output,
        *options,
        "--baits",
        "Bait1",
        "Bait2",
        "Bait3",
        "Bait9",
    )
    assert table(
        spark, output / "intersections", "size_rank", "baits", "degree", "size"
    ) == [
        (1, "Bait1&Bait2", 2, 2),
        (2, "Bait1", 1, 1),
        (3, "Bait2", 1, 1),
        (4, "Bait1&Bait2&Bait3", 3, 1),
    ]
    sizes = table(spark, output / "set_sizes", "bait", "size")
    assert sizes == [("Bait1", 4), ("Bait2", 4), ("Bait3", 1), ("Bait9", 0)]
    assert table(spark, output / "refused") == [("b.tsv", "Confidence")]


def test_scoring_output_is_valid_overlap_input(spark, inbox, output):
    baits = "Q1|Q1|Q2|Q2|CONTROL"
    header = [
        "#|#|#|Exps|r|r|r3|r4|r5",
        f"#|#|#|Baits|{baits}",
        f"Prey|#|Length|BaitSims|{baits}",
    ]
    body = ["both|#|1|#|5|5|5|5|0", "own|#|1|#|5|5|0|0|0", "sticky|#|1|#|5|5|5|5|5"]
    (inbox / "a.tsv").write_text(make_tsv(*header, *body, "once|#|1|#|0|0|5|0|0"))
    (inbox / "unlabelled.tsv").write_text(MATRIX)
    run("score-matrices", inbox, output)
    assert table(spark, output / "refused", "file_id", "n_unlabelled") == [
        ("unlabelled.tsv", 3)
    ]
    run("overlap-files", output / "score_files", output)
    intersections = table(spark, output / "intersections", "file_id", "baits", "size")
    assert intersections == [("a.tsv", "Q1", 1), ("a.tsv", "Q1&Q2", 1)]


def test_does_not_overwrite_unrelated_files(inbox, output):
    (inbox / "a.tsv").write_text(REPORT)
    (output / "report_checks").mkdir(parents=True)
    (output / "report_checks" / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        run("check-reports", inbox, output)
    assert (output / "report_checks" / "notes.txt").read_text() == "mine"


def test_convert_studies_labels_runs_and_reports_errors(spark, tmp_path, output):
    rows = [
        (1, "p_r1", "A"),
        (1, "p_r2", "A"),
        (1, "r3", "A"),
        (2, "r", "A;B"),
        (3, "#", "A"),
    ]
    report_path = write_test_table(
        tmp_path, "peptide_report", [make_measurement(*row) for row in rows]
    )
    studies_path = write_test_table(tmp_path, "studies", [(1, None, None, "p_", None)])
    run_baits = [("p_r1", "Q1"), ("p_r2", "Q1"), ("r2", "Q2")]
    sheet_path = write_test_table(
        tmp_path, "run_baits", [(1, *entry, at()) for entry in run_baits]
    )
    run("convert-studies", report_path, studies_path, sheet_path, output)
    (matrix_text,) = read_partition_texts(output / "matrices").values()
    assert (
        matrix_text.splitlines()[1]
        == "#\t#\t#\tBaits\tQ1\t[INSERT BAIT]\t[INSERT BAIT]"
    )
    rejected = table(spark, output / "refused", "study_id", "status")
    assert rejected == [(2, "arity_mismatch"), (3, "reserved_run")]
    unlabelled = table(spark, output / "unlabelled_runs", "run", "status")
    assert unlabelled == [("r2", "conflict"), ("r3", "unmapped")]
    with pytest.raises(
        ValueError, match="lacks the columns accession, weight, quantity"
    ):
        run("convert-studies", sheet_path, studies_path, sheet_path, output)


def test_tables_headers_and_files_cover_the_same_studies(spark, tmp_path, output):
    rows = [
        (1, "r2", "A"),
        (1, "r1", "B"),
        (2, "r", "A;B"),
        (2, "r", "A"),
        (3, "#", "A"),
    ]
    write_test_table(
        tmp_path,
        "peptide_report",
        [make_measurement(*row) for row in [*rows, (4, "r", None)]],
    )
    results = {}
    for query in (matrix.report_to_matrix, matrix.matrix_header, matrix.sink_matrix):
        results[query] = query(spark, str(tmp_path), str(output / query.__name__))
        rejected = table(
            spark, output / query.__name__ / "refused", "study_id", "status"
        )
        assert rejected == [(2, "arity_mismatch"), (3, "reserved_run")]
    assert collect_rows(results.pop(matrix.report_to_matrix)) == [
        (1, "A", "#", 1.0, "#", ["r1", "r2"], [0.0, 1.0]),
        (1, "B", "#", 1.0, "#", ["r1", "r2"], [1.0, 0.0]),
    ]
    assert all(
        set(collect_rows(result, "study_id")) == {(1,), (4,)}
        for result in results.values()
    )


def test_republishing_keeps_file_names_and_removes_stale_files(spark, tmp_path, output):
    studies_path = write_test_table(
        tmp_path, "studies", [(1, None, None, "p_", ["Q1", "Q2"])]
    )
    sheet_path = write_test_table(tmp_path, "run_baits", [(1, "p_r", "Q1", at())])
    scores_path = write_test_table(tmp_path, "bait_scores", [(1, "Q1", "A", 0.9, at())])

    def publish(accession):
        report_path = write_test_table(
            tmp_path, "peptide_report", [make_measurement(1, "p_r", accession)]
        )
        run("publish", report_path, studies_path, sheet_path, scores_path, output)
        assert [study_dir.name for study_dir in output.glob("studies/[!_]*")] == ["1"]
        return {path.name: path.read_text() for path in output.glob("studies/1/*")}

    overlap_files = {
        "set_sizes.tsv": make_tsv(
            "bait|size|size_rank|in_top_sets", "Q1|1|1|true", "Q2|0|2|true"
        ),
        "intersections.tsv": make_tsv("size_rank|baits|degree|size", "1|Q1|1|1"),
    }
    matrix_text = make_tsv(
        "#|#|#|Exps|r", "#|#|#|Baits|Q1", "Prey|#|Length|BaitSims|Q1", "A|#|1.0|#|1.0"
    )
    assert publish("A") == {"matrix.tsv": matrix_text, **overlap_files}
    assert publish("A;B") == overlap_files
    run("overlap-studies", scores_path, studies_path, output)
    assert table(spark, output / "set_sizes", "bait", "size") == [("Q1", 1), ("Q2", 0)]


def test_manifest_paths_match_existing_files(spark, tmp_path, output):
    write_test_table(
        tmp_path,
        "peptide_report",
        [make_measurement(1, "r", "A"), make_measurement(2, "r", "A;B")],
    )
    write_test_table(tmp_path, "studies", [(3, None, None, None, None)])
    write_test_table(tmp_path, "bait_scores", [(2, "Q1", "A", 0.9, at())])
    write_test_table(tmp_path, "run_baits", [])
    manifest_df = matrix.publish_study_folders(spark, str(tmp_path), str(output))
    assert sorted(
        collect_rows(manifest_df.filter("file_name = 'matrix.tsv'").drop("file_name"))
    ) == [
        (1, "written", "1/matrix.tsv", ["#", "#", "#", "Exps", "r"], 1, 1.0),
        (2, "refused", None, None, None, None),
        (3, "no_report", None, None, None, None),
    ]
    existing_paths = {
        (f"{path.parent.name}/{path.name}",) for path in output.glob("studies/*/*")
    }
    assert (
        set(collect_rows(manifest_df.dropna(subset=["path"]), "path")) == existing_paths
        and len(existing_paths) == 7
    )


def test_read_study_uses_partition_pruning(spark, tmp_path, output, capsys):
    rows = [make_measurement(study_id, "r", "A") for study_id in (-1, 5, 6, 900)] + [
        make_measurement(5, "r", ";")
    ]
    store_observations(
        spark, write_test_table(tmp_path, "peptide_report", rows), str(output)
    )
    study_df = read_study(spark, str(output / "observations"), 5)
    assert collect_rows(study_df, "study_id", "accession") == [(5, "A")]
    study_df.explain("formatted")
    assert "PartitionFilters: [isnotnull(study_block" in capsys.readouterr().out
    assert table(spark, output / "quarantine", "accession", "n_accessions") == [
        (";", 2)
    ]


def test_cli_runs_query_by_name(spark, small_dir, output):
    run("query", "prey_sets", small_dir, output)
    assert_matches_reference(
        spark.read.parquet(str(output / "result")), small_dir, "prey_sets"
    )
