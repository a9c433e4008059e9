"""Tests for writing small matrices directly from tasks to a mounted disk. All data is synthetic."""

from unittest.mock import patch

import pytest
from pyspark.errors import PythonException

from baitwise.operators.matrix import report_to_matrix
from baitwise.plans import matrix
from baitwise.sources import matrix_writer
from baitwise.sources.matrix_writer import write_matrices
from baitwise.sources.whole_files import drafted_texts
from tests import building
from tests.building import (
    make_df,
    make_measurement,
    settings,
    write_test_table,
    read_partition_texts,
)
from tests.test_files import MATRIX, REPORT
from tests.test_whole_files import read_visible_files


def make_matrices(spark, n_preys_by_study, quantity="7"):
    rows = [
        (study_id, f"r\t{prey % 3}", f'É"{prey}', "110", quantity)
        for study_id, n in n_preys_by_study.items()
        for prey in range(n)
    ]
    return report_to_matrix(make_df(spark, rows, building.REPORT_SCHEMA))


def test_resumed_conversion_writes_small_matrices_without_part_files(spark, tmp_path):
    lines = REPORT.splitlines()[1:]
    rows = [
        make_measurement(study_id, *line.split("\t"))
        for study_id in range(4)
        for line in lines
    ]
    write_test_table(tmp_path, "peptide_report", rows)
    write_test_table(tmp_path, "studies", [])
    with patch.object(
        matrix_writer, "write_parts", wraps=matrix_writer.write_parts
    ) as write_parts_spy:
        ledger_df = matrix.resume_conversion(spark, str(tmp_path), f"{tmp_path}/out")
    assert {entry.attempt for entry in ledger_df.collect()} == {
        1,
        2,
    } and not write_parts_spy.called
    assert read_partition_texts(tmp_path / "out/matrices") == dict.fromkeys(
        "0123", MATRIX
    )
    assert not list(tmp_path.rglob(".temporary-*"))


def test_direct_and_part_file_writes_produce_identical_bytes(spark, tmp_path, mounted):
    matrices = make_matrices(spark, {1: 1, 2: 20, -3: 7})
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        write_matrices(matrices, f"{tmp_path}/drafts")
    write_matrices(matrices, f"{mounted}/parts")
    files = read_visible_files(tmp_path / "drafts")
    assert len(files) == 3 and files == read_visible_files(tmp_path / "parts")


def test_overwrite_replaces_stale_part_files_and_preserves_other_matrices(
    spark, tmp_path
):
    output_dir = tmp_path / "out"
    write_matrices(
        make_matrices(spark, {1: 1, 2: 1}), str(output_dir), single_file=False
    )
    original_text = read_partition_texts(output_dir)["1"]
    write_matrices(
        make_matrices(spark, {2: 1, 3: 1}, "9"), str(output_dir), keep_others=True
    )
    updated_text = original_text.replace("7.0", "9.0")
    assert read_partition_texts(output_dir) == {
        "1": original_text,
        "2": updated_text,
        "3": updated_text,
    }


def test_failed_task_leaves_no_output_files(spark, tmp_path):
    lines_df = make_df(
        spark, [(1, "a"), (None, "b")], "study_id bigint, line string"
    ).coalesce(1)
    with (
        pytest.raises(PythonException, match="without a study_id"),
        drafted_texts(lines_df, f"{tmp_path}/out", "study_id", "text") as staged_files,
    ):
        staged_files.publish()
    assert not read_visible_files(tmp_path)
