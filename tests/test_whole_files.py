"""Test single-file output on storage accessible only through Spark. All data is synthetic."""

import random
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit

from baitwise.jobs.conversion import convert_files
from baitwise.operators.matrix import report_to_matrix
from baitwise.plans import files, incremental, matrix
from baitwise.sources import matrix_writer, whole_files
from baitwise.sources.text_files import write_parts
from baitwise.sources.whole_files import join_parts, write_files
from tests import building
from tests.building import make_df, make_measurement, settings, write_test_table
from tests.test_files import MATRIX, REPORT


def read_visible_files(directory):
    paths = (path for path in directory.rglob("[!._]*") if path.is_file())
    return {str(path.relative_to(directory)): path.read_bytes() for path in paths}


def write_in_parts(spark, path, parts_by_key):
    """Write each key's parts (lists of lines), one partition per part index, and return the keys."""
    rows = [
        (key, partition_id, line_no, line)
        for key, parts in parts_by_key.items()
        for partition_id, part in enumerate(parts)
        for line_no, line in enumerate(part)
    ]
    lines_df = make_df(spark, rows, "file_id string, task int, place int, line string")
    partitioned_df = lines_df.repartitionById(
        max(map(len, parts_by_key.values())), "task"
    )
    write_parts(
        partitioned_df.sortWithinPartitions("file_id", "place"), path, "file_id"
    )
    return lines_df.select("file_id").distinct()


def joined(parts):
    return "".join(f"{line}\n" for part in parts for line in part).encode()


@pytest.fixture
def worked_dir(tmp_path):
    """Return a data directory containing the example report as both study 1 and file 1."""
    lines = REPORT.splitlines()
    write_test_table(
        tmp_path, "report_lines", [(1, *line) for line in enumerate(lines, 1)]
    )
    write_test_table(
        tmp_path,
        "peptide_report",
        [make_measurement(1, *line.split("\t")) for line in lines[1:]],
    )
    for name in ("studies", "run_baits", "bait_scores", "report_revisions"):
        write_test_table(tmp_path, name, [])
    return tmp_path


@pytest.mark.parametrize(
    "query",
    [
        matrix.sink_matrix,
        matrix.convert_and_label_studies,
        matrix.publish_study_folders,
        matrix.resume_conversion,
        files.convert_report_files,
        incremental.stream_convert_files,
    ],
)
@pytest.mark.usefixtures("cut_matrices")
def test_writers_produce_single_byte_exact_file_on_mounted_storage(
    spark, worked_dir, mounted, query
):
    with patch.object(
        whole_files, "_concatenate", wraps=whole_files._concatenate
    ) as concat_spy:
        assert query(spark, mounted, f"{mounted}/out").count() > 0
    (output_file,) = worked_dir.glob("out/*/*/matrix.tsv")
    assert output_file.read_bytes() == MATRIX.encode() and concat_spy.called
    assert not [
        path for path in output_file.parent.iterdir() if ".tsv" not in path.name
    ]


def test_only_large_matrices_are_split_regardless_of_task_count(
    spark, tmp_path, monkeypatch, as_at_scale
):
    monkeypatch.setattr(matrix_writer, "FIELDS_PER_TASK", 2000)
    n_preys = dict.fromkeys(range(12), 100) | {5: 1200}
    preys = {
        study: [f"P{index:04d}" for index in range(n)] for study, n in n_preys.items()
    }
    # A row with a null run only contributes to the length, but must still go to its prey's partition.
    runs = [("r", "110"), (None, "330")]
    rows = [
        (s, run, prey, weight, "7")
        for s in preys
        for prey in preys[s]
        for run, weight in runs
    ]
    matrices = report_to_matrix(make_df(spark, rows, building.REPORT_SCHEMA))
    with (
        settings(spark, {"spark.sql.shuffle.partitions": "8"}),
        patch.object(
            whole_files, "_concatenate", wraps=whole_files._concatenate
        ) as concat_spy,
    ):
        matrix_writer.write_matrices(matrices, str(tmp_path / "out"))

    (multipart_file,) = (call.args[-1] for call in concat_spy.call_args_list)
    assert (
        multipart_file.folder.endswith("study_id=5") and len(multipart_file.parts) > 2
    )
    for study, study_preys in preys.items():
        lines = (tmp_path / f"out/study_id={study}/matrix.tsv").read_text().splitlines()
        assert lines[3:] == [f"{prey}\t#\t2.0\t#\t7.0" for prey in study_preys]


def test_conversion_overwrites_previous_output_on_mounted_storage(
    spark, tmp_path, mounted
):
    for name in ("a.tsv", "b.tsv"):
        (tmp_path / name).write_text(REPORT)
        convert_files(spark, f"{mounted}/{name}", f"{mounted}/out")
    assert read_visible_files(tmp_path / "out/matrices") == {
        "file_id=b.tsv/matrix.tsv": MATRIX.encode()
    }


@pytest.mark.parametrize("unions_keep_partitions", ["true", "false"])
def test_join_parts_preserves_order_and_bytes_regardless_of_splits(
    spark, tmp_path, mounted, unions_keep_partitions
):
    rng = random.Random(0)
    uneven_parts = [
        [f"{part_no}:{line_no}" for line_no in range(rng.randrange(1, 400))]
        for part_no in range(12)
    ]
    parts_by_key = {
        "uneven": uneven_parts,
        "odd lines": [
            ["", "a\rb", "c\r"],
            ["\ufeffmarked"] * 200,
            ['"cut\nin two"', "é😀", ""],
        ],
        "a{b,c}[1]*": [["one"], ["two"]],
        "whole": [["only"]],
    }
    path = f"{mounted}/out [1]"
    adversarial_conf = {
        "spark.sql.files.maxPartitionBytes": "500",
        "spark.sql.files.maxRecordsPerFile": "7",
        "spark.sql.unionOutputPartitioning": unions_keep_partitions,
    }
    with settings(spark, adversarial_conf):
        join_parts(write_in_parts(spark, path, parts_by_key), path, "{key}.txt")
    expected = {f"{key}.txt": joined(parts) for key, parts in parts_by_key.items()}
    assert read_visible_files(tmp_path / "out [1]") == expected
    assert not [path for path in (tmp_path / "out [1]").iterdir() if path.is_dir()]


def test_join_parts_copies_only_multipart_files_without_shuffle_or_sort(
    spark, tmp_path, capsys
):
    path = str(tmp_path / "out")
    keys_df = write_in_parts(spark, path, {"cut": [["b"], ["a"]], "whole": [["c"]]})
    with patch.object(
        whole_files, "text_writer", wraps=whole_files.text_writer
    ) as writer_spy:
        join_parts(keys_df, path, "{folder}/text")
    ((lines_df, _), _), *other_calls = writer_spy.call_args_list
    lines_df.explain()
    plan = capsys.readouterr().out
    assert not other_calls and plan.count("FileScan") == 2
    assert not any(
        operator in plan for operator in ("Exchange", "Sort", "Python", "Arrow")
    )


def test_failed_copy_exposes_no_partial_file_and_can_be_retried(spark, tmp_path):
    path = str(tmp_path / "out")
    keys_df = write_in_parts(spark, path, {"cut": [["a"], ["b"]]})
    files_before = read_visible_files(tmp_path / "out")
    with (
        patch.object(whole_files, "_chained", lambda dfs: dfs[0]),
        pytest.raises(OSError, match="differs from them in size"),
    ):
        join_parts(keys_df, path, "{folder}/text")
    assert read_visible_files(tmp_path / "out") == files_before
    join_parts(keys_df, path, "{folder}/text")
    assert read_visible_files(tmp_path / "out") == {"file_id=cut/text": b"a\nb\n"}
    with pytest.raises(FileNotFoundError):
        join_parts(
            keys_df.select(lit("absent").alias("file_id")), path, "{folder}/text"
        )


def test_write_files_preserves_binary_content(spark, tmp_path, mounted):
    contents = [bytes(range(256)) + b"END", b"END", b"\xff\n\x00ENDEND"]
    df = spark.createDataFrame(
        zip([7, 7, 8], contents), "shard int, content binary"
    ).coalesce(1)
    write_files(df, f"{mounted}/out", "shard", "END", "{number}.bin")
    expected_paths = ["shard=7/0.bin", "shard=7/1.bin", "shard=8/0.bin"]
    assert read_visible_files(tmp_path / "out") == dict(zip(expected_paths, contents))
