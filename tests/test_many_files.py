"""Test that jobs with one file per study avoid per-file JVM round trips and Spark tasks."""

import re
import uuid
from unittest.mock import patch

import pytest
from pyspark.sql.functions import spark_partition_id

from baitwise.plans import incremental, matrix
from baitwise.sources.matrix_writer import read_written_fields
from tests.building import make_measurement, settings, write_test_table
from tests.test_files import MATRIX, REPORT

N_STUDIES = 120
SPARK_DEFAULTS = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "10000"}


def get_next_job_id(sc):
    """Run a trivial Spark job and return its ID."""
    sc.setLocalProperty("spark.jobGroup.id", group_id := uuid.uuid4().hex)
    sc.range(1, numSlices=1).count()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return sc.statusTracker().getJobIdsForGroup(group_id)[0]


@pytest.fixture
def written_in_bulk(spark, tmp_path):
    """Return a helper that runs a query on many copies of REPORT and reads its output files."""
    lines = REPORT.splitlines()
    study_ids = range(N_STUDIES)
    rows = [
        make_measurement(study_id, *line.split("\t"))
        for study_id in study_ids
        for line in lines[1:]
    ]
    write_test_table(tmp_path, "peptide_report", rows)
    write_test_table(
        tmp_path,
        "report_lines",
        [(study_id, *line) for study_id in study_ids for line in enumerate(lines, 1)],
    )
    for table_name in ("studies", "run_baits", "bait_scores", "report_revisions"):
        write_test_table(tmp_path, table_name, [])
    sc = spark.sparkContext
    client = sc._gateway._gateway_client
    tracker = sc.statusTracker()
    send_command = client.send_command
    per_file_calls = []

    def record_and_send(command, *args, **kwargs):
        per_file_calls.extend(
            re.findall(r"/(?:study_id|file_id|path)=\d.*", str(command))
        )
        return send_command(command, *args, **kwargs)

    def run_query(query, pattern):
        first_job_id = get_next_job_id(sc)
        with settings(spark, SPARK_DEFAULTS), patch.object(
            client, "send_command", record_and_send
        ):
            assert query(spark, str(tmp_path), f"{tmp_path}/out").count() >= N_STUDIES
            assert {
                key: spark.conf.get(key) for key in SPARK_DEFAULTS
            } == SPARK_DEFAULTS
        jobs = map(tracker.getJobInfo, range(first_job_id, get_next_job_id(sc)))
        stages = (
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        )
        assert max(stage.numTasks for stage in stages if stage) < N_STUDIES / 4
        assert not per_file_calls
        return [path.read_bytes() for path in (tmp_path / "out").glob(pattern)]

    return run_query


def test_studies_are_published_in_bulk(written_in_bulk):
    files = written_in_bulk(matrix.publish_study_folders, "studies/*/*")
    assert len(files) == 3 * N_STUDIES and files.count(MATRIX.encode()) == N_STUDIES


def test_resumed_conversion_writes_in_bulk(written_in_bulk):
    files = written_in_bulk(matrix.resume_conversion, "matrices/*/*")
    assert files == [MATRIX.encode()] * N_STUDIES


def test_wide_tables_are_written_and_read_back_in_bulk(written_in_bulk):
    files = written_in_bulk(matrix.export_wide_tables, "tables/*/part-000000.parquet")
    assert len(files) == N_STUDIES


def test_plain_matrices_are_written_and_read_back_in_bulk(written_in_bulk):
    assert (
        written_in_bulk(matrix.sink_matrix, "matrices/*/*")
        == [MATRIX.encode()] * N_STUDIES
    )


def test_labelled_matrices_are_written_and_read_back_in_bulk(written_in_bulk):
    files = written_in_bulk(matrix.convert_and_label_studies, "matrices/*/*")
    assert files == [MATRIX.encode()] * N_STUDIES


def test_incoming_files_are_listed_and_converted_in_bulk(written_in_bulk):
    files = written_in_bulk(incremental.stream_convert_files, "matrices/*/*")
    assert files == [MATRIX.encode()] * N_STUDIES


def test_stale_matrices_are_refreshed_in_bulk(written_in_bulk):
    files = written_in_bulk(matrix.refresh_stale_matrices, "matrices/*/*")
    assert files == [MATRIX.encode()] * N_STUDIES


def test_small_matrix_files_are_read_in_few_partitions(spark, tmp_path):
    n_files = 640
    for study_id in range(n_files):
        (tmp_path / f"study_id={study_id}").mkdir()
        (tmp_path / f"study_id={study_id}/matrix.tsv").write_text(MATRIX)
    default_conf = {
        "spark.sql.files.openCostInBytes": "4m",
        "spark.sql.files.maxPartitionBytes": "128m",
    }
    with settings(spark, default_conf):
        fields_df = read_written_fields(spark, str(tmp_path), "study_id")
        assert {key: spark.conf.get(key) for key in default_conf} == default_conf
        rows_per_partition = dict(
            fields_df.groupBy(spark_partition_id()).count().collect()
        )
    assert sum(rows_per_partition.values()) == n_files * (
        MATRIX.count("\t") + MATRIX.count("\n")
    )
    assert len(rows_per_partition) <= 2 * spark.sparkContext.defaultParallelism
