"""Test that the physical plans of the core queries stay efficient on large tables."""

import hashlib
import re
import uuid

import pytest

from baitwise.plans import matrix, overlap, scores
from tests.building import make_measurement, write_test_table

parametrize_wide_queries = pytest.mark.parametrize(
    "query",
    [
        matrix.report_to_matrix,
        matrix.sort_preys,
        matrix.matrix_layout,
        matrix.filler_columns,
        matrix.pivot_runs,
        matrix.attach_length,
        matrix.rename_prey,
    ],
)


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(query):
        query(spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def get_operator_inputs(plan, *operators):
    """Return the lowercase input column names of each matching operator in the plan."""
    matches = re.findall(
        rf"^\(\d+\) (?:{'|'.join(operators)})\b.*\nInput \[\d+\]: (.*)", plan, re.M
    )
    return [set(re.findall(r"(\w+)#", columns.lower())) for columns in matches]


def measure_shuffle_bytes(spark, action):
    """Run an action and return its total shuffle write bytes, including checkpoint jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = list(map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # Long sessions evict skipped stages first. These write nothing; no other stage may be missing.
    retained_ids = list(filter(tracker.getStageInfo, stage_ids))
    assert len(stage_ids) - len(retained_ids) <= sum(
        status_store.job(j.jobId).numSkippedStages() for j in jobs
    )
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in retained_ids
    )


@parametrize_wide_queries
def test_prey_rows_are_shuffled_and_sorted_without_array_columns(
    plan_of, as_at_scale, query
):
    inputs = get_operator_inputs(plan_of(query), "Exchange", "Sort")
    prey_inputs = [columns for columns in inputs if columns & {"prey", "accession"}]
    assert prey_inputs and not any(
        columns & {"runs", "quantities"} for columns in prey_inputs
    )


@pytest.mark.parametrize("query", [matrix.report_to_matrix, matrix.rename_prey])
def test_shuffle_size_scales_with_populated_cells_not_matrix_size(
    spark, as_at_scale, tmp_path, query
):
    # One cell per prey and per run. In dense rows, the run names take 64 MB and compress poorly.
    names = [hashlib.sha256(b"%d" % index).hexdigest() for index in range(1000)]
    write_test_table(
        tmp_path,
        "peptide_report",
        [make_measurement(1, name, name[:8]) for name in names],
    )

    def run_query():
        query(spark, str(tmp_path)).write.format("noop").mode("append").save()

    assert 0 < measure_shuffle_bytes(spark, run_query) < 1500 * len(names)


def test_means_use_one_pruned_scan_and_one_shuffle_of_partial_aggregates(plan_of):
    plan = plan_of(matrix.protein_run_means)
    assert (
        extract_operators(plan).count("Scan")
        == extract_operators(plan).count("Exchange")
        == 1
    )
    assert "partial_avg" in plan and "Python" not in plan
    columns = re.findall(r"(\w+):", re.search(r"ReadSchema: (.*)", plan)[1])
    assert columns == ["study_id", "run", "accession", "weight", "quantity"]


def test_threshold_and_bait_filters_are_pushed_down(plan_of):
    pushed_filters = re.search(
        r"PushedFilters: (.*)", plan_of(overlap.standard_bait_membership)
    )[1]
    assert (
        "GreaterThanOrEqual(score,0.75)" in pushed_filters
        and "In(bait" in pushed_filters
    )


def test_top_preys_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of(scores.top_preys_per_bait))
