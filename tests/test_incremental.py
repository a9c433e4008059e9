"""Tests for stored tables, merges, streams and resumable conversion, including failure recovery."""

import os
import random
import time
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from baitwise.cli import main
from baitwise.distributed import folders
from baitwise.jobs.merging import CurrentScores, CurrentSheet, RevisedMeans
from baitwise.jobs.resumable import convert_resumably
from baitwise.plans.matrix import resume_conversion
from baitwise.sources import load_tables
from baitwise.sources.load_tables import AppendTable, KeyedTable, KeyLookup
from baitwise.sources.tables import read_table
from baitwise.sources.text_files import find_skipped_files
from baitwise.streaming.monitoring import AcquisitionBatches, BaitCheck, DailyIntake
from baitwise.streaming.reports import CellMeans, ReportConversion, ReportIngestion
from baitwise.streaming.scores import FirstHits, LiveOverlap
from tests.building import (
    make_df,
    make_measurement,
    write_test_table,
    make_tsv,
    read_partition_texts,
)
from tests.comparing import (
    assert_matches_reference,
    assert_same_rows,
    collect_rows,
    run_sql,
)

PAIRS_SCHEMA = "key string, value bigint"
KEY_VALUE_EXPRS = ("string(id) AS key", "id AS value")


@contextmanager
def stop_before_commit(table):
    """Inject a failure after a load is written to this table but before it is committed."""
    create_marker = folders.create_marker

    def create_marker_or_fail(spark, path):
        if f"/{table}/" in path:
            raise OSError("simulated stop")
        create_marker(spark, path)

    with patch.object(folders, "create_marker", create_marker_or_fail):
        with pytest.raises((OSError, StreamingQueryException), match="simulated stop"):
            yield


def backdate_files(paths):
    year_ago = time.time() - 365 * 24 * 3600
    for path in paths:
        os.utime(path, (year_ago, year_ago))


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, f"{tmp_path}/log", PAIRS_SCHEMA)
    df = make_df(spark, [("a", 1)], PAIRS_SCHEMA)
    with stop_before_commit("log"):
        table.append("first", df)
    assert collect_rows(table.read()) == []
    table.append("first", df)
    table.append("first", df)
    assert collect_rows(table.read()) == [("a", 1)]
    with pytest.raises(ValueError, match="load id"):
        table.append("../elsewhere", df)


def test_snapshot_preserves_updates_and_deletes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), PAIRS_SCHEMA, ["key"])
    initial_rows = [("a", 1), ("b", 1), (None, 1)]
    table.upsert("1", make_df(spark, initial_rows, PAIRS_SCHEMA))
    table.upsert(
        "2",
        make_df(spark, [(None, 2)], PAIRS_SCHEMA),
        deletes=make_df(spark, [("b", 0)], PAIRS_SCHEMA),
    )
    table.upsert("3", make_df(spark, [("c", 3)], PAIRS_SCHEMA))
    table.compact()
    table.upsert("4", make_df(spark, [("a", 4)], PAIRS_SCHEMA))
    table.upsert("1", make_df(spark, initial_rows, PAIRS_SCHEMA))
    assert_same_rows(table.read(), [("a", 4), (None, 2), ("c", 3)])
    assert_same_rows(table.read(as_of="1"), initial_rows)
    scanned_segments = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert scanned_segments == {"0000000004-snapshot", "0000000005.4"}


def test_compaction_merges_small_loads_with_deletes_and_skips_large_load(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(load_tables, "MERGE_WIDTH", 3)
    table = KeyedTable(spark, str(tmp_path), PAIRS_SCHEMA, ["key"])
    table.upsert("large", spark.range(50_000).selectExpr(*KEY_VALUE_EXPRS))
    for load_id in range(1, 6):
        deletes_df = make_df(spark, [(str(load_id), 0)], PAIRS_SCHEMA)
        table.upsert(
            str(load_id), make_df(spark, [("0", -load_id)], PAIRS_SCHEMA), deletes_df
        )
    assert_same_rows(table.read().filter("value < 7"), [("0", -5), ("6", 6)])
    assert_same_rows(
        table.read(as_of="4").filter("value < 7"), [("0", -4), ("5", 5), ("6", 6)]
    )
    scanned_segments = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert scanned_segments == {"0000000001.large", "0000000008-from-2"}


@pytest.mark.parametrize("spread", [0, 1, 4])
def test_compaction_write_amplification_is_logarithmic(spread):
    rng = random.Random(spread)
    segments = []
    n_loads = 20_000
    for _ in range(n_loads):
        segments.insert(0, (1 + int(rng.lognormvariate(8, spread)), 0))
        if n := load_tables.count_segments_to_compact([size for size, _ in segments]):
            sizes, rewrites = zip(*segments[:n])
            segments[:n] = [(sum(sizes), max(rewrites) + 1)]
        assert (
            len(segments)
            <= load_tables.MERGE_WIDTH * sum(size for size, _ in segments).bit_length()
        )
    assert max(rewrites for _, rewrites in segments) <= n_loads.bit_length()


def test_find_skipped_files_lists_each_directory_once(spark, tmp_path):
    nonempty_files = ["a", "_b", "_c=1", "lab/d", "lab/_e", ".f"]
    empty_files = ["g h", "lab/i", "_SUCCESS", ".j", "k._COPYING_", "_temporary/l"]
    assert find_skipped_files(spark, str(tmp_path), "string") is None
    for name in nonempty_files + empty_files:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("text" if name in nonempty_files else "")
    list_entries = folders.Storage.entries
    with patch.object(
        folders.Storage, "entries", autospec=True, side_effect=list_entries
    ) as entries_spy:
        skipped_df = find_skipped_files(spark, str(tmp_path), "string")
    assert sorted(collect_rows(skipped_df)) == [
        ("_b",),
        ("g h",),
        ("lab/_e",),
        ("lab/i",),
    ]
    assert entries_spy.call_count == 2


def test_key_lookup_prunes_buckets_before_and_after_compaction(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), PAIRS_SCHEMA)
    lookup = KeyLookup.of(
        make_df(spark, [("0", 0), ("999999", 0)], PAIRS_SCHEMA), ["key"]
    )
    for load_id, (start, stop) in enumerate([(0, 1_000_000), (-5, 0)]):
        table.append(
            str(load_id), spark.range(start, stop, 1, 1).selectExpr(*KEY_VALUE_EXPRS)
        )
        if load_id:
            table.compact()
        matched_df = table.matching(lookup)
        assert sorted(map(tuple, matched_df.collect())) == [
            ("0", 0),
            ("999999", 999_999),
        ]
        scan_nodes = (
            matched_df._jdf.queryExecution()
            .executedPlan()
            .executedPlan()
            .plan()
            .collectLeaves()
        )
        assert scan_nodes.head().metrics().apply("numOutputRows").value() < 100_000
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "0000000003-snapshot"
    }
    assert table.read().count() == 1_000_005


@pytest.mark.parametrize(
    ("kind", "source", "definition"),
    [
        (CurrentScores, "bait_scores", "merge_scores"),
        (CurrentSheet, "run_baits", "merge_bait_corrections"),
    ],
)
def test_merges_overlapping_and_out_of_order_loads(
    spark, awkward_dir, tmp_path, kind, source, definition
):
    rows = run_sql(awkward_dir, f"SELECT * FROM {source}")[1]
    job = kind(spark, str(tmp_path))
    for load_id, batch in enumerate([rows[::2], rows[1::2], rows[::3]]):
        job.load(str(load_id), make_df(spark, batch, source))
    assert_matches_reference(job.read(), awkward_dir, definition)
    assert not job.quarantine.read().isEmpty()


@pytest.fixture
def revisions(spark):
    def make_revisions_df(*rows):
        revision_rows = [
            (1, revision, *make_measurement(1, run, accession)[1:])
            for revision, run, accession in rows
        ]
        return make_df(spark, revision_rows, "report_revisions")

    return make_revisions_df


def test_revision_can_span_loads_and_be_replayed(spark, tmp_path, revisions):
    means = RevisedMeans(spark, str(tmp_path))
    means.start(make_df(spark, [make_measurement(1, "r", "old")], "peptide_report"))
    first_batch = [(2, "r", "A"), (2, "r", "A")]
    second_batch = [(2, "r", "B")]
    for load_id, rows in {
        "first": first_batch,
        "rest": second_batch,
        "again": first_batch,
    }.items():
        means.load(load_id, revisions(*rows))
    assert_same_rows(
        collect_rows(means.read(), "accession", "n_observations"), [("A", 2), ("B", 1)]
    )


def test_newer_revisions_replace_entire_runs_and_stale_ones_are_ignored(
    spark, tmp_path, revisions
):
    initial_rows = [
        make_measurement(1, run, accession)
        for run in ("r1", "r2", "r3")
        for accession in "AB"
    ]
    means = RevisedMeans(spark, str(tmp_path))
    means.start(make_df(spark, initial_rows, "peptide_report"))
    newer_df = revisions((2, "r1", "C"), (2, "r2", "A;B"), (2, "NA", "A"))
    with stop_before_commit("means"):
        means.load("newer", newer_df)
    assert collect_rows(means.read(), "outcome") == [("kept",)] * 6
    means.load("newer", newer_df)
    means.load("mixed", revisions((3, "r1", "A"), (3, "r1", "D"), (1, "r2", "A")))
    assert_same_rows(
        collect_rows(means.read(), "run", "accession", "revision", "outcome"),
        [
            ("r1", "A", 3, "updated"),
            ("r1", "D", 3, "inserted"),
            ("r3", "A", None, "kept"),
            ("r3", "B", None, "kept"),
        ],
    )
    assert_same_rows(collect_rows(means.quarantine.read(), "run"), [("NA",), ("r2",)])


@pytest.mark.parametrize(
    ("kind", "last_table", "definition"),
    [
        (ReportIngestion, "quarantine", "stream_land_report"),
        (CellMeans, "cells", "stream_cell_means"),
        (DailyIntake, "runs", "stream_daily_intake"),
        (AcquisitionBatches, "batches", "stream_acquisition_batches"),
        (BaitCheck, "checks", "stream_bait_check"),
        (LiveOverlap, "intersections", "stream_overlap"),
        (FirstHits, "record", "stream_first_hits"),
    ],
)
def test_streams_handle_late_out_of_order_data_and_recover_mid_batch(
    spark, awkward_dir, tmp_path, kind, last_table, definition
):
    static_dfs = (
        [read_table(spark, awkward_dir, "studies")] if kind is DailyIntake else []
    )
    job = kind(spark, f"{tmp_path}/out", *static_dfs)
    input_dirs = [f"{tmp_path}/{source}" for source in job.inputs]

    def write_input_batch(batch_index):
        for source, input_dir in zip(job.inputs, input_dirs):
            rows = run_sql(awkward_dir, f"SELECT * FROM {source}")[1]
            random.Random(9).shuffle(rows)
            job.deliver(make_df(spark, rows[batch_index::2], source), input_dir)

    write_input_batch(0)
    job.watch(*input_dirs).awaitTermination()
    write_input_batch(1)
    backdate_files(
        path for input_dir in input_dirs for path in Path(input_dir).iterdir()
    )
    with stop_before_commit(last_table):
        job.watch(*input_dirs).awaitTermination()
    job.watch(*input_dirs).awaitTermination()
    assert_matches_reference(job.result(), awkward_dir, definition)
    if kind is FirstHits:
        pairs = collect_rows(job.result(), "bait", "prey")
        assert_same_rows(collect_rows(job.notices.read(), "bait", "prey"), pairs)


def test_watch_converts_files_incrementally(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    header = "R.FileName|PG.ProteinAccessions|PG.MolecularWeight|PEP.MS1Quantity"
    command = ["watch", "convert-files", str(input_dir), str(output_dir)]
    (input_dir / "a.tsv").write_text(make_tsv(header, "r|A;B|110;220|3"))
    with stop_before_commit("ledger"):
        main(command)
    (input_dir / "b.tsv").write_text(make_tsv(header, "r|A;B|110|3"))
    (input_dir / "_c.tsv").write_text(make_tsv(header))
    (input_dir / "d.tsv").write_text("")
    backdate_files([input_dir / "b.tsv"])
    for _ in range(2):
        main(command)
    rejected = {
        "b.tsv": "arity_mismatch",
        "_c.tsv": "hidden_name",
        "d.tsv": "missing_column",
    }
    expected = [
        ("a.tsv", "ok", 2, 1, 6.0),
        *((*row, None, None, None) for row in rejected.items()),
    ]
    assert_same_rows(ReportConversion(spark, str(output_dir)).result(), expected)
    (matrix_text,) = read_partition_texts(output_dir / "matrices").values()
    assert matrix_text.splitlines()[3:] == ["A\t#\t1.0\t#\t3.0", "B\t#\t2.0\t#\t3.0"]


def test_restart_skips_committed_files_and_retries_failed_batch(spark, tmp_path):
    report_path = write_test_table(
        tmp_path,
        "peptide_report",
        [make_measurement(study_id, "r", "A") for study_id in range(4)],
    )
    paths = (
        report_path,
        write_test_table(tmp_path, "studies", []),
        str(tmp_path / "out"),
    )

    def get_mtimes():
        return {
            path: path.stat().st_mtime_ns for path in tmp_path.glob("out/matrices/*/*")
        }

    convert_resumably(spark, *paths, n_waves=2, stop_after=1)
    committed_mtimes = get_mtimes()
    with stop_before_commit("ledger"):
        convert_resumably(spark, *paths, n_waves=1)
    ledger_df = convert_resumably(spark, *paths, n_waves=1)
    assert_same_rows(
        collect_rows(ledger_df, "study_id", "attempt"), [(0, 1), (1, 1), (2, 2), (3, 2)]
    )
    assert (
        len(committed_mtimes) == 2
        and committed_mtimes.items() < get_mtimes().items()
        and len(get_mtimes()) == 4
    )
