"""Test that ingestion shuffles each incoming row once and still detects all duplicates."""

from baitwise.distributed import grouping
from baitwise.streaming.reports import ReportIngestion
from tests.building import at, make_df, make_measurement
from tests.comparing import assert_same_rows, collect_rows
from tests.test_physical_plans import measure_shuffle_bytes


def test_batch_is_shuffled_once_and_stored_compactly(spark, tmp_path, as_at_scale):
    job = ReportIngestion(spark, str(tmp_path))
    rows = [
        make_measurement(1, f"r{n // 500}", f"P{n % 50}", quantity=str(n))
        for n in range(10_000)
    ]

    def ingest_batches():
        for batch_id, batch in enumerate((rows[:5000], rows[5000:])):
            job.apply(f"batch-{batch_id}", make_df(spark, batch, "peptide_report"))

    assert 0 < measure_shuffle_bytes(spark, ingest_batches) < 60 * len(rows)
    assert sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 20 * len(
        rows
    )
    assert_same_rows(job.result(), [(1, f"r{index}", 500, 0) for index in range(20)])


def test_deduplicates_run_spanning_multiple_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 20)
    job = ReportIngestion(spark, str(tmp_path))
    values = [
        (None, accession, "110", quantity)
        for accession in ("A", "A;B")
        for quantity in (None, "")
    ]
    values += [("r", "A", "110", str(quantity)) for quantity in range(40)]
    for batch_id, batch in enumerate((values[:24], values)):
        rows = [
            make_measurement(1, *row, received=at(2 * batch_id + offset))
            for row in batch
            for offset in (1, 0)
        ]
        job.apply(f"batch-{batch_id}", make_df(spark, rows, "peptide_report"))
    assert_same_rows(job.result(), [(1, None, 2, 2), (1, "r", 40, 0)])
    assert_same_rows(
        collect_rows(job.landed.read(), "received_at"),
        [(at(0),)] * 22 + [(at(2),)] * 20,
    )
