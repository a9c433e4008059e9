"""Resumable conversion of all studies.

Studies are processed in batches called waves. Each wave publishes its matrix files, each one
atomically, and then records its studies in the ledger. A restart processes only studies missing
from the ledger, so at most the interrupted wave is repeated. Each wave covers a range of study
IDs, so it can skip unrelated files when the report table is sorted by study.
"""

from __future__ import annotations

from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baitwise.conventions import STUDY_ID
from baitwise.distributed.checkpoints import measure
from baitwise.distributed.ordering import build_range_predicates
from baitwise.jobs.conversion import convert_report
from baitwise.operators.matrix import matrix_shapes
from baitwise.sources.load_tables import AppendTable

N_WAVES = 8

LEDGER_SCHEMA = "study_id bigint, status string, n_rows bigint, n_preys bigint, n_runs bigint, attempt int"


def get_conversion_ledger(spark: SparkSession, output: str) -> AppendTable:
    """Return the ledger table that tracks the processed studies of an output directory."""
    return AppendTable(spark, f"{output}/ledger", LEDGER_SCHEMA)


def convert_resumably(
    spark: SparkSession,
    report: str,
    studies: str,
    output: str,
    n_waves: int = N_WAVES,
    stop_after: int | None = None,
) -> DataFrame:
    """Convert the pending studies in ``n_waves`` waves and return the ledger.

    ``stop_after`` limits the number of waves in this attempt, for example to fit a time window.
    """
    report_df = spark.read.parquet(report)
    ledger = get_conversion_ledger(spark, output)
    processed = ledger.read()
    attempt = (processed.agg(F.max("attempt")).first()[0] or 0) + 1
    pending = measure(
        report_df.selectExpr(STUDY_ID, "1 AS n")
        .union(spark.read.parquet(studies).selectExpr(STUDY_ID, "0"))
        .groupBy(STUDY_ID)
        .agg(F.sum("n").alias("n_rows"))
        .join(processed, STUDY_ID, "left_anti")
    )

    for wave, wave_filter in enumerate(
        islice(build_range_predicates(pending.rows, STUDY_ID, n_waves), stop_after)
    ):
        conversion = convert_report(
            report_df.filter(wave_filter).join(pending.side(), STUDY_ID, "left_semi")
        )
        conversion.write(output, keep_others=True)
        ledger_entries = (
            pending.rows.filter(wave_filter)
            .join(conversion.verdicts, STUDY_ID, "left")
            .join(matrix_shapes(conversion.matrices), STUDY_ID, "left")
            .selectExpr(
                STUDY_ID,
                "if(status = 'ok', 'converted', coalesce(status, 'no_report')) AS status",
                "n_rows",
                "if(status = 'ok', coalesce(n_preys, 0), NULL) AS n_preys",
                "if(status = 'ok', coalesce(n_runs, 0), NULL) AS n_runs",
                f"{attempt} AS attempt",
            )
        )
        ledger.append(f"attempt-{attempt}-wave-{wave}", ledger_entries)
    return ledger.read()
