"""Normalize run names and map runs to baits."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    lit,
    nullif,
    raise_error,
    regexp_extract,
    replace,
    when,
)

from baitwise.conventions import NO_LAB, PLACEHOLDER_BAIT, STUDY_ID
from baitwise.distributed.checkpoints import materialize
from baitwise.distributed.joins import join_summary
from baitwise.functions.text import is_present, normalize_bait

BaitRule = Callable[[Column], Column]

# Matches <anything>_<bait>_rep<number>, optionally followed by the instrument's file extension.
REPLICATE_NAME = r"(?:\A|_)([^_]*+)_rep[0-9]++(?:\.raw)?\z"


def measured_runs(report: DataFrame, *aggs: Column, by: str = STUDY_ID) -> DataFrame:
    """Return one row per distinct run in the report, with any ``aggs`` over its rows."""
    rows_with_run = report.filter(is_present("run"))
    return (
        rows_with_run.groupBy(by, "run").agg(*aggs)
        if aggs
        else rows_with_run.select(by, "run").distinct()
    )


def with_lab(df: DataFrame, studies: DataFrame) -> DataFrame:
    """Add the ``lab`` of each row's study, defaulting to ``NO_LAB`` where it is unknown."""
    return df.join(studies.select(STUDY_ID, "lab"), STUDY_ID, "left").fillna(
        {"lab": NO_LAB}
    )


def simplify_run_names(
    df: DataFrame, remove: Column | str, into: str = "run"
) -> DataFrame:
    """Remove every occurrence of a literal string, or of a column's value, from the run name."""
    return df.withColumn(into, replace("run", coalesce(lit(remove), lit(""))))


def remove_study_prefixes(
    df: DataFrame, studies: DataFrame, into: str = "run"
) -> DataFrame:
    """Remove every occurrence of each study's ``run_prefix`` from its run names."""
    with_prefix = df.join(studies.select(STUDY_ID, "run_prefix"), STUDY_ID, "left")
    return simplify_run_names(with_prefix, col("run_prefix"), into).drop("run_prefix")


def preview_short_names(report: DataFrame, studies: DataFrame) -> DataFrame:
    """Return each run's ``short_run`` and ``n_merged``, the number of runs that would share it."""
    runs = measured_runs(report, count("*").alias("n_rows"))
    renamed = materialize(remove_study_prefixes(runs, studies, into="short_run"))
    name_counts = renamed.groupBy(STUDY_ID, "short_run").agg(
        count("*").alias("n_merged")
    )
    return join_summary(renamed, name_counts, [STUDY_ID, "short_run"]).select(
        STUDY_ID, "run", "short_run", "n_rows", "n_merged"
    )


def pattern_rule(pattern: str) -> BaitRule:
    """Build a bait rule that extracts the first capture group of ``pattern`` from the run name."""
    return lambda run: regexp_extract(run, pattern, 1)


def replicate_rule(run: Column) -> Column:
    """A bait rule for names like ``x_Q1_rep2.raw``: the part just before the replicate number."""
    return pattern_rule(REPLICATE_NAME)(run)


def label_bait(df: DataFrame, rule: BaitRule | str | None = None) -> DataFrame:
    """Add a ``bait`` column from ``rule``: a function of the run name, or a constant.

    Falls back to the placeholder bait if there is no rule or its result is null or empty.
    """
    derived_bait = rule(col("run")) if callable(rule) else lit(rule).cast("string")
    return df.withColumn(
        "bait", coalesce(nullif(derived_bait, lit("")), lit(PLACEHOLDER_BAIT))
    )


def assign_baits(
    runs: DataFrame, sheet: DataFrame, by: str | None = STUDY_ID, strict: bool = False
) -> DataFrame:
    """Join runs to the manually entered sheet, adding ``bait``, ``status`` and ``n_baits``.

    The status is ``assigned`` for a run with exactly one distinct bait, ``unmapped`` for none and
    ``conflict`` for several. Unmapped and conflicting runs get the placeholder bait. If ``strict``,
    a conflict fails the query. If ``by`` is None, the run name is the only join key.
    """
    join_keys = [by, "run"] if by else ["run"]
    bait_lookup = (
        sheet.select(*join_keys, normalize_bait("bait").alias("bait"))
        .dropna()
        .groupBy(*join_keys)
        .agg(count_distinct("bait").alias("n_baits"), F.min("bait").alias("_typed"))
    )
    n_baits = coalesce("n_baits", lit(0))
    bait = when(n_baits == 1, col("_typed"))
    if strict:
        bait = bait.when(
            n_baits > 1, raise_error(concat(lit("several baits for "), "run"))
        )
    status = (
        when(n_baits == 0, "unmapped")
        .when(n_baits == 1, "assigned")
        .otherwise("conflict")
    )
    return runs.join(bait_lookup, join_keys, "left").select(
        *runs.columns,
        bait.otherwise(PLACEHOLDER_BAIT).alias("bait"),
        status.alias("status"),
        n_baits.alias("n_baits"),
    )


def run_labels(report: DataFrame, sheet: DataFrame, *aggs: Column) -> DataFrame:
    """Return every measured run with any ``aggs`` and its ``bait``, which is null if unassigned."""
    assignments = assign_baits(measured_runs(report, *aggs), sheet)
    bait = when(col("status") == "assigned", col("bait"))
    return assignments.withColumn("bait", bait).drop("status", "n_baits")


def compare_rule_with_sheet(
    labels: DataFrame, rule: BaitRule | str | None = None
) -> DataFrame:
    """Compare the bait derived by ``rule`` with the sheet's bait for each ``run_labels`` row."""
    bait = col("bait")
    return label_bait(labels.withColumnRenamed("bait", "sheet_bait"), rule).select(
        STUDY_ID,
        "run",
        "bait",
        "sheet_bait",
        when(bait != PLACEHOLDER_BAIT, bait == col("sheet_bait")).alias("agrees"),
    )
