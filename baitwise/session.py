"""Spark session builders and tuning helpers. The jobs also work with any other session."""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
BALANCED_SCAN_CONFIG = {
    "spark.sql.files.openCostInBytes": 16 << 10,
    "spark.sql.files.maxPartitionBytes": 4 << 20,
}

DEFAULT_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative jobs write one checkpoint per step; let Spark clean up unreferenced ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Cache generated code across steps and micro-batches to avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "baitwise",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session; ``settings`` override ``DEFAULT_SPARK_CONFIG``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONFIG, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def build_local_session(
    cores: int, memory: str = "4g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session tuned for many short jobs on small files."""
    java_options = "-XX:+UseParallelGC -Xmn1g -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
    if sys.platform == "linux":
        java_options += " -XX:+UseTransparentHugePages"
    local_config = {
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": java_options,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session(
        master=f"local[{cores}]", settings={**local_config, **(settings or {})}
    )


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package to the workers' ``PYTHONPATH`` in local mode, so it need not be installed.

    On a cluster, ship the package with the application instead, e.g. with ``--py-files``.
    """
    environment = spark.sparkContext.environment
    project_root = str(Path(__file__).resolve().parents[1])
    python_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if is_single_machine(spark) and project_root not in python_paths:
        environment["PYTHONPATH"] = os.pathsep.join([project_root, *python_paths])


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for a stage whose cost AQE cannot estimate from its input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if is_single_machine(spark):
        return min(shuffle_partitions, 2 * spark.sparkContext.defaultParallelism)
    return shuffle_partitions


@contextmanager
def listing_in_bulk(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit file listing parallelism to one task per core.

    By default Spark launches one task per directory, up to 10,000, and the task overhead exceeds
    the cost of the listing itself.
    """
    original_value = spark.conf.get(LISTING_PARALLELISM_KEY)
    spark.conf.set(
        LISTING_PARALLELISM_KEY,
        min(int(original_value), spark.sparkContext.defaultParallelism),
    )
    try:
        yield
    finally:
        spark.conf.set(LISTING_PARALLELISM_KEY, original_value)


@contextmanager
def reading_evenly(spark: SparkSession) -> Iterator[None]:
    """Use input partitions of a few megabytes, regardless of file count, for scans run in the block.

    By default Spark launches one task per 32 tiny files, or per 128 MB of a large file.
    """
    original_config = {key: spark.conf.get(key) for key in BALANCED_SCAN_CONFIG}
    for key, max_bytes in BALANCED_SCAN_CONFIG.items():
        spark.conf.set(key, min(_n_bytes(original_config[key]), max_bytes))
    try:
        yield
    finally:
        for key, value in original_config.items():
            spark.conf.set(key, value)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if turned off."""
    return _n_bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))


def _n_bytes(size_string: str) -> int:
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", size_string.strip().lower()
    ).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
