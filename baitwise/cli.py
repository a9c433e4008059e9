"""Command-line interface with one subcommand per job. Option names match the jobs' parameters."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from baitwise.analysis.abundance import RELATED_BAIT_WEIGHTS, UNRELATED_BAIT_WEIGHTS
from baitwise.conventions import CHART_INTERSECTIONS, CHART_SETS, SCORE_THRESHOLD
from baitwise.jobs import (
    conversion,
    loading,
    merging,
    overlap,
    publishing,
    refreshing,
    resumable,
    scoring,
)
from baitwise.operators.runs import pattern_rule
from baitwise.plans.catalogue import all_queries
from baitwise.session import build_session, build_local_session
from baitwise.sources.score_files import SCORE_COLUMN
from baitwise.sources.tables import write_table
from baitwise.streaming import monitoring, reports, scores

STREAM_JOBS = {
    "convert-files": reports.ReportConversion,
    "land-report": reports.ReportIngestion,
    "cell-means": reports.CellMeans,
    "daily-intake": monitoring.DailyIntake,
    "acquisition-batches": monitoring.AcquisitionBatches,
    "bait-check": monitoring.BaitCheck,
    "overlap": scores.LiveOverlap,
    "first-hits": scores.FirstHits,
}

PATH_HELP = {
    "source": "a text file, a folder or a glob of them, or a Parquet table of lines",
    "report": "the Parquet table of report rows",
    "revisions": "the Parquet table of runs that were exported again",
    "studies": "the Parquet table of studies",
    "sheet": "the Parquet table of typed baits",
    "scores": "the Parquet table of scores",
    "data_dir": "the folder that holds the Parquet tables",
    "output": "the folder to write into",
}


def run_query(spark: SparkSession, name: str, data_dir: str, output: str) -> None:
    """Run a predefined query and write its output to the ``result`` table."""
    query = all_queries()[name]
    options = (
        {"output": output} if "output" in inspect.signature(query).parameters else {}
    )
    write_table(query(spark, data_dir, **options), f"{output}/result")


def watch(
    spark: SparkSession,
    job: str,
    output: str,
    every: str | None,
    files_per_batch: int | None,
    **paths: str,
) -> None:
    """Run a streaming job on the files that arrive in its input folders."""
    input_paths = [paths.pop(table) for table in STREAM_JOBS[job].inputs]
    static_tables = {name: spark.read.parquet(path) for name, path in paths.items()}
    stream_job = STREAM_JOBS[job](spark, output, **static_tables)
    stream_job.watch(
        *input_paths, every=every, files_per_batch=files_per_batch
    ).awaitTermination()


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0].replace("``", "")


def _parse_limit(text: str) -> int | None:
    return None if text == "all" else int(text)


def _add_command(
    commands, name: str, job: Callable, *paths: str
) -> argparse.ArgumentParser:
    parser = commands.add_parser(
        name, help=_get_doc_summary(job), description=inspect.getdoc(job)
    )
    parser.set_defaults(run=job)
    for path in paths:
        parser.add_argument(path, help=PATH_HELP[path])
    return parser


def _add_conversion_commands(commands) -> None:
    files_parser = _add_command(
        commands, "convert-files", conversion.convert_files, "source", "output"
    )
    files_parser.add_argument(
        "--remove", metavar="TEXT", help="text to cut out of the run names"
    )
    bait_group = files_parser.add_mutually_exclusive_group()
    bait_group.add_argument(
        "--bait", dest="rule", metavar="NAME", help="the bait of all runs"
    )
    bait_group.add_argument(
        "--bait-pattern",
        dest="rule",
        type=pattern_rule,
        metavar="REGEX",
        help="its first group finds the bait in a run name",
    )
    bait_group.add_argument(
        "--sheet", help="a tab-separated file with the columns Run and Bait"
    )
    paths = ("report", "studies", "sheet", "output")
    studies_parser = _add_command(
        commands, "convert-studies", conversion.convert_studies, *paths
    )
    for parser in (files_parser, studies_parser):
        parser.add_argument(
            "--in-parts",
            dest="single_file",
            action="store_false",
            help="let many tasks write a large matrix, as parts that concatenate in name order",
        )
    paths = ("report", "studies", "sheet", "scores", "output")
    _add_command(commands, "publish", publishing.publish_studies, *paths)
    _add_command(
        commands, "export-tables", conversion.export_tables, "report", "output"
    )
    paths = ("report", "revisions", "sheet", "scores", "output")
    _add_command(commands, "refresh", refreshing.refresh_matrices, *paths)
    paths = ("report", "studies", "output")
    resume_parser = _add_command(
        commands, "resume", resumable.convert_resumably, *paths
    )
    resume_parser.add_argument(
        "--waves", dest="n_waves", type=int, default=resumable.N_WAVES
    )
    resume_parser.add_argument("--stop-after", type=int, metavar="WAVES")


def _add_scoring_commands(commands) -> None:
    _add_command(
        commands, "score-matrices", scoring.score_matrices, "source", "output"
    ).add_argument(
        "--unrelated-baits",
        dest="weights",
        action="store_const",
        const=UNRELATED_BAIT_WEIGHTS,
        default=RELATED_BAIT_WEIGHTS,
        help="favour preys specific to one bait, rather than preys enriched over the controls",
    )


def _add_overlap_commands(commands) -> None:
    files_parser = _add_command(
        commands, "overlap-files", overlap.overlap_files, "source", "output"
    )
    files_parser.add_argument("--baits", nargs="+", metavar="BAIT", help="default: all")
    files_parser.add_argument("--score-column", default=SCORE_COLUMN)
    paths = ("scores", "studies", "output")
    studies_parser = _add_command(
        commands, "overlap-studies", overlap.overlap_studies, *paths
    )
    membership_parser = _add_command(
        commands, "store-membership", overlap.store_membership, *paths
    )
    for parser in (files_parser, studies_parser, membership_parser):
        parser.add_argument("--threshold", type=float, default=SCORE_THRESHOLD)
    for parser in (files_parser, studies_parser):
        for name, default in (
            ("sets", CHART_SETS),
            ("intersections", CHART_INTERSECTIONS),
        ):
            parser.add_argument(
                f"--{name}",
                dest=f"n_{name}",
                type=_parse_limit,
                default=default,
                metavar="N|all",
            )


def _add_load_commands(commands) -> None:
    _add_command(commands, "check-reports", loading.check_reports, "source", "output")
    _add_command(
        commands, "check-matrices", loading.check_labelled_matrices, "source", "output"
    )
    _add_command(commands, "load-reports", loading.load_reports, "source", "output")
    _add_command(commands, "load-matrices", loading.load_matrices, "source", "output")
    scores_parser = _add_command(
        commands, "load-scores", loading.load_scores, "source", "output"
    )
    scores_parser.add_argument("--score-column", default=SCORE_COLUMN)
    _add_command(commands, "store-matrices", loading.store_matrices, "report", "output")
    store_parser = _add_command(
        commands, "store-observations", loading.store_observations, "report", "output"
    )
    store_parser.add_argument(
        "--strict", action="store_true", help="fail on rows with unequal lists"
    )
    for merge_parser in (
        _add_command(
            commands, "merge-scores", merging.merge_scores, "scores", "output"
        ),
        _add_command(commands, "merge-sheet", merging.merge_sheet, "sheet", "output"),
        _add_command(
            commands, "merge-runs", merging.merge_runs, "report", "revisions", "output"
        ),
    ):
        merge_parser.add_argument(
            "--load-id", required=True, help="a load is applied only once per id"
        )


def _add_stream_commands(commands) -> None:
    subparsers = _add_command(commands, "watch", watch).add_subparsers(
        dest="job", required=True
    )
    for name, job in STREAM_JOBS.items():
        parser = subparsers.add_parser(
            name, help=_get_doc_summary(job), description=inspect.getdoc(job)
        )
        for table in job.inputs:
            parser.add_argument(table, help="the folder in which these arrive")
        if job is monitoring.DailyIntake:
            parser.add_argument("studies", help=PATH_HELP["studies"])
        parser.add_argument("output", help=PATH_HELP["output"])
        parser.add_argument(
            "--every", metavar="'5 minutes'", help="default: catch up and end"
        )
        parser.add_argument("--files-per-batch", type=int)


def _add_query_commands(commands) -> None:
    queries = all_queries()
    parser = _add_command(commands, "query", run_query)
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name:28}{_get_doc_summary(query)}" for name, query in queries.items()
    )
    parser.add_argument(
        "name", choices=queries, metavar="name", help="one of those listed below"
    )
    for path in ("data_dir", "output"):
        parser.add_argument(path, help=PATH_HELP[path])


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="baitwise", description="Protein pull-downs on Spark."
    )
    parser.add_argument(
        "--cores", type=int, help="run on this machine alone, tuned for that"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    _add_conversion_commands(commands)
    _add_scoring_commands(commands)
    _add_overlap_commands(commands)
    _add_load_commands(commands)
    _add_stream_commands(commands)
    _add_query_commands(commands)
    options = vars(parser.parse_args(argv))
    job = options.pop("run")
    cores = options.pop("cores")
    spark = SparkSession.getActiveSession() or (
        build_local_session(cores) if cores else build_session()
    )
    job(spark, **options)
