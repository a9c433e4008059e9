"""Read and write interaction scorer output files, with one scored bait-prey pair per line."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_join, btrim, col, lit, when

from baitwise.conventions import FILE_ID
from baitwise.functions.numbers import format_number, to_number
from baitwise.functions.tsv import TAB, quote
from baitwise.sources.headers import map_columns_by_header
from baitwise.sources.text_files import read_lines, write_lines

SCORE_COLUMN = "Score"

# Characters trimmed from score file fields, and the values treated as null.
PADDING_CHARS = " \t"
NULL_TOKENS = ("", "NA")


class ScoreFiles(NamedTuple):
    """The typed rows of the valid files, and the skipped files with their ``missing_columns``."""

    scores: DataFrame
    skipped: DataFrame


def parse_scores(lines: DataFrame, score_column: str = SCORE_COLUMN) -> ScoreFiles:
    """Parse score files. ``score_column`` is configurable because its name varies by scorer."""
    mapped = map_columns_by_header(
        lines,
        {"bait": "Bait", "prey": "Prey", "score": score_column},
        content=lambda field: btrim(field, lit(PADDING_CHARS)),
    )
    pair_columns = (
        when(~col(name).isin(*NULL_TOKENS), col(name)).alias(name)
        for name in ("bait", "prey")
    )
    scores = mapped.rows.filter("missing_columns = ''").select(
        FILE_ID, "line_no", *pair_columns, to_number("score").alias("score")
    )
    return ScoreFiles(scores, mapped.files.filter("missing_columns != ''"))


def read_scores(
    spark: SparkSession,
    path: str,
    score_column: str = SCORE_COLUMN,
    id_type: str = "string",
    skip_bad_files: bool = False,
) -> DataFrame:
    """Read the score files at ``path``. Raise on a missing column unless ``skip_bad_files``."""
    files = parse_scores(read_lines(spark, path, id_type), score_column)
    if not skip_bad_files and (bad_file := files.skipped.first()):
        raise ValueError(
            f"score file {bad_file[FILE_ID]} lacks {bad_file.missing_columns}"
        )
    return files.scores


def write_scores(scores: DataFrame, path: str, by: str = FILE_ID) -> None:
    """Write one score file per value of ``by``, ordered by bait and prey."""
    fields = (quote("bait"), quote("prey"), format_number("score"))
    line = array_join(array(*fields), TAB, null_replacement="")
    body = scores.select(by, lit(2).alias("part"), line.alias("line"))
    header = lit(TAB.join(["Bait", "Prey", SCORE_COLUMN]))
    headers = scores.select(by).distinct().select(by, lit(1), header)
    write_lines(body.union(headers), path, by, ["part", "line"])
