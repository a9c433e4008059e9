"""Small test corpora. All texts here and in the tests that use them are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from baitwise.llm.definitions import definition
from tests.building import make_df

DOCS_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "twice the same",
    "twice the same",
    "no break wide\x1cnext\x85line \x00 zero",
    "Ünï é ΟΔΟΣ İstanbul 中文 😀 It's 1234 <|endoftext|>  end </w>",
    "x" * 30_000,
    "a long text, indeed.\n" * 20_000,
]
SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at en es".split(),
    "bb": "sch ung lich keit ver ge ach pf tz ä ö ü".split(),
    "cc": "ción que os as mente ado ll rr ñ ue ie ja".split(),
}


def prose(rng: random.Random, n_words: int, language: str = "aa") -> str:
    """Generate text in a synthetic language whose most frequent words are single syllables."""
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.choice([1, 1, 2, 3, 4])))
        + rng.choices(["", ",", "."], [16, 1, 1])[0]
        for _ in range(n_words)
    )
    return " ".join(words).capitalize()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_docs_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, enumerate(texts), DOCS_SCHEMA)


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns with the given names, operator-internal names and a name that needs escaping."""
    extra_columns = dict.fromkeys(
        [*names, "row", "key", "size", "label", "class", "odd.name`"]
    )
    return docs.select("*", *(lit("extra").alias(name) for name in extra_columns))


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_reference_query(data_dir: str, name: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "pages", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(definition(name)).fetchall()
