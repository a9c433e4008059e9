"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's full output and is written to Parquet before the next starts.
Filter stages return the retained rows unchanged and preserve all columns, regardless of their
names. Every stage returns an empty table for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from baitwise.distributed.checkpoints import stage
from baitwise.llm.jaccard_join import drop_near_duplicates
from baitwise.llm.packing import pack_pieces
from baitwise.llm.quality_classifier import fit_quality, score_quality
from baitwise.llm.quality_rules import apply_rules, fit_references
from baitwise.llm.queries import (
    CONTEXT_TOKENS,
    MIN_QUALITY,
    document_pieces,
    read,
    training_labels,
)


def keep_classified_good(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop low-quality documents using a compression classifier fitted on the labels in ``sf_dir``.

    Null and empty texts are kept if most labels are positive, and all rows are kept if there are no
    labels. Long texts are scored without truncation, and the threshold is inclusive. Duplicate rows
    are kept or dropped together.
    """
    model = fit_quality(docs, training_labels(spark, sf_dir))
    return (
        score_quality(_pack_row_as_struct(docs), model)
        .filter(col("score") >= MIN_QUALITY)
        .select("row.*")
    )


def keep_rule_abiding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or unlike every language in the corpus.

    Null and empty texts are dropped. A null language is not penalized. Long texts are evaluated
    without truncation, and thresholds are inclusive. Duplicate rows are kept or dropped together.
    """
    return (
        apply_rules(_pack_row_as_struct(docs, "lang"), fit_references(docs))
        .filter("kept")
        .select("row.*")
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates (Jaccard similarity >= 0.8 on five-word shingles).

    The smallest ID in each group is kept, with ties broken by text digest. Duplicate rows are
    reduced to one. Long texts are compared without truncation. Null and empty texts never count as
    near-duplicates, so they are kept.
    """
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and pack its chunks into sequences of at most 2048 tokens.

    Null and empty texts yield only the separator token, and long texts are split into multiple
    chunks. Equal-length chunks are placed in a deterministic order. Rows with null or duplicate IDs
    are packed like any other.
    """
    return pack_pieces(document_pieces(docs), CONTEXT_TOKENS)


STAGES = [
    ("quality_classifier", keep_classified_good),
    ("quality_rules", keep_rule_abiding),
    ("jaccard_join", keep_one_of_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return chunks with sequence positions.

    Use ``baitwise.llm.packing.assemble_sequences`` to combine them into one row per sequence.
    """
    docs = read(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


def _pack_row_as_struct(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select an operator's input columns, nesting the full row to avoid column name collisions."""
    return docs.select("text", *extra_cols, struct("*").alias("row"))
