"""Queries that run the corpus operators, each taking a Spark session and a data directory.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang), ``labels`` (doc_id,
quality, toxic), ``pages`` (page_id, url, html), ``embeddings`` (vec_id, embedding) and
``benchmark`` (item_id, text). Queries that train a model exclude one fold of the documents and flag
it as ``held_out``, so that accuracy can be evaluated.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from baitwise.llm.chunks import get_tokenizer_path
from baitwise.llm.jaccard_join import SimilarityConfig, jaccard_components
from baitwise.llm.language_id import fit_language_model, identify_languages
from baitwise.llm.lexical_search import search
from baitwise.llm.main_text import extract_main_text
from baitwise.llm.packing import split_into_pieces, pack_pieces
from baitwise.llm.quality_classifier import fit_quality, score_quality
from baitwise.llm.quality_rules import apply_rules, fit_references
from baitwise.llm.token_codec import round_trip
from baitwise.llm.token_counts import count_tokens
from baitwise.llm.top_k import quantize, top_k
from baitwise.llm.toxicity import fit_toxicity, score_toxicity
from baitwise.llm.url_filter import index_rules, apply_url_rules

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
SEPARATOR_ID = 0
MIN_QUALITY = 0.5
MIN_TOXICITY = 0.7
# URL filter rules for the crawl, as (host, path, verdict).
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def held_out(n_folds: int = 3, fold: int = 1) -> Column:
    """Return a boolean column for whether ``doc_id`` hashes to ``fold``. Null IDs give false."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels of documents outside the held-out fold."""
    return read(spark, data_dir, "labels").filter(~held_out())


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    docs = read(spark, data_dir, "documents")
    verdicts_df = apply_rules(
        docs.select("doc_id", "text", "lang"), fit_references(docs)
    )
    return verdicts_df.drop("text", "lang")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 4-word shingles and Jaccard similarity >= 0.85."""
    return jaccard_components(
        read(spark, data_dir, "documents"), SimilarityConfig(4, 0.85)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is labelled high quality."""
    docs = read(spark, data_dir, "documents")
    model = fit_quality(docs, training_labels(spark, data_dir))
    return _to_predictions(score_quality(docs, model), MIN_QUALITY)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's nearest language and flag matches too distant to be reliable."""
    docs = read(spark, data_dir, "documents")
    is_held_out = held_out(n_folds=4, fold=2)
    return identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out,
        col("nearest_language").alias("lang_pred"),
        "score",
        "rejected",
    )


def document_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into pieces that fit the context length and checksum their token IDs."""
    pieces_df = split_into_pieces(
        docs, get_tokenizer_path(BYTE_TOKENIZER), SEPARATOR_ID, CONTEXT_TOKENS
    )
    return pieces_df.withColumn("ids_crc32", crc32("ids"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2048-token sequences and return each piece's position."""
    return pack_pieces(
        document_pieces(read(spark, data_dir, "documents")).drop("ids"), CONTEXT_TOKENS
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for every 50th embedding."""
    vectors_df = read(spark, data_dir, "embeddings").withColumn(
        "vector", quantize("embedding")
    )
    return top_k(vectors_df.filter("vec_id % 50 = 0"), vectors_df, k=5)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(read(spark, data_dir, "pages")).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    counts_df = count_tokens(
        read(spark, data_dir, "documents"), get_tokenizer_path(WORD_TOKENIZER)
    )
    over_limit = col("n_tokens") > CONTEXT_TOKENS
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    return round_trip(
        read(spark, data_dir, "documents"), get_tokenizer_path(WORD_TOKENIZER)
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is labelled toxic."""
    docs = read(spark, data_dir, "documents")
    model = fit_toxicity(docs, training_labels(spark, data_dir))
    return _to_predictions(score_toxicity(docs, model), MIN_TOXICITY)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the top 50 documents by BM25 score for each benchmark item."""
    return search(
        read(spark, data_dir, "benchmark"), read(spark, data_dir, "documents"), k=50
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether ``URL_RULES`` allows each page's URL, along with the matching rule."""
    rules_df = spark.createDataFrame(
        pa.table(list(zip(*URL_RULES)), ["host", "path", "verdict"])
    )
    urls_df = read(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(urls_df, index_rules(rules_df)).drop("url")


def _to_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored_df.select("doc_id", held_out(), "score", predicted.alias("predicted"))
