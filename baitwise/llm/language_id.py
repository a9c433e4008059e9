"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as a unit TF-IDF vector of hashed character n-grams. A language does not
form a single cluster (prose, lists and fragments differ), so spherical k-means fits several
centroids for it. A text is rejected if it is much farther from its nearest centroid than that
language's training texts of the same length.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from baitwise.llm.batches import (
    Columns,
    add_columns,
    split_batches,
    sum_counters,
    to_valid_utf8,
)
from baitwise.llm.sampling import SampleLimits, sample_texts
from baitwise.llm.text import character_table

UNDETERMINED = "und"
MAX_NGRAM_ORDER = 3
FEATURE_BITS = 13
N_FEATURES = 1 << FEATURE_BITS
VECTORS_PER_BATCH = 128
N_CLUSTER_ITERATIONS = 20
# Fibonacci hashing multiplier: the odd integer nearest to 2 ** 32 divided by the golden ratio.
HASH_MULTIPLIER = np.uint32(0x9E3779B9)
WORD_SEPARATOR = ord(" ")
LETTER_FLAG = 1 << 24
# Each language's baseline cosine similarity is calibrated on training excerpts of these lengths.
EXCERPT_LENGTHS = (8, 32, 128, 512, 2048)
LOW_QUANTILE = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights and each centroid's language, unit vector and low-quantile cosines by length."""

    idf: np.ndarray
    languages: np.ndarray
    centroids: np.ndarray
    low_cosines: np.ndarray


def fit_language_model(
    docs: DataFrame,
    n_centroids: int = 6,
    sample_limits: SampleLimits = SampleLimits(rows=1000, n_bytes=8 << 20),
    language: str = "lang",
    text: str = "text",
) -> LanguageModel:
    """Fit a language identification model on the rows whose ``language`` is not null.

    Document frequencies use all labelled rows. Each language is clustered in its own task, on a
    sample of distinct texts capped by ``sample_limits``. Texts without letters are ignored.
    """
    labelled = docs.select(to_valid_utf8(text), col(language).cast("string")).toDF(
        "text", "language"
    )
    labelled = labelled.filter("language IS NOT NULL")
    counts = sum_counters(
        labelled,
        col("text"),
        N_FEATURES + 1,
        _count_document_frequencies,
        VECTORS_PER_BATCH,
    )
    idf = (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)

    def fit_group(sample: pa.Table) -> pa.Table:
        texts = sample.sort_by("draw")["text"].combine_chunks()
        centroids, low_cosines = _fit_language(texts, idf, n_centroids)
        vector_type = pa.list_(pa.float32())
        return pa.table(
            {
                "language": sample["label"][: len(centroids)],
                "index": np.arange(len(centroids)),
                "centroid": pa.array(list(centroids), vector_type),
                "low_cosines": pa.array([low_cosines] * len(centroids), vector_type),
            }
        )

    schema = (
        "language string, index long, centroid array<float>, low_cosines array<float>"
    )
    sample = sample_texts(labelled, "language", sample_limits)
    fitted = sample.groupBy("label").applyInArrow(fit_group, schema).toArrow()
    fitted = fitted.sort_by([("language", "ascending"), ("index", "ascending")])
    return LanguageModel(
        idf,
        fitted["language"].to_numpy(),
        pc.list_flatten(fitted["centroid"]).to_numpy().reshape(-1, N_FEATURES),
        pc.list_flatten(fitted["low_cosines"])
        .to_numpy()
        .reshape(-1, len(EXCERPT_LENGTHS)),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, strictness: float = 0.8, text: str = "text"
) -> DataFrame:
    """Add ``nearest_language``, its cosine similarity ``score``, ``rejected`` and ``language``.

    A text is rejected if its score is below ``strictness`` times the language's low-quantile cosine
    for that text length. ``language`` is ``und`` for rejected texts and the nearest language
    otherwise. Ties are broken by language name. Texts that are null or have no letters, and all
    texts if the model is empty, get ``und`` in both columns and a score of 0. Duplicate rows are
    kept, existing columns with these names are replaced, and empty input returns no rows. No
    shuffle is required.
    """
    schema = "nearest_language string, score double, rejected boolean, language string"
    identifier = _LanguageIdentifier(model, strictness)
    return add_columns(docs, to_valid_utf8(text), schema, identifier, VECTORS_PER_BATCH)


@dataclass(frozen=True)
class _LanguageIdentifier:
    model: LanguageModel
    strictness: float

    def __call__(self, texts: pa.Array) -> Columns:
        model = self.model
        nearest = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        rejected = np.ones(len(texts), bool)
        counts = _count_ngrams(texts)
        has_ngrams = counts.any(axis=1)
        if len(model.languages):
            cosines = (_to_tfidf_vectors(counts, model.idf) @ model.centroids.T)[
                has_ngrams
            ]
            centroid_ids = cosines.argmax(axis=1)
            log_lengths = np.log(counts.sum(axis=1)[has_ngrams] / MAX_NGRAM_ORDER)
            low_cosines = [
                np.interp(
                    log_length, np.log(EXCERPT_LENGTHS), model.low_cosines[centroid_id]
                )
                for log_length, centroid_id in zip(log_lengths, centroid_ids)
            ]
            nearest[has_ngrams], scores[has_ngrams] = model.languages[
                centroid_ids
            ], cosines.max(axis=1).clip(0, 1)
            rejected[has_ngrams] = scores[has_ngrams] < self.strictness * np.array(
                low_cosines
            )
        return nearest, scores, rejected, np.where(rejected, UNDETERMINED, nearest)


def _fit_language(
    texts: pa.Array, idf: np.ndarray, n_centroids: int
) -> tuple[np.ndarray, list[float]]:
    def vectorize(samples: pa.Array) -> np.ndarray:
        batches = [
            _to_tfidf_vectors(_count_ngrams(chunk), idf)
            for chunk in split_batches(samples, VECTORS_PER_BATCH)
        ]
        return np.concatenate([batch[batch.any(axis=1)] for batch in batches])

    vectors = vectorize(texts)
    if not len(vectors):
        return vectors, []
    # The sample is sorted by hash, so its first vectors serve as random initial centroids.
    centroids = vectors[:n_centroids]
    for _ in range(N_CLUSTER_ITERATIONS):
        cluster_ids = (vectors @ centroids.T).argmax(axis=1)
        centroids = _l2_normalize(
            (np.unique(cluster_ids)[:, None] == cluster_ids) @ vectors
        )
    low_cosines = []
    for length in EXCERPT_LENGTHS:
        excerpts = [
            text[max(len(text) - length, 0) // 2 :][:length]
            for text in texts.to_pylist()
        ]
        cosines = (vectorize(pa.array(excerpts)) @ centroids.T).max(axis=1)
        low_cosines.append(
            float(np.quantile(cosines, LOW_QUANTILE)) if len(cosines) else 0.0
        )
    return centroids, low_cosines


def _count_document_frequencies(texts: pa.Array) -> np.ndarray:
    """Return each feature's document frequency, then the number of texts with any feature."""
    has_feature = _count_ngrams(texts) > 0
    return np.append(has_feature.sum(axis=0), has_feature.any(axis=1).sum())


def _count_ngrams(texts: pa.Array) -> np.ndarray:
    """Count hashed lowercase character n-grams, collapsing non-word runs to a single separator."""
    counts = np.zeros((len(texts), N_FEATURES), np.float32)
    for row, text in zip(counts, texts.to_pylist()):
        code_points = _get_fold_table()[
            np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
        ]
        if code_points.max() < LETTER_FLAG:
            continue
        in_word = code_points != WORD_SEPARATOR
        code_points = code_points[np.append(True, in_word[1:] | in_word[:-1])]
        ngram_hashes = [code_points * HASH_MULTIPLIER]
        for order in range(1, MAX_NGRAM_ORDER):
            ngram_hashes.append(
                (ngram_hashes[-1][:-1] ^ code_points[order:]) * HASH_MULTIPLIER
            )
        row[:] = np.bincount(
            np.concatenate(ngram_hashes) >> (32 - FEATURE_BITS), minlength=N_FEATURES
        )
    return counts


def _to_tfidf_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return _l2_normalize(np.sqrt(counts) * idf)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.vecdot(vectors, vectors))
    return vectors / np.where(norms > 0, norms, 1)[:, None]


def _fold_character(character: str) -> int:
    category = unicodedata.category(character)[0]
    if category == "L":
        return LETTER_FLAG | ord(character.lower()[0])
    return ord(character) if category == "M" else WORD_SEPARATOR


@cache
def _get_fold_table() -> np.ndarray:
    return character_table(_fold_character, np.uint32)
