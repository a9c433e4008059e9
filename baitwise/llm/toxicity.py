"""Toxicity scoring with a factorization machine over hashed terms.

Each term has a linear weight and a latent vector, and each pair of terms in a passage adds the dot
product of their vectors. An insult near a group mention can thus score higher than the two do
separately. Terms are words and their stems, which let the model generalize to unseen inflections.
All terms in the training texts are used as features; only regularization decides which are kept.

A text is scored in overlapping windows that cover all of it, and takes the maximum window score.
Surrounding clean text therefore cannot dilute a toxic passage, and distant terms do not interact.
Labels are per document, so training has two stages: a fit on whole texts finds each text's most
toxic window, and a second fit trains on those windows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from baitwise.llm.batches import Columns, add_columns, split_batches, to_valid_utf8
from baitwise.llm.factorization import FactorizationMachine, fit_factorization_machine
from baitwise.llm.sampling import BinarySample, SampleLimits, sigmoid
from baitwise.llm.sparse import SparseMatrix
from baitwise.llm.text import Words, hash_strings, expand_ranges

STEM_LENGTHS = (4, 5, 7)
HASH_BITS = 40
# Measured in words. One occurrence in a window gives half of a term's maximum feature value.
WINDOW, STRIDE = 256, 64
# Regularization strength per unit of weight, relative to the loss of one training text.
PENALTY = 0.1
ROW_BATCH_SIZE = 2048
# Tokenizing needs many times a text's size in memory, and the full sample is also held during the fit.
SAMPLE_BATCH_SIZE = 128


@dataclass(frozen=True)
class ToxicityModel:
    """The sorted hashes of the selected terms and the factorization machine fitted on them."""

    terms: np.ndarray
    machine: FactorizationMachine


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rank: int = 8,
    bound: SampleLimits = SampleLimits(rows=4000, n_bytes=16 << 20),
    label: str = "toxic",
    key: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Train on a sample, limited by ``bound``, of the documents ``labels`` marks 1 (toxic) or 0.

    ``rank`` is the dimension of the latent vectors. Unless both classes are present, the model
    predicts the positive class prior for every document.
    """
    return fit_sample(BinarySample.draw(docs, labels, label, bound, key, text), rank)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that a document is toxic, and ``interaction``.

    Both come from the highest-scoring window, regardless of text length; ties go to the first
    window. ``interaction`` is the contribution of term pairs to the log odds. Null and empty texts
    have no terms and are scored by the model's bias alone. Identical texts get identical scores.
    Duplicate rows are preserved, existing columns with these names are overwritten, and empty
    input gives empty output. Does not shuffle.
    """
    schema = "score double, interaction double"
    return add_columns(
        docs, to_valid_utf8(text), schema, partial(_score_batch, model), ROW_BATCH_SIZE
    )


def fit_sample(sample: BinarySample, rank: int) -> ToxicityModel:
    """Fit a toxicity model to a collected sample."""
    labels = sample.is_positive
    if len(set(labels)) < 2:
        machine = FactorizationMachine(
            sample.prior_logit, np.zeros(0), np.zeros((0, rank))
        )
        return ToxicityModel(np.zeros(0, np.int64), machine)
    terms = _distinct_term_hashes(sample.texts)
    factors = np.zeros((len(terms), rank), np.float32)
    initial_model, factors = _fit_passages(
        sample, terms, _TokenizedBatch.whole_texts, factors
    )
    return _fit_passages(
        sample, terms, lambda batch: batch.worst_windows(initial_model)[0], factors
    )[0]


def _fit_passages(
    sample: BinarySample,
    terms: np.ndarray,
    select_passages: Callable[[_TokenizedBatch], _Passages],
    initial_factors: np.ndarray,
) -> tuple[ToxicityModel, np.ndarray]:
    """Fit on one passage per text; return the pruned model and the factors of all ``terms``."""
    batches = map(_TokenizedBatch, split_batches(sample.texts, SAMPLE_BATCH_SIZE))
    features = _stack_matrices(
        [batch.features(terms, select_passages(batch), np.float32) for batch in batches]
    )
    labels = sample.is_positive
    unpruned = fit_factorization_machine(
        features, labels, sample.weights(labels), initial_factors, PENALTY / len(labels)
    )
    is_active = (unpruned.weights != 0) | unpruned.factors.any(axis=1)
    machine = FactorizationMachine(
        unpruned.bias, unpruned.weights[is_active], unpruned.factors[is_active]
    )
    return ToxicityModel(terms[is_active], machine), unpruned.factors


def _score_batch(model: ToxicityModel, texts: pa.Array) -> Columns:
    _, logits, interactions = _TokenizedBatch(texts).worst_windows(model)
    return sigmoid(logits), interactions


class _Passages(NamedTuple):
    """Ranges of word offsets, with words numbered consecutively across all texts in a batch."""

    starts: np.ndarray
    stops: np.ndarray


class _TokenizedBatch:
    """A batch of texts tokenized into words and hashed terms."""

    def __init__(self, texts: pa.Array):
        self._words, self._hashes = _extract_terms(texts)

    def whole_texts(self) -> _Passages:
        """Return one passage spanning each full text."""
        stops = self._words.per_text.cumsum()
        return _Passages(stops - self._words.per_text, stops)

    def worst_windows(
        self, model: ToxicityModel
    ) -> tuple[_Passages, np.ndarray, np.ndarray]:
        """Return each text's highest-scoring window, its logit and its pairwise interaction."""
        text_starts, text_stops = self.whole_texts()
        n_windows = (
            np.maximum(text_stops - text_starts - WINDOW, 0) + STRIDE - 1
        ) // STRIDE + 1
        text_idx, window_idx = expand_ranges(np.zeros_like(n_windows), n_windows)
        stops = np.minimum(
            text_starts[text_idx] + window_idx * STRIDE + WINDOW, text_stops[text_idx]
        )
        starts = np.maximum(stops - WINDOW, text_starts[text_idx])
        features = self.features(model.terms, _Passages(starts, stops), np.float64)
        logits, interactions = model.machine.evaluate(features)
        max_idx = np.lexsort((-logits, text_idx))[n_windows.cumsum() - n_windows]
        return (
            _Passages(starts[max_idx], stops[max_idx]),
            logits[max_idx],
            interactions[max_idx],
        )

    def features(
        self, terms: np.ndarray, passages: _Passages, dtype: type
    ) -> SparseMatrix:
        """Build a sparse passage-by-term feature matrix with values between 0 and 1."""
        term_idx, flat_idx = np.searchsorted(terms, self._hashes), []
        for word_to_column in np.where(
            np.append(terms, -1)[term_idx] == self._hashes, term_idx, -1
        ):
            columns = word_to_column[self._words.ids]
            known_positions = np.flatnonzero(columns >= 0)
            rows, match_idx = expand_ranges(
                *map(known_positions.searchsorted, passages)
            )
            flat_idx.append(rows * len(terms) + columns[known_positions[match_idx]])
        flat_idx, counts = np.unique(np.concatenate(flat_idx), return_counts=True)
        rows, columns = (
            index.astype(np.int32) for index in np.divmod(flat_idx, len(terms))
        )
        values = _saturate_counts(
            counts, (passages.stops - passages.starts)[rows]
        ).astype(dtype)
        return SparseMatrix(rows, columns, values, (len(passages.starts), len(terms)))


def _extract_terms(texts: pa.Array) -> tuple[Words, list[np.ndarray]]:
    """Split texts into lowercase alphanumeric words, and hash each distinct word and its stems."""
    raw_words = Words.of(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(raw_words.vocabulary), r"[^\pL\pM\pN]+", " "
    )
    offsets = np.cumulative_sum(
        raw_words.per_text, dtype=np.int32, include_initial=True
    )
    words = Words.of(
        pc.binary_join(
            pa.ListArray.from_arrays(offsets, normalized.take(raw_words.ids)), " "
        )
    )
    stems = (
        pc.utf8_slice_codeunits(words.vocabulary, 0, length) for length in STEM_LENGTHS
    )
    hashes = (
        hash_strings(form) >> (64 - HASH_BITS) for form in (words.vocabulary, *stems)
    )
    return words, [
        form_hashes.astype(np.int64) ^ salt for salt, form_hashes in enumerate(hashes)
    ]


def _distinct_term_hashes(texts: pa.Array) -> np.ndarray:
    """Return the sorted, deduplicated hashes of all words and stems in the texts."""
    terms = np.zeros(0, np.int64)
    for batch in split_batches(texts, SAMPLE_BATCH_SIZE):
        terms = np.sort(np.concatenate([terms, *_extract_terms(batch)[1]]))
        terms = terms[np.diff(terms, prepend=-1) > 0]
    return terms


def _stack_matrices(matrices: list[SparseMatrix]) -> SparseMatrix:
    *row_offsets, n_rows = accumulate((m.shape[0] for m in matrices), initial=0)
    triplets = [
        (offset + m.rows, m.columns, m.values)
        for offset, m in zip(row_offsets, matrices)
    ]
    return SparseMatrix(
        *map(np.concatenate, zip(*triplets)), (n_rows, matrices[0].shape[1])
    )


def _saturate_counts(counts: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Apply term-frequency saturation, with length normalization for passages over ``WINDOW``."""
    return counts / (counts + np.sqrt(np.maximum(n_words / WINDOW, 1)))
