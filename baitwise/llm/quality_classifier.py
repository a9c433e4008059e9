"""Compression-based document quality classifier.

Zstandard dictionaries are trained separately on text labelled good and bad. A dictionary helps only
at the start of a frame, so texts are compressed in short windows to let every part of a long
document contribute. Platt scaling turns the per-byte compressed size difference into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from baitwise.llm.batches import Columns, add_columns, to_valid_utf8
from baitwise.llm.sampling import BinarySample, SampleLimits, sigmoid

COMPRESSION_LEVEL = 1
WINDOW_BYTES = 1024
DICTIONARY_BYTES = 32 << 10
# Short texts carry little signal and are down-weighted. A text of this size has weight 0.5.
HALF_WEIGHT_BYTES = 128
# Low-quality text is heterogeneous, so each label gets one dictionary per compressibility stratum.
N_STRATA = 4
MIN_STRATUM_WINDOWS = 8
CALIBRATION_STRIDE = 3
CALIBRATION_STEPS = 2000


@dataclass(frozen=True)
class CompressionModel:
    """Per-label dictionaries and the coefficients that map a size difference to a log-odds shift."""

    prior_logit: float
    bad: tuple[bytes, ...] = ()
    good: tuple[bytes, ...] = ()
    slope: float = 0.0
    intercept: float = 0.0

    def differences(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return, per text, the bytes per input byte that the good dictionaries save over the bad.

        Each window uses its smallest compressed size among a label's dictionaries. The result is
        normalized by input size because repetitive text compresses to almost nothing, so a one-byte
        difference would look decisive relative to the compressed size.
        """
        sizes = np.zeros((2, len(texts)))
        for label_sizes, dictionaries in zip(sizes, (self.bad, self.good)):
            compressors = [
                _make_compressor(dictionary).compress for dictionary in dictionaries
            ]
            for index, text in enumerate(texts if compressors else ()):
                label_sizes[index] = sum(
                    min(len(fn(w)) for fn in compressors) for w in _split_windows(text)
                )
        return (sizes[0] - sizes[1]) / np.maximum(list(map(len, texts)), 1)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    bound: SampleLimits = SampleLimits(rows=2000, n_bytes=8 << 20),
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
) -> CompressionModel:
    """Fit a model on a sample, limited by ``bound``, of the documents labelled 1 (good) or 0 (bad).

    Two thirds of the sample train the dictionaries, and the rest is held out for calibration. If
    either label has no text, the model predicts the prior probability of label 1 for every document.
    """
    return fit_sample(BinarySample.draw(docs, labels, label, bound, key, text))


def score_quality(
    docs: DataFrame, model: CompressionModel, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that a document is good, and its ``size_difference``.

    Null and empty texts get a difference of 0 and the prior probability as their score. Identical
    texts get identical scores. Duplicate rows are preserved, existing columns with these names are
    replaced, and empty input returns no rows. Does not shuffle.
    """
    schema = "score double, size_difference double"
    return add_columns(docs, to_valid_utf8(text), schema, partial(_score_batch, model))


def fit_sample(sample: BinarySample) -> CompressionModel:
    """Fit a model on a sample that has been collected to the driver."""
    texts = sample.texts.cast(pa.binary()).to_pylist()
    is_good = sample.is_positive
    rank_in_class = np.where(is_good, np.cumsum(is_good), np.cumsum(~is_good))
    is_calibration = rank_in_class % CALIBRATION_STRIDE == 0
    cleaned_texts = _remove_shared_lines(texts)
    train_sets = [
        list(compress(cleaned_texts, ~is_calibration & (is_good == label)))
        for label in (0, 1)
    ]
    min_class_bytes = min(sum(map(len, subset)) for subset in train_sets)
    if not min_class_bytes:
        return CompressionModel(sample.prior_logit)
    # Use the same dictionary size for both labels to avoid bias toward the one with more text.
    dict_size = min(
        max(min_class_bytes // N_STRATA // 2, WINDOW_BYTES), DICTIONARY_BYTES
    )
    model = CompressionModel(
        sample.prior_logit,
        *(_train_dictionaries(subset, dict_size) for subset in train_sets),
    )

    if len(set(is_good[is_calibration])) < 2:
        is_calibration[:] = True
    calibration_texts = list(compress(texts, is_calibration))
    features = _calibration_features(
        calibration_texts, model.differences(calibration_texts)
    )
    slope, intercept = _fit_platt_scaling(features, is_good[is_calibration], sample)
    return replace(model, slope=slope, intercept=intercept)


def _score_batch(model: CompressionModel, texts: pa.Array) -> Columns:
    text_bytes = texts.cast(pa.binary()).to_pylist()
    differences = model.differences(text_bytes)
    logit_shift = _calibration_features(text_bytes, differences) @ (
        model.slope,
        model.intercept,
    )
    return sigmoid(model.prior_logit + logit_shift), differences


def _calibration_features(texts: list[bytes], differences: np.ndarray) -> np.ndarray:
    """Build the design matrix: the size difference and a constant, both weighted by text length."""
    weight = np.array([len(text) / (len(text) + HALF_WEIGHT_BYTES) for text in texts])
    return np.column_stack([weight * differences, weight])


def _split_windows(text: bytes) -> list[bytes]:
    """Split the whole text into evenly sized windows of roughly ``WINDOW_BYTES``."""
    size = len(text) // max(round(len(text) / WINDOW_BYTES), 1) + 1
    return [text[start : start + size] for start in range(0, len(text), size)]


def _remove_shared_lines(texts: list[bytes]) -> list[bytes]:
    """Remove lines that occur in more than one text.

    Boilerplate in either label's dictionary would otherwise dominate the scores of short texts.
    """
    lines_per_text = [text.split(b"\n") for text in texts]
    doc_freqs = Counter(line for lines in lines_per_text for line in set(lines))
    return [
        b"\n".join(line for line in lines if doc_freqs[line] == 1)
        for lines in lines_per_text
    ]


def _train_dictionaries(texts: list[bytes], dict_size: int) -> tuple[bytes, ...]:
    windows = [window for text in texts for window in _split_windows(text)]
    compressor = zstandard.ZstdCompressor(level=COMPRESSION_LEVEL)
    order = np.argsort(
        [len(compressor.compress(w)) / len(w) for w in windows], kind="stable"
    )
    n_strata = min(max(len(windows) // MIN_STRATUM_WINDOWS, 1), N_STRATA)
    strata = (
        [windows[i] for i in sorted(indices)]
        for indices in np.array_split(order, n_strata)
    )
    return tuple(_train_dictionary(stratum, dict_size) for stratum in strata if stratum)


def _train_dictionary(windows: list[bytes], dict_size: int) -> bytes:
    try:
        trained = zstandard.train_dictionary(
            dict_size, windows, k=200, d=6, level=COMPRESSION_LEVEL
        )
    except zstandard.ZstdError:
        # Fall back to a raw-content dictionary when there is too little text to train on.
        return b"\n".join([b"", *windows])[:dict_size]
    return trained.as_bytes()


def _make_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Create a compressor with minimal frame headers, whose overhead would dilute the difference."""
    parameters = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL,
        source_size=WINDOW_BYTES,
        dict_size=DICTIONARY_BYTES,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
        write_dict_id=False,
    )
    dict_data = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(dict_data=dict_data, compression_params=parameters)


def _fit_platt_scaling(
    features: np.ndarray, is_good: np.ndarray, sample: BinarySample
) -> list[float]:
    """Fit the logistic slope and intercept, using Platt's smoothed targets to keep them finite.

    Each step minimizes a quadratic upper bound on the loss, so the fit cannot overshoot.
    """
    n_good, n_bad = is_good.sum(), (~is_good).sum()
    targets = np.where(is_good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    weighted = features.T * sample.weights(is_good)
    update_matrix = np.linalg.pinv(weighted @ features / 4) @ weighted
    coefficients = np.zeros(2)
    for _ in range(CALIBRATION_STEPS):
        coefficients += update_matrix @ (
            targets - sigmoid(sample.prior_logit + features @ coefficients)
        )
    return coefficients.tolist()
