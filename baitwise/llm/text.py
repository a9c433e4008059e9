"""Utilities for representing batches of texts as flat arrays of words or characters."""

from __future__ import annotations

import sys
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

SENTENCE_MARKS = ".,;:!?'\"()-¿¡«»‘’“”„–—…。、，！？"


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, flattened in order.

    For each word, ``ids`` holds its index in ``vocabulary`` and ``rows`` the index of its text.
    ``per_text`` holds the word count of each text.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    rows: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts into words on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(texts)
        is_word = pc.not_equal(word_lists.values, "")
        encoded = word_lists.values.filter(is_word).dictionary_encode()
        rows = pc.list_parent_indices(word_lists).filter(is_word).to_numpy()
        word_counts = np.bincount(rows, minlength=len(texts))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), rows, word_counts)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    as_bytes = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, as_bytes), np.uint64, len(strings))


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the length of each text."""
    utf32_bytes = "".join(texts.to_pylist()).encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), pc.utf8_length(texts).to_numpy()


def character_table(func: Callable[[str], int], dtype: type) -> np.ndarray:
    """Build a lookup table of ``func`` applied to every character, indexed by code point."""
    return np.fromiter(map(func, map(chr, range(sys.maxunicode + 1))), dtype)


def count_matrix(
    rows: np.ndarray, bins: np.ndarray, n_rows: int, n_bins: int
) -> np.ndarray:
    """Count the occurrences of each (row, bin) pair as an ``n_rows`` by ``n_bins`` matrix."""
    return np.bincount(rows * n_bins + bins, minlength=n_rows * n_bins).reshape(
        n_rows, n_bins
    )


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the ranges ``[start, stop)`` and return each element's range index and value."""
    lengths = stops - starts
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return range_ids, np.arange(len(range_ids)) + np.repeat(
        stops - lengths.cumsum(), lengths
    )
