"""Convert texts to sets of hashed word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from baitwise.llm.text import Words, hash_strings

# Fibonacci hashing constant: the odd integer nearest to 2 ** 64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    ASCII letters are lowercased, and words are split on ASCII whitespace. A text with fewer than
    ``width`` words yields one shingle, and a text with no words yields none.
    """
    words = Words.of(pc.ascii_lower(texts))
    n_words = len(words.ids)
    word_hashes = np.concatenate(
        [hash_strings(words.vocabulary)[words.ids], np.zeros(width, np.uint64)]
    )
    ends = np.cumsum(words.per_text)
    words_remaining = ends[words.rows] - np.arange(n_words)
    shingles = np.zeros(n_words, np.uint64)
    for offset in range(width):
        shingles += word_hashes[offset : offset + n_words] * (words_remaining > offset)
        shingles *= HASH_MULTIPLIER
        shingles ^= shingles >> np.uint64(32)

    sets = []
    for start, length in zip((ends - words.per_text).tolist(), words.per_text.tolist()):
        hashes = np.sort(
            shingles[start : start + max(length - width + 1, min(length, 1))].view(
                np.int64
            )
        )
        sets.append(np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]]))
    return sets
