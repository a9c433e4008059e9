"""A byte-level BPE vocabulary and its exact merge procedure (Sennrich et al., ACL 2016).

Words are processed in bulk as a *sequence*: a flat array of token IDs with a ``WORD_SEPARATOR``
after each word.
"""

from __future__ import annotations

import json
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from baitwise.llm.chunks import load_tokenizer
from baitwise.llm.pre_tokens import (
    CHAR_TO_BYTE,
    SPECIAL_TOKEN_MARKER,
    PreTokenizer,
    spelled_bytes,
)

WORD_SEPARATOR = -1
# Marks a position whose symbol was merged into the preceding token.
TOMBSTONE = -2
# A vectorized pass applies one merge per word, which is quadratic, so longer words use a heap.
LONG_WORD_THRESHOLD = 64
UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


class Vocabulary:
    """BPE tokens and merge rules loaded from a ``tokenizers`` JSON file.

    ``merges`` holds the left, right and merged token ID for each rank. ``words`` holds the
    vocabulary entries that can form a whole word, and ``pre_tokens`` splits texts into words.
    """

    def __init__(self, path: str):
        tokenizer = load_tokenizer(path)
        model = json.loads(tokenizer.to_str())["model"]
        added_tokens = tokenizer.get_added_tokens_decoder()
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        byte_chars = sorted(CHAR_TO_BYTE, key=CHAR_TO_BYTE.get)
        symbols = [char + end for end in ("", suffix) for char in byte_chars]
        if (
            model["type"] != "BPE"
            or any(model.get(option) for option in UNSUPPORTED_OPTIONS)
            or not all(symbol in vocab for symbol in symbols)
            or any(
                t.lstrip or t.single_word or t.normalized for t in added_tokens.values()
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

        self.pre_tokens = PreTokenizer(tokenizer)
        self.size = max(tokenizer.get_vocab().values()) + 1
        self.merges = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]], np.int64
        )
        stems = (
            token.removesuffix(suffix) for token in vocab if token.endswith(suffix)
        )
        self.words = pa.array(
            [spelled_bytes(stem) for stem in stems if stem], pa.binary()
        )
        self._pairs = pd.Index(self.merges[:, 0] << 32 | self.merges[:, 1])
        self._inner, self._final = np.reshape(
            [vocab[symbol] for symbol in symbols], (2, -1)
        )
        special_tokens = [
            SPECIAL_TOKEN_MARKER + token.content.encode()
            for token in added_tokens.values()
        ]
        self._specials = pa.array(special_tokens, pa.binary())
        self._special_ids = np.array([*added_tokens], int)

    def spell(self, words: pa.Array) -> np.ndarray:
        """Encode words as a sequence of base symbols: one per byte, or one per special token."""
        special_matches = pc.index_in(words, self._specials)
        words = pc.if_else(special_matches.is_valid(), SPECIAL_TOKEN_MARKER, words)
        byte_values = np.frombuffer(
            b"".join(words.to_numpy(zero_copy_only=False)), np.uint8
        )
        ends = np.cumsum(pc.binary_length(words).to_numpy())
        symbols = self._inner[byte_values]
        symbols[ends - 1] = self._final[byte_values[ends - 1]]
        special_idx = special_matches.fill_null(-1).to_numpy()
        symbols[ends[special_idx >= 0] - 1] = self._special_ids[
            special_idx[special_idx >= 0]
        ]
        return np.insert(symbols, ends, WORD_SEPARATOR)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or ``len(merges)`` if it has no merge rule."""
        indices = self._pairs.get_indexer(left << 32 | right)
        return np.where(indices < 0, len(self.merges), indices)

    def merge(self, sequence: np.ndarray) -> np.ndarray:
        """Return the sequence with all merges applied and ``TOMBSTONE`` at vacated positions.

        Within each word, the lowest-ranked merge is applied first, with ties broken left to right.
        """
        merged = sequence.copy()
        starts, ends = get_word_bounds(sequence)
        for word_idx in np.flatnonzero(ends - starts > LONG_WORD_THRESHOLD):
            word_slice = slice(starts[word_idx], ends[word_idx] - 1)
            merged[word_slice] = self._merge_long(sequence[word_slice].tolist())

        original_pos = np.flatnonzero(
            np.repeat(ends - starts <= LONG_WORD_THRESHOLD, ends - starts)
        )
        sequence = sequence[original_pos]
        ranks = self.ranks(sequence, np.roll(sequence, -1))
        while len(sequence):
            starts, ends = get_word_bounds(sequence)
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(sequence)), starts
            )
            has_merge = best_merges >> 32 < len(self.merges)
            rank, pos = np.divmod(best_merges[has_merge], 1 << 32)
            sequence[pos] = merged[original_pos[pos]] = self.merges[rank, 2]
            merged[original_pos[pos + 1]] = TOMBSTONE
            ranks[pos - 1] = self.ranks(sequence[pos - 1], sequence[pos])
            ranks[pos] = self.ranks(sequence[pos], sequence[pos + 2])
            is_active = np.repeat(has_merge, ends - starts)
            is_active[pos + 1] = False
            active_idx = np.flatnonzero(is_active)
            sequence = sequence[active_idx]
            ranks = ranks[active_idx]
            original_pos = original_pos[active_idx]
        return merged

    @cached_property
    def _merge_of_pair(self) -> dict[tuple[int, int], tuple[int, int]]:
        return {
            (a, b): (rank, token)
            for rank, (a, b, token) in enumerate(self.merges.tolist())
        }

    def _merge_long(self, word: list[int]) -> list[int]:
        """Apply all merges to one word in O(n log n), using a heap and a doubly linked list."""
        get_merge = self._merge_of_pair.get
        symbols = [WORD_SEPARATOR, *word, WORD_SEPARATOR]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))
        merges = map(get_merge, zip(symbols, symbols[1:]))
        heap = [(merge, pos) for pos, merge in enumerate(merges) if merge]
        heapify(heap)
        while heap:
            merge, pos = heappop(heap)
            right = next_pos[pos]
            if get_merge((symbols[pos], symbols[right])) != merge:
                continue
            symbols[pos], symbols[right] = merge[1], TOMBSTONE
            next_pos[pos] = next_pos[right]
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos):
                if new_merge := get_merge((symbols[left], symbols[next_pos[left]])):
                    heappush(heap, (new_merge, left))
        return symbols[1:-1]


def get_word_bounds(sequence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word in a sequence, including its separator."""
    bounds = np.append(0, np.flatnonzero(sequence == WORD_SEPARATOR) + 1)
    return bounds[:-1], bounds[1:]


def to_token_lists(sequence: np.ndarray) -> pa.ListArray:
    """Split a sequence into one list of token IDs per word."""
    is_token = sequence >= 0
    offsets = np.append(0, np.cumsum(is_token)[sequence == WORD_SEPARATOR]).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, sequence[is_token].astype(np.int32))
