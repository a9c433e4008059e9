"""Set similarity search over a bounded group of sets, using dual traversal of signature trees.

Each token that occurs in at least two sets is assigned a bit. A leaf stores one set's bitmap and
size. An internal node stores the bitwise OR of its children's bitmaps and the range of their sizes.
The number of bits two nodes share is an upper bound on the overlap of any two sets below them, and
is the exact overlap for leaves.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

FAN_OUT = 4
BITMAP_BATCH_WORDS = 1 << 18


class TreeLevel(NamedTuple):
    """One level of a signature tree. The children of node i start at index ``FAN_OUT * i``."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> TreeLevel:
        """Build the parent level by aggregating groups of ``FAN_OUT`` nodes."""
        starts = np.arange(0, len(self.bitmaps), FAN_OUT)
        return TreeLevel(
            np.bitwise_or.reduceat(self.bitmaps, starts),
            np.minimum.reduceat(self.smallest, starts),
            np.maximum.reduceat(self.largest, starts),
        )


def shared_token_bitmaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build a bitmap of 64-bit words per set, with one bit per token found in multiple sets."""
    set_ids = np.repeat(np.arange(len(sets)), [len(tokens) for tokens in sets])
    _, token_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    shared_mask = is_shared[token_ids]
    word_idx, bit_idx = np.divmod(
        (np.cumsum(is_shared) - 1)[token_ids[shared_mask]], 64
    )
    n_words = np.count_nonzero(is_shared) // 64 + 1
    bitmaps = np.zeros(len(sets) * n_words, np.uint64)
    np.add.at(
        bitmaps,
        set_ids[shared_mask] * n_words + word_idx,
        np.uint64(1) << bit_idx.astype(np.uint64),
    )
    return bitmaps.reshape(len(sets), n_words)


def common_bits(
    a: np.ndarray, b: np.ndarray, a_idx: np.ndarray, b_idx: np.ndarray
) -> np.ndarray:
    """Count the set bits shared by each pair of rows ``a[a_idx[i]]`` and ``b[b_idx[i]]``."""
    counts = np.empty(len(a_idx), np.int64)
    batch_size = max(BITMAP_BATCH_WORDS // a.shape[1], 1)
    for start in range(0, len(a_idx), batch_size):
        batch = slice(start, start + batch_size)
        counts[batch] = np.bitwise_count(a[a_idx[batch]] & b[b_idx[batch]]).sum(axis=1)
    return counts


def find_similar_pairs(
    sets: Sequence[np.ndarray], threshold: Fraction, is_left: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all unique pairs of sets with Jaccard similarity >= ``threshold``.

    Each set must be sorted and non-empty. If the boolean mask ``is_left`` is given, it splits the
    sets into a left and a right side, and only pairs with one set from each side are considered.
    """
    sizes = np.array([len(tokens) for tokens in sets])
    bitmaps = shared_token_bitmaps(sets)
    # Similar sets tend to share their minimum token, so sorting by it keeps node bitmaps sparse.
    order = np.lexsort((sizes, [tokens[0] for tokens in sets]))
    n_shared = np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
    order = order[
        (n_shared * threshold.denominator >= sizes * threshold.numerator)[order]
    ]
    left, right = (
        (order, order)
        if is_left is None
        else (order[is_left[order]], order[~is_left[order]])
    )
    if not (len(left) and len(right)):
        return left[:0], right[:0]

    leaves = (
        TreeLevel(bitmaps[side], sizes[side], sizes[side]) for side in (left, right)
    )
    left_idx = right_idx = np.zeros(1, np.int64)
    for a, b in _iter_tree_levels(*leaves):
        left_idx, right_idx = _child_pairs(
            left_idx, right_idx, len(a.bitmaps), len(b.bitmaps)
        )
        if is_left is None:
            left_idx, right_idx = (
                left_idx[left_idx <= right_idx],
                right_idx[left_idx <= right_idx],
            )
        max_overlap = np.minimum(
            common_bits(a.bitmaps, b.bitmaps, left_idx, right_idx),
            np.minimum(a.largest[left_idx], b.largest[right_idx]),
        )
        min_union = a.smallest[left_idx] + b.smallest[right_idx] - max_overlap
        is_candidate = (
            max_overlap * threshold.denominator >= min_union * threshold.numerator
        )
        left_idx = left_idx[is_candidate]
        right_idx = right_idx[is_candidate]
    first, second = left[left_idx], right[right_idx]
    return first[first != second], second[first != second]


def _iter_tree_levels(
    a: TreeLevel, b: TreeLevel
) -> Iterator[tuple[TreeLevel, TreeLevel]]:
    """Build two equal-height trees from leaves and yield their non-root levels top-down."""
    if max(len(a.bitmaps), len(b.bitmaps)) > FAN_OUT:
        yield from _iter_tree_levels(a.parents(), b.parents())
    yield a, b


def _child_pairs(left: np.ndarray, right: np.ndarray, n_left: int, n_right: int):
    left_offsets, right_offsets = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    left = FAN_OUT * left[:, None] + left_offsets
    right = FAN_OUT * right[:, None] + right_offsets
    in_bounds = (left < n_left) & (right < n_right)
    return left[in_bounds], right[in_bounds]
