"""Screening for pairwise feature interactions.

Two features partition the rows into a 2x2 table. If their effects on the label are additive, the
model's mean residuals in the "both" and "neither" cells have the same sum as those in the two
single-feature cells, however poorly the main effects have been fitted so far. An interaction is
significant if the two sums differ by much more than their standard error.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np

from baitwise.llm.sparse import SparseMatrix

MIN_Z_SCORE = 4.5
N_ANCHORS = 384
PARTNER_BATCH_SIZE = 512


def screen_feature_pairs(features: SparseMatrix, residuals: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the features that are part of a significant interaction.

    ``residuals`` is a column vector with magnitudes on the order of 1. The features whose rows have
    the largest residuals are the anchors, and each is tested against all other features. As the fit
    improves, later calls select different anchors.
    """
    indicators = replace(
        features, values=np.broadcast_to(np.float32(1), features.values.shape)
    )
    moments = np.hstack([np.ones_like(residuals), residuals, np.square(residuals)])
    sums = indicators.transposed @ np.hstack([moments, np.abs(residuals)])
    # A feature whose total absolute residual is below the z-score threshold cannot reach it.
    eligible = np.flatnonzero(sums[:, -1] > MIN_Z_SCORE)
    # Deduplicate features that occur in exactly the same rows, such as a short word and its stems.
    _, unique_idx, inverse_idx = np.unique(
        sums[eligible], axis=0, return_index=True, return_inverse=True
    )
    candidates = np.sort(eligible[unique_idx])
    indicators = indicators.select(np.isin(np.arange(len(sums)), candidates))
    sums = sums[candidates]

    error_scores = np.square(sums[:, -1]) / sums[:, 0]
    is_anchor = np.argsort(np.argsort(-error_scores, kind="stable")) < N_ANCHORS
    anchors = indicators.select(is_anchor).dense
    is_selected = np.zeros(features.shape[1], bool)
    for start in range(0, len(candidates), PARTNER_BATCH_SIZE):
        is_partner = (
            np.arange(-start, len(candidates) - start) // PARTNER_BATCH_SIZE == 0
        )
        partners = indicators.select(is_partner).dense
        joint_sums = np.stack(
            [(partners * moment[:, None]).T @ anchors for moment in moments.T], -1
        )
        partner_sums = sums[is_partner, None, :-1]
        anchor_sums = sums[None, is_anchor, :-1]
        is_significant = (
            _z_scores(joint_sums, partner_sums, anchor_sums, moments.sum(axis=0))
            > MIN_Z_SCORE
        )
        is_selected[candidates[is_partner]] |= is_significant.any(axis=1)
        is_selected[candidates[is_anchor]] |= is_significant.any(axis=0)
    is_selected[eligible] = is_selected[eligible[unique_idx]][inverse_idx]
    return is_selected


def _z_scores(
    joint: np.ndarray, left: np.ndarray, right: np.ndarray, total: np.ndarray
) -> np.ndarray:
    """Compute the absolute z-score of each pair's interaction contrast.

    The last axis of each input holds the row count, sum of residuals and sum of squared residuals.
    """
    contrast = variance = 0
    cells = [
        (1, joint),
        (-1, left - joint),
        (-1, right - joint),
        (1, total - left - right + joint),
    ]
    for sign, cell in cells:
        n_rows = np.maximum(cell[..., 0], 1)
        contrast += sign * cell[..., 1] / n_rows
        # Add a unit pseudo-residual to avoid underestimating the variance of small or empty cells.
        variance += (cell[..., 2] + 1) / np.square(n_rows)
    return np.abs(contrast) / np.sqrt(variance)
