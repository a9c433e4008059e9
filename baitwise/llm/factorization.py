"""A second-order factorization machine (Rendle, ICDM 2010) with a logistic loss.

Factor components have alternating signs (Blondel et al., ICML 2016). With plain dot products, two
large groups of features could only interact with each other if the features within each group also
interacted.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from baitwise.llm.pair_screening import screen_feature_pairs
from baitwise.llm.sampling import sigmoid
from baitwise.llm.sparse import SparseMatrix, HybridMatrix

N_STEPS = 400
# Number of sweeps over all features, and the sweep at which the activation threshold bottoms out.
N_SWEEPS, OPEN_SWEEP = 20, 10
# Sweeps that also screen for feature pairs.
PAIR_SWEEP_SCHEDULE = (1, 6, 9)
LEARNING_RATE = 0.2
INIT_SCALE = 0.2
# Penalize factors more than informative weights, so they only fit what the weights cannot explain.
FACTOR_PENALTY = 4
MIN_LOG_RATIO = 0.1
MOMENTUM, SCALE_MEMORY = 0.9, 0.99

Matrix = SparseMatrix | HybridMatrix


@dataclass(frozen=True)
class FactorizationMachine:
    """Models log odds as ``bias + sum(w[i] x[i]) + sum over i < j of (v[i] . v[j]) x[i] x[j]``.

    The terms of the product ``v[i] . v[j]`` have alternating signs, starting with positive.
    """

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def evaluate(self, features: Matrix) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's log odds and their pairwise interaction term."""
        pairwise, _ = _compute_interactions(features, self.factors)
        return self.bias + (features @ self.weights[:, None])[:, 0] + pairwise, pairwise


def fit_factorization_machine(
    features: SparseMatrix,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    initial_factors: np.ndarray,
    penalty: float,
) -> FactorizationMachine:
    """Minimize the weighted loss using Adam with proximal steps.

    ``initial_factors`` may be all zeros. With no columns, the model reduces to logistic regression.

    ``penalty`` is the regularization strength for weight magnitudes and factor norms. It shrinks
    uninformative ones to exactly 0, so that the many harmless terms in a long text cannot add up to
    change the prediction. Weights also have an L2 penalty (elastic net; Zou and Hastie, 2005), so
    that co-occurring features share the weight and each still contributes when it appears alone.

    A zero weight stays at 0 while its gradient magnitude is below its penalty, so steps only update
    an active set. Sweeps over all features activate any number whose gradient has grown. Early
    sweeps activate the strongest first; otherwise rare features would overfit individual rows
    before shared features take effect. Two zero factors give each other no gradient, so sweeps
    screen the residuals for pairs instead. A paired feature may look neutral and still need a
    weight, so its weight is not penalized while it has a nonzero factor.
    """
    (n_features, rank), rng = initial_factors.shape, np.random.default_rng(0)
    weight_penalties = penalty * _compute_adaptive_penalties(features, labels).astype(
        np.float32
    )
    bias = _AdamParameters.zeros(np.zeros(1), 1, penalty)
    weights = _AdamParameters.zeros(weight_penalties, 1, penalty)
    factors = _AdamParameters.zeros(
        np.full(n_features, penalty * FACTOR_PENALTY), rank, penalty
    )
    bias.values[:] = np.log(
        sample_weights[labels].sum() / sample_weights[~labels].sum()
    )
    factors.values[:] = initial_factors
    loss = _LogisticLoss(labels, sample_weights)
    residuals = loss.slopes(bias.values[0])
    thresholds = None

    for sweep in range(1, N_SWEEPS + 1):
        gradient_ratios = (
            np.abs(features.transposed @ residuals)[:, 0] / weight_penalties
        )
        if thresholds is None:
            thresholds = np.geomspace(gradient_ratios.max(initial=1), 1, OPEN_SWEEP + 1)
        weight_mask = (gradient_ratios > thresholds[min(sweep, OPEN_SWEEP)]) | (
            weights.values[:, 0] != 0
        )
        if rank and sweep in PAIR_SWEEP_SCHEDULE:
            is_new = screen_feature_pairs(
                features, residuals * len(labels)
            ) & ~factors.values.any(axis=1)
            factors.values[is_new] = rng.normal(0, INIT_SCALE, (is_new.sum(), rank))
        factor_mask = factors.values.any(axis=1)
        weight_mask |= factor_mask
        weights.price[:, 0] = np.where(factor_mask, 0, weight_penalties)
        with weights.rows(weight_mask) as active_weights, factors.rows(
            factor_mask
        ) as active_factors:
            matrices = (
                HybridMatrix.of(features.select(mask))
                for mask in (weight_mask, factor_mask)
            )
            residuals = _run_gradient_steps(
                loss, *matrices, bias, active_weights, active_factors
            )
    return FactorizationMachine(
        float(bias.values[0, 0]), weights.values[:, 0], factors.values
    )


@dataclass(frozen=True)
class _LogisticLoss:
    """The weighted logistic loss."""

    truth: np.ndarray
    row_weights: np.ndarray

    def slopes(self, logits: np.ndarray) -> np.ndarray:
        """Return the gradient of the loss with respect to each row's logit, as a column vector."""
        return (self.row_weights * (sigmoid(logits) - self.truth)).astype(np.float32)[
            :, None
        ]


class _AdamParameters(NamedTuple):
    """One parameter vector per row, with its penalty (``price``) and Adam state.

    ``momentum`` and ``scale`` are the first and second moment estimates, ``age`` is the step count,
    and ``least_scale`` is Adam's epsilon.
    """

    values: np.ndarray
    momentum: np.ndarray
    scale: np.ndarray
    age: np.ndarray
    price: np.ndarray
    least_scale: np.ndarray

    @classmethod
    def zeros(
        cls, penalties: np.ndarray, width: int, epsilon: float
    ) -> _AdamParameters:
        shapes = [(len(penalties), n_cols) for n_cols in (width, width, 1, 1, 1, 1)]
        fills = (0, 0, 0, 0, penalties[:, None], epsilon)
        return cls(
            *(np.full(shape, fill, np.float32) for shape, fill in zip(shapes, fills))
        )

    @contextmanager
    def rows(self, mask: np.ndarray) -> Iterator[_AdamParameters]:
        """Yield a copy of the selected rows, then write the updates back."""
        subset = _AdamParameters(*(array[mask] for array in self))
        yield subset
        for array, updated in zip(self, subset):
            array[mask] = updated

    def step(self, gradient: np.ndarray, pays_for_square: bool = False) -> None:
        """Apply an Adam update in place, followed by proximal shrinkage toward 0.

        ``pays_for_square`` adds the L2 penalty.
        """
        values, momentum, second_moment, n_steps, penalty, epsilon = self
        n_steps += 1
        momentum += (1 - MOMENTUM) * (gradient - momentum)
        second_moment += (1 - SCALE_MEMORY) * (
            np.square(gradient).sum(axis=1, keepdims=True) - second_moment
        )
        step_size = LEARNING_RATE / (
            np.sqrt(second_moment / (1 - SCALE_MEMORY**n_steps)) + epsilon
        )
        values -= step_size * momentum
        norms = np.linalg.norm(values, axis=1, keepdims=True)
        values *= np.maximum(norms - step_size * penalty, 0) / np.where(
            norms > 0, norms, 1
        )
        values /= 1 + pays_for_square * step_size * penalty


def _run_gradient_steps(
    loss: _LogisticLoss,
    linear_features: Matrix,
    pair_features: Matrix,
    bias: _AdamParameters,
    weights: _AdamParameters,
    factors: _AdamParameters,
) -> np.ndarray:
    """Run the gradient steps between two sweeps and return the last residuals."""
    for _ in range(N_STEPS // N_SWEEPS):
        pairwise, factor_sums = _compute_interactions(pair_features, factors.values)
        residuals = loss.slopes(
            bias.values[0] + (linear_features @ weights.values)[:, 0] + pairwise
        )
        self_terms = (pair_features.squared.transposed @ residuals) * factors.values
        factors.step(
            (pair_features.transposed @ (residuals * factor_sums) - self_terms)
            * _alternating_signs(factors.values)
        )
        weights.step(linear_features.transposed @ residuals, pays_for_square=True)
        bias.step(residuals.sum(keepdims=True))
    return residuals


def _compute_interactions(
    features: Matrix, factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each row's pairwise interaction term and ``sum(v[i] x[i])`` in linear time."""
    factor_sums = features @ factors
    signs = _alternating_signs(factors)
    self_terms = features.squared @ (np.square(factors) @ signs[:, None])
    return (np.square(factor_sums) @ signs - self_terms[:, 0]) / 2, factor_sums


def _alternating_signs(factors: np.ndarray) -> np.ndarray:
    return np.resize(np.float32([1, -1]), factors.shape[1])


def _compute_adaptive_penalties(
    features: SparseMatrix, labels: np.ndarray
) -> np.ndarray:
    """Compute per-feature penalties, lower for label-specific features (adaptive lasso; Zou, 2006).

    With a uniform penalty, common words would fit the label noise and outweigh insults.
    """
    one_hot = np.column_stack([~labels, labels])
    negative, positive = (features.transposed @ one_hot / one_hot.mean(axis=0) + 1).T
    return np.maximum(np.abs(np.log(positive / negative)), MIN_LOG_RATIO) ** -2.0
