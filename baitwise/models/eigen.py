"""Eigensolvers for the bounded-size PCA subproblems that run within a single task."""

from collections.abc import Callable

import numpy as np
import pandas as pd

# Directions with a normalized Gram matrix eigenvalue below this are dropped as numerical noise.
INDEPENDENCE_TOLERANCE = 1e-10

# Estimates have converged when their residuals are this small relative to the leading variance, or
# when a step no longer increases their variances by more than rounding error.
TOLERANCE = 1e-7
ROUNDING_TOLERANCE = 1e-15

# Matrices within both limits are densified and decomposed directly; all others stay sparse.
MAX_DENSE_ROWS = 512
MAX_DENSE_VALUES = 4 << 20


def ritz_step(products: np.ndarray, width: int) -> dict:
    """Run one LOBPCG step (Knyazev, 2001) from the Gram matrix ``products`` of the working vectors.

    The vectors are, ``width`` of each: eigenvector estimates, previous search directions and
    residuals, then the images of those three under the covariance. A final all-ones vector is used
    for centring. The returned ``mix`` holds the coefficients that combine them into the next
    estimates, search directions, residuals and the images of the first two.
    """
    size = 6 * width + 1
    products = products.reshape(size, size)
    centred = np.eye(size)[:, :-1]
    centred[-1] = -products[-1, :-1] / products[-1, -1]
    basis, images = np.split(centred, 2, axis=1)

    gram = basis.T @ products @ basis
    norms = np.sqrt(gram.diagonal().clip(min=0))
    scale = np.divide(1, norms, out=np.zeros_like(norms), where=norms > 0)
    gram_eigvals, gram_eigvecs = np.linalg.eigh(gram * np.outer(scale, scale))
    is_independent = gram_eigvals > INDEPENDENCE_TOLERANCE
    orthonormal = (
        scale[:, None]
        * gram_eigvecs[:, is_independent]
        / np.sqrt(gram_eigvals[is_independent])
    )

    projected = orthonormal.T @ basis.T @ products @ images @ orthonormal
    eigvals, eigvecs = np.linalg.eigh((projected + projected.T) / 2)
    n_missing = max(width - len(eigvals), 0)
    eigvals = np.pad(eigvals[::-1][:width].clip(min=0), (0, n_missing))
    estimates = np.pad(
        orthonormal @ eigvecs[:, ::-1][:, :width], ((0, 0), (0, n_missing))
    )
    directions = estimates.copy()
    directions[:width] = 0
    residuals = images @ estimates - basis @ estimates * eigvals
    coefficients = [
        basis @ estimates,
        basis @ directions,
        residuals,
        images @ estimates,
        images @ directions,
    ]

    within_tolerance = norms[2 * width : 2 * width + 2].max() <= TOLERANCE * eigvals[0]
    gain = eigvals[:2].sum() - np.trace(basis[:, :2].T @ products @ images[:, :2])
    converged = (
        bool(
            norms[0] > 0
            and (within_tolerance or gain <= ROUNDING_TOLERANCE * eigvals[0])
        )
        or not is_independent.any()
    )
    return {
        "mix": np.hstack(coefficients).T.tolist(),
        "variances": eigvals[:2].tolist(),
        "is_done": converged,
    }


def ritz_steps(products: pd.Series, width: pd.Series) -> pd.DataFrame:
    """Apply ``ritz_step`` to a batch of studies."""
    return pd.DataFrame(map(ritz_step, products, width))


def leading_axes(
    row_idx: np.ndarray, col_idx: np.ndarray, values: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row coordinates on the top two principal axes and cumulative explained variance ratios.

    The matrix is given in COO format. ``width`` is the block size if the iterative solver is used.
    """
    n_rows = row_idx.max() + 1
    counts = np.bincount(col_idx)
    # Shift each fully populated column by one of its values, so constant ones have exactly 0 variance.
    shift = np.zeros(len(counts))
    shift[col_idx] = values
    values = values - np.where(counts == n_rows, shift, 0)[col_idx]
    means = np.bincount(col_idx, values) / n_rows
    total_variance = np.sum((values - means[col_idx]) ** 2) + np.sum(
        (n_rows - counts) * means**2
    )
    if not total_variance > 0:
        return np.zeros((2, n_rows)), np.zeros(2)

    def covariance_matvec(vector: np.ndarray) -> np.ndarray:
        loadings = np.bincount(col_idx, values * (vector - vector.mean())[row_idx])
        return np.bincount(row_idx, values * loadings[col_idx])

    if n_rows <= MAX_DENSE_ROWS and n_rows * len(counts) <= MAX_DENSE_VALUES:
        centred = np.tile(-means, (n_rows, 1))
        np.add.at(centred, (row_idx, col_idx), values)
        variances, vectors = np.linalg.eigh(centred @ centred.T)
        variances = variances[::-1][:2]
        vectors = vectors.T[::-1][:2]
    else:
        variances, vectors = _solve_eigenpairs(covariance_matvec, n_rows, width)
    variances = np.where(variances > ROUNDING_TOLERANCE * total_variance, variances, 0)
    return vectors * np.sqrt(variances)[:, None], np.minimum(
        variances.cumsum() / total_variance, 1
    )


def _solve_eigenpairs(
    covariance_matvec: Callable[[np.ndarray], np.ndarray], n_rows: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the two largest eigenvalues and their unit eigenvectors by iterating ``ritz_step``."""
    vectors = np.zeros((5 * width, n_rows))
    residual_rows = slice(2 * width, 3 * width)
    vectors[residual_rows] = np.random.default_rng(0).uniform(-1, 1, (width, n_rows))
    while True:
        extended = np.vstack(
            [vectors, *map(covariance_matvec, vectors[residual_rows]), np.ones(n_rows)]
        )
        step = ritz_step(extended @ extended.T, width)
        vectors = np.array(step["mix"]) @ extended
        if step["is_done"]:
            return np.array(step["variances"]), vectors[:2]
