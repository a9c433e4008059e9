"""Sparse matrices and their multiplication by narrow dense matrices."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

ENTRY_BATCH_SIZE = 1 << 15
# Columns at or above this density are faster to multiply in dense form.
DENSE_SHARE = 1 / 16


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format, with no duplicate entries."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @property
    def transposed(self) -> SparseMatrix:
        """The transpose of the matrix."""
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    @cached_property
    def squared(self) -> SparseMatrix:
        """The element-wise square of the matrix."""
        return replace(self, values=np.square(self.values))

    @property
    def dense(self) -> np.ndarray:
        """The matrix as a dense array."""
        result = np.zeros(self.shape, self.values.dtype)
        result[self.rows, self.columns] = self.values
        return result

    def select(self, column_mask: np.ndarray) -> SparseMatrix:
        """Return the submatrix of columns selected by the boolean ``column_mask``."""
        entry_mask = column_mask[self.columns]
        shape = (self.shape[0], int(column_mask.sum()))
        columns = (column_mask.cumsum(dtype=np.int32) - 1)[self.columns[entry_mask]]
        return SparseMatrix(
            self.rows[entry_mask], columns, self.values[entry_mask], shape
        )

    def __matmul__(self, other: np.ndarray) -> np.ndarray:
        vectors = np.ascontiguousarray(other.T, self.values.dtype)
        product = np.zeros((len(vectors), self.shape[0]), self.values.dtype)
        for start in range(0, len(self.values), ENTRY_BATCH_SIZE):
            batch = slice(start, start + ENTRY_BATCH_SIZE)
            rows = self.rows[batch].astype(np.intp)
            columns = self.columns[batch].astype(np.intp)
            for sums, vector in zip(product, vectors):
                np.add.at(sums, rows, vector.take(columns) * self.values[batch])
        return product.T


@dataclass(frozen=True)
class HybridMatrix:
    """A matrix split into a dense ``block`` and a sparse ``rest`` for repeated multiplication.

    ``rows`` and ``columns`` are the block's indices in the full matrix.
    """

    block: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    rest: SparseMatrix

    @classmethod
    def of(cls, matrix: SparseMatrix) -> HybridMatrix:
        """Build a hybrid matrix by moving the high-density columns into the dense block."""
        (n_rows, n_columns), coo_arrays = matrix.shape, (
            matrix.rows,
            matrix.columns,
            matrix.values,
        )
        is_dense = (
            np.bincount(matrix.columns, minlength=n_columns) >= DENSE_SHARE * n_rows
        )
        block = matrix.select(is_dense).dense
        is_sparse_entry = ~is_dense[matrix.columns]
        remainder = SparseMatrix(
            *(array[is_sparse_entry] for array in coo_arrays), matrix.shape
        )
        return cls(block, np.arange(n_rows), np.flatnonzero(is_dense), remainder)

    @property
    def transposed(self) -> HybridMatrix:
        """The transpose of the matrix."""
        return HybridMatrix(self.block.T, self.columns, self.rows, self.rest.transposed)

    @cached_property
    def squared(self) -> HybridMatrix:
        """The element-wise square of the matrix."""
        return replace(self, block=np.square(self.block), rest=self.rest.squared)

    def __matmul__(self, other: np.ndarray) -> np.ndarray:
        product = self.rest @ other
        product[self.rows] += self.block @ other[self.columns].astype(self.block.dtype)
        return product
