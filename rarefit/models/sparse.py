"""Sparse gradients and Hessians for linear models. Cost scales with the nonzero entries, not the number of levels."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from rarefit.models.points import Points

# Number of most frequent levels per block that use dense matrix multiplication.
DENSE_LEVELS = 64

# The conjugate gradient preconditioner uses the exact block for this many features and the diagonal for the rest.
CORE_FEATURES = 128
MAX_GRADIENT_STEPS = 1000

# Fibonacci hashing multiplier, which distributes regularly spaced indices evenly.
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class SparseSums(NamedTuple):
    """Sparse vector sums with one row of ``values`` per model, all sharing the unique indices in ``places``."""

    places: np.ndarray
    values: np.ndarray

    @classmethod
    def total(cls, parts: Sequence[tuple[np.ndarray, np.ndarray]]) -> SparseSums:
        indices, inverse = _unique_with_inverse(
            np.concatenate([part_indices for part_indices, _ in parts])
        )
        sums = np.zeros((len(indices), len(parts[0][1])))
        start = 0
        for part_indices, values in parts:
            sums[inverse[start : start + len(part_indices)]] += values.T
            start += len(part_indices)
        return cls(indices, sums.T)

    @property
    def nbytes(self) -> int:
        return self.places.nbytes + self.values.nbytes

    def shards(self, count: int) -> list[SparseSums]:
        """Hash-partition the sums into ``count`` shards of similar size. An index always maps to the same shard."""
        if count == 1:
            return [self]
        shard_ids = (self.places.astype(np.uint64) * _HASH_FACTOR >> 32).astype(
            np.int64
        ) % count
        splits = np.split(
            np.argsort(shard_ids, kind="stable"),
            np.bincount(shard_ids, minlength=count).cumsum()[:-1],
        )
        return [
            SparseSums(self.places[positions], self.values.take(positions, axis=1))
            for positions in splits
        ]


class SparseSumAccumulator:
    """Accumulates sparse sums incrementally, merging the buffered ``parts`` whenever their size has tripled."""

    def __init__(self) -> None:
        self.parts: list[SparseSums] = []
        self.nbytes = 0

    def add(self, sums: SparseSums) -> None:
        self.parts.append(sums)
        self.nbytes += sums.nbytes
        if self.nbytes > 3 * self.parts[0].nbytes:
            self.add_up()

    def add_up(self) -> None:
        self.parts = [SparseSums.total(self.parts)]
        self.nbytes = self.parts[0].nbytes


def _unique_with_inverse(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique indices and the inverse mapping. Avoids a sort when the index range is compact."""
    if not len(indices) or indices.max() > 4 * len(indices):
        return np.unique(indices, return_inverse=True)
    present = np.bincount(indices) > 0
    return np.flatnonzero(present), (present.cumsum() - 1).take(indices)


class DesignMatrix:
    """Features for a block of rows, with a trailing intercept. Common features are dense and rare levels are sparse.

    ``places`` maps the output of ``derivatives`` to indices in a vector holding the gradient followed by a
    flattened square matrix. That matrix plus its transpose is the Hessian.
    """

    def __init__(self, points: Points, width: int):
        num_numeric = points.numbers.shape[1]
        codes = points.codes.astype(np.int64)
        counts = np.bincount(codes.ravel() + 1)[1:]
        common_codes = np.sort(
            np.argsort(-counts, kind="stable")[
                : min(DENSE_LEVELS, np.count_nonzero(counts))
            ]
        )
        dense_code_lookup = np.full(len(counts) + 1, -1)
        dense_code_lookup[common_codes] = np.arange(len(common_codes))
        dense_codes = dense_code_lookup.take(codes)
        self._dense = _build_feature_major_matrix(
            points.numbers, dense_codes, len(common_codes)
        )
        self._common = np.concatenate(
            [np.arange(num_numeric), common_codes + num_numeric, [width]]
        )

        has_rare = len(common_codes) < np.count_nonzero(counts)
        self._rows, columns = (
            np.nonzero((dense_codes < 0) & (codes >= 0))
            if has_rare
            else np.zeros((2, 0), np.int64)
        )
        rare_indices = codes[self._rows, columns] + num_numeric
        ones = np.ones((len(columns), 1), np.int64)
        self._rare, self._rare_no = np.unique(rare_indices, return_inverse=True)

        # Pair each rare level with every feature in its row. Pairs of rare levels appear twice, so weight them by 0.5.
        paired_indices = np.hstack(
            [
                ones * np.arange(num_numeric),
                codes[self._rows] + num_numeric,
                ones * width,
            ]
        )
        weights = np.where(dense_codes[self._rows] < 0, 0.5, 1.0) * (
            codes[self._rows] >= 0
        )
        factors = np.hstack([points.numbers[self._rows], weights, ones])
        nonzero = np.nonzero(factors)
        pairs, self._pair_no = np.unique(
            rare_indices[nonzero[0]] * (width + 1) + paired_indices[nonzero],
            return_inverse=True,
        )
        self._pair_rows = self._rows[nonzero[0]]
        self._pair_factors = factors[nonzero]
        hessian_indices = np.concatenate(
            [(self._common[:, None] * (width + 1) + self._common).ravel(), pairs]
        )
        self.places = np.concatenate(
            [self._common, self._rare, width + 1 + hessian_indices]
        )

    def margins(self, coefficients: Sequence[np.ndarray]) -> np.ndarray:
        """Compute one row of margins per coefficient vector."""
        margins = (
            np.stack([vector[self._common] for vector in coefficients]) @ self._dense
        )
        for model_margins, vector in zip(
            margins, coefficients if len(self._rows) else ()
        ):
            np.add.at(model_margins, self._rows, vector[self._rare[self._rare_no]])
        return margins

    def derivatives(self, gradients: np.ndarray, curvatures: np.ndarray) -> np.ndarray:
        """Sum the gradient and Hessian terms, given per-row first and second derivatives with respect to the margin."""
        weighted = self._dense * np.sqrt(curvatures / 2)
        rare_gradient = np.bincount(self._rare_no, gradients[self._rows])
        rare_hessian = np.bincount(
            self._pair_no, curvatures[self._pair_rows] * self._pair_factors
        )
        return np.concatenate(
            [
                self._dense @ gradients,
                rare_gradient,
                (weighted @ weighted.T).ravel(),
                rare_hessian,
            ]
        )


def _build_feature_major_matrix(
    numbers: np.ndarray, codes: np.ndarray, levels: int
) -> np.ndarray:
    """Build a matrix with one row per feature: numerics, indicators, then the intercept, which absorbs code -1."""
    indicators = np.zeros((levels + 1, len(codes)), np.uint8)
    indicators.ravel()[
        (codes * len(codes) + np.arange(len(codes))[:, None]).ravel()
    ] = 1
    indicators[-1] = 1
    matrix = np.empty((numbers.shape[1] + levels + 1, len(codes)))
    return np.concatenate([numbers.T, indicators], out=matrix)


class SparseHessian(NamedTuple):
    """A symmetric positive definite matrix, stored as its ``diagonal`` plus off-diagonal entries in COO format."""

    diagonal: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls, indices: np.ndarray, half_hessian: np.ndarray, ridge: np.ndarray
    ) -> SparseHessian:
        """Build a ``DesignMatrix`` Hessian, adding ``ridge`` to the diagonal. Slight damping keeps it nonsingular."""
        rows, columns = np.divmod(indices, len(ridge))
        off_diag = rows != columns
        diagonal = (
            2
            * np.bincount(rows[~off_diag], half_hessian[~off_diag], len(ridge))
            * (1 + 1e-12)
            + 1e-18
            + ridge
        )
        rows, columns = rows[off_diag], columns[off_diag]
        return cls(
            diagonal,
            np.append(rows, columns),
            np.append(columns, rows),
            np.tile(half_hessian[off_diag], 2),
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        return self.diagonal * vector + np.bincount(
            self.rows, self.values * vector[self.columns], len(vector)
        )

    def among(self, mask: np.ndarray) -> SparseHessian:
        """Return the submatrix of rows and columns selected by ``mask``."""
        new_indices = np.cumsum(mask) - 1
        selected = np.flatnonzero(mask[self.rows] & mask[self.columns])
        rows = new_indices[self.rows[selected]]
        columns = new_indices[self.columns[selected]]
        return SparseHessian(self.diagonal[mask], rows, columns, self.values[selected])

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        """Solve by preconditioned conjugate gradients. Converges in one step if the core block covers all features."""
        core_mask = np.zeros(len(rhs), bool)
        core_mask[np.argsort(-self.diagonal, kind="stable")[:CORE_FEATURES]] = True
        core_block = self.among(core_mask)._dense()

        def precondition(residual: np.ndarray) -> np.ndarray:
            result = residual / self.diagonal
            result[core_mask] = np.linalg.solve(core_block, residual[core_mask])
            return result

        solution, residual, direction = np.zeros(len(rhs)), rhs, precondition(rhs)
        error = initial_error = residual @ direction
        for _ in range(MAX_GRADIENT_STEPS):
            if (
                error <= 1e-12 * abs(initial_error)
                or (curvature := direction @ (matvec := self.times(direction))) <= 0
            ):
                break
            solution, residual = (
                solution + error / curvature * direction,
                residual - error / curvature * matvec,
            )
            preconditioned = precondition(residual)
            error, previous_error = residual @ preconditioned, error
            direction = preconditioned + error / previous_error * direction
        return solution

    def _dense(self) -> np.ndarray:
        size = len(self.diagonal)
        off_diag = np.bincount(
            self.rows * size + self.columns, self.values, size * size
        )
        return off_diag.reshape(size, size) + np.diag(self.diagonal)
