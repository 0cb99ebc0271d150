"""Encoded rows as NumPy arrays, for computation on executors."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Points(NamedTuple):
    """The ``numbers`` and ``codes`` columns of a batch of rows, each as a matrix."""

    numbers: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, batch: pa.Table | pa.RecordBatch) -> Points:
        return cls(_to_matrix(batch["numbers"]), _to_matrix(batch["codes"]))

    @property
    def size(self) -> int:
        return len(self.numbers)

    def take(self, indices: np.ndarray | slice) -> Points:
        return Points(self.numbers[indices], self.codes[indices])

    def dense(self, num_features: int, dtype: type = np.float64) -> np.ndarray:
        """Return a dense matrix of ``num_features`` encoded features, followed by an intercept column of ones."""
        num_numeric = self.numbers.shape[1]
        matrix = np.zeros((self.size, num_features + 1), dtype)
        matrix[:, :num_numeric] = self.numbers
        # Code -1 (missing level) indexes the intercept column, so it has no effect.
        np.put_along_axis(matrix[:, num_numeric:], self.codes, 1, axis=1)
        matrix[:, -1] = 1
        return matrix


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = np.asarray(pc.list_flatten(list_array))
    return values.reshape(len(list_array), len(values) // max(1, len(list_array)))
