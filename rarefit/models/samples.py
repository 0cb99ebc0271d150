"""Labelled rows as NumPy arrays, for computation on executors."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rarefit.models.points import Points


class Sample(NamedTuple):
    """Encoded rows with their labels and folds."""

    numbers: np.ndarray
    codes: np.ndarray
    labels: np.ndarray
    folds: np.ndarray

    @classmethod
    def of(cls, batch: pa.Table | pa.RecordBatch) -> Sample:
        """Build a sample from an Arrow batch. All rows default to fold 0 if there is no ``fold`` column."""
        labels = np.asarray(batch["label"], np.int8)
        folds = (
            np.asarray(batch["fold"], np.int16)
            if "fold" in batch.schema.names
            else np.zeros_like(labels)
        )
        return cls(*Points.of(batch), labels, folds)

    @property
    def points(self) -> Points:
        return Points(self.numbers, self.codes)

    def take(self, indices: np.ndarray | slice) -> Sample:
        return Sample(*(field[indices] for field in self))
