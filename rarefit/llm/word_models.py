"""Logistic regression on hashed word frequencies, used for the stages of a classifier chain."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rarefit.llm.arrays import (
    count_hashes,
    letter_mask,
    lowercase_buffers,
    non_whitespace_mask,
    offsets_to_parent_indices,
    word_hashes,
)

HASH_BITS = 24
STYLE_FEATURES = 2
PENALTY = 0.1
MAX_NEWTON_STEPS = 100


@dataclass(frozen=True)
class BagsOfWords:
    """A sparse document-term matrix in COO format: text ``owners[i]`` has value ``values[i]`` for word ``words[i]``."""

    owners: np.ndarray
    words: np.ndarray
    values: np.ndarray


def extract_features(texts: pa.Array) -> tuple[BagsOfWords, np.ndarray]:
    """Return each text's square-root term frequencies, and its symbol and repeated-word ratios."""
    data, offsets = lowercase_buffers(texts)
    is_letter = letter_mask(data)
    hashes, word_offsets = word_hashes(data, offsets, is_letter)
    words, counts, bag_offsets = count_hashes(hashes, word_offsets, HASH_BITS)
    doc_indices = offsets_to_parent_indices(bag_offsets)
    doc_lengths = np.diff(word_offsets)
    symbol_ratios = np.diff(
        np.searchsorted(np.flatnonzero(non_whitespace_mask(data) & ~is_letter), offsets)
    ) / np.diff(offsets)
    repeat_ratios = (doc_lengths - np.diff(bag_offsets)) / np.maximum(doc_lengths, 1)
    bags = BagsOfWords(
        doc_indices,
        words.astype(np.int32),
        np.sqrt(counts / doc_lengths[doc_indices]).astype(np.float32),
    )
    return bags, np.column_stack([symbol_ratios, repeat_ratios])


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -margins))


@dataclass(frozen=True)
class WordModel:
    """A logistic regression model over dense features and a small vocabulary of discriminative words, sorted ascending."""

    words: np.ndarray
    word_weights: np.ndarray
    input_weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        bags: BagsOfWords,
        inputs: np.ndarray,
        labels: np.ndarray,
        train_mask: np.ndarray,
        vocabulary: Mapping[int, float],
    ) -> WordModel:
        """Fit on the texts selected by ``train_mask``. ``vocabulary`` maps the model's words to their log-count ratios.

        Features are scaled by that ratio (Wang and Manning, 2012), so the most discriminative words are regularised least.
        """
        words = np.array(sorted(vocabulary), np.int32)
        ratios = np.array([vocabulary[word] for word in sorted(vocabulary)])
        entries = np.flatnonzero(np.isin(bags.words, words, kind="table"))
        entries = entries[train_mask[bags.owners[entries]]]
        columns = np.searchsorted(words, bags.words[entries])
        design = BagsOfWords(
            (np.cumsum(train_mask) - 1)[bags.owners[entries]],
            columns,
            bags.values[entries] * ratios[columns],
        )
        weights = _minimise_log_loss(
            design,
            len(words),
            np.c_[inputs[train_mask], np.ones(train_mask.sum())],
            labels[train_mask],
        )
        return cls(
            words,
            weights[: len(words)] * ratios,
            weights[len(words) : -1],
            float(weights[-1]),
        )

    def margins(self, bags: BagsOfWords, inputs: np.ndarray) -> np.ndarray:
        entries = np.flatnonzero(np.isin(bags.words, self.words, kind="table"))
        contributions = (
            bags.values[entries]
            * self.word_weights[np.searchsorted(self.words, bags.words[entries])]
        )
        return (
            np.bincount(bags.owners[entries], contributions, len(inputs))
            + inputs @ self.input_weights
            + self.intercept
        )


def _minimise_log_loss(
    sparse: BagsOfWords, vocab_size: int, dense: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Fit L2-regularised logistic regression by Newton's method, solving each step by preconditioned conjugate gradients."""

    def matvec(weights: np.ndarray) -> np.ndarray:
        return (
            np.bincount(
                sparse.owners, sparse.values * weights[sparse.words], len(dense)
            )
            + dense @ weights[vocab_size:]
        )

    def rmatvec(
        vector: np.ndarray,
        values: np.ndarray = sparse.values,
        dense_block: np.ndarray = dense,
    ):
        return np.concatenate(
            [
                np.bincount(sparse.words, values * vector[sparse.owners], vocab_size),
                vector @ dense_block,
            ]
        )

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0.0, matvec(weights) * np.where(labels, -1, 1)).sum()
            + PENALTY / 2 * weights @ weights
        )

    weights = np.zeros(vocab_size + dense.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        probabilities = sigmoid(matvec(weights))
        gradient = rmatvec(probabilities - labels) + PENALTY * weights
        curvature = probabilities * (1 - probabilities)
        hessian_diag = rmatvec(curvature, sparse.values**2, dense**2) + PENALTY
        step = np.zeros_like(weights)
        residual = -gradient
        direction = -gradient / hessian_diag
        sq_norm = initial_sq_norm = residual @ direction
        while sq_norm > 1e-3 * initial_sq_norm:
            hessian_product = (
                rmatvec(curvature * matvec(direction)) + PENALTY * direction
            )
            step_size = sq_norm / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            sq_norm, prev_sq_norm = residual @ (residual / hessian_diag), sq_norm
            direction = residual / hessian_diag + sq_norm / prev_sq_norm * direction
        current_loss = loss(weights)
        if -gradient @ step <= 1e-5 * current_loss:
            return weights
        while loss(weights + step) > current_loss + 1e-4 * gradient @ step:
            step /= 2
        weights = weights + step
    raise ArithmeticError(f"a word model did not converge in {MAX_NEWTON_STEPS} steps")
