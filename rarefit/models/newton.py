"""The two phases of a Newton iteration: aggregating over rows and computing the update step.

``loss_sums`` is additive over any partitioning of the rows, so tasks compute it on their own blocks and Spark
sums the results. ``NewtonSearch`` uses only those totals. This takes about ten passes over the data, where a
first-order solver takes hundreds: full one-hot encoding plus an intercept leaves directions whose only curvature
comes from the penalty. The Hessian has entries only for levels that co-occur in a row, and steps are solved by
conjugate gradients, so the same solver handles any number of features.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from rarefit.models.samples import Sample
from rarefit.models.sparse import SparseHessian, DesignMatrix, SparseSums

UNDAMPED_PASSES = 50
MAX_PASSES = 500

# Number of sums before the gradient: correct holdout predictions per label, smoothed loss, exact loss, duality gap.
LEADING_SUMS = 5

# Hinge smoothing decays by this factor whenever it becomes the dominant source of error.
SMOOTHING_DECAY = 0.25

# Per loss: the default relative tolerance, and the number of most recent trials that a task needs.
TOLERANCES = {"logistic": 1e-13, "hinge": 1e-4}
PATH_LENGTHS = {"logistic": 1, "hinge": 8}


@dataclass(frozen=True)
class Objective:
    """Minimize ``c`` times the weighted loss plus the penalty; the intercept is never penalized.

    ``loss`` is 'logistic' or 'hinge'. ``penalty`` is 'l2' (half the sum of squares), 'l1' or 'none'.
    ``class_weights`` and ``smoothing`` (a target's distance from 0 or 1) are indexed by label. Rows in the
    ``holdout`` fold are excluded. The search stops once the possible relative improvement is below ``tolerance``.
    """

    loss: str = "logistic"
    c: float = 1.0
    penalty: str = "l2"
    class_weights: tuple[float, float] = (1.0, 1.0)
    smoothing: tuple[float, float] = (0.0, 0.0)
    holdout: int | None = None
    tolerance: float | None = None

    def __post_init__(self) -> None:
        if (
            self.loss not in ("logistic", "hinge")
            or self.penalty not in ("l2", "l1", "none")
            or not self.c > 0
        ):
            raise ValueError(
                f"unsupported objective: loss {self.loss!r}, penalty {self.penalty!r}, c {self.c}"
            )

    @property
    def stop_at(self) -> float:
        return self.tolerance or TOLERANCES[self.loss]

    def penalty_at(self, coefficients: np.ndarray) -> float:
        weights = coefficients[:-1]
        return {"l2": weights @ weights / 2, "l1": np.abs(weights).sum(), "none": 0.0}[
            self.penalty
        ]


class Trial(NamedTuple):
    """A solver iterate: the coefficients (intercept last) and the hinge smoothing width used with them."""

    coefficients: np.ndarray
    softness: float


class LinearFit(NamedTuple):
    """Fitted coefficients (intercept last), their objective value, and correct holdout predictions per label."""

    coefficients: np.ndarray
    objective: float
    held_out_hits: np.ndarray


def loss_sums(
    design: DesignMatrix,
    rows: Sample,
    requests: Sequence[tuple[Objective, Sequence[Trial]]],
) -> SparseSums:
    """Compute the ``LEADING_SUMS``, gradient and Hessian of each objective at the last trial in its path."""
    indices = np.append(np.arange(LEADING_SUMS), LEADING_SUMS + design.places)
    values = np.stack(
        [_sums_at(design, rows, objective, path) for objective, path in requests]
    )
    # A block's dense matrix has zeros for levels that never co-occur. Drop them so they don't accumulate over blocks.
    keep_mask = values.any(axis=0) | (indices < LEADING_SUMS)
    return SparseSums(indices[keep_mask], values[:, keep_mask])


def _sums_at(
    design: DesignMatrix, rows: Sample, objective: Objective, path: Sequence[Trial]
) -> np.ndarray:
    labels = rows.labels
    is_holdout = rows.folds == (-1 if objective.holdout is None else objective.holdout)
    sign = 2.0 * labels - 1
    weight = np.take(objective.class_weights, labels) * ~is_holdout
    margins = design.margins([trial.coefficients for trial in path])
    if objective.loss == "hinge":
        losses, grad, hess = _hinge_terms(sign * margins, path)
    else:
        losses, grad, hess = _logistic_terms(
            sign * margins[-1], np.take(objective.smoothing, labels)
        )
    num_correct = np.bincount(
        labels[is_holdout & ((margins[-1] > 0) == labels)], minlength=2
    )
    return np.concatenate(
        [
            num_correct,
            np.stack(losses) @ weight,
            design.derivatives(weight * grad * sign, weight * hess),
        ]
    )


def _logistic_terms(
    margins: np.ndarray, smoothing: np.ndarray
) -> tuple[tuple, np.ndarray, np.ndarray]:
    exp_neg_abs = np.exp(-np.minimum(np.abs(margins), 200))
    loss = np.maximum(-margins, 0) + np.log1p(exp_neg_abs) + smoothing * margins
    grad = smoothing - np.where(margins < 0, 1, exp_neg_abs) / (1 + exp_neg_abs)
    return (loss, loss, np.zeros_like(loss)), grad, exp_neg_abs / (1 + exp_neg_abs) ** 2


def _hinge_terms(
    margins: np.ndarray, path: Sequence[Trial]
) -> tuple[tuple, np.ndarray, np.ndarray]:
    """Compute the smoothed hinge terms, using the primal-dual curvature of Chan, Golub and Mulet (1999).

    Plain Newton steps overshoot on rare levels, whose few rows all lie far from the hinge point. A dual variable
    per row prevents this. It is recomputed from the most recent trials, so tasks are stateless between passes.
    """
    slacks = 1 - margins
    norms = np.sqrt(slacks**2 + np.array([[trial.softness**2] for trial in path]))
    dual = np.zeros(margins.shape[1])
    for prev_slack, next_slack, norm in zip(slacks, slacks[1:], norms):
        next_dual = (
            prev_slack + (1 - dual * prev_slack / norm) * (next_slack - prev_slack)
        ) / norm
        dual = np.clip(next_dual, 0.05 * dual - 0.95, 0.05 * dual + 0.95)
    slack, norm = slacks[-1], norms[-1]
    hinge = np.maximum(slack, 0)
    neg_grad = (1 + slack / norm) / 2
    hess = np.maximum(1 - dual * slack / norm, 0) / (2 * norm)
    return ((slack + norm) / 2, hinge, hinge - neg_grad * slack), -neg_grad, hess


class NewtonSearch:
    """Solver state for one model. Aggregate ``loss_sums`` for ``path``, call ``advance``, and repeat until ``done``."""

    def __init__(self, objective: Objective, num_features: int):
        self.objective = objective
        self.fit = LinearFit(np.zeros(num_features + 1), np.inf, np.zeros(2))
        self.path = [Trial(self.fit.coefficients, 1.0)]
        self.passes = 0
        self.done = False
        self._smooth_value = np.inf
        self._promised = 0.0

    def branch(self, objective: Objective) -> NewtonSearch:
        """Return a search for another objective with the same loss, warm-started from this one."""
        search = NewtonSearch(objective, len(self.fit.coefficients) - 1)
        search.path = list(self.path)
        return search

    @property
    def request(self) -> tuple:
        """Deduplication key for searches that need the same sums, which don't depend on the penalty or its strength."""
        unpenalized = replace(self.objective, c=1.0, penalty="none", tolerance=None)
        return unpenalized, *(
            (trial.coefficients.tobytes(), trial.softness) for trial in self.path
        )

    def advance(self, indices: np.ndarray, totals: np.ndarray) -> None:
        """Run one iteration, given the sparse ``totals`` and their ``indices`` in ascending order."""
        self.passes += 1
        if self.passes > MAX_PASSES or not np.isfinite(totals).all():
            raise ArithmeticError(f"the fit does not converge: {self.objective}")
        current, softness = self.path[-1]
        smooth_loss, loss, gap = self.objective.c * totals[2:LEADING_SUMS]
        penalty = self.objective.penalty_at(current)
        objective_change = smooth_loss + penalty - self._smooth_value
        # Primal-dual steps converge fastest when the objective may increase, so only damp them if convergence is slow.
        is_undamped = self.objective.loss == "hinge" and self.passes <= UNDAMPED_PASSES
        if (
            not is_undamped
            and objective_change > -1e-4 * self._promised + 1e-12 * smooth_loss
        ):
            self._retreat(objective_change)
            return

        self.fit, self._smooth_value = (
            LinearFit(current, float(loss + penalty), totals[:2].copy()),
            smooth_loss + penalty,
        )
        indices = indices[LEADING_SUMS:] - LEADING_SUMS
        derivatives = self.objective.c * totals[LEADING_SUMS:]
        hessian_start = np.searchsorted(indices, len(current))
        gradient = np.bincount(
            indices[:hessian_start], derivatives[:hessian_start], len(current)
        )
        candidate = self._model_minimum(
            gradient,
            indices[hessian_start:] - len(current),
            derivatives[hessian_start:],
        )
        predicted_decrease = (
            gradient @ (current - candidate)
            + penalty
            - self.objective.penalty_at(candidate)
        )
        at_precision_limit = (
            0 < self._promised <= gap + predicted_decrease <= 1e-14 * self.fit.objective
        )
        self.done = (
            at_precision_limit
            or gap + predicted_decrease <= self.objective.stop_at * self.fit.objective
        )
        self._promised = predicted_decrease
        self.path.append(
            Trial(
                candidate,
                softness * SMOOTHING_DECAY if predicted_decrease < gap else softness,
            )
        )
        del self.path[: -PATH_LENGTHS[self.objective.loss]]

    def _retreat(self, objective_change: float) -> None:
        """Backtrack after an overshoot, choosing the step size by quadratic interpolation."""
        step_size = np.clip(
            self._promised / (2 * (objective_change + self._promised)), 0.05, 0.5
        )
        candidate, softness = self.path.pop()
        self.path.append(
            Trial(
                step_size * candidate + (1 - step_size) * self.fit.coefficients,
                softness,
            )
        )
        self._promised *= step_size

    def _model_minimum(
        self, gradient: np.ndarray, indices: np.ndarray, hessian_values: np.ndarray
    ) -> np.ndarray:
        """Return the coefficients that minimize the penalty plus the quadratic approximation of the loss."""
        current = self.fit.coefficients
        penalized = np.arange(len(current)) < len(current) - 1
        ridge = penalized * float(self.objective.penalty == "l2")
        hessian = SparseHessian.of(indices, hessian_values, ridge)
        if self.objective.penalty == "l1":
            return _solve_lasso(hessian, gradient, current, penalized)
        return current - hessian.solve(gradient + ridge * current)


def _solve_lasso(
    hessian: SparseHessian,
    gradient: np.ndarray,
    start: np.ndarray,
    penalized: np.ndarray,
) -> np.ndarray:
    """Minimize a quadratic plus the L1 norm by feature-sign search (Lee et al. 2007), producing exact zeros.

    Any number of features may enter or leave the active set at once, so even wide models need few linear solves.
    """
    current, signs, current_grad = start, np.sign(start) * penalized, gradient

    def compute_decrease(candidate: np.ndarray) -> float:
        return -(candidate - current) @ (
            current_grad + signs + hessian.times(candidate - current) / 2
        )

    for _ in range(100 + 20 * len(start)):
        active = (signs != 0) | ~penalized
        step = np.zeros(len(current))
        step[active] = -hessian.among(active).solve((current_grad + signs)[active])
        zero_crossings = np.flatnonzero((current + step) * signs < 0)
        breakpoints = -current[zero_crossings] / step[zero_crossings]
        if not breakpoints.all():
            signs[zero_crossings[breakpoints == 0]] = 0
            if not signs[current == 0].any():
                return current
            continue
        if len(zero_crossings):
            # Stopping at the first zero crossing always helps. Longer steps, with crossed weights at 0, often do better.
            candidates = current + np.geomspace(breakpoints.min(), 1, 8)[:, None] * step
            candidates[:, zero_crossings[breakpoints.argmin()]] = 0
            current = max(
                np.where(candidates * signs < 0, 0.0, candidates), key=compute_decrease
            )
        else:
            current = current + step
        signs, current_grad = np.sign(current) * penalized, gradient + hessian.times(
            current - start
        )
        if not len(zero_crossings):
            entering = (signs == 0) & penalized & (np.abs(current_grad) > 1 + 1e-6)
            if not entering.any():
                return current
            signs[entering] = -np.sign(current_grad[entering])
    raise ArithmeticError("the active set of an L1 step does not settle")
