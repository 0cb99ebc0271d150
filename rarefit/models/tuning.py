"""Cross-validated grid search. Input rows have ``label`` and ``fold`` columns; each fold is held out in turn.

Candidates share work instead of being fitted individually. Linear candidates share passes over the data, k-NN
candidates share one join per fold, and forest candidates are pruned from shared trees.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence
from dataclasses import asdict, astuple, dataclass, replace
from functools import partial, reduce
from typing import Generic, TypeVar

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefit.features import Features
from rarefit.models.calibration import fit_sigmoid
from rarefit.models.forest import ForestParams, evaluate_candidates, grow_forests
from rarefit.models.knn import (
    NeighbourIndex,
    encode_training_rows,
    vote,
    majority_class,
)
from rarefit.models.linear import balanced_weights, fit_linear
from rarefit.models.newton import Objective
from rarefit.models.scorecards import Scorecard, Scorecards
from rarefit.operators.encoding import Encoder
from rarefit.operators.fold_encoding import fold_encoders
from rarefit.operators.searches import SCORE_DECIMALS
from rarefit.runtime import run_concurrently, create_small_dataframe
from rarefit.sources.progress import Progress

P = TypeVar("P")

LOSSES = {"logreg": "logistic", "svm": "hinge"}

# Per-fold fits only classify held-out rows, so they can stop well before their coefficients converge.
FOLD_TOLERANCES = {"logreg": 1e-6, "svm": 2e-5}


@dataclass(frozen=True)
class KnnParams:
    k: int
    weights: str = "uniform"


@dataclass(frozen=True)
class LinearParams:
    c: float
    penalty: str = "l2"


def build_param_grid(factory: Callable[..., P], **grid: Sequence) -> tuple[P, ...]:
    """Return the Cartesian product of the parameter values, with names sorted and the last varying fastest."""
    names = sorted(grid)
    return tuple(
        factory(**dict(zip(names, values)))
        for values in itertools.product(*(grid[name] for name in names))
    )


# Hyperparameter grids that a study searches, by model type.
GRIDS = {
    "knn": build_param_grid(KnnParams, k=[5, 10, 20], weights=["uniform", "distance"]),
    "logreg": build_param_grid(
        LinearParams, c=[0.01, 0.1, 1.0, 10.0, 100.0], penalty=["l1", "l2"]
    ),
    "forest": build_param_grid(
        ForestParams,
        bootstrap=[True, False],
        max_depth=[None, 10, 20],
        max_features=["all", "sqrt"],
        min_samples_leaf=[1, 2],
        min_samples_split=[2, 5],
        n_estimators=[50, 100],
    ),
    "svm": build_param_grid(LinearParams, c=[1.0, 10.0, 100.0]),
}


@dataclass(frozen=True)
class SearchResult(Generic[P]):
    """Grid search candidates and their scores, indexed by candidate and fold."""

    candidates: Sequence[P]
    scores: np.ndarray

    @property
    def best_no(self) -> int:
        """The index of the first candidate with the highest unweighted mean score."""
        return int(self.scores.mean(axis=1).round(SCORE_DECIMALS).argmax())

    @property
    def best(self) -> P:
        return self.candidates[self.best_no]

    @property
    def means(self) -> list[float]:
        return self.scores.mean(axis=1).round(SCORE_DECIMALS).tolist()

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``candidate_no`` with its parameters, ``fold_scores``, ``mean_score`` and ``is_best``."""
        types = {bool: "boolean", float: "double", str: "string"}
        param_schema = ", ".join(
            f"{name} {types.get(type(value), 'int')}"
            for name, value in asdict(self.best).items()
        )
        rows = [
            (
                index,
                *astuple(candidate),
                self.scores[index].tolist(),
                mean,
                index == self.best_no,
            )
            for index, (candidate, mean) in enumerate(zip(self.candidates, self.means))
        ]
        schema = f"candidate_no int, {param_schema}, fold_scores array<double>, mean_score double, is_best boolean"
        return create_small_dataframe(spark, rows, schema)


def count_fold_rows(rows: DataFrame, folds: int) -> np.ndarray:
    """Count rows by fold and label."""
    counts = np.zeros((folds, 2), np.int64)
    for fold, label, count in rows.groupBy("fold", "label").count().collect():
        counts[fold, label] = count
    return counts


def fold_scores(
    correct_counts: np.ndarray, counts: np.ndarray, balanced: bool = False
) -> np.ndarray:
    """Compute per-fold accuracy or balanced accuracy from correct prediction counts by candidate, fold and label."""
    if not (counts if balanced else counts.sum(axis=1)).all():
        raise ValueError(
            f"every one of the {len(counts)} folds needs rows{' of both classes' if balanced else ''}"
        )
    return (
        (correct_counts / counts).mean(axis=2)
        if balanced
        else correct_counts.sum(axis=2) / counts.sum(axis=1)
    )


def search_knn(
    rows: DataFrame,
    key: str,
    features: Features,
    candidates: Sequence[KnnParams],
    folds: int,
) -> SearchResult:
    """Cross-validate k-NN candidates, refitting the encoder per fold. Rows with unseen levels count as misclassified."""
    max_k = max(candidate.k for candidate in candidates)

    def find_fold_neighbours(fold: int, encoder: Encoder) -> DataFrame:
        index = NeighbourIndex(
            encode_training_rows(rows.filter(f"fold != {fold}"), key, encoder),
            encoder,
            max_k,
        )
        return index.with_neighbours(
            index.encode_queries(rows.filter(f"fold = {fold}"), "fold", "label")
        )

    joins = [
        partial(find_fold_neighbours, *pair)
        for pair in enumerate(fold_encoders(rows, features, folds))
    ]
    votes = F.array(*(vote(candidate.k, candidate.weights) for candidate in candidates))
    scored_df = reduce(
        DataFrame.union, run_concurrently(rows.sparkSession, joins)
    ).select("fold", "label", F.posexplode(votes).alias("candidate_no", "probability"))
    is_correct = majority_class(F.col("probability")).eqNullSafe(F.col("label"))
    scores = np.zeros((len(candidates), folds))
    accuracy_df = scored_df.groupBy("candidate_no", "fold").agg(
        F.avg(is_correct.cast("int"))
    )
    for candidate_no, fold, accuracy in accuracy_df.collect():
        scores[candidate_no, fold] = accuracy
    return SearchResult(candidates, scores)


class LinearSearch:
    """Cross-validates 'logreg' or 'svm' candidates with balanced class weights.

    With ``refit``, the same passes also fit every candidate on the full dataset.
    """

    def __init__(
        self,
        rows: DataFrame,
        encoder: Encoder,
        kind: str,
        candidates: Sequence[LinearParams],
        folds: int,
        refit: bool = False,
    ):
        self._rows = rows
        self._encoder = encoder
        self._kind = kind
        self._candidates = candidates
        self._sizes = counts = count_fold_rows(rows, folds)
        objectives = {
            (index, fold): Objective(
                LOSSES[kind],
                candidate.c,
                candidate.penalty,
                class_weights=balanced_weights(
                    counts.sum(axis=0) - (0 if fold is None else counts[fold])
                ),
                holdout=fold,
                tolerance=None if fold is None else FOLD_TOLERANCES[kind],
            )
            for index, candidate in enumerate(candidates)
            for fold in [None] * refit + list(range(folds))
        }
        fits = fit_linear(
            encoder.encode(rows, "label", "fold"),
            encoder.width,
            list(objectives.values()),
            counts.sum(),
        )
        self._fits = dict(zip(objectives, fits))

    def scores(self, balanced: bool = False) -> SearchResult:
        folds = range(len(self._sizes))
        correct_counts = [
            [self._fits[i, fold].held_out_hits for fold in folds]
            for i in range(len(self._candidates))
        ]
        return SearchResult(
            self._candidates,
            fold_scores(np.array(correct_counts), self._sizes, balanced),
        )

    def refitted(self, candidate_no: int) -> Scorecards:
        """Return the candidate fitted on the full dataset. SVMs are sigmoid-calibrated on out-of-fold margins."""
        scorecard = self._scorecard(candidate_no, None)
        if self._kind == "svm":
            fold_scorecards = [
                self._scorecard(candidate_no, fold) for fold in range(len(self._sizes))
            ]
            cv_models = Scorecards(self._encoder.features, fold_scorecards)
            margins_df = cv_models.predict(
                cv_models.encoder.encode(self._rows, "label", "fold"),
                only=F.col("fold"),
            )
            sigmoid_a, sigmoid_b = fit_sigmoid(
                margins_df, self._sizes.sum(axis=0).tolist()
            )
            scorecard = replace(scorecard, sigmoid_a=sigmoid_a, sigmoid_b=sigmoid_b)
        return Scorecards(self._encoder.features, [scorecard])

    def _scorecard(self, candidate_no: int, fold: int | None) -> Scorecard:
        return Scorecard.fitted(
            fold or 0,
            self._kind,
            self._encoder,
            self._fits[candidate_no, fold].coefficients,
        )


def search_forests(
    rows: DataFrame,
    key: Sequence[str],
    encoder: Encoder,
    candidates: Sequence[ForestParams],
    folds: int,
    seed: int,
    progress: Progress | None = None,
) -> SearchResult:
    """Train one forest per fold and ``growth`` setting, and score every candidate that can be pruned from it.

    Each completed fold's scores are saved to ``progress``, so a restart fits only the missing folds.
    """
    if not count_fold_rows(rows, folds).sum(axis=1).all():
        raise ValueError(f"every one of the {folds} folds needs rows")

    def score_fold(fold: int) -> list[float]:
        forests = grow_forests(
            rows.filter(f"fold != {fold}"), key, encoder, candidates, seed
        )
        return evaluate_candidates(
            forests,
            candidates,
            encoder.encode(rows.filter(f"fold = {fold}"), "label"),
            encoder.width,
        )

    tasks = [partial(score_fold, fold) for fold in range(folds)]
    if progress:
        tasks = [
            partial(progress.once, f"forest-fold-{fold}", task)
            for fold, task in enumerate(tasks)
        ]
    return SearchResult(
        candidates, np.array(run_concurrently(rows.sparkSession, tasks)).T
    )
