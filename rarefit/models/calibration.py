"""Platt scaling (Platt, 1999), which maps a margin to the probability 1 / (1 + exp(a * margin + b)).

This is a logistic regression on the margin alone. Label smoothing ensures that a minimum exists even when
the margins separate the classes perfectly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from rarefit.features import Features
from rarefit.models.linear import balanced_weights, fit_linear
from rarefit.models.newton import Objective
from rarefit.models.per_group import fit_per_group
from rarefit.operators.roc import filter_valid_scores


def platt_objective(negatives: int, positives: int) -> Objective:
    return Objective(
        penalty="none",
        smoothing=(1 / (negatives + 2), 1 / (positives + 2)),
        tolerance=1e-20,
    )


def fit_sigmoid(margins: DataFrame, class_counts: Sequence[int]) -> tuple[float, float]:
    """Fit ``(a, b)`` to one model's out-of-fold ``margin`` and ``label``, using balanced class weights."""
    objective = replace(
        platt_objective(*class_counts),
        class_weights=balanced_weights(class_counts),
        tolerance=1e-9,
    )
    encoded = margins.selectExpr(
        "label", "array(margin) AS numbers", "array_repeat(0, 0) AS codes"
    )
    slope, intercept = fit_linear(encoded, 1, [objective], sum(class_counts))[
        0
    ].coefficients
    return -float(slope), -float(intercept)


def fit_sigmoids(margins: DataFrame, group_key: str, row_key: str) -> DataFrame:
    """Return ``sigmoid_a``, ``sigmoid_b`` and mean ``loss`` for each group with both classes and non-constant margins."""
    fits = fit_per_group(
        filter_valid_scores(margins, "margin"),
        group_key,
        row_key,
        Features(("margin",), ("margin",)),
        platt_objective,
    )
    return fits.filter("deviations[0] > 0").selectExpr(
        group_key,
        "positives",
        "negatives",
        "-coefficients[0] / deviations[0] AS sigmoid_a",
        "coefficients[0] * centers[0] / deviations[0] - coefficients[1] AS sigmoid_b",
        "objective / (positives + negatives) AS loss",
    )
