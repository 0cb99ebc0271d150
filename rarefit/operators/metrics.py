"""Confusion matrix counts and the classification metrics derived from them.

A single aggregation with map-side combine reduces the rows to four counts per group. All metrics are
computed from those counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

# SQL over the confusion counts. Per-class precision, recall and F1 treat 0/0 as 0; other ratios return null.
METRIC_EXPRESSIONS = {
    "scored_rows": "tn + fp + fn + tp",
    "prevalence": "try_divide(fn + tp, tn + fp + fn + tp)",
    "accuracy": "try_divide(tn + tp, tn + fp + fn + tp)",
    "balanced_accuracy": "(try_divide(tn, tn + fp) + try_divide(tp, fn + tp)) / 2",
    "support_0": "double(tn + fp)",
    "precision_0": "coalesce(try_divide(tn, tn + fn), 0)",
    "recall_0": "coalesce(try_divide(tn, tn + fp), 0)",
    "f1_0": "coalesce(try_divide(2 * tn, 2 * tn + fn + fp), 0)",
    "support_1": "double(fn + tp)",
    "precision_1": "coalesce(try_divide(tp, tp + fp), 0)",
    "recall_1": "coalesce(try_divide(tp, tp + fn), 0)",
    "f1_1": "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0)",
}


def is_classified() -> Column:
    """Return a predicate that is true where ``label`` and ``prediction`` are both 0 or 1."""
    return F.expr("label IN (0, 1) AND prediction IN (0, 1)")


def confusion_count_columns() -> list[Column]:
    """Return the ``tn``, ``fp``, ``fn`` and ``tp`` aggregates. Unclassified rows are not counted."""
    return [
        F.expr(f"count_if(label = {label} AND prediction = {prediction}) AS {cell}")
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    ]


def confusion_counts(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion counts for each group with at least one classified row. Supports streaming input."""
    return (
        scored_df.filter(is_classified()).groupBy(*by).agg(*confusion_count_columns())
    )


def metric_columns(*names: str) -> list[Column]:
    """Return the named ``METRIC_EXPRESSIONS`` as columns over a DataFrame of confusion counts."""
    return [F.expr(f"{METRIC_EXPRESSIONS[name]} AS {name}") for name in names]


def confusion_matrix(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return two rows per group, one per ``actual`` class, with the counts predicted as 0 and as 1."""
    return counts_df.selectExpr(
        *by, "stack(2, 0, tn, fp, 1, fn, tp) AS (actual, pred_0, pred_1)"
    )


def classification_report(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return five rows per group: each class, accuracy (in all four columns), and macro and weighted averages."""
    metrics = ("precision", "recall", "f1")
    total = "(support_0 + support_1)"
    report_rows = {
        "0": [*(f"{metric}_0" for metric in metrics), "support_0"],
        "1": [*(f"{metric}_1" for metric in metrics), "support_1"],
        "accuracy": ["accuracy"] * 4,
        "macro avg": [*(f"({metric}_0 + {metric}_1) / 2" for metric in metrics), total],
        "weighted avg": [
            *(
                f"try_divide({m}_0 * support_0 + {m}_1 * support_1, {total})"
                for m in metrics
            ),
            total,
        ],
    }
    stack_args = ", ".join(
        f"'{name}', {', '.join(values)}" for name, values in report_rows.items()
    )
    return counts_df.select(*by, *metric_columns(*METRIC_EXPRESSIONS)).selectExpr(
        *by,
        f"stack({len(report_rows)}, {stack_args}) AS (name, precision, recall, f1_score, support)",
    )
