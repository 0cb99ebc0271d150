"""Evaluate scored rows, writing reports and returning summary metrics consistent with them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarefit.functions.values import is_finite, quoted, text_sql
from rarefit.operators import metrics, roc
from rarefit.runtime import run_concurrently
from rarefit.sources.folders import checkpoint
from rarefit.sources.outputs import CLASSIFICATION_REPORT, CONFUSION_MATRIX, Outputs


def evaluate(
    scored_df: DataFrame,
    by: Sequence[str],
    outputs: Outputs,
    score_col: str = "probability",
    single_group: bool = False,
) -> DataFrame:
    """Write each group's classification report, confusion matrix, ROC points and 100-point curve.

    A row is valid if ``label`` and ``prediction`` are 0 or 1 and its score is finite. The result has one row
    per value of ``by``, with ``total_rows``, the confusion counts, ``auc`` and ``grid_auc``. The CSV reports
    are written to one subdirectory per group, unless ``single_group`` is set.
    """
    spark = scored_df.sparkSession
    group_cols = list(by)
    valid_df = roc.filter_valid_scores(
        scored_df.filter(metrics.is_classified()), score_col
    )

    def write_reports() -> DataFrame:
        masked_df = scored_df.withColumn(
            "prediction", F.when(is_finite(score_col), F.col("prediction"))
        )
        confusion_df = checkpoint(
            masked_df.groupBy(*by).agg(
                F.count("*").alias("total_rows"), *metrics.confusion_count_columns()
            )
        )
        nonempty_df = confusion_df.filter("tn + fp + fn + tp > 0")
        partition_cols = [] if single_group else group_cols
        reports = [
            (
                CLASSIFICATION_REPORT,
                metrics.classification_report(nonempty_df, group_cols),
            ),
            (CONFUSION_MATRIX, metrics.confusion_matrix(nonempty_df, group_cols)),
        ]
        run_concurrently(
            spark,
            [
                partial(outputs.write_report, *report, partition_cols)
                for report in reports
            ],
        )
        return confusion_df

    def write_curves() -> DataFrame:
        steps_df = checkpoint(
            roc.curve_steps(
                roc.count_by_threshold(valid_df, group_cols, score_col), group_cols
            )
        )
        points_df = roc.curve_points(steps_df, group_cols)
        grid_df = roc.interpolate_curve(steps_df, group_cols)
        outputs.write_tables({"roc_points": points_df, "roc_grid": grid_df})
        return roc.compute_exact_and_grid_auc(steps_df, group_cols).select(
            *by, "auc", "grid_auc"
        )

    confusion_df, auc_df = run_concurrently(spark, [write_reports, write_curves])
    return confusion_df.join(auc_df, group_cols, "left")


def evaluate_subgroups(
    scored_df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute confusion counts, accuracy and AUC per group, ``column_name`` and ``group_value`` (including null)."""
    stack_args = ", ".join(
        f"{text_sql(name)}, string({quoted(name)})" for name in columns
    )
    base_cols = (*by, "label", "prediction", "probability")
    valid_df = checkpoint(
        roc.filter_valid_scores(scored_df.filter(metrics.is_classified())).select(
            *base_cols, *map(quoted, columns)
        )
    )
    unpivoted_df = valid_df.selectExpr(
        *base_cols, f"stack({len(columns)}, {stack_args}) AS (column_name, group_value)"
    )
    group_cols = [*by, "column_name", "group_value"]
    error_counts = [
        F.expr("count_if(label < prediction) AS false_alarms"),
        F.expr("count_if(label > prediction) AS misses"),
    ]
    steps_df = roc.roc_steps(
        roc.count_by_threshold(
            unpivoted_df,
            group_cols,
            cuts=roc.compute_score_boundaries(valid_df),
            also=error_counts,
        ),
        group_cols,
    )
    totals_df = roc.auc(
        steps_df,
        group_cols,
        also=[F.sum("false_alarms").alias("fp"), F.sum("misses").alias("fn")],
    )
    confusion_df = totals_df.withColumns(
        {"tn": F.expr("negatives - fp"), "tp": F.expr("positives - fn")}
    )
    return confusion_df.select(
        *group_cols,
        *metrics.CONFUSION_CELLS,
        *metrics.metric_columns("accuracy"),
        "auc",
    )
