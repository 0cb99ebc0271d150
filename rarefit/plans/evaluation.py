"""Classification and ranking metrics for runs in the scoring log. Rows are not deduplicated within a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarefit.functions.values import exact_deviation, exact_mean
from rarefit.operators import auc_estimates, metrics, roc
from rarefit.operators.evaluation import evaluate, evaluate_subgroups
from rarefit.operators.joins import SaltedLookup, broadcast_if_small, hint_sort_merge
from rarefit.operators.searches import SCORE_DECIMALS
from rarefit.sources.outputs import CLASSIFICATION_REPORT, Outputs
from rarefit.sources.tables import read_fold_runs, read_holdout_runs, read_table

_RUN = ("run_id",)
_CANDIDATE = ("search_id", "candidate_no")

SUBGROUP_COLUMNS = ("sex", "age_category", "race", "site_id")


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(read_table(spark, data_dir, "run_scores"), _RUN)


def _read_threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc.count_by_threshold(read_table(spark, data_dir, "run_scores"), _RUN)


def _steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc.roc_steps(_read_threshold_counts(spark, data_dir), _RUN)


def _read_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = broadcast_if_small(read_holdout_runs(spark, data_dir).select("run_id"))
    return read_table(spark, data_dir, "run_scores").join(runs, "run_id", "semi")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of each run."""
    return _cells(spark, data_dir).select(
        "run_id", *metrics.metric_columns("scored_rows", "accuracy")
    )


def accuracy_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank holdout runs by balanced accuracy, which is comparable across balanced and imbalanced test sets."""
    runs = (
        read_holdout_runs(spark, data_dir)
        .join(_cells(spark, data_dir), "run_id", "left")
        .fillna(0, list(metrics.CONFUSION_CELLS))
    )
    metric_cols = metrics.metric_columns(
        "scored_rows", "prevalence", "accuracy", "balanced_accuracy"
    )
    run_metrics = runs.select("run_id", "model_kind", *metric_cols)
    # An unpartitioned window is safe here: there is one row per holdout run, regardless of log size.
    rank_window = Window.orderBy(
        F.round("balanced_accuracy", SCORE_DECIMALS).desc_nulls_last(), "run_id"
    )
    return run_metrics.withColumn("rank_no", F.row_number().over(rank_window))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's rows by actual and predicted class."""
    return metrics.confusion_matrix(_cells(spark, data_dir), _RUN)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's per-class precision, recall, F1 and support, plus accuracy and macro/weighted averages."""
    return metrics.classification_report(_cells(spark, data_dir), _RUN)


def csv_sink(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one classification report CSV per run and return the data read back from those files."""
    outputs = Outputs.of(spark, out_dir, "reports")
    reports = classification_report(spark, data_dir)
    outputs.write_report(CLASSIFICATION_REPORT, reports, per=_RUN)
    return outputs.read_report(CLASSIFICATION_REPORT, reports.schema)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact ROC curve, dropping intermediate points between identical steps."""
    return roc.curve_points(
        roc.curve_steps(_read_threshold_counts(spark, data_dir), _RUN), _RUN
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact area under the ROC curve."""
    return roc.auc(_steps(spark, data_dir), _RUN)


def auc_trapezoid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the point count and trapezoidal area of each run's simplified ROC curve.

    Dropping intermediate points must not change the area.
    """
    return roc.trapezoid_area(roc_curve(spark, data_dir), _RUN)


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's AUC to within 0.002 without sorting the scoring log."""
    return auc_estimates.estimate_auc(read_table(spark, data_dir, "run_scores"), _RUN)


def roc_interpolate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each run's ROC curve at 100 evenly spaced false positive rates so curves can be compared."""
    return roc.interpolate_curve(_steps(spark, data_dir), _RUN)


def roc_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each candidate's 100-point ROC curve across folds, with the standard deviation at each point."""
    curves = roc_interpolate(spark, data_dir).join(
        read_fold_runs(spark, data_dir), "run_id"
    )
    return roc.mean_curve(curves, _CANDIDATE)


def roc_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's AUC mean and standard deviation across folds, and its mean 100-point curve's AUC."""
    fold_aucs = roc.compute_exact_and_grid_auc(_steps(spark, data_dir), _RUN).join(
        read_fold_runs(spark, data_dir), "run_id"
    )
    return fold_aucs.groupBy(*_CANDIDATE).agg(
        F.expr("int(count(*)) AS curves"),
        exact_mean("auc").alias("mean_auc"),
        exact_deviation("auc").alias("std_auc"),
        # AUC is linear in TPR, so the AUC of the mean curve equals the mean of the per-fold grid AUCs.
        exact_mean("grid_auc").alias("mean_curve_auc"),
    )


def auc_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sampling variability of each holdout run's AUC from 100 bootstrap resamples."""
    steps = roc.roc_steps(
        roc.count_by_threshold(_read_holdout_scores(spark, data_dir), _RUN), _RUN
    )
    return auc_estimates.bootstrap_auc(steps, _RUN)


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the probability threshold that maximizes Youden's J (TPR - FPR) per run, with its confusion counts."""
    return roc.best_threshold(_steps(spark, data_dir), _RUN)


def metrics_by_subgroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each holdout run's confusion counts, accuracy and AUC by sex, age category, race and site.

    Use this to identify subgroups where a model underperforms.
    """
    demographics = read_table(spark, data_dir, "survey_responses").select(
        "row_id", *SUBGROUP_COLUMNS
    )
    scores = _read_holdout_scores(spark, data_dir)
    enriched_scores = SaltedLookup(scores, "row_id", spread_by="score_id").join(
        scores, hint_sort_merge(demographics)
    )
    return evaluate_subgroups(enriched_scores, _RUN, SUBGROUP_COLUMNS)


def evaluate_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each run's report, confusion matrix, ROC points and 100-point curve; return one summary row per run."""
    summary = evaluate(
        read_table(spark, data_dir, "run_scores"),
        _RUN,
        Outputs.of(spark, out_dir, "evaluation"),
    )
    return summary.select(
        "run_id",
        *metrics.metric_columns("scored_rows"),
        F.expr("total_rows - (tn + fp + fn + tp) AS rejected_rows"),
        *metrics.CONFUSION_CELLS,
        *metrics.metric_columns("accuracy", "precision_1", "recall_1", "f1_1"),
        "auc",
    )
