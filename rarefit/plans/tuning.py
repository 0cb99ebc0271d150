"""Hyperparameter searches using five-fold cross-validation, and reports on externally logged searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefit.functions.chance import DEFAULT_SEED
from rarefit.models.knn import KnnClassifier
from rarefit.models.tuning import (
    GRIDS,
    LinearSearch,
    SearchResult,
    search_forests,
    search_knn,
)
from rarefit.operators import metrics, searches
from rarefit.operators.encoding import Encoder
from rarefit.operators.sampling import FOLDS, with_folds
from rarefit.plans.neighbours import panel_index
from rarefit.runtime import ensure_parallelism, run_concurrently
from rarefit.sources.folders import checkpoint
from rarefit.sources.outputs import Outputs
from rarefit.sources.progress import Progress, fingerprint
from rarefit.sources.tables import (
    ANSWERS,
    APPENDED_NAMES,
    FEATURES,
    read_fold_runs,
    read_table,
    read_usable_responses,
)

_ACCURACY_COLUMN_RENAMES = {
    "fold_scores": "fold_accuracies",
    "mean_score": "mean_accuracy",
}


def param_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each logged search grid into numbered candidates, with one row per candidate and parameter."""
    return searches.expand_grids(read_table(spark, data_dir, "search_grids"))


def cv_candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidates of each logged search by mean out-of-fold accuracy."""
    confusion_df = metrics.confusion_counts(
        read_table(spark, data_dir, "run_scores"), ["run_id"]
    )
    accuracy_df = confusion_df.select("run_id", *metrics.metric_columns("accuracy"))
    return searches.candidate_scores(
        read_fold_runs(spark, data_dir).join(accuracy_df, "run_id", "left")
    )


def best_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best candidate of each logged search, with its score and parameter values."""
    grids_df = read_table(spark, data_dir, "search_grids")
    return searches.winning_parameters(cv_candidate_scores(spark, data_dir), grids_df)


def _read_panel_with_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(
        with_folds(
            read_usable_responses(spark, data_dir, "training_panel"), "sample_id"
        )
    )


def _search_neighbours(spark: SparkSession, data_dir: str) -> SearchResult:
    return search_knn(
        _read_panel_with_folds(spark, data_dir),
        "sample_id",
        FEATURES,
        GRIDS["knn"],
        FOLDS,
    )


def grid_search_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the accuracy of six combinations of neighbour count and vote weighting on the training panel."""
    return (
        _search_neighbours(spark, data_dir)
        .to_table(spark)
        .withColumnsRenamed(_ACCURACY_COLUMN_RENAMES)
    )


def refit_best_and_score(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refit the best k-NN model on the training panel, score the intake events and write them to ``scored_events``."""
    best = _search_neighbours(spark, data_dir).best
    model = KnnClassifier(panel_index(spark, data_dir, best.k), best.weights)
    event_cols = ("event_id", "row_id", *ANSWERS)
    events_df = read_table(spark, data_dir, "intake_events").dropDuplicates(
        ["event_id"]
    )
    param_cols = (F.lit(best.k).alias("k"), F.lit(best.weights).alias("weights"))
    scored_df = model.score(ensure_parallelism(events_df), *event_cols).select(
        *event_cols, *param_cols, "prediction", "probability"
    )
    return Outputs.of(spark, out_dir, "refit").write_table(
        "scored_events", scored_df.withColumnsRenamed(APPENDED_NAMES)
    )


def _search_linear(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    df = read_usable_responses(spark, data_dir)
    folds_df, encoder = run_concurrently(
        spark, [lambda: with_folds(df, "row_id"), lambda: Encoder.fit(df, FEATURES)]
    )
    return (
        LinearSearch(folds_df, encoder, kind, GRIDS[kind], FOLDS)
        .scores(balanced=True)
        .to_table(spark)
    )


def grid_search_logreg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the balanced accuracy of ten logistic regression penalty and strength settings on the full survey."""
    return _search_linear(spark, data_dir, "logreg")


def grid_search_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the balanced accuracy of three linear SVM cost values on the full survey."""
    return _search_linear(spark, data_dir, "svm").drop("penalty")


def grid_search_forest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate the accuracy of 96 forests on the training panel. Reuse ``out_dir`` to resume an interrupted search."""
    panel_df = _read_panel_with_folds(spark, data_dir)
    candidates = GRIDS["forest"]
    progress = Progress(
        Outputs.of(spark, out_dir, "forest-search"),
        fingerprint(panel_df, candidates, DEFAULT_SEED),
    )
    encoder = Encoder.fit(panel_df, FEATURES).unscaled()
    result = search_forests(
        panel_df, ["sample_id"], encoder, candidates, FOLDS, DEFAULT_SEED, progress
    )
    return result.to_table(spark).withColumnsRenamed(_ACCURACY_COLUMN_RENAMES)
