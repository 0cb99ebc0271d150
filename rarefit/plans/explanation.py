"""Model explanation jobs that rank features by permutation importance or coefficient."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rarefit.models.knn import KnnClassifier
from rarefit.models.scorecards import Scorecards
from rarefit.operators.importance import permutation_importance, rank_features
from rarefit.plans.neighbours import panel_index
from rarefit.sources.folders import checkpoint
from rarefit.sources.outputs import COEFFICIENTS, IMPORTANCES, Outputs
from rarefit.sources.tables import (
    FEATURES,
    read_table,
    read_usable_responses,
    with_label,
)
from rarefit.studies.rankings import compare_rankings
from rarefit.studies.study import Study

_MODEL = ("model_id",)


def permutation_importance_raw(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank the 17 raw features by permutation importance for each stored scorecard. Also writes CSV reports."""
    scorecards = Scorecards.load(spark, data_dir, FEATURES)
    ranked = permutation_importance(
        read_usable_responses(spark, data_dir), ["row_id"], scorecards, by=_MODEL
    ).drop("feature_no")
    Outputs.of(spark, out_dir, "raw-importance").write_report(
        IMPORTANCES, ranked, per=_MODEL
    )
    return ranked


def permutation_importance_encoded(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank each stored scorecard's terms by their individual permutation importance. Also writes CSV reports."""
    scorecards = Scorecards.load(spark, data_dir, FEATURES)
    importances = permutation_importance(
        read_usable_responses(spark, data_dir),
        ["row_id"],
        scorecards,
        per_indicator=True,
        by=_MODEL,
    )
    # A term that matches no input feature has no encoded feature to permute, so its importance is zero.
    terms = (
        scorecards.term_table(spark)
        .join(
            importances.filter("feature_no = 0").select("model_id", "baseline"),
            "model_id",
        )
        .join(
            importances.select("model_id", "feature_no", "importance"),
            ["model_id", "feature_no"],
            "left",
        )
        .selectExpr(
            "model_id", "feature", "baseline", "coalesce(importance, 0) AS importance"
        )
    )
    ranked = rank_features(terms, "importance", _MODEL)
    Outputs.of(spark, out_dir, "encoded-importance").write_report(
        IMPORTANCES, ranked, per=_MODEL
    )
    return ranked


def permutation_importance_knn(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank the 17 raw features by permutation importance for the k-NN classifier (k=10).

    Importance is measured on labelled intake events. Also writes a CSV report.
    """
    model = KnnClassifier(panel_index(spark, data_dir, k=10))
    events = read_usable_responses(spark, data_dir, "intake_events").filter(
        ~model.encoder.has_unseen()
    )
    distinct_events = checkpoint(
        events.select("event_id", "label", *FEATURES.names).distinct()
    )
    ranked = permutation_importance(distinct_events, ["event_id"], model).drop(
        "feature_no"
    )
    Outputs.of(spark, out_dir, "neighbour-importance").write_report(IMPORTANCES, ranked)
    return ranked


def rank_coefficients(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank each stored scorecard's coefficients in descending order (highest risk first). Also writes CSV reports."""
    coefficients = read_table(spark, data_dir, "model_terms").selectExpr(
        "model_id", "feature", "weight AS coefficient"
    )
    ranked = rank_features(coefficients, "coefficient", _MODEL)
    Outputs.of(spark, out_dir, "coefficients").write_report(
        COEFFICIENTS, ranked, per=_MODEL
    )
    return ranked


def compare_feature_rankings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return one row per feature with its importance in each of the four tuned models and their agreement."""
    outputs = Outputs.of(spark, out_dir, "rankings")
    study = Study(
        with_label(read_table(spark, data_dir, "survey_responses")),
        ["row_id"],
        FEATURES,
        outputs,
    )
    return outputs.write_table(
        "feature_rankings", compare_rankings(study.prepare(), study.settings)
    )
