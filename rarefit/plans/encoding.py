"""Scaling and one-hot encoding, fitted on one table and applied to another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefit.functions.values import constant
from rarefit.operators.encoding import Encoder, standardize
from rarefit.operators.fold_encoding import fold_terms
from rarefit.operators.profiling import scaling_statistics
from rarefit.operators.sampling import FOLDS, with_folds
from rarefit.runtime import small_methods
from rarefit.sources.outputs import Outputs
from rarefit.sources.tables import (
    FEATURES,
    read_distinct_events,
    read_table,
    read_usable_responses,
)


def one_hot_wide(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """One-hot encode every response using categories fitted on the full survey.

    Returns the numeric features, 0/1 indicators and active indicator names. Also writes the ``wide`` table,
    with one column per indicator, and the ``indicators`` table, which lists the indicators in order with
    their column names in ``wide``.
    """
    survey = read_table(spark, data_dir, "survey_responses")
    encoder = Encoder.fit(survey, FEATURES.categorical_only())
    passthrough_cols = ("row_id", *FEATURES.numeric)
    encoded = encoder.encode(survey, *passthrough_cols)
    wide = encoder.widen(encoded, *passthrough_cols)
    table_column = constant(wide.columns[len(passthrough_cols) :], "array<string>")[
        F.col("feature_no")
    ]
    with small_methods(spark):
        Outputs.of(spark, out_dir, "one-hot").write_tables(
            {
                "wide": wide,
                "indicators": encoder.to_table(spark).withColumn(
                    "table_column", table_column
                ),
            }
        )
    return encoded.select(
        *passthrough_cols,
        encoder.indicators().alias("indicators"),
        encoder.active_names().alias("active"),
    )


def one_hot_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode intake events using categories fitted on the training panel.

    Events with an unseen category get null ``indicators`` and list the affected columns in ``unseen_columns``.
    """
    encoder = Encoder.fit(
        read_table(spark, data_dir, "training_panel"), FEATURES.categorical_only()
    )
    events = read_distinct_events(spark, data_dir, FEATURES.categorical)
    encoded = encoder.encode(
        events, "event_id", encoder.unseen_columns().alias("unseen_columns")
    )
    indicators = F.when(F.size("unseen_columns") == 0, encoder.indicators())
    return encoded.select("event_id", "unseen_columns", indicators.alias("indicators"))


def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and population standard deviation of each numeric feature's finite values in the survey."""
    return scaling_statistics(
        read_table(spark, data_dir, "survey_responses"), FEATURES.numeric
    )


def scaler_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the numeric features of intake events using statistics fitted on the survey."""
    events = read_distinct_events(spark, data_dir, FEATURES.numeric)
    return standardize(events, scaler_fit(spark, data_dir))


def design_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode each survey response as a feature vector using an encoder fitted on the training panel.

    Responses that cannot be encoded get null ``features``, with the reason in ``status``. The encoder and its
    feature names are saved to the ``encoder`` table.
    """
    encoder = Encoder.fit(
        read_usable_responses(spark, data_dir, "training_panel"), FEATURES
    )
    Outputs.of(spark, out_dir, "design-matrix").write_table(
        "encoder", encoder.to_table(spark)
    )
    survey = read_table(spark, data_dir, "survey_responses")
    encoded = encoder.encode(survey, "row_id", encoder.status().alias("status"))
    return encoded.select(
        "row_id",
        "status",
        F.when(F.col("status") == "ok", encoder.dense()).alias("features"),
    )


def fold_preprocessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scaling and categories fitted per cross-validation fold, with the transformed holdout means."""
    fold_stats = fold_terms(
        with_folds(read_usable_responses(spark, data_dir), "row_id"), FEATURES, FOLDS
    )
    return fold_stats.select(
        "fold", "feature", "fit_rows", "center", "spread", "holdout_mean"
    )
