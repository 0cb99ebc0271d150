"""Survey profiling jobs: column roles, null counts, class prevalence, categorical levels and rule violations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefit.operators import profiling
from rarefit.operators.validation import split_by_codebook
from rarefit.sources.outputs import Outputs
from rarefit.sources.tables import (
    ANSWERS,
    FEATURES,
    OUTCOME,
    read_raw_table,
    read_table,
    with_label,
)


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each survey column's data type, role in a study and number of encoded features."""
    survey_df = read_raw_table(spark, data_dir, "survey_responses")
    return profiling.column_roles(
        survey_df, OUTCOME, excluded=("row_id", "site_id", "answered_at")
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null or NaN values in each survey column."""
    return profiling.null_counts(read_raw_table(spark, data_dir, "survey_responses"))


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's features and encoded label: 1 for exactly "Yes", 0 for exactly "No", otherwise null."""
    return with_label(read_table(spark, data_dir, "survey_responses")).select(
        "row_id", "label", *FEATURES.names
    )


def label_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outcome prevalence per site and overall, to show whether the classes need balancing."""
    survey_df = with_label(read_table(spark, data_dir, "survey_responses"))
    return profiling.label_prevalence(survey_df, "site_id", scope="site")


def level_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and outcome prevalence of each categorical level that would be one-hot encoded."""
    survey_df = with_label(read_table(spark, data_dir, "survey_responses"))
    return profiling.level_prevalence(survey_df, FEATURES.categorical)


def validate_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate responses against the codebook and return one row per missing, undeclared or out-of-range answer.

    Valid responses are written to the ``clean`` table, and the rest, with their failures, to ``quarantine``.
    """
    survey_df = read_table(spark, data_dir, "survey_responses")
    valid_df, invalid_df = split_by_codebook(
        survey_df, read_table(spark, data_dir, "codebook"), ANSWERS
    )
    _, quarantine_df = Outputs.of(spark, out_dir, "validation").write_tables(
        {"clean": valid_df, "quarantine": invalid_df}
    )
    return quarantine_df.select("row_id", F.inline("failures"))
