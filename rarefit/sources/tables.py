"""Schemas, readers and commonly used views for the health survey's Parquet tables."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefit.features import Features
from rarefit.functions.values import encode_label

OUTCOME = "heart_disease"

# The survey's feature columns, in table order.
FEATURES = Features(
    names=(
        "bmi",
        "smoking",
        "alcohol_drinking",
        "stroke",
        "physical_health",
        "mental_health",
        "diff_walking",
        "sex",
        "age_category",
        "race",
        "diabetic",
        "physical_activity",
        "gen_health",
        "sleep_time",
        "asthma",
        "kidney_disease",
        "skin_cancer",
    ),
    numeric=("bmi", "physical_health", "mental_health", "sleep_time"),
)

ANSWERS = (OUTCOME, *FEATURES.names)
ANSWER_TYPES = {OUTCOME: "string", **FEATURES.types}

# Column names for model outputs when they are appended to a response.
APPENDED_NAMES = {
    "probability": f"probability_{OUTCOME}",
    "prediction": f"predicted_{OUTCOME}",
}

ANSWER_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in ANSWER_TYPES.items()
)

SCHEMAS = {
    "survey_responses": f"row_id bigint, site_id bigint, answered_at timestamp, {ANSWER_SCHEMA}",
    "survey_lines": "file_id bigint, line_no bigint, line_text string",
    "intake_events": (
        "event_id bigint, row_id bigint, site_id bigint, answered_at timestamp, received_at timestamp, "
        f"{ANSWER_SCHEMA}, remark string"
    ),
    "training_panel": f"sample_id bigint, {ANSWER_SCHEMA}",
    "codebook": "column_name string, allowed_levels array<string>, low double, high double",
    "run_scores": (
        "score_id bigint, run_id bigint, row_id bigint, scored_at timestamp, "
        "label int, prediction int, probability double, margin double"
    ),
    "model_runs": "run_id bigint, search_id bigint, model_kind string, candidate_no int, fold int",
    "search_grids": "search_id bigint, param_name string, value_no int, param_value string",
    "linear_models": "model_id bigint, model_kind string, intercept double, sigmoid_a double, sigmoid_b double",
    "model_terms": (
        "model_id bigint, feature string, column_name string, level_name string, "
        "center double, spread double, weight double"
    ),
}

BYTES_PER_CORE_AND_BATCH = 256 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, from a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, inferring the schema from its files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream, with a bounded micro-batch size regardless of the backlog."""
    # A plain path must be a directory, whereas a glob pattern also matches a single file.
    pattern = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(data_dir)) + f"/{{{name}.parquet}}"
    batch_bytes = BYTES_PER_CORE_AND_BATCH * spark.sparkContext.defaultParallelism
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(pattern)
    )


def with_label(responses: DataFrame) -> DataFrame:
    """Add a ``label`` column: 1 for Yes, 0 for No and null for any other outcome."""
    return responses.withColumn("label", encode_label(OUTCOME))


def read_labelled_responses(
    spark: SparkSession, data_dir: str, name: str = "survey_responses"
) -> DataFrame:
    """Read the responses whose outcome is exactly Yes or No, and add ``label``."""
    return with_label(
        read_table(spark, data_dir, name).filter(F.col(OUTCOME).isin("Yes", "No"))
    )


def read_usable_responses(
    spark: SparkSession, data_dir: str, name: str = "survey_responses"
) -> DataFrame:
    """Read the responses usable for training: labelled, with all numeric features finite."""
    return read_labelled_responses(spark, data_dir, name).filter(FEATURES.all_finite())


def read_distinct_events(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = FEATURES.names
) -> DataFrame:
    """Read ``event_id`` and ``columns`` of distinct intake events. Duplicates are identical, so no sort is needed."""
    return (
        read_table(spark, data_dir, "intake_events")
        .selectExpr("event_id", *columns)
        .distinct()
    )


def read_fold_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the logged cross-validation runs, each of which evaluates one search candidate on one fold."""
    return read_table(spark, data_dir, "model_runs").filter(
        "candidate_no IS NOT NULL AND fold IS NOT NULL"
    )


def read_holdout_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the logged runs that evaluate a final model on holdout data."""
    return read_table(spark, data_dir, "model_runs").filter("fold IS NULL")
