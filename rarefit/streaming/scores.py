"""Streaming jobs that update model quality metrics from the scoring log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefit.functions.values import utc_date
from rarefit.operators import metrics
from rarefit.operators.auc_estimates import histogram_auc, score_histogram
from rarefit.sources.outputs import Outputs
from rarefit.sources.tables import stream_table
from rarefit.streaming.runner import overwrite_from_stream, upsert_stream


def stream_confusion_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain ``daily_cells``: confusion counts and accuracy per run and UTC day. Late scores update their own day."""
    scores = stream_table(spark, data_dir, "run_scores").withColumn(
        "score_day", utc_date(F.col("scored_at"))
    )
    key = ["run_id", "score_day"]
    daily_metrics = metrics.confusion_counts(scores, key).select(
        "*", *metrics.metric_columns("accuracy")
    )
    return upsert_stream(
        daily_metrics, key, Outputs.of(spark, out_dir, "daily-cells"), "daily_cells"
    )


def stream_roc_auc(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain ``run_auc``: each run's AUC, estimated from a fixed-size histogram to keep its state bounded."""
    histogram = score_histogram(stream_table(spark, data_dir, "run_scores"), ["run_id"])
    outputs = Outputs.of(spark, out_dir, "run-auc")
    return overwrite_from_stream(
        histogram, lambda bins: histogram_auc(bins, ["run_id"]), outputs, "run_auc"
    )
