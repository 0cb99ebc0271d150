"""Approximate AUC from histograms and quantile sketches, and bootstrap estimates of AUC sampling error."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarefit.functions.chance import DEFAULT_SEED, seeded_hash
from rarefit.functions.values import constant
from rarefit.operators.joins import broadcast_if_small
from rarefit.operators.ordering import BUCKET, with_running_totals
from rarefit.operators.roc import (
    auc,
    bounded_roc_steps,
    class_counts,
    filter_valid_scores,
    filter_groups_with_both_classes,
)
from rarefit.runtime import task_count
from rarefit.sources.folders import checkpoint

HISTOGRAM_BINS = 1024
MAX_ERROR = 0.002
SEGMENT_ROWS = 1 << 13
SEGMENTS_PER_BUCKET = 1 << 16


def score_histogram(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count each class in 1,024 equal-width probability bins from 0 to 1. Supports streaming DataFrames."""
    valid_df = scored_df.filter("label IN (0, 1) AND probability BETWEEN 0 AND 1")
    return valid_df.groupBy(
        *by, F.expr(f"floor(probability * {HISTOGRAM_BINS}) AS threshold")
    ).agg(*class_counts())


def histogram_auc(histogram_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute AUC from a ``score_histogram``, treating scores in the same bin as ties."""
    return auc(bounded_roc_steps(histogram_df, by), by)


def estimate_auc(
    scored_df: DataFrame, by: Sequence[str], max_error: float = MAX_ERROR
) -> DataFrame:
    """Estimate AUC within ``max_error`` without sorting the rows, using a histogram where its error bound allows.

    Only pairs in a bin with differing scores can be miscounted, each by at most 0.5. Groups whose error bound
    exceeds ``max_error`` fall back to a second pass with ``estimate_auc_with_sketch``.
    """
    bin_index = F.expr(
        f"floor(least(greatest(probability, 0), 1) * {HISTOGRAM_BINS}) AS threshold"
    )
    has_mixed_scores = F.expr("min(probability) < max(probability) AS mixed")
    histogram_df = (
        filter_valid_scores(scored_df)
        .groupBy(*by, bin_index)
        .agg(*class_counts(), has_mixed_scores)
    )
    error_bound = F.expr(
        "try_divide(sum(if(mixed, pos / 2 * neg, 0)), double(sum(pos)) * sum(neg)) AS doubt"
    )
    estimates_df = checkpoint(
        auc(bounded_roc_steps(histogram_df, by), by, also=[error_bound])
    )
    needs_sketch = F.expr(f"coalesce(doubt, 0) > {max_error}")
    accepted_df = estimates_df.filter(~needs_sketch).drop("doubt")
    fallback_df = estimates_df.filter(needs_sketch)
    if fallback_df.isEmpty():
        return accepted_df
    keys_df = broadcast_if_small(fallback_df.select(F.struct(*by).alias("_crowded")))
    return accepted_df.union(
        estimate_auc_with_sketch(
            scored_df.join(keys_df, F.struct(*by) == F.col("_crowded"), "semi"),
            by,
            max_error,
        )
    )


def estimate_auc_with_sketch(
    scored_df: DataFrame, by: Sequence[str], max_error: float = MAX_ERROR
) -> DataFrame:
    """Estimate AUC within ``max_error`` in one pass, shuffling only a quantile sketch per group and class.

    Each class is approximated by evenly spaced quantiles. Its CDF error is at most half the spacing plus the
    sketch error, and the AUC error is at most the sum of both classes' CDF errors. The bound is rank-based,
    so it also holds for tied or tightly clustered scores.
    """
    num_quantiles = round(2 / max_error)
    percentiles = constant(
        [(i + 0.5) / num_quantiles for i in range(num_quantiles)], "array<double>"
    )
    quantiles_df = (
        filter_valid_scores(scored_df)
        .groupBy(*by, "label")
        .agg(
            F.count("*").alias("size"),
            F.percentile_approx("probability", percentiles, 4 * num_quantiles).alias(
                "quantiles"
            ),
        )
    )
    histogram_df = (
        quantiles_df.select(
            *by, "label", "size", F.explode("quantiles").alias("threshold")
        )
        .groupBy(*by, "threshold")
        .agg(
            F.expr("sum(label * size) AS pos"), F.expr("sum((1 - label) * size) AS neg")
        )
    )
    return histogram_auc(histogram_df, by).selectExpr(
        *by,
        f"positives div {num_quantiles} AS positives",
        f"negatives div {num_quantiles} AS negatives",
        "if(auc > 1, 1D, auc) AS auc",
    )


def bootstrap_auc(
    steps_df: DataFrame,
    by: Sequence[str],
    resamples: int = 100,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the exact ``auc`` and its stratified bootstrap mean and standard deviation from ``roc_steps``.

    Each resample draws every row a Poisson number of times, plus one guaranteed row per class, so each class
    keeps its size in expectation and is never empty. The curve is sorted once, then split into segments with
    a fixed number of rows, each of which independently computes partial aggregates for all resamples.
    """
    segments_df = filter_groups_with_both_classes(steps_df).select(
        *by,
        F.expr(f"(tp + fp - 1) div {SEGMENT_ROWS} AS stretch"),
        F.shiftrightunsigned(seeded_hash(seed, "resamples", *by), 1).alias("entropy"),
        *("pos", "neg", "tp", "fp", "positives", "negatives"),
    )
    schema = segments_df.selectExpr(
        *by, "stretch", "0L AS resample", "pos", "neg", "0D AS pairs"
    ).schema
    keys = [*by, "stretch"]
    grouped = segments_df.repartition(task_count(steps_df.sparkSession), *keys).groupBy(
        *keys
    )
    sums_df = checkpoint(
        grouped.applyInArrow(
            lambda segment: _resample_segment(segment, keys, resamples),
            schema.toNullable(),
        )
    )
    resample_keys = [*by, "resample"]
    bucketed_df = sums_df.withColumn(
        BUCKET, F.expr(f"stretch div {SEGMENTS_PER_BUCKET}")
    )
    auc_df = (
        with_running_totals(bucketed_df, resample_keys, ["stretch"], ["pos"])
        .groupBy(*resample_keys)
        .agg(
            F.expr(
                "sum(pairs + double(neg) * (pos_so_far - pos)) / (double(sum(pos)) * sum(neg)) AS area"
            )
        )
    )
    return auc_df.groupBy(*by).agg(
        F.expr("max(area) FILTER (WHERE resample = 0) AS auc"),
        F.expr("round(avg(area) FILTER (WHERE resample > 0), 12) AS mean_auc"),
        F.expr("round(stddev_pop(area) FILTER (WHERE resample > 0), 12) AS std_auc"),
    )


def _resample_segment(
    segment: pa.Table, keys: Sequence[str], resamples: int
) -> pa.Table:
    """Count a segment's sampled rows and concordant pairs per resample. Resample 0 is the original data."""
    segment = segment.sort_by([("tp", "ascending"), ("fp", "ascending")])
    first_row = segment.slice(0, 1).to_pylist()[0]

    def sample_counts(
        label: int, count_col: str, cumulative_col: str, class_size: int
    ) -> np.ndarray:
        counts = segment[count_col].to_numpy()
        ends = segment[cumulative_col].to_numpy()
        guaranteed_rows = np.random.default_rng([first_row["entropy"], label]).integers(
            class_size, size=(resamples, 1)
        )
        rng = np.random.default_rng(
            [first_row["entropy"], label, first_row["stretch"] + 1]
        )
        poisson_counts = rng.poisson(
            counts * (1 - 1 / class_size), (resamples, len(counts))
        )
        return np.vstack(
            [
                counts,
                poisson_counts
                + ((ends - counts <= guaranteed_rows) & (guaranteed_rows < ends)),
            ]
        )

    pos = sample_counts(1, "pos", "tp", first_row["positives"])
    neg = sample_counts(0, "neg", "fp", first_row["negatives"])
    sums = {
        "resample": np.arange(resamples + 1),
        "pos": pos.sum(axis=1),
        "neg": neg.sum(axis=1),
        "pairs": (neg * (pos.cumsum(axis=1) - pos / 2)).sum(axis=1),
    }
    return pa.table(
        {key: pa.repeat(segment[key][0], resamples + 1) for key in keys} | sums
    )
