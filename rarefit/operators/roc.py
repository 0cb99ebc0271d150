"""Exact ROC curves and derived metrics for any number of groups of any size.

``count_by_threshold`` aggregates tied scores, so even a score shared by a third of the rows adds only one row
to the sort. ``roc_steps`` adds cumulative counts without moving a whole group to one task. The other functions
are projections or aggregations of those steps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarefit.functions.values import exact_deviation, exact_mean, is_finite
from rarefit.operators.ordering import (
    BUCKET,
    compute_range_boundaries,
    with_running_totals,
    with_lead_values,
    with_range_bucket,
)

GRID_POINTS = 100


def filter_valid_scores(
    scored_df: DataFrame, score_col: str = "probability"
) -> DataFrame:
    """Keep the rows with a 0/1 ``label`` and a finite score."""
    return scored_df.filter(F.expr("label IN (0, 1)") & is_finite(score_col))


def class_counts() -> list[Column]:
    return [F.expr("count_if(label = 1) AS pos"), F.expr("count_if(label = 0) AS neg")]


def compute_score_boundaries(
    scored_df: DataFrame, score_col: str = "probability"
) -> list[float]:
    """Compute bucket boundaries for descending score order. Any table with a similar score distribution works."""
    return compute_range_boundaries(
        filter_valid_scores(scored_df, score_col).selectExpr(
            f"-{score_col} AS _descending"
        ),
        "_descending",
    )


def count_by_threshold(
    scored_df: DataFrame,
    by: Sequence[str],
    score_col: str = "probability",
    cuts: Sequence[float] | None = None,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Count ``pos`` and ``neg`` rows per group and distinct score (``threshold``), plus any aggregates in ``also``."""
    counts_df = (
        filter_valid_scores(scored_df, score_col)
        .groupBy(*by, F.col(score_col).alias("threshold"))
        .agg(*class_counts(), *also)
        .withColumn("_descending", F.expr("-threshold"))
    )
    return with_range_bucket(
        counts_df,
        "_descending",
        compute_score_boundaries(scored_df, score_col) if cuts is None else cuts,
    )


def roc_steps(
    counts_df: DataFrame, by: Sequence[str], also: Sequence[str] = ()
) -> DataFrame:
    """Add ``tp`` and ``fp`` counts at or above each threshold, and the group totals ``positives`` and ``negatives``."""
    renames = {
        "pos_so_far": "tp",
        "neg_so_far": "fp",
        "pos_total": "positives",
        "neg_total": "negatives",
    }
    steps_df = with_running_totals(
        counts_df, by, ["_descending"], ["pos", "neg", *also]
    )
    return steps_df.withColumnsRenamed(renames).drop(BUCKET, "_descending")


def bounded_roc_steps(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``tp`` using a plain window, for histograms and sketches with a bounded number of thresholds per group."""
    window = (
        Window.partitionBy(*by)
        .orderBy(F.desc("threshold"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return counts_df.withColumn("tp", F.sum("pos").over(window))


def filter_groups_with_both_classes(steps_df: DataFrame) -> DataFrame:
    return steps_df.filter("positives > 0 AND negatives > 0")


def auc(
    steps_df: DataFrame, by: Sequence[str], also: Sequence[Column] = ()
) -> DataFrame:
    """Compute the fraction of correctly ranked (positive, negative) pairs. Ties count half; null if a class is absent."""
    return steps_df.groupBy(*by).agg(
        F.expr("sum(pos) AS positives"),
        F.expr("sum(neg) AS negatives"),
        F.expr(
            "try_divide(sum(neg * (tp - pos / 2)), double(sum(pos)) * sum(neg)) AS auc"
        ),
        *also,
    )


def roc_auc(
    scored_df: DataFrame, by: Sequence[str], score_col: str = "probability"
) -> DataFrame:
    """Return ``positives``, ``negatives`` and the exact ``auc`` for each group with at least one valid scored row."""
    return auc(roc_steps(count_by_threshold(scored_df, by, score_col), by), by)


def curve_steps(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``roc_steps`` with a ``corner`` flag on the first step and any step whose counts differ from the next."""
    lead_df = with_lead_values(counts_df, by, "_descending", ["pos", "neg"])
    flagged_df = lead_df.withColumn(
        "corner", F.expr("int(is_first OR NOT (pos <=> pos_next AND neg <=> neg_next))")
    )
    return roc_steps(
        flagged_df.drop("is_first", "pos_next", "neg_next"), by, also=["corner"]
    )


def curve_points(steps_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the corners from ``curve_steps``, numbered from 1, plus the origin as point 0 with a null threshold."""
    corners_df = filter_groups_with_both_classes(steps_df).filter("corner = 1")
    point_no = F.expr(
        "explode(sequence(if(corner_so_far = 1, 0L, corner_so_far), corner_so_far))"
    )
    return corners_df.withColumn("point_no", point_no).selectExpr(
        *by,
        "point_no",
        "if(point_no = 0, NULL, threshold) AS threshold",
        "if(point_no = 0, 0D, fp / negatives) AS fpr",
        "if(point_no = 0, 0D, tp / positives) AS tpr",
    )


def best_threshold(steps_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the highest threshold that maximizes Youden's J (tpr - fpr, compared exactly) and its confusion counts."""
    gain_sql = (
        "cast(tp AS decimal(16)) * negatives - cast(fp AS decimal(16)) * positives"
    )
    best_df = (
        filter_groups_with_both_classes(steps_df)
        .groupBy(*by)
        .agg(
            F.expr(
                f"max(struct({gain_sql} AS gain, threshold, tp, fp, positives, negatives)) AS best"
            )
        )
    )
    return best_df.select(*by, "best.*").selectExpr(
        *by,
        "threshold",
        "negatives - fp AS tn",
        "fp",
        "positives - tp AS fn",
        "tp",
        "tp / positives AS tpr",
        "fp / negatives AS fpr",
    )


def interpolate_curve(
    steps_df: DataFrame, by: Sequence[str], num_points: int = GRID_POINTS
) -> DataFrame:
    """Interpolate TPR on an evenly spaced FPR grid. Vertical segments use their highest TPR, but TPR is 0 at FPR 0.

    Each step emits the grid points it covers, found with integer arithmetic, so no join is needed.
    """
    indices_sql, tpr_sql = _grid_sql(num_points)
    grid_df = filter_groups_with_both_classes(steps_df).withColumn(
        "grid_index", F.expr(f"explode({indices_sql})")
    )
    return grid_df.selectExpr(
        *by, "grid_index", f"grid_index / {num_points - 1} AS fpr", f"{tpr_sql} AS tpr"
    )


def compute_exact_and_grid_auc(
    steps_df: DataFrame, by: Sequence[str], num_points: int = GRID_POINTS
) -> DataFrame:
    """Compute the exact ``auc`` and ``grid_auc`` (area under ``interpolate_curve``) for groups with both classes."""
    indices_sql, tpr_sql = _grid_sql(num_points)
    weight_sql = f"if(grid_index IN (0, {num_points - 1}), 0.5, 1)"
    tpr_sum_sql = f"reduce({indices_sql}, 0D, (total, grid_index) -> total + {weight_sql} * {tpr_sql})"
    return auc(
        filter_groups_with_both_classes(steps_df),
        by,
        also=[F.expr(f"sum({tpr_sum_sql}) / {num_points - 1} AS grid_auc")],
    )


def _grid_sql(num_points: int) -> tuple[str, str]:
    """Build SQL for the grid indices a step covers and for the interpolated TPR at ``grid_index``."""
    max_index = num_points - 1
    first_index = (
        f"int(({max_index} * (fp - neg) + negatives - 1) div greatest(negatives, 1))"
    )
    last_index = f"if(fp = negatives, {max_index}, int(({max_index} * fp - 1) div greatest(negatives, 1)))"
    fraction = (
        f"(grid_index * negatives - {max_index} * (fp - neg)) / ({max_index} * neg)"
    )
    return (
        f"if(neg > 0 AND {first_index} <= {last_index}, sequence({first_index}, {last_index}), NULL)",
        f"CASE grid_index WHEN 0 THEN 0D WHEN {max_index} THEN 1D ELSE (tp - pos + pos * ({fraction})) / positives END",
    )


def mean_curve(grid_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the pointwise mean and population standard deviation of each group's interpolated curves."""
    return grid_df.groupBy(*by, "grid_index", "fpr").agg(
        F.expr("int(count(*)) AS curves"),
        exact_mean("tpr").alias("mean_tpr"),
        exact_deviation("tpr").alias("std_tpr"),
    )


def trapezoid_area(
    curve_df: DataFrame, by: Sequence[str], x: str = "fpr", y: str = "tpr"
) -> DataFrame:
    """Compute the trapezoidal ``area`` under any curve whose ``point_no`` values are consecutive from 0.

    Each point is emitted to its two adjacent segments, so no curve needs to be sorted or collected.
    """
    endpoints_df = curve_df.selectExpr(
        *by, f"stack(2, point_no, {x}, {y}, point_no + 1, -{x}, {y}) AS (segment, x, y)"
    )
    segments_df = endpoints_df.groupBy(*by, "segment").agg(
        F.expr("if(count(*) = 2, sum(x) * avg(y), 0) AS area")
    )
    return segments_df.groupBy(*by).agg(
        F.expr("count(*) - 1 AS points"), F.expr("sum(area) AS area")
    )
