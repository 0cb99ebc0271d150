"""Table-based hyperparameter grid search: expand grids, score candidates and select the best parameters.

A grid has one row per ``(search_id, param_name, value_no)``. Each ``candidate_no`` is a mixed-radix number
with one digit per parameter, in name order with the last varying fastest. The candidates that use a value
can therefore be computed arithmetically, which avoids cross joins between parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarefit.functions.values import exact_deviation, exact_mean

# Round scores to this many decimals when ranking, so ties do not depend on the order folds are summed in.
SCORE_DECIMALS = 12


def _with_mixed_radix_columns(grids: DataFrame) -> DataFrame:
    """Add each value's ``digit``, its parameter's ``radix`` and ``stride``, and the search's ``candidates`` count."""
    param_window = Window.partitionBy("search_id", "param_name")
    digits = grids.withColumns(
        {
            "digit": F.row_number().over(param_window.orderBy("value_no")) - 1,
            "radix": F.count("*").over(param_window),
        }
    )
    radices = F.collect_list(
        F.when(F.col("digit") == 0, F.struct("param_name", "radix"))
    )
    return digits.withColumn(
        "axes", radices.over(Window.partitionBy("search_id"))
    ).withColumns(
        {
            "stride": F.expr(
                "reduce(axes, 1L, (n, axis) -> if(axis.param_name > param_name, n * axis.radix, n))"
            ),
            "candidates": F.expr("reduce(axes, 1L, (n, axis) -> n * axis.radix)"),
        }
    )


def expand_grids(grids: DataFrame) -> DataFrame:
    """Expand parameter grids to one row per search, ``candidate_no`` and parameter."""
    exploded = _with_mixed_radix_columns(grids).withColumn(
        "use_no", F.expr("explode(sequence(0L, candidates div radix - 1))")
    )
    return exploded.selectExpr(
        "search_id",
        "int((use_no div stride * radix + digit) * stride + use_no % stride) AS candidate_no",
        "param_name",
        "param_value",
    )


def candidate_scores(runs: DataFrame) -> DataFrame:
    """Rank each search's candidates by mean ``accuracy``. The mean is null if any run's accuracy is null."""
    all_runs_scored = F.expr("count(accuracy) = count(*)")
    scores = runs.groupBy("search_id", "candidate_no").agg(
        F.expr("int(count(*)) AS runs"),
        F.expr("int(count(accuracy)) AS scored_runs"),
        F.when(all_runs_scored, exact_mean("accuracy")).alias("mean_accuracy"),
        F.when(all_runs_scored, exact_deviation("accuracy")).alias("std_accuracy"),
    )
    accuracy_desc = F.round("mean_accuracy", SCORE_DECIMALS).desc_nulls_last()
    rank_window = Window.partitionBy("search_id").orderBy(accuracy_desc, "candidate_no")
    return scores.withColumn("rank_no", F.row_number().over(rank_window))


def winning_parameters(scores: DataFrame, grids: DataFrame) -> DataFrame:
    """Return the parameters and score of each search's best candidate, unless it is unscored or outside the grid."""
    best_candidates = scores.filter("rank_no = 1 AND mean_accuracy IS NOT NULL")
    return (
        _with_mixed_radix_columns(grids)
        .join(best_candidates, "search_id")
        .filter(
            "candidate_no BETWEEN 0 AND candidates - 1 AND candidate_no div stride % radix = digit"
        )
        .selectExpr(
            "search_id",
            "param_name",
            "param_value",
            "candidate_no",
            "mean_accuracy AS best_score",
        )
    )
