"""Fit one linear model per group, for any number of groups of any size.

Small groups are each fitted within a single task. Larger groups stay partitioned across the cluster and are
fitted together in distributed passes.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarefit.features import Features
from rarefit.functions.values import (
    array_sql,
    deviation_sql,
    mean_sql,
    quoted,
    text_sql,
)
from rarefit.models.linear import PackedRows, fit_in_task
from rarefit.models.newton import NewtonSearch, Objective
from rarefit.models.samples import Sample
from rarefit.operators.encoding import MAX_FEATURES
from rarefit.operators.joins import SaltedLookup, hint_sort_merge
from rarefit.operators.profiling import column_name_expr, unpivot_levels
from rarefit.runtime import create_small_dataframe, task_count
from rarefit.sources.folders import checkpoint, new_folder, remove_owned_path
from rarefit.sources.outputs import Outputs

MAX_ROWS_IN_TASK = 1 << 16
MAX_BROADCAST_TERMS = 500_000
HESSIAN_CELLS_PER_WAVE = 1 << 22

ObjectiveFactory = Callable[[int, int], Objective]

_FIT_SCHEMA = "group bigint, coefficients array<double>, objective double"


def fit_per_group(
    rows: DataFrame,
    key: str,
    row_key: str,
    features: Features,
    make_objective: ObjectiveFactory,
    max_rows_in_task: int = MAX_ROWS_IN_TASK,
) -> DataFrame:
    """Fit a model for each value of the integer ``key`` that has both classes, with per-group scaling and levels.

    ``row_key`` identifies a row, and ``make_objective(negatives, positives)`` returns a group's objective. The
    result has one row per group: the class counts, the numeric features' ``centers`` and ``deviations``, the
    ``feature_names``, the ``coefficients`` (intercept last) and the final ``objective`` value.
    """
    keyed_df = rows.filter(F.col(key).isNotNull()).select(
        F.col(key).alias("group"),
        F.col(row_key).alias("_row"),
        "label",
        *map(quoted, features.names),
    )
    profiles_df = checkpoint(_profile_groups(keyed_df, features))
    is_small = F.expr(f"negatives + positives <= {max_rows_in_task}")
    hessian_size = F.when(~is_small, F.expr("(width + 16) * least(width + 16, 128)"))
    num_terms, hessian_cells = (
        total or 0
        for total in profiles_df.agg(F.sum("width"), F.sum(hessian_size)).first()
    )
    if num_terms <= MAX_BROADCAST_TERMS:
        joined_df = keyed_df.join(F.broadcast(profiles_df), "group")
    else:
        joined_df = SaltedLookup(keyed_df, "group", spread_by="_row").join(
            keyed_df, hint_sort_merge(profiles_df)
        )
    encoded_df = _encode_by_profile(joined_df, features)

    def fit_small_group(group: pa.Table) -> pa.Table:
        profile = group.slice(0, 1).to_pylist()[0]
        fit = fit_in_task(
            Sample.of(group),
            profile["width"],
            make_objective(profile["negatives"], profile["positives"]),
        )
        return pa.table(
            {
                "group": [profile["group"]],
                "coefficients": [fit.coefficients],
                "objective": [fit.objective],
            }
        )

    small_groups_df = (
        encoded_df.filter(is_small)
        .drop("_row")
        .repartition(task_count(rows.sparkSession), "group")
    )
    fits_df = small_groups_df.groupBy("group").applyInArrow(
        fit_small_group, _FIT_SCHEMA
    )
    if num_batches := math.ceil(hessian_cells / HESSIAN_CELLS_PER_WAVE):
        fits_df = fits_df.union(
            _fit_large_groups(
                encoded_df.filter(~is_small),
                profiles_df.filter(~is_small),
                make_objective,
                num_batches,
            )
        )
    metadata_df = profiles_df.select(
        "group", "negatives", "positives", "centers", "deviations", "feature_names"
    )
    return (
        hint_sort_merge(metadata_df)
        .join(fits_df, "group")
        .withColumnRenamed("group", key)
    )


def _profile_groups(rows: DataFrame, features: Features) -> DataFrame:
    """Compute class counts, scaling, feature names and categorical code lookups for each group with both classes."""
    stats_df = rows.groupBy("group").agg(
        F.expr("count_if(label = 0) AS negatives"),
        F.expr("count_if(label = 1) AS positives"),
        F.expr(f"{array_sql(map(mean_sql, features.numeric), 'double')} AS centers"),
        F.expr(
            f"{array_sql(map(deviation_sql, features.numeric), 'double')} AS deviations"
        ),
    )
    levels_df = checkpoint(
        unpivot_levels(rows, features.categorical, ["group"]).distinct()
    )
    if (
        features.categorical
        and not levels_df.groupBy("group")
        .count()
        .filter(f"count > {MAX_FEATURES}")
        .isEmpty()
    ):
        raise ValueError(
            f"expected at most {MAX_FEATURES:,} encoded features per group"
        )
    level_struct = F.struct(
        "column_no", column_name_expr(features.categorical), "level_name"
    )
    vocab_df = levels_df.groupBy("group").agg(
        F.sort_array(F.collect_list(level_struct)).alias("levels")
    )
    profiles_df = stats_df.filter("negatives > 0 AND positives > 0").join(
        hint_sort_merge(vocab_df), "group", "left"
    )
    numeric = array_sql(map(text_sql, features.numeric), "string")
    categorical = array_sql(map(text_sql, features.categorical), "string")
    lookups_sql = f"""transform({categorical}, name -> map_from_entries(array_compact(
        transform(levels, (level, code) -> if(level.column_name = name, (level.level_name, code), NULL)))))"""
    return profiles_df.withColumn(
        "levels", F.expr("coalesce(levels, array())")
    ).selectExpr(
        *stats_df.columns,
        f"concat({numeric}, transform(levels, level -> level.column_name || '_' || level.level_name)) AS feature_names",
        f"size({numeric}) + size(levels) AS width",
        f"{lookups_sql} AS lookups",
    )


def _encode_by_profile(rows: DataFrame, features: Features) -> DataFrame:
    scaled_exprs = (
        f"({quoted(name)} - centers[{i}]) / if(deviations[{i}] = 0, 1, deviations[{i}])"
        for i, name in enumerate(features.numeric)
    )
    code_exprs = (
        f"coalesce(lookups[{i}][{quoted(name)}], -1)"
        for i, name in enumerate(features.categorical)
    )
    return rows.selectExpr(
        *("group", "_row", "negatives", "positives", "width", "label"),
        f"{array_sql(scaled_exprs, 'double')} AS numbers",
        f"{array_sql(code_exprs, 'int')} AS codes",
    )


def _fit_large_groups(
    encoded_df: DataFrame,
    profiles_df: DataFrame,
    make_objective: ObjectiveFactory,
    num_batches: int,
) -> DataFrame:
    """Fit the large groups in batches to bound the number of searches held in memory at once.

    Each pass emits sums per group and task, so a group is spread over only as many partitions as its size requires.
    """
    spark = encoded_df.sparkSession
    batch_col = F.pmod(F.xxhash64("group"), F.lit(num_batches))
    salt_sql = (
        f"pmod(xxhash64(_row), ceil((negatives + positives) / {MAX_ROWS_IN_TASK}))"
    )
    partition_id = F.expr(f"int(pmod(hash(`group`) + {salt_sql}, {task_count(spark)}))")
    encoded_df = encoded_df.select(
        "group",
        "label",
        "numbers",
        "codes",
        partition_id.alias("task"),
        batch_col.alias("wave"),
    )
    fit_outputs = Outputs.of(spark, None, "large-groups")
    staging = Outputs(spark, new_folder(spark, "large-group-rows"))
    if num_batches > 1:
        encoded_df = staging.write_table("rows", encoded_df, partition_by=["wave"])
    for batch_id in range(num_batches):
        profiles = (
            profiles_df.filter(batch_col == batch_id)
            .select("group", "width", "negatives", "positives")
            .collect()
        )
        searches = [
            (group, NewtonSearch(make_objective(*counts), width))
            for group, width, *counts in profiles
        ]
        batch_df = (
            encoded_df.filter(f"wave = {batch_id}")
            .drop("wave")
            .repartitionById(task_count(spark), "task")
        )
        with PackedRows(
            batch_df, {profile["group"]: profile["width"] for profile in profiles}
        ) as packed:
            packed.finish(searches)
        fits = [
            (group, search.fit.coefficients.tolist(), search.fit.objective)
            for group, search in searches
        ]
        fit_outputs.write_table(
            f"fits/wave={batch_id}", create_small_dataframe(spark, fits, _FIT_SCHEMA)
        )
    remove_owned_path(spark, staging.folder)
    return fit_outputs.read_table("fits", _FIT_SCHEMA).drop("wave")
