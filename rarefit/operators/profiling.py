"""Data profiling: column roles, missing values, class prevalence, categorical levels and scaling statistics.

Each profile is a single scan with map-side aggregation, so a dominant site or level causes no skew.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarefit.features import Features
from rarefit.functions.values import (
    array_sql,
    constant,
    deviation_sql,
    finite_or_null,
    mean_sql,
    nan_as_null_sql,
    quoted,
    scaling_divisor,
    text_sql,
)
from rarefit.operators.ordering import (
    with_row_number,
    compute_range_boundaries,
    with_range_bucket,
)
from rarefit.runtime import create_small_dataframe
from rarefit.sources.folders import checkpoint


def aggregate_per_column(df: DataFrame, aggregates: Mapping[str, str]) -> DataFrame:
    """Evaluate each column's SQL ``aggregates``, returning one row per ``column_name`` even if ``df`` is empty."""
    summaries = (
        f"struct({text_sql(name)} AS column_name, {agg_sql})"
        for name, agg_sql in aggregates.items()
    )
    return df.selectExpr(f"array({', '.join(summaries)}) AS summaries").selectExpr(
        "inline(summaries)"
    )


def unpivot_levels(
    df: DataFrame, names: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot string columns into ``column_no`` (the index in ``names``) and ``level_name``, dropping nulls."""
    values_sql = array_sql(map(quoted, names), "string")
    return df.selectExpr(
        *id_cols, f"posexplode({values_sql}) AS (column_no, level_name)"
    ).filter("level_name IS NOT NULL")


def column_name_expr(names: Sequence[str]) -> Column:
    """Return an expression that maps ``column_no`` to its column name."""
    return constant(list(names), "array<string>")[F.col("column_no")].alias(
        "column_name"
    )


def column_types(df: DataFrame) -> DataFrame:
    """Return each column's position and data type, using only the schema."""
    fields = [
        (name, index, data_type) for index, (name, data_type) in enumerate(df.dtypes)
    ]
    return create_small_dataframe(
        df.sparkSession, fields, "column_name string, column_no int, data_type string"
    )


def column_roles(df: DataFrame, label_col: str, excluded: Collection[str]) -> DataFrame:
    """Return each column's data type, role in a study and number of encoded features."""
    features = Features.of(
        df.schema, exclude=[label_col, *excluded, *Features.unsupported(df.schema)]
    )
    levels_df = unpivot_levels(df, features.categorical).distinct()
    cardinality_df = levels_df.groupBy(column_name_expr(features.categorical)).agg(
        F.count("*").alias("levels")
    )
    name = F.col("column_name")
    role = (
        F.when(name == label_col, "label")
        .when(name.isin(*features.numeric), "numeric")
        .when(name.isin(*features.categorical), "categorical")
        .otherwise("excluded")
    )
    profile_df = (
        column_types(df)
        .withColumn("column_role", role)
        .join(cardinality_df, "column_name", "left")
    )
    encoded_width = F.expr("coalesce(levels, int(column_role = 'numeric'))")
    return profile_df.withColumn("encoded_width", encoded_width).drop("levels")


def null_counts(df: DataFrame) -> DataFrame:
    """Return the total row count and the number of null or NaN values for each column."""
    template = "count(*) AS total_rows, count(*) - count({}) AS missing"
    return aggregate_per_column(
        df,
        {
            name: template.format(nan_as_null_sql(name, dtype))
            for name, dtype in df.dtypes
        },
    )


def _label_counts() -> list[Column]:
    return [
        F.expr("count(*) AS total_rows"),
        F.expr("count(label) AS labelled"),
        F.expr("count_if(label = 1) AS positives"),
    ]


def with_prevalence(counts_df: DataFrame) -> DataFrame:
    """Add ``prevalence``, the ratio of ``positives`` to ``labelled``, or null if no rows are labelled."""
    return counts_df.withColumn("prevalence", F.try_divide("positives", "labelled"))


def overall_prevalence(df: DataFrame) -> DataFrame:
    """Return a single row with the total, labelled and positive counts and the prevalence."""
    return with_prevalence(df.agg(*_label_counts()))


def label_prevalence(df: DataFrame, by: str, scope: str) -> DataFrame:
    """Return class counts and prevalence per value of ``by``, tagged with ``scope``, plus a total tagged 'all'."""
    counts_df = df.groupBy(by).agg(*_label_counts())
    total_df = counts_df.agg(
        *(
            F.expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in counts_df.columns[1:]
        )
    )
    scoped_df = counts_df.select(F.lit(scope).alias("scope"), "*")
    return with_prevalence(
        scoped_df.unionByName(
            total_df.withColumn("scope", F.lit("all")), allowMissingColumns=True
        )
    )


def level_prevalence(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return class counts and prevalence per level, numbered in code point order. Free text may have millions of levels."""
    counts_df = checkpoint(
        unpivot_levels(df, names, ["label"])
        .groupBy("column_no", "level_name")
        .agg(*_label_counts())
    )
    bucketed_df = with_range_bucket(
        counts_df, "level_name", compute_range_boundaries(counts_df, "level_name")
    )
    numbered_df = with_row_number(
        bucketed_df, ["column_no"], ["level_name"], "level_no"
    )
    level_cols = [column_name_expr(names), "level_name", F.col("level_no").cast("int")]
    return with_prevalence(
        numbered_df.select(*level_cols, "total_rows", "labelled", "positives")
    )


def scaling_statistics(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute count, mean, population stddev and ``spread`` of each column's finite values. Supports streaming input."""
    aggregates = {
        name: f"count({quoted(name)}) AS value_count, {mean_sql(name)} AS mean, {deviation_sql(name)} AS deviation"
        for name in names
    }
    finite_df = df.withColumns({name: finite_or_null(name) for name in names})
    return aggregate_per_column(finite_df, aggregates).withColumn(
        "spread", scaling_divisor(F.col("deviation"))
    )
